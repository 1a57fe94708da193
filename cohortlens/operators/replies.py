"""Recovering structured JSON from raw text-model replies."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSED_TYPE = T.StructType([T.StructField("parsed", T.StringType()), T.StructField("value_type", T.StringType())])


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _json_type(text: str) -> str | None:
    """The JSON type of ``text`` under the strict standard grammar, or None when it is not JSON."""
    try:
        v = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def recover_json(raw: str | None) -> tuple[str | None, str | None]:
    """The stripped reply if it is JSON, else its first-'[' to last-']' span if that is JSON, else nothing."""
    if raw is None:
        return None, None
    t = raw.strip()
    kind = _json_type(t)
    if kind is not None:
        return t, kind
    lo, hi = t.find("["), t.rfind("]")
    if lo != -1 and hi > lo:
        span = t[lo:hi + 1]
        kind = _json_type(span)
        if kind is not None:
            return span, kind
    return None, None


@F.pandas_udf(PARSED_TYPE)
def _recover_udf(raw: pd.Series) -> pd.DataFrame:
    rows = [recover_json(None if v is None or (isinstance(v, float) and pd.isna(v)) else v) for v in raw]
    return pd.DataFrame(rows, columns=["parsed", "value_type"])


def parse_replies(raw: Column) -> Column:
    """struct(parsed, value_type) of each reply (Arrow-batched)."""
    return _recover_udf(raw)
