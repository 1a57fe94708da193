"""Reference SQL for the jobs, one file per job, written for DuckDB over the same tables.

Each statement states what its job returns in plain relational terms; the
tests run it next to the Spark job and compare the rows.  A line
``-- include NAME`` is replaced by the common table expressions in
``fragments/NAME.sql`` (for example the baseline rows with their segment),
so shared definitions are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"^\s*-- include (\w+)\s*$", re.MULTILINE)


def _expand(text: str) -> str:
    return _INCLUDE.sub(lambda m: _expand((_DIR / "fragments" / f"{m.group(1)}.sql").read_text().rstrip()), text)


def load_sql(name: str) -> str:
    return _expand((_DIR / f"{name}.sql").read_text())


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))
