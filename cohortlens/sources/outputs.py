"""Writing named result tables to a folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _flat(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, for formats that cannot hold them; ``_``-prefixed columns dropped."""
    cols = []
    for f in df.schema.fields:
        if f.name.startswith("_"):
            continue
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_outputs(tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet", mode: str = "errorifexists",
                  run_id: str | None = None, version: str = "1") -> None:
    """Write each table to ``out_dir/<name>``, stamped with the write time, run and version.

    The tables of a run are many and mostly small, so a few are written at a time.
    """
    def write(name: str, df: DataFrame) -> None:
        df = df.select(*[c for c in df.columns if not c.startswith("_")])
        df = df.withColumns({"written_at": F.current_timestamp(), "run_id": F.lit(run_id),
                             "version": F.lit(version)})
        path = f"{out_dir.rstrip('/')}/{name}"
        if fmt == "csv":
            _flat(df).write.mode(mode).option("header", True).csv(path)
        else:
            df.write.mode(mode).format(fmt).save(path)

    with ThreadPoolExecutor(4) as pool:
        for done in [pool.submit(write, name, df) for name, df in tables.items()]:
            done.result()
