"""Intermediate tables kept in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.session import scratch_path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later plans start from the files, so a lost executor repeats no earlier
    work and every reader sees the same rows.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
