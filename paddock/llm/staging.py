"""Tables written to the session's shared folder to cut lineage between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.sinks import files, tables


def work_root(df: DataFrame) -> str:
    return f"{files.shared_root(df.sparkSession)}/llm"


def staged(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so that steps that use
    it more than once, or a lost executor, don't repeat what made it."""
    return tables.stage(df.sparkSession, df, work_root(df))[0]
