"""Intermediate tables of long jobs, written once to the shared folder.

A lost executor costs only the tasks since the last stored table, and a table that
several steps read is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from featuremill.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the session's shared folder and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
