"""Tables that a job writes for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the stored table.

    Later steps read what was stored, so they agree even where ``df`` depends on
    sampled range bounds, and a lost executor costs no recomputation.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
