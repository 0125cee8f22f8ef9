"""JDBC sources and sinks.

Range reads use Spark's partitioned JDBC scan; its bounds only split the key
range into parallel queries, so the same bounds are also applied as a filter
(which Spark pushes into each partition's WHERE clause).  Appends use the
JDBC writer, which opens one connection per task and inserts in batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_key_range(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lo: int,
    hi: int,
    parts: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows with ``lo <= key <= hi``, read as ``parts`` parallel key-range queries."""
    df = spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=hi + 1, numPartitions=parts, properties=properties or {}
    )
    return df.where(F.col(key).between(lo, hi))


def key_range(df: DataFrame, key: str, lo: int, hi: int) -> DataFrame:
    """The same key-range selection on any table (pushed down to file scans as a filter)."""
    return df.where(F.col(key).between(lo, hi))


def typed_query(table: str, columns: Sequence[tuple[str, str]], order_by: str, quote: str = '"') -> str:
    """A SELECT that casts every column to its declared SQL type, quoting every name.

    Quoting keeps reserved words such as ``group`` usable as column names.
    """
    cols = ", ".join(f"CAST({quote}{n}{quote} AS {t}) AS {quote}{n}{quote}" for n, t in columns)
    return f"SELECT {cols} FROM {table} ORDER BY {quote}{order_by}{quote}"


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Run one query over JDBC and return its rows."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def append_rows(
    df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict[str, str] | None = None
) -> None:
    """Append ``df`` to ``table`` in batches; columns not in ``df`` (like a generated id) are left to the database."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .mode("append")
        .save()
    )
