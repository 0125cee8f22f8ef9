"""Hooks for caller-supplied Python logic over tables.

Every hook runs the caller's code on Arrow batches inside executor tasks
(``pandas_udf``, ``mapInPandas``, ``applyInPandas``); Spark keeps the
partitioning and the shuffles.  Built-in column expressions remain the fast
path; these are for logic that cannot be written with them.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructField, StructType

from rivulet.session import ship_package


# ---------------------------------------------------------------------------
# Scalar functions


def elementwise_udf(fn: Callable[[Any], Any], return_type: DataType | str) -> Callable[..., Column]:
    """A vectorised UDF applying ``fn`` to each non-null value; ``fn`` raising gives null."""

    def safe(v):
        if v is None or (isinstance(v, float) and v != v):
            return None
        try:
            return fn(v)
        except (ValueError, TypeError, IndexError, KeyError):
            return None

    @F.pandas_udf(return_type)
    def apply(s: pd.Series) -> pd.Series:
        return s.map(safe).astype("object")

    return apply


# ---------------------------------------------------------------------------
# Mergeable aggregates


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate given by its four steps; the accumulator may be any picklable value."""

    create: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    agg: MergeableAggregate,
    result_field: StructField,
) -> DataFrame:
    """Apply ``agg`` to ``value`` per key: partial accumulators per task, merged after the shuffle.

    Each task folds its rows into one accumulator per key before anything is
    shuffled, so a key receives at most one partial row per input partition.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    partial_schema = StructType([*key_fields, StructField("_acc", BinaryType())])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                k = tuple(getattr(row, c) for c in keys)
                k = tuple(None if (isinstance(x, float) and x != x) else x for x in k)
                acc = accs.get(k)
                accs[k] = agg.add(agg.create() if acc is None else acc, getattr(row, value))
        rows = [(*k, pickle.dumps(a)) for k, a in accs.items()]
        yield pd.DataFrame(rows, columns=[*keys, "_acc"])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = agg.create()
        for blob in pdf["_acc"]:
            acc = agg.merge(acc, pickle.loads(blob))
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out[result_field.name] = [agg.result(acc)]
        return pd.DataFrame(out)

    partials = df.select(*keys, value).mapInPandas(partial, partial_schema)
    out_schema = StructType([*key_fields, result_field])
    return partials.groupBy(*keys).applyInPandas(final, out_schema)


# ---------------------------------------------------------------------------
# Table functions


def expand_rows(
    df: DataFrame,
    source: str,
    fn: Callable[[Any], Iterable[tuple]],
    out_fields: Sequence[StructField],
) -> DataFrame:
    """Expand each row into the rows ``fn(row[source])`` yields, joined to the source row.

    A row for which ``fn`` yields nothing (or whose source is null) is dropped.
    """
    ship_package(df.sparkSession)
    elem = StructType(list(out_fields))

    @F.pandas_udf(ArrayType(elem))
    def expand(s: pd.Series) -> pd.Series:
        return s.map(lambda v: [] if v is None else [dict(zip(elem.names, t)) for t in fn(v)])

    exploded = df.withColumn("_out", F.explode(expand(F.col(source))))
    return exploded.select(*df.columns, *[F.col(f"_out.{f.name}").alias(f.name) for f in out_fields]).drop("_out")


# ---------------------------------------------------------------------------
# Per-partition functions


def map_partitions(
    df: DataFrame,
    setup: Callable[[], Any],
    fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Run ``fn(state, batch)`` over every Arrow batch, with ``state = setup()`` made once per partition."""

    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup()
        for pdf in batches:
            yield fn(state, pdf)

    return df.mapInPandas(run, schema)


# ---------------------------------------------------------------------------
# Per-window functions


def apply_per_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: str,
    fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` for every key and tumbling time window.

    Rows are grouped by key and window, so one call holds one window of one
    key, never a key's whole history.  ``columns`` names the row columns
    ``fn`` reads (default: all); the rest are pruned at the scan and never
    cross into Python.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    kept = [c for c in (df.columns if columns is None else columns) if c not in keys]
    w = df.select(
        *keys,
        *kept,
        F.window(time_col, size).start.alias("window_start"),
        F.window(time_col, size).end.alias("window_end"),
    )
    # Python work per group is CPU-bound even when the shuffled bytes are few, so the
    # groups are spread over the configured partition count rather than letting
    # adaptive coalescing fold them into a handful of tasks.  This is the only shuffle.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = w.repartition(parts, *keys, "window_start")

    def call(pdf: pd.DataFrame) -> pd.DataFrame:
        key = tuple(pdf[k].iloc[0] for k in keys)
        return fn(key, pdf["window_start"].iloc[0], pdf["window_end"].iloc[0], pdf)

    return w.groupBy(*keys, "window_start", "window_end").applyInPandas(call, schema)
