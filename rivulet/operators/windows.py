"""Event-time windows, watermarks and late-data classification in batch form.

A streaming engine decides lateness from the watermark at the moment a row
arrives.  For a bounded table in arrival order the same decision is a
function of the row and of ``M``, the largest event time among rows that
arrived before it.  ``M`` is a table-wide running maximum, computed by
``sequencing.running_max`` without ever ordering the whole table in one task.

All times here are epoch milliseconds; windows are aligned to the epoch and
half-open, ``[start, start + size)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.sequencing import number_rows, running_max

ON_TIME = "on_time"
LATE = "late"
TOO_LATE = "side"


def window_bounds(ts_ms: Column | str, size_ms: int) -> tuple[Column, Column]:
    """Start and end (epoch ms) of the tumbling window holding ``ts_ms``."""
    t = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    start = t - F.pmod(t, F.lit(size_ms))
    return start, start + F.lit(size_ms)


def with_prior_max(df: DataFrame, seq: str, ts_ms: str, out: str = "prior_max") -> DataFrame:
    """Add ``out`` = largest ``ts_ms`` among rows with a smaller ``seq`` (null for the first row)."""
    return running_max(df, [seq], ts_ms, out, inclusive=False)


def classify_lateness(
    df: DataFrame,
    seq: str,
    ts_ms: str,
    size_ms: int,
    delay_ms: int,
    lateness_ms: int = 0,
    seen_ms: int | None = None,
) -> DataFrame:
    """Tag each row on time, late-but-counted or too late, as a watermarked window would.

    With ``E`` the end of the row's window and ``M`` the prior maximum event
    time, a row is on time if ``M < E + delay``, late but counted if
    ``E + delay <= M < E + delay + lateness``, and too late otherwise.
    ``seen_ms`` is the largest event time of rows that came before all of ``df``.
    Adds ``window_start``, ``window_end``, ``prior_max`` and ``lateness``.
    """
    start, end = window_bounds(ts_ms, size_ms)
    w = with_prior_max(df, seq, ts_ms).withColumn("window_start", start).withColumn("window_end", end)
    if seen_ms is not None:
        w = w.withColumn("prior_max", F.greatest("prior_max", F.lit(seen_ms)))
    m, e = F.col("prior_max"), F.col("window_end")
    kind = (
        F.when(m.isNull() | (m < e + F.lit(delay_ms)), F.lit(ON_TIME))
        .when(m < e + F.lit(delay_ms + lateness_ms), F.lit(LATE))
        .otherwise(F.lit(TOO_LATE))
    )
    return w.withColumn("lateness", kind)


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    size: int,
    slide: int | None = None,
) -> DataFrame:
    """Assign rows to count windows per key, in ``seq`` order.

    Tumbling (``slide`` is None): window ``w`` holds rows ``(w-1)*size+1 .. w*size``.
    Sliding: window ``f`` fires at row ``f*slide`` and holds its last ``size`` rows.
    Each row appears once per window it belongs to, with ``window_no`` and
    ``row_no``; a row belongs to at most ``ceil(size / slide)`` sliding windows.
    """
    return in_count_windows(number_rows(df, keys, [seq], out="row_no"), size, slide)


def in_count_windows(numbered: DataFrame, size: int, slide: int | None = None) -> DataFrame:
    """``count_windows`` of rows whose position within their key is known (``row_no``, from 1)."""
    n = F.col("row_no")
    if slide is None:
        return numbered.withColumn("window_no", F.floor((n - 1) / F.lit(size)).cast("bigint") + 1)
    first = F.ceil(n / F.lit(slide)).cast("bigint")
    last = F.floor((n + F.lit(size - 1)) / F.lit(slide)).cast("bigint")
    # With a slide beyond the size, rows between two windows belong to none.
    return numbered.where(first <= last).withColumn("window_no", F.explode(F.sequence(first, last)))
