"""Time expressions that do not depend on the session time zone.

The feeds carry local UTC+8 wall-clock text and UTC instants.  Every
conversion here states its offset explicitly, so results are the same
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET = "+08:00"
LOCAL_OFFSET_SECONDS = 8 * 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local(c: Column | str, pattern: str, offset: str = LOCAL_OFFSET) -> Column:
    """Parse local wall-clock text at a fixed UTC offset into an instant; bad text gives null."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" " + offset)), F.lit(pattern + " XXX"))


def local_date(ts: Column | str, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Calendar date of an instant at a fixed UTC offset."""
    secs = F.unix_seconds(_col(ts)) + F.lit(offset_seconds)
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))


def epoch_ms_text(c: Column | str, zone: str = LOCAL_OFFSET) -> Column:
    """Epoch milliseconds as 'yyyy-MM-dd HH:mm:ss' in ``zone`` (an offset or a region name).

    Milliseconds are cut off.  The session's time zone plays no part.
    """
    seconds = F.floor(_col(c) / 1000).cast("bigint")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("string")


def epoch_ms_to_ts(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(c))


def tumbling_start_ms(c: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned window [start, start + size) holding an epoch-ms value."""
    v = _col(c)
    return v - F.pmod(v, F.lit(size_ms))
