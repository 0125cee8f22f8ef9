"""Jobs over the call-log and page-status topics (``topic_records``) and broker record lines.

Call values are comma-separated ``stationId,callerNo,calleeNo,status,callTimeMs,durationMs``;
page-status values are JSON objects ``user_id, page_id, status`` whose ids may be
quoted.  Each job reads the topic's distinct records, so consumer replays do
not count twice, while payloads re-sent at other offsets stay separate records.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rivulet.operators.intervals import ranges_of
from rivulet.operators.relational import top_k
from rivulet.operators.sequencing import running_sum
from rivulet.plans.answers import is_json_object
from rivulet.sources.broker import of_topic, record_line
from rivulet.tables import read_table

CALLS_TOPIC = "station_calls"
PAGES_TOPIC = "page_status"

# Page-status payload, all fields as text so quoted and bare numbers both parse.
PAGE_JSON = StructType([StructField(n, StringType()) for n in ["user_id", "page_id", "status"]])

# Fields of a call line, in order.
CALL_FIELDS = ["station_id", "caller", "callee", "status", "call_time_ms", "duration_ms"]


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


# ---------------------------------------------------------------------------
# Call log


def calls_with_text(records: DataFrame, needle: str = "success") -> DataFrame:
    """Records whose raw value contains ``needle`` (case-sensitive), payload unchanged."""
    return records.where(F.col("value").contains(needle)).select("partition", "offset", "value")


def call_log_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records mentioning 'success', as they would be forwarded to the output topic."""
    return calls_with_text(of_topic(topic_records(spark, data_dir), CALLS_TOPIC))


def _call_parts(value: Column) -> Column:
    return F.split(value, ",")


def parse_calls(records: DataFrame, *keep: str) -> DataFrame:
    """Typed calls from valid call lines (six or more fields, time and duration integral).

    ``keep`` names further columns of the records to keep.
    """
    p = records.select("partition", "offset", *keep, _call_parts(F.col("value")).alias("f"))
    t, d = F.get("f", 4).try_cast("bigint"), F.get("f", 5).try_cast("bigint")
    valid = p.where((F.size("f") >= 6) & t.isNotNull() & d.isNotNull())
    return valid.select(
        "partition",
        "offset",
        *keep,
        *[F.get("f", i).alias(n) for i, n in enumerate(CALL_FIELDS[:4])],
        t.alias("call_time_ms"),
        d.alias("duration_ms"),
    )


def rejected_calls(records: DataFrame) -> DataFrame:
    """Call lines that do not parse, with the reason, for a rejects table."""
    p = records.select("partition", "offset", "value", _call_parts(F.col("value")).alias("f"))
    reason = (
        F.when(F.col("value").isNull(), F.lit("empty record"))
        .when(F.size("f") < 6, F.lit("fewer than six fields"))
        .when(F.get("f", 4).try_cast("bigint").isNull(), F.lit("call time is not an integer"))
        .when(F.get("f", 5).try_cast("bigint").isNull(), F.lit("duration is not an integer"))
    )
    return p.select("partition", "offset", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def station_minute_counts(calls: DataFrame) -> DataFrame:
    """Per station and minute of call time: calls, successful calls and talk time."""
    minute = F.col("call_time_ms") - F.pmod(F.col("call_time_ms"), F.lit(60_000))
    agg = calls.groupBy("station_id", minute.alias("m")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.sum("duration_ms").alias("duration_ms"),
    )
    return agg.select("station_id", F.timestamp_millis("m").alias("window_start"), "calls", "successes", "duration_ms")


def station_call_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_minute_counts(parse_calls(of_topic(topic_records(spark, data_dir), CALLS_TOPIC)))


def station_hour_success(calls: DataFrame) -> DataFrame:
    """Per station and hour of call time: calls, successes, success share and mean talk time.

    Talk time is averaged over successful calls only (other calls last 0 ms);
    it is null for an hour without a success.  Map-side partial aggregation
    keeps a busy station to one row per task before the shuffle.
    """
    hour = F.col("call_time_ms") - F.pmod(F.col("call_time_ms"), F.lit(3_600_000))
    ok = F.col("status") == "success"
    agg = calls.groupBy("station_id", hour.alias("h")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(ok).alias("successes"),
        F.avg(F.when(ok, F.col("duration_ms"))).alias("avg_talk_ms"),
    )
    return agg.select(
        "station_id",
        F.timestamp_millis("h").alias("hour_start"),
        "calls",
        "successes",
        (F.col("successes") / F.col("calls")).alias("success_rate"),
        "avg_talk_ms",
    )


def station_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly success share and mean talk time of every station, from the parsed call log."""
    return station_hour_success(parse_calls(of_topic(topic_records(spark, data_dir), CALLS_TOPIC)))


def station_of(value: Column) -> Column:
    """The station id: text before the first ',' (the whole value when there is none)."""
    return F.substring_index(value, ",", 1)


def calls_per_station(records: DataFrame) -> DataFrame:
    present = records.where(F.col("value").isNotNull())
    return present.groupBy(station_of(F.col("value")).alias("station_id")).agg(F.count(F.lit(1)).alias("calls"))


def cumulative_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cumulative call count of every station."""
    return calls_per_station(of_topic(topic_records(spark, data_dir), CALLS_TOPIC))


# ---------------------------------------------------------------------------
# Outages

LEAST_FAILURES = 5
# Calls of a station in a row: the place of the first and how many of them failed, 0 for one successful call.
OUTCOME_SCHEMA = "station_id string, at timestamp, partition int, offset bigint, failed bigint"
OUTAGE_SCHEMA = (
    "partition int, offset bigint, station_id string, started_at timestamp, failed_calls bigint, recovered_at timestamp"
)
TEN_MINUTES_US = 600_000_000


def call_outcomes(records: DataFrame) -> DataFrame:
    """Every valid call of the call topic, once, in the form of ``OUTCOME_SCHEMA``."""
    calls = parse_calls(of_topic(records, CALLS_TOPIC), "timestamp")
    failed = F.when(F.col("status") == "success", 0).otherwise(1).cast("bigint")
    return calls.select("station_id", F.col("timestamp").alias("at"), "partition", "offset", failed.alias("failed"))


def number_runs(outcomes: DataFrame) -> DataFrame:
    """Add ``run``, the successful calls that the station had before: failures in a row and the success after them share it."""
    ok = (F.col("failed") == 0).cast("int")
    rows = outcomes.withColumns({"at_us": F.unix_micros("at"), "ok": ok})
    rows = running_sum(rows, ["station_id"], ["at_us", "partition", "offset"], "ok", "run", chunk_width=TEN_MINUTES_US)
    return rows.withColumn("run", F.col("run") - F.col("ok")).drop("at_us", "ok")


def outages(numbered: DataFrame, least: int = LEAST_FAILURES) -> DataFrame:
    """Runs of at least ``least`` failed calls, with the time of the successful call that ended each."""
    failed = F.col("failed") > 0
    runs = numbered.groupBy("station_id", "run").agg(
        F.min(F.when(failed, F.struct("at", "partition", "offset"))).alias("first"),
        F.sum("failed").alias("failed_calls"),
        F.max(F.when(~failed, F.col("at"))).alias("recovered_at"),
    )
    return runs.where(F.col("failed_calls") >= least).select(
        "first.partition", "first.offset", "station_id", F.col("first.at").alias("started_at"), "failed_calls", "recovered_at"
    )


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose calls failed several times in a row, and when each recovered."""
    return outages(number_runs(call_outcomes(topic_records(spark, data_dir))))


# ---------------------------------------------------------------------------
# Coverage

TOPIC_TABLES = ("answer_feed", "practice_answers", "topic_records")
SOURCE = ["topic", "partition"]
RANGE_INPUT = [*SOURCE, "offset", "timestamp"]
# What a range of offsets knows of its records; ``rows`` counts repeated ones too.
RANGE_TOTALS = {"rows": F.sum, "first_timestamp": F.min, "last_timestamp": F.max}


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets that have arrived, as ranges per topic and partition."""
    times = [F.col("timestamp").alias(name) for name in ("first_timestamp", "last_timestamp")]
    rows = records.select(*SOURCE, "offset", F.lit(1).cast("bigint").alias("rows"), *times)
    return ranges_of(rows, SOURCE, "offset", RANGE_TOTALS)


def coverage(ranges: DataFrame) -> DataFrame:
    """Records and repeats of every range; between two ranges of a partition at least one offset is missing."""
    records = F.col("last") - F.col("first") + 1
    return ranges.select(
        *SOURCE,
        F.col("first").alias("first_offset"),
        F.col("last").alias("last_offset"),
        records.alias("records"),
        (F.col("rows") - records).alias("repeats"),
        "first_timestamp",
        "last_timestamp",
    )


def topic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which offsets of each topic have arrived."""
    tables = [read_table(spark, data_dir, name).select(*RANGE_INPUT) for name in TOPIC_TABLES]
    return coverage(offset_ranges(functools.reduce(DataFrame.unionByName, tables)))


TOPIC_COVERAGE_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", COUNT(*) AS n, MIN("timestamp") AS t0, MAX("timestamp") AS t1
  FROM (SELECT topic, "partition", "offset", "timestamp" FROM answer_feed
        UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM practice_answers
        UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM topic_records)
  GROUP BY ALL
), i AS (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS island FROM r)
SELECT topic, "partition", MIN("offset") AS first_offset, MAX("offset") AS last_offset, COUNT(*) AS records,
       CAST(SUM(n - 1) AS BIGINT) AS repeats, MIN(t0) AS first_timestamp, MAX(t1) AS last_timestamp
FROM i GROUP BY topic, "partition", island
"""


# ---------------------------------------------------------------------------
# Page status


def decode_pages(records: DataFrame, keep_non_objects: bool = True) -> DataFrame:
    """Typed page-status rows; non-objects give all-null fields or are dropped."""
    obj = is_json_object("value")
    src = records if keep_non_objects else records.where(obj)
    j = F.when(obj, F.from_json(F.col("value"), PAGE_JSON))
    return src.select(
        "partition",
        "offset",
        j["user_id"].try_cast("bigint").alias("user_id"),
        j["page_id"].try_cast("bigint").alias("page_id"),
        j["status"].alias("status"),
    )


def json_topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-status topic as a typed table, one row per record."""
    return decode_pages(of_topic(topic_records(spark, data_dir), PAGES_TOPIC))


def successful_pages(pages: DataFrame) -> DataFrame:
    """Rows with status exactly 'success', with their JSON encoding (null fields left out)."""
    ok = pages.where(F.col("status") == "success")
    return ok.withColumn("out_value", F.to_json(F.struct("user_id", "page_id", "status")))


def page_status_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = decode_pages(of_topic(topic_records(spark, data_dir), PAGES_TOPIC), keep_non_objects=False)
    return successful_pages(pages).select("partition", "offset", "user_id", "page_id", "status", "out_value")


def page_leaderboard(pages: DataFrame, k: int = 10) -> DataFrame:
    ok = pages.where((F.col("status") == "success") & F.col("page_id").isNotNull())
    counts = ok.groupBy("page_id").agg(F.count(F.lit(1)).alias("hits"))
    return top_k(counts, k, [F.desc("hits"), F.asc("page_id")]).select("rank", "page_id", "hits")


def page_status_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_leaderboard(decode_pages(of_topic(topic_records(spark, data_dir), PAGES_TOPIC), False))


# ---------------------------------------------------------------------------
# Broker records as lines


def broker_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_line(read_table(spark, data_dir, "answer_feed"))


# ---------------------------------------------------------------------------
# Oracle SQL

_TOPIC_SQL = """
SELECT DISTINCT ON ("partition", "offset") * FROM topic_records WHERE topic = '{topic}'
"""

CALL_LOG_ETL_SQL = f"""
SELECT "partition", "offset", value FROM ({_TOPIC_SQL.format(topic=CALLS_TOPIC)}) WHERE contains(value, 'success')
"""

STATION_CALL_WINDOW_COUNTS_SQL = f"""
WITH r AS ({_TOPIC_SQL.format(topic=CALLS_TOPIC)}), p AS (
  SELECT string_split(value, ',') AS f FROM r WHERE value IS NOT NULL
), v AS (
  SELECT f[1] AS station_id, f[4] AS status, TRY_CAST(f[5] AS BIGINT) AS t, TRY_CAST(f[6] AS BIGINT) AS d
  FROM p WHERE len(f) >= 6
)
SELECT station_id, make_timestamp((t - (t % 60000)) * 1000) AS window_start, COUNT(*) AS calls,
       COUNT(*) FILTER (WHERE status = 'success') AS successes, CAST(SUM(d) AS BIGINT) AS duration_ms
FROM v WHERE t IS NOT NULL AND d IS NOT NULL GROUP BY station_id, t - (t % 60000)
"""

CUMULATIVE_STATE_SQL = f"""
SELECT split_part(value, ',', 1) AS station_id, COUNT(*) AS calls
FROM ({_TOPIC_SQL.format(topic=CALLS_TOPIC)}) WHERE value IS NOT NULL GROUP BY 1
"""

_PAGES_SQL = f"""
WITH r AS ({_TOPIC_SQL.format(topic=PAGES_TOPIC)}), j AS (
  SELECT "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM r
)
SELECT "partition", "offset", TRY_CAST(j->>'user_id' AS BIGINT) AS user_id, TRY_CAST(j->>'page_id' AS BIGINT) AS page_id,
       j->>'status' AS status, j IS NOT NULL AS is_obj
FROM j
"""

JSON_TOPIC_TABLE_SQL = f'SELECT "partition", "offset", user_id, page_id, status FROM ({_PAGES_SQL})'

PAGE_STATUS_ETL_SQL = f"""
SELECT "partition", "offset", user_id, page_id, status,
       '{{' || concat_ws(',', '"user_id":' || user_id, '"page_id":' || page_id, '"status":"success"') || '}}' AS out_value
FROM ({_PAGES_SQL}) WHERE is_obj AND status = 'success'
"""

PAGE_STATUS_LEADERBOARD_SQL = f"""
WITH c AS (
  SELECT page_id, COUNT(*) AS hits FROM ({_PAGES_SQL}) WHERE is_obj AND status = 'success' AND page_id IS NOT NULL
  GROUP BY page_id
)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, page_id) AS INTEGER) AS rank, page_id, hits
FROM c ORDER BY hits DESC, page_id LIMIT 10
"""

BROKER_RECORD_LINES_SQL = """
SELECT topic, "partition", "offset",
       'topic:' || COALESCE(topic, 'null') || ', partition:' || COALESCE(CAST("partition" AS VARCHAR), 'null')
       || ', offset:' || COALESCE(CAST("offset" AS VARCHAR), 'null') || ', key:' || COALESCE(key, 'null')
       || ', value:' || COALESCE(value, 'null') AS line
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM answer_feed)
"""


def station_call_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records that do not parse into typed calls, each with the reason."""
    return rejected_calls(of_topic(topic_records(spark, data_dir), CALLS_TOPIC))


STATION_CALL_REJECTS_SQL = f"""
WITH r AS ({_TOPIC_SQL.format(topic=CALLS_TOPIC)}), p AS (
  SELECT "partition", "offset", value, string_split(value, ',') AS f FROM r
), c AS (
  SELECT "partition", "offset", value,
         CASE WHEN value IS NULL THEN 'empty record'
              WHEN len(f) < 6 THEN 'fewer than six fields'
              WHEN TRY_CAST(f[5] AS BIGINT) IS NULL THEN 'call time is not an integer'
              WHEN TRY_CAST(f[6] AS BIGINT) IS NULL THEN 'duration is not an integer' END AS reason
  FROM p
)
SELECT * FROM c WHERE reason IS NOT NULL
"""


STATION_SUCCESS_RATE_SQL = f"""
WITH r AS ({_TOPIC_SQL.format(topic=CALLS_TOPIC)}), p AS (
  SELECT string_split(value, ',') AS f FROM r WHERE value IS NOT NULL
), v AS (
  SELECT f[1] AS station_id, f[4] AS status, TRY_CAST(f[5] AS BIGINT) AS t, TRY_CAST(f[6] AS BIGINT) AS d
  FROM p WHERE len(f) >= 6
)
SELECT station_id, make_timestamp((t - (t % 3600000)) * 1000) AS hour_start, COUNT(*) AS calls,
       COUNT(*) FILTER (WHERE status = 'success') AS successes,
       COUNT(*) FILTER (WHERE status = 'success') / COUNT(*) AS success_rate,
       AVG(d) FILTER (WHERE status = 'success') AS avg_talk_ms
FROM v WHERE t IS NOT NULL AND d IS NOT NULL GROUP BY station_id, t - (t % 3600000)
"""


STATION_OUTAGES_SQL = f"""
WITH r AS ({_TOPIC_SQL.format(topic=CALLS_TOPIC)}), p AS (
  SELECT "partition", "offset", "timestamp" AS t, string_split(value, ',') AS f FROM r WHERE value IS NOT NULL
), v AS (
  SELECT "partition", "offset", t, f[1] AS station_id, f[4] = 'success' AS ok FROM p
  WHERE len(f) >= 6 AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL AND TRY_CAST(f[6] AS BIGINT) IS NOT NULL
), n AS (
  SELECT *, COUNT(*) FILTER (ok) OVER w - CAST(ok AS INTEGER) AS run
  FROM v WINDOW w AS (PARTITION BY station_id ORDER BY t, "partition", "offset")
)
SELECT arg_min("partition", (t, "partition", "offset")) FILTER (NOT ok) AS "partition",
       arg_min("offset", (t, "partition", "offset")) FILTER (NOT ok) AS "offset",
       station_id, MIN(t) FILTER (NOT ok) AS started_at, COUNT(*) FILTER (NOT ok) AS failed_calls,
       MIN(t) FILTER (ok) AS recovered_at
FROM n GROUP BY station_id, run HAVING COUNT(*) FILTER (NOT ok) >= 5
"""
