"""Tables that a stream keeps up to date as more is known: visits, profile changes, mistake books, arrived offsets.

What may still change is handed on from batch to batch; what is settled is
written once and left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.intervals import merge_ranges
from rivulet.plans import answers, learning, topics, users
from rivulet.streaming.runner import CarriedTable, all_batches, batch_path, run_stream, snapshot_writer, with_batch

# ---------------------------------------------------------------------------
# Visits

SESSION_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp, events bigint, products bigint, purchases bigint"
)
EVENT_SCHEMA = "user_id string, event_time string, event_type string, product_id int, received_at timestamp"


def _open_visits(spark: SparkSession, out: str) -> CarriedTable:
    return CarriedTable(spark, f"{out}/open", EVENT_SCHEMA)


def session_stream(
    events: DataFrame, out: str, checkpoint: str, gap_minutes: int = users.SESSION_GAP_MINUTES, every: float | None = None
):
    """Store each visit (``out/sessions``) once its user has been away for longer than ``gap_minutes``.

    The latest event of any user is the clock.  Only events of visits that may
    still go on are kept.  Events must reach the stream in the order in which
    they were received; within a batch it does not matter.
    """
    open_events = _open_visits(events.sparkSession, out)

    def settle(batch: DataFrame, batch_id: int) -> None:
        rows = open_events.before(batch_id).unionByName(batch.select(*users.EVENT_COLUMNS)).distinct().persist()
        found = users.sessions(rows, gap_minutes).persist()
        try:
            now = rows.agg(F.max("received_at")).first()[0]
            ended = F.col("session_end") + F.make_dt_interval(mins=F.lit(gap_minutes)) < F.lit(now)
            found.where(ended).write.mode("overwrite").parquet(batch_path(f"{out}/sessions", batch_id))
            going_on = found.where(~ended).select(F.col("user_id").alias("_user"), "session_start")
            same = (F.col("user_id") == F.col("_user")) & (F.col("received_at") >= F.col("session_start"))
            open_events.save(rows.join(going_on, same, "left_semi"), batch_id)
        finally:
            found.unpersist()
            rows.unpersist()

    return run_stream(events, checkpoint, settle, every=every)


def read_sessions(spark: SparkSession, out: str, gap_minutes: int = users.SESSION_GAP_MINUTES) -> DataFrame:
    """All visits so far, with those that may still go on as they stand."""
    ended = all_batches(spark, f"{out}/sessions", StructType.fromDDL(SESSION_SCHEMA))
    return ended.unionByName(users.sessions(_open_visits(spark, out).latest(), gap_minutes))


# ---------------------------------------------------------------------------
# Profile changes

PROFILE_SCHEMA = "user_id string, valid_from timestamp, valid_to timestamp, user_name string, user_age int"


def _current_rows(spark: SparkSession, out: str) -> CarriedTable:
    return CarriedTable(spark, f"{out}/current", PROFILE_SCHEMA)


def profile_history_stream(extracts: DataFrame, out: str, checkpoint: str, every: float | None = None):
    """Continue the history of profiles with each extract that arrives.

    A newer version with other values closes its user's current row, which then
    moves to ``out/closed`` and never changes again; versions older than the
    current row are repetitions and are passed over.
    """
    current = _current_rows(extracts.sparkSession, out)

    def extend(batch: DataFrame, batch_id: int) -> None:
        known = current.before(batch_id)
        since = known.select(F.col("user_id").alias("_user"), "valid_from")
        newer = batch.join(since, F.col("user_id") == F.col("_user"), "left").where(
            F.col("valid_from").isNull() | (F.col("updated_at") >= F.col("valid_from"))
        )
        columns = ["user_id", "user_name", "user_age", "updated_at"]
        versions = known.withColumnRenamed("valid_from", "updated_at").select(*columns).unionByName(newer.select(*columns))
        rows = users.profile_history(versions).persist()
        try:
            closed = F.col("valid_to").isNotNull()
            rows.where(closed).write.mode("overwrite").parquet(batch_path(f"{out}/closed", batch_id))
            current.save(rows.where(~closed), batch_id)
        finally:
            rows.unpersist()

    return run_stream(extracts, checkpoint, extend, every=every)


def read_profile_history(spark: SparkSession, out: str) -> DataFrame:
    closed = all_batches(spark, f"{out}/closed", StructType.fromDDL(PROFILE_SCHEMA))
    return closed.unionByName(_current_rows(spark, out).latest())


# ---------------------------------------------------------------------------
# Mistake books

TOTALS_SCHEMA = (
    "student_no bigint, question_no bigint, attempts bigint, mistakes bigint, "
    "last struct<answered_at:timestamp,score:int>, batch_id bigint"
)


def mistake_book_stream(records: DataFrame, out: str, checkpoint: str, every: float | None = None):
    """Keep the totals of each student and question; a batch writes only those that its answers change.

    Payloads that were seen before change nothing.  The state remembers a digest
    of each; choose the RocksDB state store for long streams.
    """
    once = records.withColumn("digest", F.sha2("value", 256)).dropDuplicates(["digest"])
    totals = learning.answer_totals(learning.scored(answers.decode_answers(once)))
    return run_stream(totals, checkpoint, snapshot_writer(out, with_batch), output_mode="update", every=every)


def read_mistake_book(spark: SparkSession, out: str) -> DataFrame:
    """The questions that each student still gets wrong."""
    updates = all_batches(spark, out, StructType.fromDDL(TOTALS_SCHEMA))
    newest = F.max_by(F.struct("attempts", "mistakes", "last"), "batch_id").alias("t")
    return learning.open_mistakes(updates.groupBy("student_no", "question_no").agg(newest).select("student_no", "question_no", "t.*"))


# ---------------------------------------------------------------------------
# Arrived offsets

RANGE_SCHEMA = (
    "topic string, partition int, first bigint, last bigint, rows bigint, first_timestamp timestamp, last_timestamp timestamp"
)


def _ranges(spark: SparkSession, out: str) -> CarriedTable:
    return CarriedTable(spark, f"{out}/ranges", RANGE_SCHEMA)


def coverage_stream(records: DataFrame, out: str, checkpoint: str, every: float | None = None):
    """Keep the ranges of offsets that have arrived; a missing record that arrives late joins its neighbours."""
    ranges = _ranges(records.sparkSession, out)

    def merge(batch: DataFrame, batch_id: int) -> None:
        both = ranges.before(batch_id).unionByName(topics.offset_ranges(batch))
        ranges.save(merge_ranges(both, topics.SOURCE, topics.RANGE_TOTALS), batch_id)

    return run_stream(records, checkpoint, merge, every=every)


def read_coverage(spark: SparkSession, out: str) -> DataFrame:
    return topics.coverage(_ranges(spark, out).latest())
