"""Default reviews for orders that nobody reviews in time.

Every order has a deadline of its own.  Only orders that still wait for theirs
are handed on from batch to batch.  Reviews, and the default reviews given, are
kept by day: an order that comes due looks into the days it was open, so a
settled order costs nothing but its row in these tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.streaming.runner import CarriedTable, DayTable, run_stream

PENDING_SCHEMA = "order_id string, user_id bigint, created_ms bigint"
REVIEW_SCHEMA = "order_id string, review_ms bigint"
DEFAULT_REVIEW_SCHEMA = f"{PENDING_SCHEMA}, due_ms bigint"
DAY_MS = 86_400_000


def _day(ms: str) -> Column:
    return F.floor(F.col(ms) / DAY_MS).cast("int")


def orders_and_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Both streams as one, so that a micro-batch brings what has arrived of either."""
    order_rows = orders.select(
        "order_id",
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("event_ms").cast("bigint").alias("created_ms"),
        F.lit(None).cast("bigint").alias("review_ms"),
    )
    review_rows = reviews.where(F.col("order_id").isNotNull()).select(
        "order_id",
        F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("bigint").alias("created_ms"),
        F.col("review_ms").cast("bigint").alias("review_ms"),
    )
    return order_rows.where(F.col("created_ms").isNotNull()).unionByName(review_rows.where(F.col("review_ms").isNotNull()))


def auto_review_stream(
    orders: DataFrame,
    reviews: DataFrame,
    out: str,
    checkpoint: str,
    interval_ms: int = 5000,
    delay_ms: int = 0,
    every: float | None = None,
):
    """Give each order its default review once its deadline has passed without one.

    The latest order's creation time is the clock.  ``delay_ms`` is how long
    after the deadline a review may still arrive; one that comes later does not
    take the default review back.  Orders count however late they arrive, and
    copies of an order once, if they name the same day of creation.
    """
    spark = orders.sparkSession
    waiting = CarriedTable(spark, f"{out}/waiting", PENDING_SCHEMA)
    clock = CarriedTable(spark, f"{out}/clock", "seen_ms bigint")
    seen_reviews, given = _review_table(spark, out), _default_reviews(spark, out)

    def settle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            new_reviews = batch.where(F.col("review_ms").isNotNull()).select("order_id", "review_ms")
            seen_reviews.write(new_reviews.withColumn("day", _day("review_ms")), batch_id)
            last, newest = clock.before(batch_id).first(), batch.agg(F.max("created_ms")).first()[0]
            times = [t for t in (newest, last and last["seen_ms"]) if t is not None]
            if not times:
                return
            arrived = batch.where(F.col("created_ms").isNotNull()).select("order_id", "user_id", "created_ms")
            first = F.min(F.struct("created_ms", "user_id")).alias("first")
            pending = waiting.before(batch_id).unionByName(arrived).groupBy("order_id").agg(first)
            pending = pending.select("order_id", "first.user_id", "first.created_ms").persist()
            try:
                is_due = F.col("created_ms") + interval_ms <= max(times) - delay_ms
                due = pending.where(is_due).withColumn("due_ms", F.col("created_ms") + interval_ms)
                given.write(_unreviewed(due, seen_reviews, given, batch_id).withColumn("day", _day("created_ms")), batch_id)
                waiting.save(pending.where(~is_due), batch_id)
            finally:
                pending.unpersist()
            clock.save(spark.createDataFrame([(max(times),)], "seen_ms bigint"), batch_id)
        finally:
            batch.unpersist()

    return run_stream(orders_and_reviews(orders, reviews), checkpoint, settle, every=every)


def _unreviewed(due: DataFrame, reviews: DayTable, given: DayTable, batch_id: int) -> DataFrame:
    """The orders of ``due`` without a review in time and without a default review from an earlier batch."""
    days = due.select(F.explode(F.sequence(_day("created_ms"), _day("due_ms"))).alias("day")).distinct()
    days = [row["day"] for row in days.collect()]
    r = reviews.read(days).select(F.col("order_id").alias("r_order_id"), "review_ms")
    in_time = (F.col("order_id") == F.col("r_order_id")) & F.col("review_ms").between(F.col("created_ms"), F.col("due_ms"))
    before = given.read(days).where(F.col("batch") < batch_id).select(F.col("order_id").alias("g_order_id"))
    once = F.col("order_id").eqNullSafe(F.col("g_order_id"))
    return due.join(r, in_time, "left_anti").join(before, once, "left_anti")


def _review_table(spark: SparkSession, out: str) -> DayTable:
    return DayTable(spark, f"{out}/reviews", REVIEW_SCHEMA)


def _default_reviews(spark: SparkSession, out: str) -> DayTable:
    return DayTable(spark, f"{out}/default-reviews", DEFAULT_REVIEW_SCHEMA)


def read_auto_reviews(spark: SparkSession, out: str) -> DataFrame:
    """All default reviews given so far."""
    return _default_reviews(spark, out).read().select(*StructType.fromDDL(DEFAULT_REVIEW_SCHEMA).names)
