"""Order jobs over ``timed_orders`` and ``order_reviews``.

``timed_orders`` is in arrival order (``arrival_seq``) with creation time
``event_ms``; repeated deliveries of an order are separate rows.  The jobs
here are the batch forms of the order streams: keyed aggregates, running
totals, event-time windows with a watermark and allowed lateness, count
windows and the review deadline.  Order-dependent results are computed with
chunked prefix sums and maxima, so a hot user never lands on one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.timefmt import LOCAL_OFFSET, epoch_ms_text
from rivulet.operators import sequencing
from rivulet.operators.windows import LATE, ON_TIME, TOO_LATE, classify_lateness, count_windows
from rivulet.session import run_folder
from rivulet.tables import read_table

ORDER_COLUMNS = ["arrival_seq", "order_id", "user_id", "money", "event_ms"]


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timed_orders")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_reviews")


# ---------------------------------------------------------------------------
# Row-wise


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their event time as a timestamp and money in cents."""
    return orders(spark, data_dir).select(
        "arrival_seq",
        "order_id",
        "user_id",
        "money",
        F.timestamp_millis("event_ms").alias("event_time"),
        (F.col("money").cast("bigint") * 100).alias("money_cents"),
    )


def format_time(spark: SparkSession, data_dir: str, zone: str = LOCAL_OFFSET) -> DataFrame:
    """Each order's creation time as readable local time, with and without the date."""
    timed = orders(spark, data_dir).select("arrival_seq", "event_ms", epoch_ms_text("event_ms", zone).alias("date_time"))
    return timed.withColumn("clock", F.substring("date_time", -8, 8))


FORMAT_TIME_SQL = """
SELECT arrival_seq, event_ms, strftime(t, '%Y-%m-%d %H:%M:%S') AS date_time, strftime(t, '%H:%M:%S') AS clock
FROM (SELECT *, make_timestamp(event_ms * 1000) + INTERVAL 8 HOUR AS t FROM timed_orders)
"""


def money_above(df: DataFrame, threshold: int = 50) -> DataFrame:
    return df.where(F.col("money") > F.lit(threshold))


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with money above 50."""
    return money_above(orders(spark, data_dir)).select(*ORDER_COLUMNS)


def preview(df: DataFrame, rows: int = 20) -> DataFrame:
    """Print the schema and the first ``rows`` rows; return ``df`` unchanged for further use."""
    df.printSchema()
    df.show(rows, truncate=False)
    return df


def preview_stream(df: DataFrame, checkpoint: str, trigger_seconds: int = 5):
    """Print each micro-batch's updates on the console; returns the running query."""
    return (
        df.writeStream.format("console")
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )


def preview_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table as shown on the console."""
    return preview(orders(spark, data_dir).select(*ORDER_COLUMNS))


def typed_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` as Parquet at a new ``path`` and load it back with its schema."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def typed_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders saved as a typed snapshot and reloaded."""
    return typed_snapshot(orders(spark, data_dir).select(*ORDER_COLUMNS), run_folder(spark, "orders-snapshot"))


# ---------------------------------------------------------------------------
# Aggregates


def total_money(df: DataFrame) -> DataFrame:
    return df.agg(
        F.coalesce(F.sum(F.col("money").cast("bigint")), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("n"),
    )


def agg_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total money over all orders (0 when there are none) and the number of orders."""
    return total_money(orders(spark, data_dir))


def money_per_user(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id").agg(F.sum(F.col("money").cast("bigint")).alias("total"))


def agg_keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return money_per_user(orders(spark, data_dir))


def amounts_per_user(df: DataFrame) -> DataFrame:
    """Per user the sorted list of money values and their sum.

    Values are counted per (user, value) first, so the shuffle carries one
    row per distinct amount, not one per order; the list is rebuilt from the
    counts.
    """
    counted = df.groupBy("user_id", "money").agg(F.count(F.lit(1)).alias("n"))
    present = F.when(F.col("money").isNotNull(), F.struct("money", "n"))
    per_user = counted.groupBy("user_id").agg(
        F.sort_array(F.collect_list(present)).alias("runs"),
        F.coalesce(F.sum(F.col("money").cast("bigint") * F.col("n")), F.lit(0)).cast("bigint").alias("total"),
    )
    amounts = F.flatten(F.transform("runs", lambda r: F.array_repeat(r["money"], r["n"].cast("int"))))
    return per_user.select("user_id", amounts.alias("amounts"), "total")


def agg_group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return amounts_per_user(orders(spark, data_dir))


def first_order_per_user(df: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("order_id", "money"), F.col("arrival_seq"))
    return df.groupBy("user_id").agg(first.alias("f")).select(
        "user_id", F.col("f.order_id").alias("first_order_id"), F.col("f.money").alias("first_money")
    )


def agg_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_order_per_user(orders(spark, data_dir))


def users_reaching(df: DataFrame, threshold: int = 1000) -> DataFrame:
    return money_per_user(df).where(F.col("total") >= F.lit(threshold))


def filter_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose total money reaches 1000."""
    return users_reaching(orders(spark, data_dir))


# ---------------------------------------------------------------------------
# Order-dependent


def running_money(df: DataFrame) -> DataFrame:
    out = sequencing.running_sum(df, ["user_id"], ["arrival_seq"], "money", "running_money")
    return out.select("arrival_seq", "user_id", "money", "running_money")


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the running total of money after every order."""
    return running_money(orders(spark, data_dir))


def audit_watermark(df: DataFrame, delay_ms: int = 3000) -> DataFrame:
    out = sequencing.running_max(df, ["arrival_seq"], "event_ms", "max_event_ms", inclusive=True)
    return out.select(
        "arrival_seq",
        "user_id",
        "event_ms",
        "max_event_ms",
        (F.col("max_event_ms") - F.lit(delay_ms + 1)).alias("watermark_ms"),
        (F.col("max_event_ms") - F.col("event_ms")).alias("behind_ms"),
    )


def watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: its event time, the largest seen so far and the 3 s watermark."""
    return audit_watermark(orders(spark, data_dir))


def _money_sum():
    return F.coalesce(F.sum(F.col("money").cast("bigint")), F.lit(0)).cast("bigint")


def windowed_money(df: DataFrame, size_ms: int = 5000, delay_ms: int = 3000) -> DataFrame:
    """Per user and tumbling event-time window: money of the rows the watermark admits."""
    kept = classify_lateness(df, "arrival_seq", "event_ms", size_ms, delay_ms).where(F.col("lateness") == ON_TIME)
    agg = kept.groupBy("user_id", "window_start", "window_end").agg(_money_sum().alias("money_sum"))
    return agg.select(
        "user_id",
        F.timestamp_millis("window_start").alias("window_start"),
        F.timestamp_millis("window_end").alias("window_end"),
        "money_sum",
    )


def tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, money in each 5 s event-time window with a 3 s watermark."""
    return windowed_money(orders(spark, data_dir))


def window_members(df: DataFrame, size_ms: int = 5000, delay_ms: int = 3000) -> DataFrame:
    """Per user and window: its bounds and the admitted rows' event times in arrival order."""
    kept = classify_lateness(df, "arrival_seq", "event_ms", size_ms, delay_ms).where(F.col("lateness") == ON_TIME)
    agg = kept.groupBy("user_id", "window_start", "window_end").agg(
        F.sort_array(F.collect_list(F.struct("arrival_seq", "event_ms"))).alias("m")
    )
    return agg.select("user_id", "window_start", "window_end", F.col("m.event_ms").alias("event_times"))


def window_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_members(orders(spark, data_dir))


def window_totals(tagged: DataFrame) -> DataFrame:
    """Per user and window: money and number of the rows, and how many of them came late."""
    return tagged.groupBy("user_id", "window_start", "window_end").agg(
        _money_sum().alias("money_sum"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("lateness") == LATE).alias("late_counted"),
    )


def windows_and_side(windows: DataFrame, too_late: DataFrame) -> DataFrame:
    """Window totals (kind 'window') and the rows that came too late for theirs (kind 'side') as one table."""
    window_rows = windows.select(
        F.lit("window").alias("kind"),
        "user_id",
        "window_start",
        "window_end",
        "money_sum",
        "orders",
        "late_counted",
        F.lit(None).cast("bigint").alias("arrival_seq"),
        F.lit(None).cast("string").alias("order_id"),
        F.lit(None).cast("bigint").alias("event_ms"),
        F.lit(None).cast("int").alias("money"),
    )
    side = too_late.select(
        F.lit("side").alias("kind"),
        "user_id",
        "window_start",
        "window_end",
        F.lit(None).cast("bigint").alias("money_sum"),
        F.lit(None).cast("bigint").alias("orders"),
        F.lit(None).cast("bigint").alias("late_counted"),
        "arrival_seq",
        "order_id",
        "event_ms",
        "money",
    )
    return window_rows.unionByName(side)


def late_window_sums(df: DataFrame, size_ms: int = 5000, delay_ms: int = 3000, lateness_ms: int = 3000) -> DataFrame:
    """Window sums that late rows still correct, plus the too-late rows as a side output."""
    tagged = classify_lateness(df, "arrival_seq", "event_ms", size_ms, delay_ms, lateness_ms)
    is_side = F.col("lateness") == TOO_LATE
    return windows_and_side(window_totals(tagged.where(~is_side)), tagged.where(is_side))


def late_order_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s money sums with a 3 s watermark and 3 s allowed lateness; too-late orders aside."""
    return late_window_sums(orders(spark, data_dir))


# Per user and window: order count and money extremes, over an event-time view.
WINDOW_STATS_QUERY = """
SELECT user_id, window.start AS window_start, window.end AS window_end,
       count(order_id) AS order_count, max(money) AS max_money, min(money) AS min_money
FROM {view}
GROUP BY user_id, window(event_time, '{size_ms} milliseconds')
"""


def window_stats(kept: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Register orders as a view with an event-time column and aggregate it in SQL."""
    spark, name = kept.sparkSession, f"orders_event_time_{uuid.uuid4().hex[:12]}"
    view = kept.select("user_id", "order_id", "money", F.timestamp_millis("event_ms").alias("event_time"))
    view.createOrReplaceTempView(name)
    found = spark.sql(WINDOW_STATS_QUERY.format(view=name, size_ms=size_ms))
    spark.catalog.dropTempView(name)
    return found


def window_stats_sql(df: DataFrame, size_ms: int = 5000, delay_ms: int = 5000) -> DataFrame:
    """``window_stats`` of the orders that the watermark admits."""
    tagged = classify_lateness(df, "arrival_seq", "event_ms", size_ms, delay_ms)
    return window_stats(tagged.where(F.col("lateness") == ON_TIME), size_ms)


def user_order_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_stats_sql(orders(spark, data_dir))


def tumbling_count_sums(df: DataFrame, size: int = 5) -> DataFrame:
    """Per user, money of each full group of ``size`` consecutive orders."""
    return full_window_sums(count_windows(df, ["user_id"], "arrival_seq", size), size)


def full_window_sums(rows: DataFrame, size: int) -> DataFrame:
    """Money of each count window that has all its ``size`` rows."""
    agg = rows.groupBy("user_id", "window_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("arrival_seq").alias("first_seq"),
        F.max("arrival_seq").alias("last_seq"),
        _money_sum().alias("money_sum"),
    )
    return agg.where(F.col("_n") == size).select("user_id", "window_no", "first_seq", "last_seq", "money_sum")


def count_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    return tumbling_count_sums(orders(spark, data_dir))


def sliding_count_sums(df: DataFrame, size: int = 5, slide: int = 3) -> DataFrame:
    """Per user, at every ``slide``-th order, the money of its last ``size`` orders at most."""
    return fired_window_sums(count_windows(df, ["user_id"], "arrival_seq", size, slide), slide)


def fired_window_sums(rows: DataFrame, slide: int) -> DataFrame:
    """Money of each sliding count window whose last order, every ``slide``-th one, has arrived."""
    fires_at = F.col("window_no") * F.lit(slide)
    agg = rows.groupBy("user_id", "window_no").agg(
        F.max(F.when(F.col("row_no") == fires_at, F.col("arrival_seq"))).alias("last_seq"),
        F.count(F.lit(1)).alias("rows"),
        _money_sum().alias("money_sum"),
    )
    return agg.where(F.col("last_seq").isNotNull()).select(
        "user_id", F.col("window_no").alias("fire_no"), "last_seq", "rows", "money_sum"
    )


def count_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding_count_sums(orders(spark, data_dir))


# ---------------------------------------------------------------------------
# Joins with reviews

JOIN_COLUMNS = ["order_id", "arrival_seq", "user_id", "money", "review_id", "rating"]


def orders_with_reviews(orders_df: DataFrame, reviews_df: DataFrame, how: str) -> DataFrame:
    """Orders paired with reviews of the same order id (``how`` = inner, left or right)."""
    o = orders_df.select("order_id", "arrival_seq", "user_id", "money")
    r = reviews_df.select(F.col("order_id").alias("r_order_id"), "review_id", "rating")
    joined = o.join(r, o["order_id"] == r["r_order_id"], how)
    return joined.select(
        F.coalesce(F.col("order_id"), F.col("r_order_id")).alias("order_id"),
        "arrival_seq",
        "user_id",
        "money",
        "review_id",
        "rating",
    )


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_with_reviews(orders(spark, data_dir), reviews(spark, data_dir), "inner")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_with_reviews(orders(spark, data_dir), reviews(spark, data_dir), "left")


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_with_reviews(orders(spark, data_dir), reviews(spark, data_dir), "right")


def unreviewed_orders(orders_df: DataFrame, reviews_df: DataFrame, interval_ms: int = 5000) -> DataFrame:
    """Orders whose review deadline has passed (by the latest event time) without a review.

    Each order keeps its own deadline ``created + interval``; a review counts
    when it falls within ``[created, deadline]``.
    """
    first = F.min(F.struct("event_ms", "user_id")).alias("f")
    pending = orders_df.groupBy("order_id").agg(first).select(
        "order_id",
        F.col("f.user_id").alias("user_id"),
        F.col("f.event_ms").alias("created_ms"),
        (F.col("f.event_ms") + F.lit(interval_ms)).alias("due_ms"),
    )
    as_of = orders_df.agg(F.max("event_ms")).scalar()
    due = pending.where(F.col("due_ms") <= as_of)
    r = reviews_df.select(F.col("order_id").alias("r_order_id"), "review_ms")
    in_time = (
        (due["order_id"] == r["r_order_id"])
        & (r["review_ms"] >= due["created_ms"])
        & (r["review_ms"] <= due["due_ms"])
    )
    return due.join(r, in_time, "left_anti").select("order_id", "user_id", "created_ms", "due_ms")


def order_auto_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that get the default positive review: no review within 5 s of creation."""
    return unreviewed_orders(orders(spark, data_dir), reviews(spark, data_dir))


def review_latency_by_user(
    orders_df: DataFrame, reviews_df: DataFrame, interval_ms: int = 5000, accuracy: int = 10_000
) -> DataFrame:
    """Per user, how long after creation their orders get their first review.

    An order counts from its first delivery (earliest creation time); its
    first review is the earliest review at or after that time, so edits and
    reviews of unknown orders do not count.  Per user: reviewed orders, the
    exact minimum, maximum and mean latency, the share reviewed within
    ``interval_ms`` (the auto-review deadline), and the median and 90th
    percentile from a mergeable quantile sketch (rank error about
    1/``accuracy``), which keeps a user with a large share of all orders to
    bounded state per task.
    """
    first = F.min(F.struct("event_ms", "user_id")).alias("f")
    created = orders_df.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(first).select(
        "order_id", F.col("f.user_id").alias("user_id"), F.col("f.event_ms").alias("created_ms")
    )
    r = reviews_df.select(F.col("order_id").alias("r_order_id"), "review_ms")
    after = (created["order_id"] == r["r_order_id"]) & (r["review_ms"] >= created["created_ms"])
    # Both sides meet on order_id, so the per-order minimum reuses the join's partitioning.
    latency = (
        created.join(r, after, "inner")
        .groupBy("order_id", "user_id", "created_ms")
        .agg(F.min("review_ms").alias("first_review_ms"))
        .select("user_id", (F.col("first_review_ms") - F.col("created_ms")).alias("latency_ms"))
    )
    q = F.percentile_approx("latency_ms", [0.5, 0.9], accuracy)
    per_user = latency.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        F.min("latency_ms").alias("min_latency_ms"),
        q.alias("q"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.avg((F.col("latency_ms") <= interval_ms).cast("double")).alias("within_deadline_share"),
    )
    return per_user.select(
        "user_id",
        "reviewed_orders",
        "min_latency_ms",
        F.col("q")[0].alias("median_latency_ms"),
        F.col("q")[1].alias("p90_latency_ms"),
        "max_latency_ms",
        "avg_latency_ms",
        "within_deadline_share",
    )


def order_review_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the time from order creation to first review, to tune the auto-review deadline."""
    return review_latency_by_user(orders(spark, data_dir), reviews(spark, data_dir))


# ---------------------------------------------------------------------------
# Oracle SQL

PROJECT_SQL = """
SELECT arrival_seq, order_id, user_id, money, make_timestamp(event_ms * 1000) AS event_time,
       CAST(money AS BIGINT) * 100 AS money_cents
FROM timed_orders
"""

FILTER_COMPARE_SQL = "SELECT arrival_seq, order_id, user_id, money, event_ms FROM timed_orders WHERE money > 50"

AGG_GLOBAL_SQL = "SELECT CAST(COALESCE(SUM(money), 0) AS BIGINT) AS total, COUNT(*) AS n FROM timed_orders"

AGG_KEYED_SUM_SQL = "SELECT user_id, CAST(SUM(money) AS BIGINT) AS total FROM timed_orders GROUP BY user_id"

AGG_GROUP_VALUES_SQL = """
SELECT user_id, COALESCE(list_sort(list(money) FILTER (WHERE money IS NOT NULL)), []) AS amounts,
       CAST(COALESCE(SUM(money), 0) AS BIGINT) AS total
FROM timed_orders GROUP BY user_id
"""

AGG_FIRST_SQL = """
SELECT user_id, arg_min_null(order_id, arrival_seq) AS first_order_id, arg_min_null(money, arrival_seq) AS first_money
FROM timed_orders GROUP BY user_id
"""

FILTER_HAVING_SQL = """
SELECT user_id, CAST(SUM(money) AS BIGINT) AS total FROM timed_orders GROUP BY user_id HAVING SUM(money) >= 1000
"""

RUNNING_SUM_SQL = """
SELECT arrival_seq, user_id, money,
       CAST(SUM(COALESCE(money, 0)) OVER (PARTITION BY user_id ORDER BY arrival_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_money
FROM timed_orders
"""

WATERMARK_AUDIT_SQL = """
WITH m AS (
  SELECT arrival_seq, user_id, event_ms,
         MAX(event_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_event_ms
  FROM timed_orders
)
SELECT arrival_seq, user_id, event_ms, max_event_ms, max_event_ms - 3001 AS watermark_ms,
       max_event_ms - event_ms AS behind_ms
FROM m
"""

_CLASSIFIED_SQL = """
SELECT *, event_ms - (event_ms % {size}) AS ws, event_ms - (event_ms % {size}) + {size} AS we,
       MAX(event_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
FROM timed_orders
"""

TUMBLING_SUM_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL.format(size=5000)})
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       CAST(COALESCE(SUM(money), 0) AS BIGINT) AS money_sum
FROM c WHERE m IS NULL OR m < we + 3000 GROUP BY user_id, ws, we
"""

WINDOW_CONTENTS_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL.format(size=5000)})
SELECT user_id, ws AS window_start, we AS window_end, list(event_ms ORDER BY arrival_seq) AS event_times
FROM c WHERE m IS NULL OR m < we + 3000 GROUP BY user_id, ws, we
"""

LATE_ORDER_WINDOW_SUMS_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL.format(size=5000)}), k AS (
  SELECT *, CASE WHEN m IS NULL OR m < we + 3000 THEN 'on' WHEN m < we + 6000 THEN 'late' ELSE 'side' END AS kind
  FROM c
)
SELECT 'window' AS kind, user_id, ws AS window_start, we AS window_end,
       CAST(COALESCE(SUM(money), 0) AS BIGINT) AS money_sum, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE kind = 'late') AS late_counted,
       NULL::BIGINT AS arrival_seq, NULL::VARCHAR AS order_id, NULL::BIGINT AS event_ms, NULL::INTEGER AS money
FROM k WHERE kind <> 'side' GROUP BY user_id, ws, we
UNION ALL
SELECT 'side', user_id, ws, we, NULL, NULL, NULL, arrival_seq, order_id, event_ms, money FROM k WHERE kind = 'side'
"""

USER_ORDER_WINDOW_STATS_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL.format(size=5000)})
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       COUNT(order_id) AS order_count, MAX(money) AS max_money, MIN(money) AS min_money
FROM c WHERE m IS NULL OR m < we + 5000 GROUP BY user_id, ws, we
"""

COUNT_WINDOW_TUMBLING_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq) AS rn FROM timed_orders
), g AS (
  SELECT user_id, CAST((rn - 1) // 5 + 1 AS BIGINT) AS window_no, COUNT(*) AS c,
         MIN(arrival_seq) AS first_seq, MAX(arrival_seq) AS last_seq,
         CAST(COALESCE(SUM(money), 0) AS BIGINT) AS money_sum
  FROM n GROUP BY ALL
)
SELECT user_id, window_no, first_seq, last_seq, money_sum FROM g WHERE c = 5
"""

COUNT_WINDOW_SLIDING_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq) AS rn,
         COALESCE(SUM(money) OVER (PARTITION BY user_id ORDER BY arrival_seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS s
  FROM timed_orders
)
SELECT user_id, CAST(rn // 3 AS BIGINT) AS fire_no, arrival_seq AS last_seq, CAST(least(rn, 5) AS BIGINT) AS rows,
       CAST(s AS BIGINT) AS money_sum
FROM n WHERE rn % 3 = 0
"""

_JOIN_SELECT = "COALESCE(o.order_id, r.order_id) AS order_id, o.arrival_seq, o.user_id, o.money, r.review_id, r.rating"

JOIN_INNER_SQL = f"SELECT {_JOIN_SELECT} FROM timed_orders o JOIN order_reviews r ON o.order_id = r.order_id"
JOIN_LEFT_SQL = f"SELECT {_JOIN_SELECT} FROM timed_orders o LEFT JOIN order_reviews r ON o.order_id = r.order_id"
JOIN_RIGHT_SQL = f"SELECT {_JOIN_SELECT} FROM timed_orders o RIGHT JOIN order_reviews r ON o.order_id = r.order_id"

ORDER_AUTO_REVIEW_SQL = """
WITH p AS (
  SELECT order_id, arg_min_null(user_id, (event_ms, user_id)) AS user_id, MIN(event_ms) AS created_ms
  FROM timed_orders GROUP BY order_id
), d AS (
  SELECT order_id, user_id, created_ms, created_ms + 5000 AS due_ms FROM p
  WHERE created_ms + 5000 <= (SELECT MAX(event_ms) FROM timed_orders)
)
SELECT * FROM d WHERE NOT EXISTS (
  SELECT 1 FROM order_reviews r WHERE r.order_id = d.order_id AND r.review_ms BETWEEN d.created_ms AND d.due_ms
)
"""

TYPED_SNAPSHOT_SINK_SQL = "SELECT arrival_seq, order_id, user_id, money, event_ms FROM timed_orders"
PREVIEW_SINK_SQL = TYPED_SNAPSHOT_SINK_SQL
