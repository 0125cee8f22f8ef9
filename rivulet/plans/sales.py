"""Sales-board jobs over ``sale_ticks`` (sale_id, category, price, sold_at).

``sold_at`` is the time a sale reached the board, so it serves both as the
arrival clock and as the clock of the board's UTC+8 business day.  Prices are
summed as ``decimal(18,2)`` so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.timefmt import LOCAL_OFFSET_SECONDS, local_date
from rivulet.operators.relational import exact_money, top_k_per_group
from rivulet.tables import read_table

MONEY = "decimal(18,2)"


def valid_sales(ticks: DataFrame) -> DataFrame:
    """Sales with a category and a price; prices as exact two-place decimals in ``amount``."""
    return ticks.where(F.col("category").isNotNull() & F.col("price").isNotNull()).withColumn(
        "amount", exact_money("price")
    )


def one_row_per_sale(sales: DataFrame) -> DataFrame:
    """Keep one row per sale_id: the earliest sold_at, then smallest category, then price."""
    first = F.min(F.struct("sold_at", "category", "price", "amount")).alias("s")
    return sales.groupBy("sale_id").agg(first).select("sale_id", "s.*")


def day_category_totals(sales: DataFrame) -> DataFrame:
    """Per UTC+8 day and category: the exact total of ``amount``."""
    return sales.groupBy(local_date("sold_at").alias("day"), "category").agg(
        F.sum("amount").cast(MONEY).alias("category_total")
    )


def board(day_totals: DataFrame, k: int = 3) -> DataFrame:
    """Top-``k`` categories of each day with the day's grand total.

    ``day_totals`` has one row per (day, category), so ranking it is cheap.
    """
    grand = day_totals.groupBy("day").agg(F.sum("category_total").cast(MONEY).alias("day_total"))
    ranked = top_k_per_group(day_totals, ["day"], k, [F.desc("category_total"), F.asc("category")])
    return ranked.join(grand, "day", "inner").select("day", "rank", "category", "category_total", "day_total")


def sales_board(ticks: DataFrame, k: int = 3) -> DataFrame:
    """The live board's final state: per day the top categories and the day total."""
    return board(day_category_totals(one_row_per_sale(valid_sales(ticks))), k)


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC+8 day: the three best-selling categories, their totals and the day total."""
    return sales_board(read_table(spark, data_dir, "sale_ticks"))


def top_sales_with_total(ticks: DataFrame, k: int = 3) -> DataFrame:
    """Per category the ``k`` largest single sales and the total of all its sales.

    Totals come from a keyed aggregate and the top rows from a group limit, so
    no task ever holds a whole category.
    """
    sales = valid_sales(ticks)
    totals = sales.groupBy("category").agg(F.sum("amount").cast(MONEY).alias("category_total"))
    top = top_k_per_group(sales, ["category"], k, [F.desc("price"), F.asc("sale_id"), F.asc("sold_at")])
    return top.join(totals, "category", "inner").select("category", "rank", "sale_id", "price", "category_total")


def top_k_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: the three largest sales and the category's overall total."""
    return top_sales_with_total(read_table(spark, data_dir, "sale_ticks"))


def local_day_totals(ticks: DataFrame) -> DataFrame:
    """Per UTC+8 calendar day and category: number of sales rows and their exact total."""
    sales = valid_sales(ticks)
    win = F.window("sold_at", "1 day", "1 day", f"-{LOCAL_OFFSET_SECONDS // 3600} hours")
    agg = sales.groupBy(win.alias("w"), "category").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").cast(MONEY).alias("total")
    )
    return agg.select(local_date("w.start").alias("day"), "category", "sales", "total")


def local_day_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per category per UTC+8 calendar day."""
    return local_day_totals(read_table(spark, data_dir, "sale_ticks"))


def arrival_window_totals(ticks: DataFrame, size: str = "1 second") -> DataFrame:
    """Per category and tumbling window of arrival time: sales rows and exact total."""
    sales = valid_sales(ticks)
    agg = sales.groupBy("category", F.window("sold_at", size).alias("w")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").cast(MONEY).alias("total")
    )
    return agg.select("category", F.col("w.start").alias("window_start"), "sales", "total")


def processing_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, total sales in each one-second window of arrival time."""
    return arrival_window_totals(read_table(spark, data_dir, "sale_ticks"), "1 second")


def sliding_window_totals(ticks: DataFrame, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Per category and sliding window of arrival time: the exact total of its sales."""
    sales = valid_sales(ticks)
    agg = sales.groupBy("category", F.window("sold_at", size, slide).alias("w")).agg(
        F.sum("amount").cast(MONEY).alias("total")
    )
    return agg.select(
        "category", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total"
    )


def sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, total sales over ten-second windows sliding every five seconds."""
    return sliding_window_totals(read_table(spark, data_dir, "sale_ticks"))


def early_fired_totals(ticks: DataFrame) -> DataFrame:
    """Day-to-date total of every open category window at every whole second.

    Each (day, category) keeps one point per second in which it sold; a point
    holds its running total until the next point, the end of the day or the
    last tick.  Points are expanded over the seconds they cover, so the work
    is bounded by seconds x categories, never by a whole day's rows in one task.
    """
    sales = valid_sales(ticks).withColumn("sec", F.floor(F.unix_micros("sold_at") / 1_000_000).cast("bigint"))
    per_second = sales.groupBy("category", "sec").agg(F.sum("amount").alias("amount"))
    per_second = per_second.withColumn(
        "dayno", F.floor((F.col("sec") + LOCAL_OFFSET_SECONDS) / 86400).cast("bigint")
    )
    w = Window.partitionBy("dayno", "category").orderBy("sec")
    points = per_second.select(
        "dayno",
        "category",
        "sec",
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("total"),
        F.lead("sec").over(w).alias("next_sec"),
    )
    bounds = sales.agg(F.max("sec").alias("last")).scalar()
    day_end = (F.col("dayno") + 1) * 86400 - LOCAL_OFFSET_SECONDS
    until = F.least(F.coalesce(F.col("next_sec"), day_end), day_end) - 1
    until = F.least(until, bounds)
    ticks_out = points.select(
        "dayno", "category", "total", F.explode(F.sequence(F.col("sec"), until)).alias("tick_sec")
    )
    return ticks_out.select(
        F.timestamp_seconds("tick_sec").alias("tick"),
        F.date_from_unix_date(F.col("dayno").cast("int")).alias("day"),
        "category",
        F.col("total").cast(MONEY).alias("total"),
    )


def early_firing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every second, each category's running day-to-date total, even when unchanged."""
    return early_fired_totals(read_table(spark, data_dir, "sale_ticks"))


SALES_DASHBOARD_SQL = """
WITH sales AS (
  SELECT sale_id, category, price, sold_at, CAST(price AS DECIMAL(18,2)) AS amount
  FROM sale_ticks WHERE category IS NOT NULL AND price IS NOT NULL
), one AS (
  SELECT sale_id, arg_min_null(category, (sold_at, category, price)) AS category,
         arg_min_null(amount, (sold_at, category, price)) AS amount,
         arg_min_null(sold_at, (sold_at, category, price)) AS sold_at
  FROM sales GROUP BY sale_id
), dc AS (
  SELECT CAST(timezone('UTC', sold_at) + INTERVAL 8 HOUR AS DATE) AS day, category,
         CAST(SUM(amount) AS DECIMAL(18,2)) AS category_total
  FROM one GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY category_total DESC, category) AS INTEGER) AS rank,
         CAST(SUM(category_total) OVER (PARTITION BY day) AS DECIMAL(18,2)) AS day_total
  FROM dc
)
SELECT day, rank, category, category_total, day_total FROM ranked WHERE rank <= 3
"""

TOP_K_WITH_TOTAL_SQL = """
WITH s AS (
  SELECT sale_id, category, price, sold_at, CAST(price AS DECIMAL(18,2)) AS amount
  FROM sale_ticks WHERE category IS NOT NULL AND price IS NOT NULL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY price DESC, sale_id, sold_at) AS INTEGER) AS rank,
         CAST(SUM(amount) OVER (PARTITION BY category) AS DECIMAL(18,2)) AS category_total
  FROM s
)
SELECT category, rank, sale_id, price, category_total FROM r WHERE rank <= 3
"""

LOCAL_DAY_SUM_SQL = """
SELECT CAST(timezone('UTC', sold_at) + INTERVAL 8 HOUR AS DATE) AS day, category,
       COUNT(*) AS sales, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
FROM sale_ticks WHERE category IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
"""

PROCESSING_TIME_WINDOW_SQL = """
SELECT category, make_timestamp(CAST(floor(epoch_us(sold_at) / 1000000) AS BIGINT) * 1000000) AS window_start,
       COUNT(*) AS sales, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
FROM sale_ticks WHERE category IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
"""

SLIDING_SUM_SQL = """
WITH s AS (
  SELECT category, CAST(price AS DECIMAL(18,2)) AS amount,
         CAST(floor(epoch_us(sold_at) / 5000000) AS BIGINT) AS k
  FROM sale_ticks WHERE category IS NOT NULL AND price IS NOT NULL
), both_windows AS (
  SELECT category, amount, k AS w FROM s UNION ALL SELECT category, amount, k - 1 AS w FROM s
)
SELECT category, make_timestamp(w * 5000000) AS window_start, make_timestamp(w * 5000000 + 10000000) AS window_end,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM both_windows GROUP BY ALL
"""

EARLY_FIRING_SUM_SQL = """
WITH s AS (
  SELECT category, CAST(price AS DECIMAL(18,2)) AS amount,
         CAST(floor(epoch_us(sold_at) / 1000000) AS BIGINT) AS sec
  FROM sale_ticks WHERE category IS NOT NULL AND price IS NOT NULL
), last_tick AS (SELECT max(sec) AS last FROM s),
per_sec AS (
  SELECT category, sec, CAST(floor((sec + 28800) / 86400) AS BIGINT) AS dayno, SUM(amount) AS amount
  FROM s GROUP BY category, sec
), pts AS (
  SELECT dayno, category, sec,
         SUM(amount) OVER (PARTITION BY dayno, category ORDER BY sec) AS total,
         lead(sec) OVER (PARTITION BY dayno, category ORDER BY sec) AS next_sec
  FROM per_sec
), spans AS (
  SELECT dayno, category, total, sec,
         least(least(coalesce(next_sec, (dayno + 1) * 86400 - 28800), (dayno + 1) * 86400 - 28800) - 1, last) AS until
  FROM pts, last_tick
)
SELECT make_timestamp(t * 1000000) AS tick, CAST(DATE '1970-01-01' + CAST(dayno AS INTEGER) AS DATE) AS day,
       category, CAST(total AS DECIMAL(18,2)) AS total
FROM spans, LATERAL unnest(generate_series(sec, until)) AS g(t)
"""
