"""Flash-sale stream joins of ``goods_offers`` and ``order_items``.

Offers carry the whole catalogue once a second; items name the goods they
buy.  Both joins are equi-joins on the goods id plus a time key, so a hot
goods id is spread over its windows or time buckets instead of being paired
within one task:

* the window join adds the tumbling window start to the key;
* the interval join cuts time into buckets as wide as the interval and
  copies each offer into the (at most two) buckets its range touches, then
  filters the exact bounds.  Each item sits in exactly one bucket, so every
  pair is produced once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.versions import latest_version
from rivulet.tables import read_table

PAIR_COLUMNS = [
    "goods_id",
    "goods_name",
    "goods_price",
    "item_id",
    "count",
    "total_money",
    "goods_event_ms",
    "item_event_ms",
]


def offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "goods_offers")


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_items")


def _priced(joined: DataFrame) -> DataFrame:
    count = F.col("count").cast("decimal(10,0)")
    return joined.withColumn("count", count).withColumn("total_money", count * F.col("goods_price"))


def _sides(goods: DataFrame, orders: DataFrame, delay: str | None) -> tuple[DataFrame, DataFrame]:
    """Both tables with their event time; on streams, rows may be ``delay`` late."""
    timed = [df.withColumn("event_time", F.timestamp_millis("event_ms")) for df in (goods, orders)]
    if delay is not None:
        timed = [df.withWatermark("event_time", delay) for df in timed]
    g = timed[0].select(
        "goods_id", "goods_name", "goods_price", F.col("event_ms").alias("goods_event_ms"), F.col("event_time").alias("g_time")
    )
    i = timed[1].select(
        F.col("goods_id").alias("i_goods_id"),
        "item_id",
        "count",
        F.col("event_ms").alias("item_event_ms"),
        F.col("event_time").alias("i_time"),
    )
    return g, i


def window_join(goods: DataFrame, orders: DataFrame, size_ms: int = 5000, delay: str | None = None) -> DataFrame:
    """Every offer-item pair sharing a goods id and a tumbling event-time window.

    Give ``delay`` to join two streams: a window's rows are let go of once both
    streams are that far past its end.
    """
    g, i = _sides(goods, orders, delay)
    g = g.withColumn("g_window", F.window("g_time", f"{size_ms} milliseconds"))
    i = i.withColumn("i_window", F.window("i_time", f"{size_ms} milliseconds"))
    joined = g.join(i, (g["goods_id"] == i["i_goods_id"]) & (g["g_window"] == i["i_window"]), "inner")
    return _priced(joined).select(F.col("g_window.start").alias("window_start"), *PAIR_COLUMNS)


def goods_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_join(offers(spark, data_dir), items(spark, data_dir))


def interval_join(
    goods: DataFrame, orders: DataFrame, before_ms: int = 2000, after_ms: int = 1000, delay: str | None = None
) -> DataFrame:
    """Every pair with equal goods id and ``goods - before <= item <= goods + after``.

    Give ``delay`` to join two streams: a row is let go of once both streams are
    that far past the last time that could match it.
    """
    width = before_ms + after_ms
    g, i = _sides(goods, orders, delay)
    lo = F.floor((F.col("goods_event_ms") - F.lit(before_ms)) / F.lit(width)).cast("bigint")
    hi = F.floor((F.col("goods_event_ms") + F.lit(after_ms)) / F.lit(width)).cast("bigint")
    g = g.withColumn("bucket", F.explode(F.sequence(lo, hi)))
    i = i.withColumn("i_bucket", F.floor(F.col("item_event_ms") / F.lit(width)).cast("bigint"))
    before, after = (F.expr(f"INTERVAL {ms} MILLISECONDS") for ms in (before_ms, after_ms))
    cond = (
        (g["goods_id"] == i["i_goods_id"])
        & (g["bucket"] == i["i_bucket"])
        & (i["i_time"] >= g["g_time"] - before)
        & (i["i_time"] <= g["g_time"] + after)
    )
    return _priced(g.join(i, cond, "inner")).select(*PAIR_COLUMNS)


def goods_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return interval_join(offers(spark, data_dir), items(spark, data_dir))


def revenue(goods: DataFrame, orders: DataFrame, chunk_ms: int = 60_000) -> DataFrame:
    """Per good, its items and their exact revenue at the price in force when each was ordered.

    Items delivered several times count once.  Items ordered before the good's
    first offer, or of goods never offered, stay unpriced.
    """
    sold = orders.dropDuplicates(["item_id"]).select("goods_id", "count", "event_ms")
    prices = goods.groupBy("goods_id", "event_ms").agg(F.min("goods_price").alias("goods_price"))
    found = latest_version(sold, prices, ["goods_id"], "event_ms", ["goods_price"], "offer", chunk_ms)
    price = F.col("offer.goods_price")
    return found.groupBy("goods_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(price.isNull()).alias("unpriced_items"),
        F.coalesce(F.sum(F.when(price.isNotNull(), F.col("count").cast("bigint"))), F.lit(0)).alias("quantity"),
        F.coalesce(F.sum(F.col("count").cast("decimal(10,0)") * price), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def flash_sale_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue(offers(spark, data_dir), items(spark, data_dir))


def stamp_ingestion(df: DataFrame, out: str = "ingest_ts") -> DataFrame:
    """Add the time at which the job took each row in.

    On a stream the value is fixed per micro-batch, so rows of one batch share
    it and later batches never get an earlier stamp.
    """
    return df.withColumn(out, F.current_timestamp())


def ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return stamp_ingestion(items(spark, data_dir).select("item_id", "goods_id", "count", "event_ms"))


# ---------------------------------------------------------------------------
# Oracle SQL

_PAIR_SQL = """
g.goods_id, g.goods_name, g.goods_price, i.item_id, CAST(i.count AS DECIMAL(10,0)) AS count,
CAST(CAST(i.count AS DECIMAL(10,0)) * g.goods_price AS DECIMAL(29,2)) AS total_money,
g.event_ms AS goods_event_ms, i.event_ms AS item_event_ms
"""

GOODS_WINDOW_JOIN_SQL = f"""
SELECT make_timestamp((g.event_ms - g.event_ms % 5000) * 1000) AS window_start, {_PAIR_SQL}
FROM goods_offers g JOIN order_items i
  ON g.goods_id = i.goods_id AND g.event_ms - g.event_ms % 5000 = i.event_ms - i.event_ms % 5000
"""

GOODS_INTERVAL_JOIN_SQL = f"""
SELECT {_PAIR_SQL}
FROM goods_offers g JOIN order_items i
  ON g.goods_id = i.goods_id AND i.event_ms BETWEEN g.event_ms - 2000 AND g.event_ms + 1000
"""

FLASH_SALE_REVENUE_SQL = """
WITH i AS (
  SELECT DISTINCT ON (item_id) item_id, goods_id, count, event_ms FROM order_items
), o AS (
  SELECT goods_id, event_ms, MIN(goods_price) AS price FROM goods_offers GROUP BY ALL
), p AS (
  SELECT i.goods_id, i.count, o.price FROM i ASOF LEFT JOIN o ON i.goods_id = o.goods_id AND i.event_ms >= o.event_ms
)
SELECT goods_id, COUNT(*) AS items, COUNT(*) FILTER (price IS NULL) AS unpriced_items,
       CAST(COALESCE(SUM(count) FILTER (price IS NOT NULL), 0) AS BIGINT) AS quantity,
       CAST(COALESCE(SUM(CAST(count AS DECIMAL(10,0)) * price), 0) AS DECIMAL(38,2)) AS revenue
FROM p GROUP BY goods_id
"""
