"""Cut a corpus into shards of nearly equal bytes with a k-d tree over document metadata.

A node of the tree is split at the weighted median of its widest metadata
dimension, until every leaf holds about the target bytes.  The medians of all
nodes of a level are found together, from running totals over the sorted rows.
Copies of one text travel as one item, so they share a shard; only a text whose
copies weigh more than a tenth of a shard is dealt out in several items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.ordering import running_total_before
from rivulet.llm.storage import written
from rivulet.tables import read_table

LARGEST_ITEM = 0.1  # of a shard's bytes
TEXT_KEY = ("text_hash", "text_crc32", "text_bytes")


DIMENSIONS = ["dim_length", "dim_lang", "dim_source"]


def with_place(rows: DataFrame, name: str) -> DataFrame:
    """Replace a string column by ``dim_<name>``: the place of its value among all values, null first."""
    values = rows.select(name).distinct().withColumn("_one", F.lit(1))
    places = running_total_before(values, [], [name], "_one", "_place")
    places = places.select(F.col(name).alias("_value"), F.col("_place").cast("double").alias(f"dim_{name}"))
    return rows.join(places, F.col(name).eqNullSafe(F.col("_value"))).drop("_value", name)


def _split_level(items: DataFrame, dims: list[str]) -> DataFrame:
    """Split every node that still has more than one leaf; items have node, leaves and first_leaf."""
    whole = items.agg(*[F.max(d).alias(f"max_{d}") for d in dims], *[F.min(d).alias(f"min_{d}") for d in dims])
    whole = whole.select(*[(F.col(f"max_{d}") - F.col(f"min_{d}")).alias(f"range_{d}") for d in dims])
    nodes = items.groupBy("first_leaf").agg(
        F.sum("weight").alias("node_weight"), *[(F.max(d) - F.min(d)).alias(f"spread_{d}") for d in dims]
    )
    width = lambda d: F.when(F.col(f"range_{d}") > 0, F.col(f"spread_{d}") / F.col(f"range_{d}")).otherwise(0.0)
    widest = F.greatest(*[F.struct(width(d).alias("w"), F.lit(-i).alias("i")) for i, d in enumerate(dims)])
    nodes = nodes.join(F.broadcast(whole)).select("first_leaf", "node_weight", (-widest["i"]).alias("widest"))
    value = F.element_at(F.array(*dims), (F.col("widest") + 1).cast("int"))
    sorted_items = items.join(F.broadcast(nodes), "first_leaf").withColumn("along", value)
    placed = running_total_before(sorted_items, ["first_leaf"], ["along", *TEXT_KEY, "piece"], "weight", "before")
    left = F.floor(F.col("leaves") / 2)
    goes_left = F.col("before") + F.col("weight") / 2 <= F.col("node_weight") * left / F.col("leaves")
    return placed.select(
        *[c for c in items.columns if c not in ("first_leaf", "leaves")],
        F.when(goes_left, F.col("first_leaf")).otherwise(F.col("first_leaf") + left).alias("first_leaf"),
        F.when(F.col("leaves") == 1, 1).when(goes_left, left).otherwise(F.col("leaves") - left).alias("leaves"),
    )


def kd_tree_shards(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Return doc_id, size, text_crc32, shard and slot for every row of ``docs``.

    ``docs`` needs doc_id, text, lang and source; further columns are ignored.
    Give the bytes a shard should hold or the number of shards.  A document
    weighs its UTF-8 bytes plus one (null text: one).  Null metadata sorts first.
    Slots number the rows of a shard from 0 by doc_id.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        "lang",
        "source",
        F.xxhash64(text).alias("text_hash"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.octet_length(text).cast("bigint").alias("text_bytes"),
    ).withColumn("size", F.col("text_bytes") + 1)
    rows = written(rows, "document-sizes").withColumn("dim_length", F.log2(F.col("text_bytes") + 1.0))
    rows = with_place(with_place(rows, "lang"), "source")
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, round(total / target_bytes))
    texts = rows.groupBy(*TEXT_KEY).agg(F.sum("size").alias("copies_size"))
    most = rows.agg((F.sum("size") * LARGEST_ITEM / shards).alias("largest_item"))
    heavy = (
        texts.join(F.broadcast(most))
        .where(F.col("copies_size") > F.col("largest_item"))
        .select(*TEXT_KEY, F.ceil(F.col("copies_size") / F.col("largest_item")).alias("pieces"))
    )
    piece = F.pmod(F.xxhash64("doc_id"), F.coalesce(F.col("pieces"), F.lit(1)))
    rows = rows.join(F.broadcast(heavy), list(TEXT_KEY), "left").withColumn("piece", piece).drop("pieces")
    # Copies may differ in metadata; the least value of each dimension stands for all of them.
    items = rows.groupBy(*TEXT_KEY, "piece").agg(
        F.sum("size").alias("weight"), *[F.min(name).alias(name) for name in DIMENSIONS]
    )
    items = items.withColumns({"first_leaf": F.lit(0).cast("bigint"), "leaves": F.lit(shards).cast("bigint")})
    for _ in range((shards - 1).bit_length()):
        items = _split_level(items, DIMENSIONS)
    dealt = rows.join(items.select(*TEXT_KEY, "piece", F.col("first_leaf").cast("int").alias("shard")), [*TEXT_KEY, "piece"])
    dealt = dealt.select("doc_id", "size", "text_crc32", "shard", F.lit(1).alias("_one"))
    return running_total_before(dealt, ["shard"], ["doc_id"], "_one", "slot").drop("_one")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into eight shards of nearly equal bytes."""
    cut = kd_tree_shards(read_table(spark, data_dir, "documents"), shards=8)
    return cut.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
