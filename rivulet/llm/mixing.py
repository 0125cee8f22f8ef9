"""Mix the sources of a corpus to target weights by systematic sampling.

Every source gets a target number of words.  Its documents are laid out by
size, each as long as the copies expected of it, and a comb with one tooth per
unit and a random offset takes a document once for every tooth that hits it.
Neighbours on the line have similar sizes, so the words taken stay within
about one document of the target.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.ordering import running_total_before
from rivulet.llm.storage import written
from rivulet.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most_copies: int) -> DataFrame:
    """One row per source: ``source_no``, ``source``, ``source_size`` and its ``target`` in words.

    Targets are in proportion to the weights, dealt in turn to the sources in
    code-point order (null last), and sum to ``share`` of all words.  A target
    stops at ``most_copies`` times its source; what is cut off goes to the
    others by weight.  Sources fill up in order of size per weight, so one pass
    over that order finds which are full.
    """
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    sooner, onward = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left_over = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(sooner), F.lit(0))
    full = F.col("cap") <= F.col("level") * F.col("weight")
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumns({"weight": turn, "cap": most_copies * F.col("source_size")})
        .withColumn("level", left_over / F.sum("weight").over(onward))
        .withColumn("level", F.when(full, F.lit(None)).otherwise(F.max(F.when(~full, F.col("level"))).over(everything)))
        .withColumn("target", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")).cast("double"))
        .select("source", "source_size", "target")
    )


def copies_to_take(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    share: float = SHARE,
    most_copies: int = MOST_COPIES,
    seed: int = 42,
) -> DataFrame:
    """Return doc_id, size, source_size, target, copies and taken for every row of ``docs``.

    ``docs`` needs doc_id, text and source; other columns are ignored.  A null
    text has size 0, a null source is a source of its own, and a source without
    words gives no copies.  Rows that repeat are drawn one by one.  The same
    rows and seed give the same mix.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.lit(1).alias("_one"))
    # Sampling the range bounds would otherwise count all words a second time.
    sizes = written(sizes, "document-words")
    placed = running_total_before(sizes, ["source"], ["size", "doc_id"], "_one", "_earlier")
    targets = source_targets(placed, weights, share, most_copies).withColumnRenamed("source", "_source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # The offset has 20 bits, so sums with whole numbers of copies stay exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (
        placed.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("_source")))
        .withColumns({"_each": expected, "_offset": offset})
        .withColumn(
            "copies",
            F.floor(F.col("_offset") + (F.col("_earlier") + 1) * F.col("_each"))
            - F.floor(F.col("_offset") + F.col("_earlier") * F.col("_each")),
        )
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows of ``docs`` as often as the mix takes them, with their columns unchanged.

    doc_id must tell rows apart; rows that share one are taken alike.
    """
    taken = copies_to_take(docs, **settings).groupBy(F.col("doc_id").alias("_taken_id")).agg(F.max("copies").alias("_copies"))
    return (
        docs.join(taken.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_taken_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))))
        .select(*docs.columns)
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the standard mix takes."""
    return copies_to_take(read_table(spark, data_dir, "documents")).drop("copies")
