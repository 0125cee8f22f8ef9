"""Draw the documents that look most like a target corpus.

Words are hashed into a fixed number of buckets.  How much commoner each bucket
is in the target texts than in the documents gives an array of gains, and a
document's weight is the mean gain of its words.  Adding Gumbel noise to the
weights and keeping the highest sums is a draw without replacement in
proportion to the weights.  The lowest sum that still wins is found by
quickselect over the whole table, so that only the winners are ever sorted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.constants import constant_array
from rivulet.llm.ordering import running_total_before
from rivulet.llm.storage import written
from rivulet.session import ship_package
from rivulet.tables import read_table

BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024
PIVOTS = 15  # random keys that cut the remaining range in one pass
# Digits, lower-case letters and all that is not ASCII, as UTF-8 bytes.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
PORTION = 1 << 20  # bytes of a text that are split into words at once
REMEMBERED = 500_000  # runs of words whose buckets a task keeps


class BucketOf(dict):
    """Bucket of a run of words, computed once while it is remembered."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, run: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[run] = bucket = zlib.crc32(run) % self.buckets
        return bucket


def portions(text: bytes, size: int = PORTION) -> Iterator[bytes]:
    """The text in consecutive parts of about ``size`` bytes that cut no word."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + size)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def run_buckets(text: bytes, longest_run: int, bucket_of: BucketOf) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of every run of 1 to ``longest_run`` words."""
    words, found, last = 0, [np.empty(0, np.int32)], []
    for part in portions(text.lower()):
        new = WORD.findall(part)
        words += len(new)
        found.append(np.fromiter(map(bucket_of.__getitem__, new), np.int32, len(new)))
        for n in range(2, longest_run + 1):
            near = last[-(n - 1) :] + new
            runs = map(b" ".join, zip(*(near[i:] for i in range(n))))
            found.append(np.fromiter(map(bucket_of.__getitem__, runs), np.int32))
        last = (last + new)[-longest_run:]
    return words, np.concatenate(found)


def hashed_features(texts: DataFrame, columns: list[str], longest_run: int, buckets: int) -> DataFrame:
    """``columns`` of every row, its ``n_words`` and the ``buckets`` of its features."""
    ship_package(texts.sparkSession)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_of = BucketOf(buckets)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                found = [run_buckets(text or b"", longest_run, bucket_of) for text in rows["text"].to_pylist()]
                ends = np.cumsum([0, *(len(b) for _, b in found)], dtype=np.int32)
                flat = np.concatenate([np.empty(0, np.int32), *(b for _, b in found)])
                listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
                counts = pa.array([n for n, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in columns), counts, listed], [*columns, "n_words", "buckets"])

    rows = texts.select(*columns, F.col("text").cast("binary").alias("text"))
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name in columns]
    return rows.mapInArrow(hash_texts, ", ".join([*kept, "n_words bigint", "buckets array<int>"]))


def bucket_gains(source: DataFrame, target: DataFrame, buckets: int) -> list[int]:
    """For every bucket, 1000 times the log of its share in ``target`` over that in ``source``, rounded down."""

    def counts(table: DataFrame) -> np.ndarray:
        found = np.zeros(buckets)
        for row in table.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
            found[row["bucket"]] = row["count"]
        return found

    s, t = counts(source), counts(target)
    shares = ((t + 1) * (s.sum() + buckets)) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(shares)).astype(int).tolist()


def _after(key: Row) -> Column:
    """Whether a row comes after ``key`` in order of loss, then doc_id, nulls first."""
    later_id = F.col("doc_id").isNotNull() if key["doc_id"] is None else F.coalesce(F.col("doc_id") > key["doc_id"], F.lit(False))
    return (F.col("loss") > key["loss"]) | ((F.col("loss") == key["loss"]) & later_id)


def _at(key: Row) -> Column:
    return (F.col("loss") == key["loss"]) & F.col("doc_id").eqNullSafe(F.lit(key["doc_id"]))


def kth_key(keys: DataFrame, k: int) -> Row | None:
    """The ``k``-th key (from 1) of a table in order of loss, then doc_id, nulls first; None if k is 0.

    Each turn takes random keys from the range that still holds the k-th, counts
    exactly how many rows lie before, at and after each of them, and goes on with
    the one gap or key that holds it.
    """
    inside, turn = keys.select("loss", "doc_id"), 0
    while k > 0:
        drawn = inside.orderBy(F.xxhash64("loss", "doc_id", F.lit(turn))).limit(PIVOTS).collect()
        pivots = sorted(set(drawn), key=lambda r: (r["loss"], r["doc_id"] is not None, r["doc_id"]))
        # Even places are the gaps around the pivots, odd places the pivots themselves.
        place = F.lit(0)
        for i, pivot in enumerate(pivots):
            place = F.when(_after(pivot), 2 * i + 2).when(_at(pivot), 2 * i + 1).otherwise(place)
        for row in inside.groupBy(place.alias("place")).count().orderBy("place").collect():
            if k <= row["count"]:
                break
            k -= row["count"]
        before, at = divmod(row["place"], 2)
        if at:
            return pivots[before]
        if before > 0:
            inside = inside.where(_after(pivots[before - 1]))
        if before < len(pivots):
            inside = inside.where(~_after(pivots[before]) & ~_at(pivots[before]))
        turn += 1
    return None


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    longest_run: int = 1,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Return doc_id, n_features, weight, score and rank for every row of ``docs``.

    ``docs`` needs doc_id and text, ``target`` needs text; other columns are
    ignored.  ``percent`` of the documents with at least ``least_words`` words
    are drawn; rank numbers them from the highest score, ties to the smaller
    doc_id, and is null for all others.  A null or empty text has no features
    and weight 0, so it is never drawn unless ``least_words`` is 0.  Repeated
    rows are drawn one by one, a null doc_id goes before others, and a target
    without texts gives weights that only prefer rare words.
    """
    source = written(hashed_features(docs, ["doc_id"], longest_run, buckets), "document-features")
    wanted = written(hashed_features(target, [], longest_run, buckets), "target-features")
    gains = constant_array(bucket_gains(source, wanted, buckets))
    total = F.aggregate("buckets", F.lit(0).cast("bigint"), lambda total, b: total + gains[b])
    n = F.size("buckets")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    noise = F.floor(-1000 * F.ln(-F.ln((F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32))))
    scored = source.select(
        "doc_id",
        (F.col("n_words") >= least_words).alias("_eligible"),
        n.cast("bigint").alias("n_features"),
        F.when(n > 0, F.floor(total / n)).otherwise(0).cast("bigint").alias("weight"),
    )
    scored = scored.withColumn("score", F.col("weight") + noise).withColumn("loss", -F.col("score"))
    scored = written(scored, "document-scores")
    columns, undrawn = ["doc_id", "n_features", "weight", "score"], F.lit(None).cast("bigint").alias("rank")
    eligible = scored.where("_eligible")
    places = eligible.count() * percent // 100
    last = kth_key(eligible, places)
    if last is None:
        return scored.select(*columns, undrawn)
    wins = F.col("_eligible") & ~_after(last)
    ranked = running_total_before(scored.where(wins).withColumn("_one", F.lit(1)), [], ["loss", "doc_id"], "_one", "_earlier")
    # Rows that repeat the last winner's key may be more than there are places left.
    rank = F.when(F.col("_earlier") < places, F.col("_earlier") + 1).cast("bigint").alias("rank")
    return ranked.select(*columns, rank).union(scored.where(~wins).select(*columns, undrawn))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the tenth of all documents that looks most like the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
