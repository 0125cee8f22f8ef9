"""Find near-duplicate documents by SimHash fingerprints and a self-join of their binary trie.

A fingerprint has 64 bits.  If two differ in at most k bits, one of k + 1 fixed
blocks of bits is equal in both.  Rotated so that this block comes first, both
lie in one subtree of the binary trie of all fingerprints, so subtrees are joined
with themselves independently.  The join walks down pairs of nodes together, adds
up the bits in which they differ and drops a pair as soon as it exceeds k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.storage import written
from rivulet.session import ship_package
from rivulet.tables import read_table

SHINGLE_WORDS = 4
MOST_BITS = 4
SUBTREE_ROWS = 20_000  # larger subtrees are joined in parts
PAIRS_AT_ONCE = 1 << 20
LEAF_PAIRS = 16  # node pairs with at most so many fingerprint pairs are compared directly


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``: the bits set in over half of their hashes; 0 without words.

    Words are split at ASCII white space and A-Z count as a-z.  Repeated shingles
    count each time; a text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


class TrieJoin:
    """Self-join of the tries over ``keys``, one per value of ``trees``; keeps which keys hang together."""

    def __init__(self, trees: np.ndarray, keys: np.ndarray, most_bits: int):
        order = np.lexsort((keys, trees))
        self.trees, self.keys, self.most_bits = trees[order], keys[order], most_bits
        self.root = np.arange(len(keys))
        edges = np.flatnonzero(np.diff(self.trees)) + 1
        low, high = np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]])
        self._descend(np.stack([low, high, low, high, np.zeros_like(low)]), 0)

    def _connect(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self.root[i], self.root[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up

    def _compare(self, pairs: np.ndarray) -> None:
        a, a_end, b, b_end, _ = pairs
        width, count = b_end - b, (a_end - a) * (b_end - b)
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        width = np.repeat(width, count)
        i, j = np.repeat(a, count) + at // width, np.repeat(b, count) + at % width
        near = (i < j) & (np.bitwise_count(self.keys[i] ^ self.keys[j]) <= self.most_bits)
        self._connect(i[near], j[near])

    def _descend(self, pairs: np.ndarray, depth: int) -> None:
        """Node pairs are columns: key range of one node, key range of the other, bits in which they differ."""
        while pairs.shape[1]:
            small = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= LEAF_PAIRS
            self._compare(pairs[:, small])
            pairs = pairs[:, ~small]
            if pairs.shape[1] > PAIRS_AT_ONCE:
                for i in range(0, pairs.shape[1], PAIRS_AT_ONCE // 2):
                    self._descend(pairs[:, i : i + PAIRS_AT_ONCE // 2], depth)
                return
            ones = np.concatenate([[0], np.cumsum((self.keys >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
            a, a_end, b, b_end, bits = pairs
            a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
            other = a != b  # a node paired with itself would give its two halves twice
            pairs = np.concatenate(
                [
                    np.stack([a, a_mid, b, b_mid, bits]),
                    np.stack([a_mid, a_end, b_mid, b_end, bits]),
                    np.stack([a, a_mid, b_mid, b_end, bits + 1]),
                    np.stack([a_mid, a_end, b, b_mid, bits + 1])[:, other],
                ],
                axis=1,
            )
            pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= self.most_bits)]
            depth += 1


def _links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links between distinct fingerprints that connect all those within ``most_bits``."""
    blocks = most_bits + 1
    shifts = [64 * b // blocks for b in range(blocks + 1)]
    rotated = [
        F.struct(
            F.lit(b).alias("block"),
            (F.shiftleft("fp", s).bitwiseOR(F.shiftrightunsigned("fp", 64 - s)) if s else F.col("fp")).alias("key"),
            F.shiftrightunsigned(F.shiftleft("fp", s), 64 - (shifts[b + 1] - s)).alias("value"),
        )
        for b, s in enumerate(shifts[:-1])
    ]
    rows = prints.select("fp", F.explode(F.array(*rotated)).alias("r")).select("fp", "r.*")
    parts = F.ceil(F.count(F.lit(1)) / SUBTREE_ROWS).alias("parts")
    large = rows.groupBy("block", "value").agg(parts).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    rows = (
        rows.join(large, ["block", "value"], "left")
        .withColumn("own", F.pmod(F.xxhash64("fp"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
        .select("block", F.xxhash64("block", "value", F.least("own", "other"), F.greatest("own", "other")).alias("tree"), "key")
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if not columns:
            return
        block, tree, key = map(np.concatenate, zip(*columns))
        for b in np.unique(block):
            mine = block == b
            found = TrieJoin(tree[mine], key[mine].view(np.uint64), most_bits)
            linked = np.flatnonzero(found.root != np.arange(len(found.root)))
            ends = [found.keys[linked], found.keys[found.root[linked]]]
            if s := shifts[b]:
                ends = [(e >> np.uint64(s)) | (e << np.uint64(64 - s)) for e in ends]
            yield pa.RecordBatch.from_arrays([pa.array(e.view(np.int64)) for e in ends], ["a", "b"])

    return rows.repartition("tree").mapInArrow(join, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Return doc_id, fingerprint and component_id for every row of ``docs``.

    Fingerprints that differ in at most ``most_bits`` bits link their documents;
    component_id is the smallest doc_id that links reach.  Null, empty and blank
    texts have fingerprint 0 and link like any other.  Only doc_id and text are read.
    """
    ship_package(docs.sparkSession)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fp"])

    rows = written(docs.select("doc_id", "text").mapInArrow(prints, "doc_id bigint, fp bigint"), "fingerprints")
    distinct = written(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    members = distinct.join(connected_components(_links(distinct, most_bits)), F.col("fp") == F.col("node"), "left")
    members = members.select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = members.join(ids, "root").select("fp", "component_id")
    hexadecimal = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return rows.join(by_print, "fp").select("doc_id", hexadecimal, "component_id")


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates, columns unchanged.

    Rows that share a doc_id stay or go together; rows without a doc_id stay.
    """
    extra = near_duplicates(docs, **settings).groupBy("doc_id").agg(F.min("component_id").alias("_kept_id"))
    extra = extra.where("doc_id > _kept_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: shingles of four words, at most four differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
