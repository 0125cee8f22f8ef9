"""Fingerprint texts by locally consistent parsing.

Deterministic coin tossing cuts a text into phrases of a few characters, where
every cut depends only on the characters around it.  A phrase is named after its
content, the names are parsed in turn, and so on up to one name for the text.
Equal substrings therefore share the names of their inner phrases, wherever they
stand.  The fingerprint keeps the least name in each of 64 classes of names, so
the likeness of two fingerprints estimates the share of common phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import ship_package
from rivulet.tables import read_table

CLASSES = 64
FIRST_LEVEL = 2  # phrases of about ten characters; shorter ones are common to all texts of a language
CHARACTERS_AT_ONCE = 500_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.full(256, FACTOR, np.uint64)
POWERS[0] = 1
POWERS = np.multiply.accumulate(POWERS)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit position in which a label differs from the one before it, plus that bit's value.

    Neighbours that differ keep differing, and the range of labels shrinks to its logarithm.
    """
    before = np.empty_like(labels)
    before[1:] = labels[:-1]
    before[first] = labels[first] ^ labels.dtype.type(1)
    differ = labels ^ before
    position = np.bitwise_count((differ & -differ) - labels.dtype.type(1))
    return ((position << 1) | ((labels >> position) & labels.dtype.type(1)).astype(np.uint8)).astype(np.uint8)


def parse_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join symbols into phrases: their names, and the index of each text's first phrase.

    ``first`` holds the index of each text's first symbol; every text has one.
    """
    new = np.ones(len(symbols), bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[first] = True
    at = np.flatnonzero(new)
    run = np.diff(np.append(at, len(symbols))).astype(np.uint64)
    # A run of one symbol becomes one symbol, so that neighbours always differ.
    names = symbols[at] + (run - np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    first = np.searchsorted(at, first)
    same = np.flatnonzero(names[1:] == names[:-1]) + 1
    names[same] ^= np.uint64(1 << 40)
    labels = names
    for _ in range(4):  # 64 bits, then below 128, 14, 8 and 6
        labels = _toss(labels, first)
    cut = np.zeros(len(names), bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    cut[first[1:] - 1] = False  # a text's last symbol has no right neighbour
    cut[first] = True
    starts = np.flatnonzero(cut)
    lengths = np.diff(np.append(starts, len(names)))
    offset = np.arange(len(names)) - np.repeat(starts, lengths)
    phrases = _mix(np.add.reduceat(names * POWERS[offset % len(POWERS)], starts) + lengths.astype(np.uint64))
    return phrases, np.searchsorted(starts, first)


def sketch(texts: list[str]) -> np.ndarray:
    """One row of 64 numbers below 65536 per text; 0 where the text has no phrase of that class."""
    least = np.full((len(texts), CLASSES), np.iinfo(np.uint64).max, np.uint64)
    filled = np.array([i for i, t in enumerate(texts) if t], np.int64)
    if len(filled):
        symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        sizes = np.array([len(texts[i]) for i in filled])
        owner, first, level = filled, np.cumsum(sizes) - sizes, 0
        while len(owner):
            symbols, first = parse_level(symbols, first)
            level += 1
            counts = np.diff(np.append(first, len(symbols)))
            done = counts == 1
            row = np.repeat(owner, counts)
            # The name of a whole text counts even if it is short.
            keep = np.repeat(done, counts) | (level >= FIRST_LEVEL)
            names = _mix(symbols[keep] + np.uint64(level))
            np.minimum.at(least.reshape(-1), row[keep] * CLASSES + (names >> np.uint64(58)).astype(np.int64), names)
            symbols, owner, counts = symbols[np.repeat(~done, counts)], owner[~done], counts[~done]
            first = np.cumsum(counts) - counts
    found = (least & np.uint64(0xFFFF)) % np.uint64(65535) + np.uint64(1)
    return np.where(least == np.iinfo(np.uint64).max, 0, found).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal classes among those filled in either row; 1 for two texts without phrases."""
    filled = ((a != 0) | (b != 0)).sum(axis=1)
    return np.where(filled == 0, 1.0, ((a == b) & (a != 0)).sum(axis=1) / np.maximum(filled, 1))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half of characters replaced by the first as many of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compared(ids: list[int], texts: list[str]) -> pa.RecordBatch:
    """Results for all texts but the last, each of which is followed by the next."""
    edited = [edited_text(a, b) for a, b in zip(texts, texts[1:])]
    own, changed = sketch(texts), sketch(edited)
    columns = {
        "doc_id": pa.array(ids[:-1], pa.int64()),
        "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": [row.tobytes().hex() for row in own[:-1]],
        "edited_fingerprint": [row.tobytes().hex() for row in changed],
        "near_edited": likeness(own[:-1], changed),
        "near_next": likeness(own[:-1], own[1:]),
    }
    return pa.RecordBatch.from_pydict(columns)


def fingerprint_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its half-edited version, and compare it with both that and the next text.

    The next text is that of the next larger doc_id, after the last the first;
    rows that share a doc_id follow each other by text, and rows without one come
    first.  A null text counts as empty.  Texts are dealt out by ranges of doc_id, and each range also gets
    the first text of the next one.  Only doc_id and text are read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))
    places = docs.select(place.alias("place")).repartitionByRange(ranges, "place")
    lowest = places.groupBy(F.spark_partition_id()).agg(F.min("place").alias("place")).collect()  # a row per range
    shared = spark.sparkContext.broadcast(np.array(sorted(r["place"] for r in lowest), np.int64))
    ranges = max(1, len(lowest))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest = shared.value
        for batch in batches:
            places = batch["place"].to_numpy()
            part = np.searchsorted(lowest, places, side="right") - 1
            opening = np.flatnonzero(lowest[part] == places)
            names = ["part", "closing", "doc_id", "text"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(np.zeros(len(places), bool)), batch["doc_id"], batch["text"]], names
            )
            again = batch.take(pa.array(opening))
            before = pa.array((part[opening] - 1) % len(lowest), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [before, pa.array(np.ones(len(opening), bool)), again["doc_id"], again["text"]], names
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, closed = [], [], 0, False
        for batch in batches:
            for closing, doc_id, text in zip(*(batch[c].to_pylist() for c in ("closing", "doc_id", "text"))):
                if closed:
                    break  # only the first of rows that share the next range's lowest id
                closed = closing
                ids.append(doc_id)
                texts.append(text or "")
                size += len(texts[-1])
                if size > CHARACTERS_AT_ONCE and len(ids) > 1:
                    yield _compared(ids, texts)
                    ids, texts = ids[-1:], texts[-1:]
                    size = len(texts[0])
        if len(ids) > 1:
            yield _compared(ids, texts)

    dealt = docs.select(place.alias("place"), "doc_id", "text")
    dealt = dealt.mapInArrow(deal, "part int, closing boolean, doc_id bigint, text string")
    return (
        dealt.repartitionById(ranges, "part")
        .sortWithinPartitions("closing", "doc_id", "text")
        .mapInArrow(
            compare,
            "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprints of all documents and of their half-edited versions."""
    return fingerprint_with_next(read_table(spark, data_dir, "documents"))
