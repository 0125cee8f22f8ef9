"""Remove passages that occur more than once in a corpus, found by suffix sorting.

A string of ``length`` bytes is a repeat if it also starts anywhere else.  Only
strings that share their anchor can be equal: the least hash among all grams of
ANCHOR bytes inside them.  So every text is cut into stretches, runs of string
starts with one anchor, and stretches are compared where their anchors meet:

1. Stretches whose anchor occurs once hold no repeat.  Stretches that occur as a
   whole more than once hold nothing but repeats.
2. What is left are stretches that agree around their anchor and differ further
   out, at the edges of copied passages.  Their bytes, with one sample of every
   different stretch of the same anchor, are suffix-sorted with a difference
   cover, and neighbours in that order are compared over ``length`` bytes.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import written
from rivulet.llm.suffixes import repeated_starts
from rivulet.session import ship_package
from rivulet.tables import read_table

LENGTH = 200
ANCHOR = 80
BYTES_AT_ONCE = 1 << 20
SORTED_AT_ONCE = 1 << 19
BASE = 6364136223846793005


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, and a random odd number for each byte."""
    tables = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(n, factor, np.uint64)
        powers[0] = 1
        tables.append(np.multiply.accumulate(powers))
    letters = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    return *tables, letters


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def stretches(texts: list[bytes], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Text number, first start, number of starts, anchor hash and content hash of every stretch.

    Starts of one stretch share the leftmost anchor of least hash; a text shorter than ``length`` has none.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data)
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    room = 1 << max(21, n.bit_length())
    up, down, letters = _powers(room)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(letters[data] * up[:n], out=sums[1:])
    grams = _scramble((sums[anchor:] - sums[:-anchor]) * down[: n - anchor + 1])
    place = np.uint64(room - 1)
    least = _window_minimum((grams & ~place) | np.arange(len(grams), dtype=np.uint64), length - anchor + 1) & place
    ends = np.cumsum(sizes)
    inside = np.ones(len(least), bool)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    inside = np.arange(len(least)) + length <= ends[owner]
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    if not len(first):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    count = np.add.reduceat(inside.astype(np.int64), first)
    content = _scramble((sums[first + count + length - 1] - sums[first]) * down[first]) + count.astype(np.uint64)
    at = owner[first]
    return at, first - (ends - sizes)[at], count, grams[least[first]].view(np.int64), content.view(np.int64)


def _joined(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unite ranges of one row that touch; input and output are sorted by row and start."""
    if not len(row):
        return row, start, end
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    return row[first], start[first], np.maximum.reduceat(end, first)


RESULT = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
SPANS = ["row", "start", "end", "anchor"]


def _span_batch(row: np.ndarray, start: np.ndarray, end: np.ndarray, anchor: np.ndarray | None = None) -> pa.RecordBatch:
    anchors = pa.nulls(len(row), pa.int64()) if anchor is None else pa.array(anchor, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(row), pa.array(start, pa.int64()), pa.array(end, pa.int64()), anchors], SPANS)


def _compare_stretches(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Ranges of string starts: sure repeats with a null anchor, open ones with the anchor to compare them by.

    ``texts`` has row and text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = batch["row"].to_numpy(), [t.encode() for t in batch["text"].to_pylist()]
            portion = np.cumsum([len(t) for t in texts]) // BYTES_AT_ONCE
            parts = []
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(portion)) + 1):
                own, *rest = stretches([texts[i] for i in part], length, anchor) if len(part) else [np.zeros(0, int)] * 5
                parts.append([rows[part[own]] if len(own) else np.zeros(0, np.int64), *rest])
            row, start, count, anchors, content = map(np.concatenate, zip(*parts))
            # Stretches met twice in this batch are settled here, so common passages travel once per batch.
            _, index, inverse, times = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
            again = times[inverse] > 1
            done = _joined(row[again], start[again], (start + count)[again])
            first = np.zeros(len(row), bool)
            first[index] = True
            columns = [anchors[first], content[first], row[first], start[first], count[first], again[first]]
            nothing = np.zeros(len(done[0]), np.int64)
            # Settled ranges only pass through; their row spreads them over the tasks.
            columns = [np.concatenate(c) for c in zip(columns, [done[0], nothing, done[0], done[1], done[2] - done[1], nothing == 0])]
            settled = np.arange(len(columns[0])) >= first.sum()
            arrays = [pa.array(c) for c in columns[:3]] + [pa.array(c.astype(np.int32)) for c in columns[3:5]]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(columns[5]), pa.array(settled)],
                ["anchor", "content", "row", "start", "count", "again", "settled"],
            )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches]
        if not columns:
            return
        anchor, content, row, start, count, again, settled = map(np.concatenate, zip(*columns))
        start = start.astype(np.int64)
        end = start + count
        yield _span_batch(row[settled], start[settled], end[settled])
        open_ = np.flatnonzero(~settled)
        order = open_[np.lexsort((content[open_], anchor[open_]))]
        anchor, content, row, start, end, again = (c[order] for c in (anchor, content, row, start, end, again))
        if not len(order):
            return
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new_content = new_anchor | np.append(True, content[1:] != content[:-1])
        first = np.flatnonzero(new_content)
        times = np.diff(np.append(first, len(order))) + np.logical_or.reduceat(again, first)
        sure = np.repeat(times > 1, np.diff(np.append(first, len(order))))
        by_row = np.lexsort((start[sure], row[sure]))
        yield _span_batch(*_joined(*(c[sure][by_row] for c in (row, start, end))))
        # Of each different stretch one sample is compared, where an anchor has several and not all are sure.
        groups = np.flatnonzero(new_anchor[first])
        sizes = np.diff(np.append(groups, len(first)))
        unsure = np.add.reduceat((times == 1).astype(np.int64), groups)
        sample = first[np.repeat((sizes > 1) & (unsure > 0), sizes)]
        yield _span_batch(row[sample], start[sample], end[sample], anchor[sample])

    found = texts.mapInArrow(
        cut, "anchor bigint, content bigint, row bigint, start int, count int, again boolean, settled boolean"
    )
    return found.repartition("anchor").mapInArrow(meet, "row bigint, start bigint, end bigint, anchor bigint")


def _sort_suffixes(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated starts, as ranges, among pieces (group, row, start, bytes) that belong to one group."""

    def solve(groups: list[tuple]) -> pa.RecordBatch:
        row, start, data = zip(*groups)
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        counts = sizes - length + 1
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        text = np.frombuffer(b"".join(data), np.uint8)
        repeated = repeated_starts(text, np.repeat(np.cumsum(sizes) - sizes, counts) + offset, length)
        rows, starts = (np.repeat(np.array(c, np.int64), counts)[repeated] for c in (row, start))
        starts = starts + offset[repeated]
        order = np.lexsort((starts, rows))
        return _span_batch(*_joined(rows[order], starts[order], starts[order] + 1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, last = [], 0, None
        for batch in batches:
            for group, *piece in zip(*(c.to_pylist() for c in batch.columns)):
                if group != last and size > SORTED_AT_ONCE:
                    yield solve(waiting)
                    waiting, size = [], 0
                last = group
                waiting.append(piece)
                size += len(piece[-1])
        if waiting:
            yield solve(waiting)

    spread = pieces.repartition("group").sortWithinPartitions("group")
    return spread.mapInArrow(compare, "row bigint, start bigint, end bigint, anchor bigint")


def repeated_ranges(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Return row, start and end of all ranges of starts of repeated strings; row is a hash of doc_id and text."""
    ship_package(docs.sparkSession)
    texts = docs.where(F.octet_length("text") >= length).select(_row_key().alias("row"), "text")
    ranges = written(_compare_stretches(texts, length, anchor), "repeat-candidates")
    open_ = ranges.where("anchor is not null")
    pieces = (
        open_.hint("shuffle_hash")
        .join(texts, "row")
        .select(
            F.col("anchor").alias("group"),
            "row",
            "start",
            F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, (F.col("end") - F.col("start")).cast("int") + length - 1).alias("bytes"),
        )
    )
    return ranges.where("anchor is null").union(_sort_suffixes(pieces, length)).drop("anchor")


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """Columns of ``docs`` but text, in a struct ``rest``, and what is kept of the text."""
    ranges = repeated_ranges(docs, length)
    spans = ranges.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest")
    rows = docs.select(others, "text", _row_key().alias("row")).join(spans.hint("shuffle_hash"), "row", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                data, kept, at, runs = (text or "").encode(), [], 0, 0
                for span in spans or []:
                    start, end = span["start"], span["end"] + length - 1
                    if start > at or not runs:
                        kept.append(data[at:start])
                        runs += 1
                    at = max(at, end)
                left = b"".join([*kept, data[at:]])
                # A cut may leave part of a character, which the text drops and the digest counts.
                words = text if not runs else left.decode(errors="ignore")
                out.append([len(data), len(data) - len(left), runs, hashlib.sha256(left).hexdigest(), words])
            if out:
                yield pa.RecordBatch.from_arrays(
                    [batch["rest"], *(pa.array(c, t) for c, t in zip(zip(*out), kinds))], ["rest", *RESULT, "kept_text"]
                )

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    columns = f"rest {rows.schema['rest'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint"
    return rows.select("rest", "text", "spans").mapInArrow(cut, columns + ", kept_sha256 string, kept_text string")


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers; one output row per row of ``docs``.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the bytes) and
    kept_text.  All occurrences go, the first one too, and occurrences within
    one text count.  Null texts count as empty; shorter texts than ``length``
    stay whole.  Only doc_id and text are read.
    """
    return _cut(docs.select("doc_id", "text"), length).select("rest.doc_id", *RESULT, "kept_text")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of text and, if there is one, n_chars brought up to date."""
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("bigint")}
    return _cut(docs, length).select(*[new.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def cut_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    return cut_repeats(read_table(spark, data_dir, "documents")).drop("kept_text")
