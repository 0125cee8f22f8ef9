"""Compress vectors to short codes: one codebook per part of the vector, learnt by k-means.

Measuring every part against every entry in every round is what costs.  So each
part keeps its distance to the second nearest entry and the round in which that
was measured.  All codebooks so far are kept too: how far an entry has moved
since that round is the length of one difference, however many steps it took.
As long as the part's own entry is nearer than the old distance less the
longest such move, no other entry can be nearest.  Only the other parts are
measured against the whole codebook again.  Components are whole numbers, so
the codes are exact and do not depend on how the rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import written
from rivulet.session import ship_package
from rivulet.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 25  # of a scaled component, so that sums of squares stay exact
ROWS_AT_ONCE = 4096
ROUNDING = 1e-6  # more than a square root can be off for its size

STATE = "vec_id bigint, label int, vector array<int>, code binary, nearest array<bigint>, second array<bigint>, stamp binary"


def whole_vectors(table: DataFrame) -> DataFrame:
    """vec_id, label and the scaled whole-number vector of the rows that have only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int")
    return table.where(finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("label").cast("int").alias("label"),
        F.transform("embedding", scaled).alias("vector"),
    )


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids: an array of (part, entry, position)."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    return np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)


def distances(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every entry."""
    return ((vectors[:, None, :] - codebook[None, :, :]) ** 2).sum(axis=2)


def longest_moves(history: list[np.ndarray]) -> np.ndarray:
    """(round, part): how far the entry that has moved most since a round is now from where it was then."""
    return np.array([np.sqrt(((history[-1] - then) ** 2).sum(axis=2)).max(axis=1) for then in history])


class Codes:
    """Nearest entries of a batch of vectors, with what later rounds need to confirm them."""

    def __init__(self, n: int, parts: int):
        self.code = np.zeros((n, parts), np.uint8)
        self.nearest = np.zeros((n, parts), np.int64)  # squared distance to the part's own entry
        self.second = np.zeros((n, parts), np.int64)  # squared distance to the next one, when last measured
        self.stamp = np.zeros((n, parts), np.uint8)  # the round of that measurement

    def unsure(self, part: int, own: np.ndarray, moves: np.ndarray) -> np.ndarray:
        """Rows whose entry might not be the nearest any more; ``own`` is the squared distance to it now."""
        bound = np.sqrt(self.second[:, part]) - moves[self.stamp[:, part], part]
        return np.flatnonzero(np.sqrt(own) * (1 + ROUNDING) >= bound * (1 - ROUNDING))

    def measure(self, part: int, rows: np.ndarray, vectors: np.ndarray, codebook: np.ndarray, now: int) -> None:
        """Measure ``rows`` against the whole codebook; ties go to the lower entry."""
        found = distances(vectors[rows], codebook)
        best = found.argmin(axis=1)
        at = np.arange(len(rows))
        self.code[rows, part], self.nearest[rows, part] = best, found[at, best]
        if len(codebook) > 1:
            found[at, best] = np.iinfo(np.int64).max
            self.second[rows, part] = found.min(axis=1)
        self.stamp[rows, part] = now


def assign(vectors: np.ndarray, codes: Codes, history: list[np.ndarray], moves: np.ndarray) -> int:
    """Bring ``codes`` up to the last codebooks of ``history``; returns how many parts were measured again."""
    now, measured = len(history) - 1, 0
    for part, codebook in enumerate(history[-1]):
        own = vectors[:, part]
        rows = np.arange(len(own))
        if now:
            to_own = ((own - codebook[codes.code[:, part]]) ** 2).sum(axis=1)
            codes.nearest[:, part] = to_own
            rows = codes.unsure(part, to_own, moves)
        codes.measure(part, rows, own, codebook, now)
        measured += len(rows)
    return measured


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _bytes(column: pa.Array, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, parts).copy()


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))


def nearest_entries(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The rows of ``state`` with their codes for the last codebooks of ``history``."""
    shared = state.sparkSession.sparkContext.broadcast((history, longest_moves(history)))
    parts, names = len(history[0]), [column.split()[0] for column in STATE.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history, moves = shared.value
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                codes = Codes(len(rows), parts)
                if len(history) > 1:
                    codes.code, codes.stamp = (_bytes(rows[c], parts) for c in ("code", "stamp"))
                    codes.second = _matrix(rows["second"], np.int64)
                assign(_matrix(rows["vector"], np.int64).reshape(len(rows), parts, -1), codes, history, moves)
                as_bytes = lambda values: pa.array([row.tobytes() for row in values], pa.binary())
                columns = [as_bytes(codes.code), _lists(codes.nearest), _lists(codes.second), as_bytes(codes.stamp)]
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in names[:3]), *columns], names)

    return state.mapInArrow(encode, STATE)


def moved_entries(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the parts of an entry, the others sum their components.
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            if len(batch):
                entry = _bytes(batch["code"], parts) + np.arange(parts) * entries
                values = _matrix(batch["vector"], np.int64).reshape(-1, width)
                np.add.at(totals, entry.reshape(-1), np.hstack([values, np.ones((len(values), 1), np.int64)]))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.reshape(-1)[used])], ["at", "total"])

    sums = state.select("code", "vector").mapInArrow(add_up, "at bigint, total bigint")
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for row in sums.groupBy("at").agg(F.sum("total").alias("total")).collect():
        totals[row["at"]] = row["total"]
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[..., -1:]
    return np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), codebooks)


def _encode_one_length(vectors: DataFrame, parts: int, entries: int, rounds: int) -> DataFrame:
    """``encode_vectors`` for vectors of one length."""
    history = [first_codebooks(vectors, parts, entries)]
    empty = {name: F.lit(None).cast(kind) for name, kind in (column.split() for column in STATE.split(", ")[3:])}
    state = vectors.withColumns(empty)
    for _ in range(rounds):
        state = written(nearest_entries(state, history), "vector-codes")
        history.append(moved_entries(state, history[-1]))
    state = nearest_entries(state, history)
    digest = hashlib.sha256(",".join(map(str, history[-1].reshape(-1).tolist())).encode()).hexdigest()
    error = F.aggregate("nearest", F.lit(0).cast("bigint"), lambda total, x: total + x)
    return state.select("vec_id", "label", "code", error.alias("error"), F.lit(digest).alias("codebooks_sha256"))


def encode_vectors(table: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Return vec_id, label, code (one byte per part), error and codebooks_sha256 of the rows of ``table``.

    ``table`` needs vec_id, embedding and label; other columns are ignored.
    ``error`` is the squared distance to the coded vector, ``codebooks_sha256``
    tells which codebooks a code belongs to.  Vectors that are null or hold a
    null or non-finite component are left out, and so are those that cannot be
    cut into equal parts.  Vectors of different lengths have codebooks of their
    own.  Repeated rows count one by one, and null ids come last.  Components
    beyond 131,072 count as that.
    """
    spark = table.sparkSession
    ship_package(spark)
    vectors = whole_vectors(table)
    lengths = [row["n"] for row in vectors.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()]
    coded = [
        _encode_one_length(vectors.where(F.size("vector") == n), parts, entries, rounds) for n in lengths if n and n % parts == 0
    ]
    if not coded:
        return spark.createDataFrame([], "vec_id bigint, label int, code binary, error bigint, codebooks_sha256 string")
    whole = coded[0]
    for more in coded[1:]:
        whole = whole.union(more)
    return whole


def encode_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and coding error of every embedding, and the error of all embeddings with its label."""
    coded = written(encode_vectors(read_table(spark, data_dir, "embeddings")), "coded-vectors")
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256"
    )
