"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a set of pivots, and
posted with its place in that order in the inverted files of its nearest half of
them.  A query reads the files of its own nearest half and adds up how far each
posting's places lie from its own: the footrule distance.  Only the vectors
nearest by footrule are measured.  Rows are indexed in blocks, so that the files
of a block fit into a task, and every query asks all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.splits import bounded_sample
from rivulet.llm.storage import written
from rivulet.session import ship_package
from rivulet.tables import read_table

NEIGHBOURS = 5
QUERY_STEP = 50
PIVOTS = 256
SAMPLE = 4_096  # vectors that pivots are chosen from
MEASURED = 0.1  # of a block, by footrule distance
ALIKE = 0.1  # of the largest footrule distance; whatever is nearer is measured too, however much that is
BLOCK_ROWS = 8_192
BLOCK_QUERIES = 4_096
ROWS_AT_ONCE = 1_024


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and vector of the rows that can be compared.

    Vectors that are null or zero, or hold a null or non-finite number, are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select("vec_id", F.col("embedding").alias("vector")).where(F.col("vec_id").isNotNull() & finite)
    return rows.where(F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def spread_pivots(sample: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Vectors of ``sample`` that lie far apart: each is the one farthest from those before it."""
    sample = _unit(sample)
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < pivots and nearest.min() < 1 - 1e-9:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of each vector's nearest half of the pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, : -(-len(pivots) // 2)]


def inverted_files(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """(pivot, vector): the pivot's place in the vector's order; vectors not posted in its file stand behind the last place."""
    posted = -(-len(pivots) // 2)
    files = np.full((len(pivots), len(vectors)), posted, np.int16)
    for start in range(0, len(vectors), ROWS_AT_ONCE):
        order = nearest_pivots(vectors[start : start + ROWS_AT_ONCE], pivots)
        rows = np.arange(start, start + len(order))[:, None]
        files[order, rows] = np.arange(posted, dtype=np.int16)
    return files


def search_block(queries: tuple[np.ndarray, ...], rows: tuple[np.ndarray, ...], pivots: np.ndarray) -> Iterator[tuple]:
    """Nearest rows of a block for each query: (query_id, vec_ids, scores).  Both sides are (ids, vectors)."""
    ids, vectors, asked = rows[0], _unit(rows[1]), _unit(queries[1])
    files, places = inverted_files(vectors, pivots), np.arange(-(-len(pivots) // 2), dtype=np.int16)[:, None]
    alike = ALIKE * np.maximum(places, len(places) - places).sum()
    last = min(len(ids) - 1, max(NEIGHBOURS, int(MEASURED * len(ids))))
    for query_id, query, read in zip(queries[0], asked, nearest_pivots(asked, pivots)):
        footrule = np.abs(files[read] - places).sum(axis=0, dtype=np.int32)
        near = np.flatnonzero((footrule <= max(np.partition(footrule, last)[last], alike)) & (ids != query_id))
        # Row sums, unlike a matrix product, give equal vectors equal scores.
        scores = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -scores))
        _, first = np.unique(ids[near[best]], return_index=True)
        best = best[np.sort(first)[:NEIGHBOURS]]
        yield query_id, ids[near[best]], scores[best]


def _search(vectors: DataFrame, query_step: int) -> DataFrame:
    """query_id, vec_id and score of the best rows of every block, for vectors of one length."""
    spark = vectors.sparkSession
    sample = bounded_sample(vectors, SAMPLE, "vec_id").select("vector").distinct().limit(2 * SAMPLE).collect()
    pivots = spark.sparkContext.broadcast(spread_pivots(np.array(sorted(r["vector"] for r in sample))))
    is_query = F.col("vec_id") % query_step == 0
    sizes = vectors.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_query).alias("queries")).first()
    blocks, query_blocks = -(-sizes["rows"] // BLOCK_ROWS), max(1, -(-sizes["queries"] // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Put each row into one of ``n`` blocks of its kind, to meet all ``m`` of the other kind."""
        rows = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
        # Both sides come from one table; new column identities keep them apart.
        columns = ["block", "query_block", "vec_id", "vector"]
        return rows.select(*[F.col(c).alias(c) for c in columns]).toDF(*columns)

    def search(asked: pa.Table, posted: pa.Table) -> pa.Table:
        sides = []
        for table in (asked, posted):
            columns = [table[c].combine_chunks() for c in ("vec_id", "vector")]
            sides.append((columns[0].to_numpy(), _matrix(columns[1])) if len(table) else None)
        found = list(search_block(*sides, pivots.value)) if None not in sides else []
        return pa.table(
            {
                "query_id": pa.array([q for q, ids, _ in found for _ in ids], pa.int64()),
                "vec_id": pa.array([i for _, ids, _ in found for i in ids], pa.int64()),
                "score": pa.array([s for _, _, scores in found for s in scores], pa.float64()),
            }
        )

    asked = dealt(vectors.where(is_query), "query_block", query_blocks, "block", blocks)
    posted = dealt(vectors, "block", blocks, "query_block", query_blocks)
    pairs = asked.groupBy("block", "query_block").cogroup(posted.groupBy("block", "query_block"))
    return pairs.applyInArrow(search, "query_id bigint, vec_id bigint, score double")


def nearest_neighbours(table: DataFrame, query_step: int = QUERY_STEP) -> DataFrame:
    """Return query_id, rank, vec_id and score of the nearest rows by cosine, ties to the smaller vec_id.

    Queries are the rows whose vec_id is divisible by ``query_step``; a query
    never finds itself, and gets all candidates where there are fewer than
    wanted.  Vectors are compared with those of their own length.  Rows that
    share a vec_id count once, with the best of their scores.  ``table`` needs
    vec_id and embedding.
    """
    spark = table.sparkSession
    ship_package(spark)
    vectors = written(usable_vectors(table), "usable-vectors")
    found = spark.createDataFrame([], "query_id bigint, vec_id bigint, score double")
    for row in vectors.select(F.size("vector").alias("n")).distinct().orderBy("n").collect():
        found = found.union(_search(vectors.where(F.size("vector") == row["n"]), query_step))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"))
