"""Caller-logic hooks agree with the same computation written directly."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import spark_rows
from rivulet.plans import caller_logic
from rivulet.tables import read_table


def test_scalar_udf_matches_builtin_parse(spark, sf001):
    got = caller_logic.scalar_udf(spark, sf001)
    want = got.select(
        "partition", "offset", "student_id",
        F.trim(F.split_part("student_id", F.lit("_"), F.lit(2))).try_cast("bigint").alias("student_no"),
    )
    assert spark_rows(got) == spark_rows(want)


def test_mergeable_aggregate_equals_keyed_sum(spark, sf001):
    ticks = read_table(spark, sf001, "sale_ticks").where(F.col("category").isNotNull())
    want = ticks.groupBy("category").agg(F.sum(F.col("price").cast("decimal(18,2)")).cast("decimal(18,2)").alias("total"))
    assert spark_rows(caller_logic.mergeable_aggregate(spark, sf001)) == spark_rows(want)


def test_table_function_rows_come_from_their_line(spark, sf0001):
    got = caller_logic.table_function(spark, sf0001).collect()
    lines = read_table(spark, sf0001, "search_lines").collect()
    want = sorted(
        (r.file_name, r.line_no, n, w) for r in lines if r.line for n, w in caller_logic.query_words(r.line)
    )
    assert sorted((r.file_name, r.line_no, r.piece_no, r.piece) for r in got) == want


def test_partition_function_sets_up_once_per_partition(spark, sf001):
    docs = read_table(spark, sf001, "documents").repartition(3)
    out = caller_logic.map_partitions(
        docs.select("doc_id", "text"), caller_logic._text_scanner, caller_logic._scan_texts,
        "doc_id bigint, sentences bigint, words bigint, setup_id string",
    ).collect()
    assert len(out) == docs.count()
    assert len({r.setup_id for r in out}) == 3


def test_per_window_function_sees_whole_windows(spark, sf001):
    got = caller_logic.per_window_function(spark, sf001)
    ticks = read_table(spark, sf001, "sale_ticks").where(F.col("category").isNotNull() & F.col("price").isNotNull())
    want = ticks.groupBy("category", F.window("sold_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("sales"))
    assert spark_rows(got.select("category", "window_start", "sales")) == spark_rows(
        want.select("category", F.col("w.start").alias("window_start"), "sales")
    )
