"""Jobs that plug caller-written Python into the table operators of ``operators.extensions``.

Each job pairs a hook with a small function of the kind a user supplies:
an id parser, an exact-sum aggregate, a query splitter, a per-partition
text scanner with one-off setup, and a per-window summary.
"""

from __future__ import annotations

import re
import uuid
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField

from rivulet.operators.extensions import (
    MergeableAggregate,
    aggregate_by_key,
    apply_per_window,
    elementwise_udf,
    expand_rows,
    map_partitions,
)
from rivulet.plans.answers import load_answers
from rivulet.session import ship_package
from rivulet.tables import read_table

CENT = Decimal("0.01")


def id_number(text: str) -> int:
    """The integer after the first '_' of an id such as 'student_17'."""
    return int(text.split("_")[1].strip())


def scalar_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer with its student id parsed by a caller-supplied Python function."""
    ship_package(spark)
    parse = elementwise_udf(id_number, "bigint")
    answers = load_answers(spark, data_dir)
    return answers.select("partition", "offset", "student_id", parse(F.col("student_id")).alias("student_no"))


def _to_cents(v) -> Decimal:
    return Decimal(repr(float(v))).quantize(CENT, rounding=ROUND_HALF_UP)


# Exact sum of prices taken to two decimals.
EXACT_SUM = MergeableAggregate(
    create=lambda: Decimal(0),
    add=lambda acc, v: acc if v is None or v != v else acc + _to_cents(v),
    merge=lambda a, b: a + b,
    result=lambda acc: acc,
)


def mergeable_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category the exact total of sale prices, through a caller-defined aggregate."""
    ticks = read_table(spark, data_dir, "sale_ticks").where(F.col("category").isNotNull())
    return aggregate_by_key(ticks, ["category"], "price", EXACT_SUM, StructField("total", DecimalType(18, 2)))


QUERY_IN_BRACKETS = re.compile(r"\[([^\]]*)\]")


def query_words(line: str):
    """The '+'-joined words of a log line's bracketed query, numbered from 1."""
    m = QUERY_IN_BRACKETS.search(line)
    if not m:
        return []
    return [(i + 1, w) for i, w in enumerate(p for p in m.group(1).split("+") if p)]


def table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-log lines expanded into their query words, each joined to its line."""
    lines = read_table(spark, data_dir, "search_lines")
    fields = [StructField("piece_no", IntegerType()), StructField("piece", StringType())]
    return expand_rows(lines, "line", query_words, fields)


def _text_scanner():
    """Per-partition setup: compiled patterns and a token naming this partition's setup."""
    return {
        "sentence_end": re.compile(r"[.!?]+(?:\s|$)"),
        "word": re.compile(r"\w+"),
        "setup_id": uuid.uuid4().hex,
    }


def _scan_texts(state, pdf: pd.DataFrame) -> pd.DataFrame:
    texts = pdf["text"].fillna("")
    return pd.DataFrame(
        {
            "doc_id": pdf["doc_id"],
            "sentences": texts.map(lambda t: len(state["sentence_end"].findall(t))).astype("int64"),
            "words": texts.map(lambda t: len(state["word"].findall(t))).astype("int64"),
            "setup_id": state["setup_id"],
        }
    )


def partition_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence and word counts of every document, with patterns compiled once per partition."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    schema = "doc_id bigint, sentences bigint, words bigint, setup_id string"
    return map_partitions(docs, _text_scanner, _scan_texts, schema)


def _window_summary(key, start, end, rows: pd.DataFrame) -> pd.DataFrame:
    prices = rows["price"].to_numpy()
    ids = rows["sale_id"].to_numpy()
    best = prices.max()
    return pd.DataFrame(
        {
            "category": [key[0]],
            "window_start": [start],
            "window_end": [end],
            "sales": [len(prices)],
            "median_price": [float(np.median(prices))],
            "top_sale_id": [int(ids[prices == best].min())],
        }
    )


def per_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and hour of arrival: sales, median price and the largest sale."""
    ticks = read_table(spark, data_dir, "sale_ticks").where(
        F.col("category").isNotNull() & F.col("price").isNotNull()
    )
    schema = (
        "category string, window_start timestamp, window_end timestamp, sales bigint, "
        "median_price double, top_sale_id bigint"
    )
    return apply_per_window(
        ticks, ["category"], "sold_at", "1 hour", _window_summary, schema, columns=["sale_id", "price"]
    )


MERGEABLE_AGGREGATE_SQL = """
SELECT category, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
FROM sale_ticks WHERE category IS NOT NULL GROUP BY category
"""

PER_WINDOW_FUNCTION_SQL = """
SELECT category, time_bucket(INTERVAL 1 HOUR, sold_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, sold_at) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS sales, median(price) AS median_price, arg_max_null(sale_id, (price, -sale_id)) AS top_sale_id
FROM sale_ticks WHERE category IS NOT NULL AND price IS NOT NULL GROUP BY category, window_start
"""
