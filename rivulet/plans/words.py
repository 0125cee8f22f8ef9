"""Word counts and token tables over ``documents`` (doc_id, text, ...).

A document's lines are its text split on '\\n'.  Tokens follow the JVM
``String.split`` rule (see ``functions.text``).  Counting is a keyed
aggregate with map-side combining, so the shuffle carries one row per
distinct word per task, however large the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import (
    SYMBOL_TOKENS,
    is_non_blank,
    normalized_tokens,
    split_lines,
    split_on_space,
    split_on_whitespace,
)
from rivulet.operators.sequencing import global_row_number
from rivulet.session import run_folder
from rivulet.tables import read_table

# Runs of space, tab, line ends and form feed separate tokens of a whole document.
DOCUMENT_WHITESPACE = r"[ \t\n\r\f]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table."""
    return read_table(spark, data_dir, "documents")


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per (doc_id, line_no, line); documents with null text give no rows."""
    return docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.posexplode(split_lines("text")).alias("pos", "line")
    ).select("doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def count_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each word of ``line_col`` split on single spaces."""
    words = lines.select(F.explode(split_on_space(line_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_words(document_lines(documents(spark, data_dir)))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated word over all documents, published as text lines."""
    path = run_folder(spark, "word-counts")
    save_count_lines(word_counts(spark, data_dir), path)
    part = lambda n: F.regexp_extract("line", COUNT_LINE, n)
    return load_count_lines(spark, path).select(part(1).alias("word"), part(2).cast("bigint").alias("count"))


def symbol_table(spark: SparkSession, symbols: list[str] = SYMBOL_TOKENS) -> DataFrame:
    """The tokens that count as symbols, as a table with the column ``word``."""
    return spark.range(1).select(F.explode(F.lit(symbols)).alias("word"))


def count_words_and_symbols(lines: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """Word counts of non-blank lines split on white space, plus a null-word row counting symbols.

    ``symbols`` lists the tokens to leave out of the words in its column
    ``word``; it can be any table, and Spark broadcasts it only if it is small.
    It meets the counted words rather than the tokens, so each word is looked up
    once.  The symbol row exists even with no symbols.
    """
    listed = symbols if symbols is not None else symbol_table(lines.sparkSession)
    tokens = lines.where(is_non_blank("line")).select(F.explode(split_on_whitespace("line")).alias("word"))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    symbol_total = counts.join(listed, "word", "left_semi").agg(
        F.lit(None).cast("string").alias("word"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return counts.join(listed, "word", "left_anti").unionByName(symbol_total)


def word_count_with_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_words_and_symbols(document_lines(documents(spark, data_dir)))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document line, its tokens split on single spaces."""
    lines = document_lines(documents(spark, data_dir))
    return lines.select("doc_id", "line_no", split_on_space("line").alias("tokens"))


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_tokens(spark, data_dir)


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, lower-cased tokens split on non-word characters."""
    docs = documents(spark, data_dir).where(F.col("text").isNotNull())
    return docs.select("doc_id", normalized_tokens("text").alias("tokens"))


def token_rows(docs: DataFrame) -> DataFrame:
    """One row per white-space-separated token of each document, numbered from 1."""
    toks = F.array_remove(F.split(F.col("text"), DOCUMENT_WHITESPACE), "")
    exploded = docs.where(F.col("text").isNotNull()).select("doc_id", F.posexplode(toks).alias("p", "token"))
    return exploded.select("doc_id", (F.col("p") + 1).cast("int").alias("pos"), "token")


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_rows(documents(spark, data_dir))


def ranked_counts(counts: DataFrame) -> DataFrame:
    """Word counts in total order (count descending, word ascending) with position ``pos``."""
    ordered = global_row_number(counts, [F.desc("count"), F.asc("word")], "pos")
    return ordered.select("pos", "word", "count")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_counts(word_counts(spark, data_dir))


def count_reports(counts: DataFrame) -> DataFrame:
    """Several reports served from one kept copy of the word counts, released afterwards.

    The counts are computed once and persisted; each report is a separate
    action over the kept result; the one-row summary is returned.
    """
    kept = counts.persist()
    try:
        distinct_words = kept.count()
        total = kept.agg(F.sum("count")).first()[0]
        top = kept.orderBy(F.desc("count"), F.asc("word")).first()
    finally:
        kept.unpersist()
    row = (distinct_words, total or 0, top["word"] if top else None, top["count"] if top else None)
    schema = "distinct_words bigint, total_tokens bigint, top_word string, top_count bigint"
    return counts.sparkSession.createDataFrame([row], schema)


def shared_result_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_reports(word_counts(spark, data_dir))


def count_lines(counts: DataFrame) -> DataFrame:
    """Each word count rendered as the text line '(word,count)'."""
    return counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value"))


COUNT_LINE = r"(?s)^\((.*),(\d+)\)$"


def save_count_lines(counts: DataFrame, path: str, single_file: bool = False) -> None:
    """Write '(word,count)' lines to a new folder; fails if ``path`` exists.

    ``single_file`` moves the finished counts into one partition with a
    shuffle, so the counting itself stays parallel.
    """
    lines = count_lines(counts)
    if single_file:
        lines = lines.repartition(1)
    lines.write.mode("errorifexists").text(path)


def load_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines that ``save_count_lines`` wrote; a word may hold a carriage return, which ends no line."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts written as text files of '(word,count)' lines, read back."""
    path = run_folder(spark, "word-count-text")
    save_count_lines(word_counts(spark, data_dir), path)
    return load_count_lines(spark, path)


LARGEST_INT = (1 << 31) - 1


def save_sequence_file(counts: DataFrame, path: str) -> None:
    """Export (word, count) pairs as Hadoop SequenceFiles of Text keys and whole-number values.

    A file has one class of values, so counts beyond 32 bits get files of their
    own (``path/long``) beside the others (``path/int``).
    """
    counts = counts.select("word", "count").persist()
    try:
        fits = F.col("count") <= LARGEST_INT
        for name, part in (("int", counts.where(fits)), ("long", counts.where(~fits))):
            if name == "int" or not part.isEmpty():
                part.rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(f"{path}/{name}")
    finally:
        counts.unpersist()


def load_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    pairs = spark.sparkContext.sequenceFile(f"{path}/*")
    return spark.createDataFrame(pairs, "word string, count bigint")


def sequence_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts exported as a SequenceFile and read back as pairs."""
    path = run_folder(spark, "word-count-seq")
    save_sequence_file(word_counts(spark, data_dir), path)
    return load_sequence_file(spark, path)


# ---------------------------------------------------------------------------
# Oracle SQL

_LINES_SQL = """
SELECT doc_id, CAST(generate_subscripts(string_split(text, chr(10)), 1) AS INTEGER) AS line_no,
       unnest(string_split(text, chr(10))) AS line
FROM documents WHERE text IS NOT NULL
"""

# JVM split on one space: drop trailing spaces first; '' stays [''], spaces only give [].
_SPACE_TOKENS = """
CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ' '), ' ') END
"""

WORD_COUNT_SQL = f"""
WITH l AS ({_LINES_SQL}), w AS (SELECT unnest({_SPACE_TOKENS}) AS word FROM l)
SELECT word, COUNT(*) AS count FROM w GROUP BY word
"""

SPLIT_TOKENS_SQL = f"""
WITH l AS ({_LINES_SQL}) SELECT doc_id, line_no, {_SPACE_TOKENS} AS tokens FROM l
"""

WORD_COUNT_WITH_SYMBOLS_SQL = r"""
WITH l AS (""" + _LINES_SQL + r"""), nb AS (
  SELECT regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s, line FROM l
  WHERE regexp_matches(line, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
), t AS (
  SELECT unnest(CASE WHEN s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]+') END) AS token
  FROM nb
)
SELECT token AS word, COUNT(*) AS count FROM t WHERE token NOT IN (',', '.', '!', '#', '$', '%') GROUP BY token
UNION ALL
SELECT NULL, COUNT(*) FILTER (WHERE token IN (',', '.', '!', '#', '$', '%')) FROM t
"""

NORMALIZE_TOKENS_SQL = """
SELECT doc_id, list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS tokens
FROM documents WHERE text IS NOT NULL
"""

EXPLODE_TOKENS_SQL = r"""
WITH t AS (
  SELECT doc_id, list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda x: x <> '') AS toks
  FROM documents WHERE text IS NOT NULL
)
SELECT doc_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM t
"""

SORT_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS BIGINT) AS pos, word, count FROM ({WORD_COUNT_SQL})
"""

SHARED_RESULT_REPORTS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT COUNT(*) AS distinct_words, CAST(SUM(count) AS BIGINT) AS total_tokens,
       arg_min_null(word, (-count, word)) AS top_word, MAX(count) AS top_count
FROM c
"""

TEXT_SINK_SQL = f"SELECT '(' || word || ',' || count || ')' AS line FROM ({WORD_COUNT_SQL})"

SEQUENCE_FILE_SINK_SQL = WORD_COUNT_SQL
