"""Student-answer analytics over the ``answer_feed`` topic.

Answers arrive as JSON payloads of broker records.  Decoding uses a declared
schema (no inference pass over the data), every field is read as text so that
quoted and bare numbers both survive, and records that are not JSON objects
are set aside rather than failing the job.

The four live reports (most answered questions, grades, questions with their
subject, lowest-scoring students) are computed in a single pass: each answer
is fanned out into one row per report key, aggregated once, and ranked per
report with a group limit, so only ten rows per report leave each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rivulet.functions.text import numeric_suffix, score_band
from rivulet.functions.timefmt import local_date, parse_local
from rivulet.operators.relational import top_k
from rivulet.session import run_folder
from rivulet.sources.broker import distinct_records
from rivulet.tables import read_table

# Fields of one answer payload, in the order they are written.
ANSWER_FIELDS = [
    "student_id",
    "textbook_id",
    "grade_id",
    "subject_id",
    "chapter_id",
    "question_id",
    "score",
    "answer_time",
    "ts",
]

# Every field is text on the wire; numbers may be quoted, so they are cast afterwards.
ANSWER_JSON = StructType([StructField(name, StringType()) for name in ANSWER_FIELDS])

ANSWER_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
ANSWER_TS_PATTERN = "MMM d, yyyy h:mm:ss a"

ANSWER_COLUMNS = [
    "partition",
    "offset",
    "student_id",
    "textbook_id",
    "grade_id",
    "subject_id",
    "chapter_id",
    "question_id",
    "score",
    "answer_time",
    "event_time",
    "answer_ts",
    "broker_ts",
]

# Order of "earliest answer": broker append time, then the record's position.
EARLIEST = ["broker_ts", "partition", "offset"]


def is_json_object(c: Column | str) -> Column:
    """True when the text is one well-formed JSON object."""
    col = F.col(c) if isinstance(c, str) else c
    return F.json_object_keys(col).isNotNull()


def decode_answers(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed answers from distinct broker records whose value is a JSON object.

    Columns named in ``keep`` are carried along.
    """
    payload = F.from_json(F.col("value"), ANSWER_JSON)
    decoded = records.where(is_json_object("value")).select(
        "partition", "offset", F.col("timestamp").alias("broker_ts"), payload.alias("a"), *keep
    )
    return decoded.select(
        "partition",
        "offset",
        *[F.col(f"a.{f}").alias(f) for f in ANSWER_FIELDS[:6]],
        F.col("a.score").try_cast("int").alias("score"),
        F.col("a.answer_time").alias("answer_time"),
        parse_local(F.col("a.answer_time"), ANSWER_TIME_PATTERN).alias("event_time"),
        parse_local(F.col("a.ts"), ANSWER_TS_PATTERN).alias("answer_ts"),
        "broker_ts",
        *keep,
    )


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records whose value is not a JSON object, kept with their position for inspection."""
    return records.where(~is_json_object("value") | F.col("value").isNull()).select(
        "topic", "partition", "offset", "key", "value", "timestamp"
    )


def load_answers(spark: SparkSession, data_dir: str, topic_table: str = "answer_feed") -> DataFrame:
    return decode_answers(distinct_records(read_table(spark, data_dir, topic_table)))


def answer_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed answer rows decoded from the answer topic."""
    return load_answers(spark, data_dir).select(*ANSWER_COLUMNS)


# ---------------------------------------------------------------------------
# History


def distinct_answers(records: DataFrame) -> DataFrame:
    """The decoded answers of the feed, each once, however often its payload was sent (``deliveries``).

    An answer is known by its exact payload and placed at its earliest record.
    Copies collapse before any JSON is decoded.
    """
    deliveries = records.groupBy("value", "partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    earliest = F.min(F.struct("timestamp", "partition", "offset")).alias("r")
    merged = deliveries.groupBy("value").agg(earliest, F.count(F.lit(1)).alias("deliveries"))
    return decode_answers(merged.select("value", "r.*", "deliveries"), keep=["deliveries"])


def merge_deliveries(records: DataFrame) -> DataFrame:
    """The history of the feed: every answer once, with numeric ids and its day."""
    answers = distinct_answers(records)
    answered_at = F.coalesce("event_time", "answer_ts")
    return answers.select(
        "partition",
        "offset",
        "deliveries",
        numeric_suffix("student_id").alias("student_no"),
        numeric_suffix("question_id").alias("question_no"),
        "textbook_id",
        "grade_id",
        "subject_id",
        "chapter_id",
        "score",
        answered_at.alias("answered_at"),
        local_date(F.coalesce(answered_at, "broker_ts")).alias("day"),
    )


def write_history(records: DataFrame, folder: str, version: int = 0) -> DataFrame:
    """Write the history of ``records`` as a table partitioned by day and read it back.

    A run over the same or more records writes a whole new ``version`` beside the
    old ones, so it adds no answer twice, even if an answer moves to another day.
    """
    history = merge_deliveries(records)
    path = f"{folder.rstrip('/')}/version={version:06d}"
    history.repartition("day", F.pmod("offset", F.lit(64))).write.partitionBy("day").parquet(path)
    return records.sparkSession.read.schema(history.schema).parquet(path)


def answer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_history(read_table(spark, data_dir, "answer_feed"), run_folder(spark, "answer-history"))


# ---------------------------------------------------------------------------
# Reports


def _earliest(value: str) -> Column:
    return F.min_by(F.col(value), F.struct(*[F.col(c) for c in EARLIEST]))


def most_answered(answers: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` ids of ``key`` with the most answers; ties by id ascending."""
    counts = answers.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k(counts, k, [F.desc("count"), F.asc(key)])
    return ranked.select("rank", key, "count")


def top_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_answered(load_answers(spark, data_dir), "question_id")


def top_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_answered(load_answers(spark, data_dir), "grade_id")


def most_answered_with_subject(answers: DataFrame, k: int = 10) -> DataFrame:
    """Most answered questions with the subject of each question's earliest answer."""
    counts = (
        answers.where(F.col("question_id").isNotNull())
        .groupBy("question_id")
        .agg(F.count(F.lit(1)).alias("count"), _earliest("subject_id").alias("subject_id"))
    )
    ranked = top_k(counts, k, [F.desc("count"), F.asc("question_id")])
    return ranked.select("rank", "question_id", "subject_id", "count")


def top_questions_with_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_answered_with_subject(load_answers(spark, data_dir))


def lowest_minimum_scores(answers: DataFrame, k: int = 10) -> DataFrame:
    """Students with the lowest minimum score and the question of their earliest such answer."""
    scored = answers.where(F.col("student_id").isNotNull() & F.col("score").isNotNull())
    arg_min = F.min_by(F.col("question_id"), F.struct("score", *EARLIEST))
    mins = scored.groupBy("student_id").agg(F.min("score").alias("minscore"), arg_min.alias("question_id"))
    ranked = top_k(mins, k, [F.asc("minscore"), F.asc("student_id")])
    return ranked.select("rank", "student_id", "minscore", "question_id")


def lowest_scoring_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return lowest_minimum_scores(load_answers(spark, data_dir))


REPORT_KEYS = {
    "top_questions": "question_id",
    "top_grades": "grade_id",
    "top_questions_with_subject": "question_id",
    "lowest_scoring_students": "student_id",
}


def report_totals(answers: DataFrame) -> DataFrame:
    """What the four reports rank: one row per report and item.

    Each answer becomes one row per report, so a single aggregate with
    map-side combining serves all four.
    """
    fan = F.explode(F.array(*[F.struct(F.lit(name).alias("report"), F.col(key).alias("item")) for name, key in REPORT_KEYS.items()]))
    columns = ["subject_id", "question_id", "score", *EARLIEST]
    rows = answers.select(fan.alias("r"), *columns).select("r.*", *columns)
    is_low = F.col("report") == "lowest_scoring_students"
    return rows.where(F.col("item").isNotNull() & (~is_low | F.col("score").isNotNull())).groupBy("report", "item").agg(
        F.count(F.lit(1)).alias("n"),
        _earliest("subject_id").alias("first_subject"),
        F.min("score").alias("minscore"),
        F.min_by(F.col("question_id"), F.struct("score", *EARLIEST)).alias("min_question"),
    )


def ranked_reports(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best items of each report; a group limit keeps no more than these before the final shuffle."""
    is_low = F.col("report") == "lowest_scoring_students"
    sort_value = F.when(is_low, F.col("minscore").cast("bigint")).otherwise(-F.col("n"))
    w = Window.partitionBy("report").orderBy(sort_value, F.col("item"))
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(
        "report",
        "rank",
        "item",
        F.when(F.col("report") == "top_questions_with_subject", F.col("first_subject")).alias("subject_id"),
        F.when(is_low, F.col("min_question")).alias("question_id"),
        F.when(is_low, F.col("minscore").cast("bigint")).otherwise(F.col("n")).alias("value"),
    )


def answer_reports(answers: DataFrame, k: int = 10) -> DataFrame:
    """The four answer reports as one table ``(report, rank, item, subject_id, question_id, value)``."""
    return ranked_reports(report_totals(answers), k)


def answer_stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the four live answer reports over the whole feed."""
    return answer_reports(load_answers(spark, data_dir))


# ---------------------------------------------------------------------------
# Ratings for recommendation


def to_ratings(answers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(student, question, rating) triples: numeric ids and a rating from the deduction score."""
    out = answers.select(
        "partition",
        "offset",
        numeric_suffix("student_id").alias("student_id"),
        numeric_suffix("question_id").alias("question_id"),
        score_band("score").cast("float").alias("rating"),
        *keep,
    )
    return out.where(F.col("student_id").isNotNull() & F.col("question_id").isNotNull() & F.col("rating").isNotNull())


def answers_to_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_ratings(load_answers(spark, data_dir))


def hash_split(df: DataFrame, id_cols: list[str], test_fraction: float = 0.2, seed: int = 11) -> DataFrame:
    """Label each row 'train' or 'test' from a hash of its identity and the seed.

    The label depends only on the row's identity columns, so it does not
    change with partitioning, retries or reruns.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    bucket = F.pmod(h, F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.withColumn("split", F.when(bucket < F.lit(test_fraction), "test").otherwise("train"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return hash_split(answers_to_ratings(spark, data_dir), ["partition", "offset"])


def rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row ``(n, rmse)`` over rows with a usable prediction; rmse is null when n is 0."""
    p = F.col(prediction).cast("double")
    usable = predictions.where(p.isNotNull() & ~F.isnan(p))
    err = F.pow(F.col(label).cast("double") - p, 2)
    return usable.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err)).alias("rmse"))


def rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the constant predictor 2.0 against every rating."""
    ratings = answers_to_ratings(spark, data_dir).withColumn("prediction", F.lit(2.0))
    return rmse(ratings)


# ---------------------------------------------------------------------------
# Oracle SQL over the same tables

ANSWERS_SQL = """
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM answer_feed
), obj AS (
  SELECT *, value::JSON AS j FROM rec
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
)
SELECT "partition", "offset",
       j->>'student_id' AS student_id, j->>'textbook_id' AS textbook_id, j->>'grade_id' AS grade_id,
       j->>'subject_id' AS subject_id, j->>'chapter_id' AS chapter_id, j->>'question_id' AS question_id,
       TRY_CAST(j->>'score' AS INTEGER) AS score, j->>'answer_time' AS answer_time,
       try_strptime(j->>'answer_time' || ' +0800', '%Y-%m-%d %H:%M:%S %z') AS event_time,
       try_strptime(j->>'ts' || ' +0800', '%b %-d, %Y %-I:%M:%S %p %z') AS answer_ts,
       "timestamp" AS broker_ts
FROM obj
"""

TOP_QUESTIONS_SQL = f"""
WITH a AS ({ANSWERS_SQL}), c AS (
  SELECT question_id, COUNT(*) AS count FROM a WHERE question_id IS NOT NULL GROUP BY question_id
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, question_id) AS INTEGER) AS rank, question_id, count
FROM c ORDER BY count DESC, question_id LIMIT 10
"""

TOP_GRADES_SQL = f"""
WITH a AS ({ANSWERS_SQL}), c AS (
  SELECT grade_id, COUNT(*) AS count FROM a WHERE grade_id IS NOT NULL GROUP BY grade_id
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, grade_id) AS INTEGER) AS rank, grade_id, count
FROM c ORDER BY count DESC, grade_id LIMIT 10
"""

TOP_QUESTIONS_WITH_SUBJECT_SQL = f"""
WITH a AS ({ANSWERS_SQL}), c AS (
  SELECT question_id, COUNT(*) AS count,
         arg_min_null(subject_id, (broker_ts, "partition", "offset")) AS subject_id
  FROM a WHERE question_id IS NOT NULL GROUP BY question_id
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, question_id) AS INTEGER) AS rank, question_id, subject_id, count
FROM c ORDER BY count DESC, question_id LIMIT 10
"""

LOWEST_SCORING_STUDENTS_SQL = f"""
WITH a AS ({ANSWERS_SQL}), c AS (
  SELECT student_id, MIN(score) AS minscore,
         arg_min_null(question_id, (score, broker_ts, "partition", "offset")) AS question_id
  FROM a WHERE student_id IS NOT NULL AND score IS NOT NULL GROUP BY student_id
)
SELECT CAST(row_number() OVER (ORDER BY minscore, student_id) AS INTEGER) AS rank, student_id, minscore, question_id
FROM c ORDER BY minscore, student_id LIMIT 10
"""

ANSWER_STREAM_REPORTS_SQL = f"""
SELECT 'top_questions' AS report, rank, question_id AS item, NULL::VARCHAR AS subject_id,
       NULL::VARCHAR AS question_id, count AS value FROM ({TOP_QUESTIONS_SQL})
UNION ALL
SELECT 'top_grades', rank, grade_id, NULL, NULL, count FROM ({TOP_GRADES_SQL})
UNION ALL
SELECT 'top_questions_with_subject', rank, question_id, subject_id, NULL, count FROM ({TOP_QUESTIONS_WITH_SUBJECT_SQL})
UNION ALL
SELECT 'lowest_scoring_students', rank, student_id, NULL, question_id, CAST(minscore AS BIGINT)
FROM ({LOWEST_SCORING_STUDENTS_SQL})
"""

ANSWERS_TO_RATINGS_SQL = f"""
WITH a AS ({ANSWERS_SQL}), r AS (
  SELECT "partition", "offset",
         TRY_CAST(trim(NULLIF(split_part(student_id, '_', 2), '')) AS BIGINT) AS student_id,
         TRY_CAST(trim(NULLIF(split_part(question_id, '_', 2), '')) AS BIGINT) AS question_id,
         CAST(CASE WHEN score <= 3 THEN 3 WHEN score <= 8 THEN 2 WHEN score IS NOT NULL THEN 1 END AS FLOAT) AS rating
  FROM a
)
SELECT * FROM r WHERE student_id IS NOT NULL AND question_id IS NOT NULL AND rating IS NOT NULL
"""

RATING_RMSE_SQL = f"""
SELECT COUNT(*) AS n, sqrt(avg(power(CAST(rating AS DOUBLE) - 2.0, 2))) AS rmse FROM ({ANSWERS_TO_RATINGS_SQL})
"""

ANSWER_HISTORY_SQL = f"""
WITH a AS (
  SELECT a.*, r.value FROM ({ANSWERS_SQL}) a
  JOIN (SELECT DISTINCT "partition", "offset", value FROM answer_feed) r USING ("partition", "offset")
), n AS (
  SELECT *, COUNT(*) OVER (PARTITION BY value) AS deliveries,
         row_number() OVER (PARTITION BY value ORDER BY broker_ts, "partition", "offset") AS k
  FROM a
)
SELECT "partition", "offset", deliveries,
       TRY_CAST(trim(NULLIF(split_part(student_id, '_', 2), '')) AS BIGINT) AS student_no,
       TRY_CAST(trim(NULLIF(split_part(question_id, '_', 2), '')) AS BIGINT) AS question_no,
       textbook_id, grade_id, subject_id, chapter_id, score, COALESCE(event_time, answer_ts) AS answered_at,
       CAST(timezone('UTC', COALESCE(event_time, answer_ts, broker_ts)) + INTERVAL 8 HOUR AS DATE) AS day
FROM n WHERE k = 1
"""

ANSWER_FEED_INGEST_SQL = f"SELECT * FROM ({ANSWERS_SQL})"


def answer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer records whose payload is not a JSON object, with their topic position."""
    return quarantined_records(distinct_records(read_table(spark, data_dir, "answer_feed")))


ANSWER_QUARANTINE_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp"
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM answer_feed)
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value::JSON) <> 'OBJECT'
"""
