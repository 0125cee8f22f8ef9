"""Stream forms of the jobs: the same plans as the batch forms, run incrementally.

Each job takes a streaming DataFrame (see ``runner.table_stream``), an
output folder and a checkpoint folder of its own, and ``every`` to keep it
running (see ``runner.run_stream``).  Stateful results
(counts, leaderboards, day totals) are re-emitted whole every trigger;
row-level results are appended per batch.  Every batch is written to a
folder named by its batch id, so a batch replayed after a restart replaces
its own output and nothing is counted twice.
"""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.timefmt import LOCAL_OFFSET_SECONDS
from rivulet.operators.intervals import merge_ranges, outside_ranges, ranges_of
from rivulet.operators.relational import top_k
from rivulet.plans import answers as answer_plans
from rivulet.plans import recommend, sales, topics, words
from rivulet.session import run_folder
from rivulet.sources.broker import RECORD_ID, RECORD_SCHEMA, record_line
from rivulet.streaming.runner import (
    CarriedTable,
    DayTable,
    all_batches,
    batch_path,
    latest_snapshot,
    remove_folder,
    run_stream,
    snapshot_writer,
    table_stream,
    with_batch,
)

MONEY = "decimal(18,2)"


def distinct_stream_records(records: DataFrame) -> DataFrame:
    """Drop replayed copies of a record, however late or out of order records arrive.

    The state keeps the identity of every record, which is the price of losing
    none; choose the RocksDB state store for long streams.
    """
    return records.dropDuplicates(RECORD_ID)


# ---------------------------------------------------------------------------
# Cumulative counts, all keys every trigger


def word_count_stream(docs: DataFrame, out: str, checkpoint: str, every: float | None = None):
    """Cumulative word counts of a document stream.

    Each trigger writes only the words whose count changed, with their new
    totals (update mode), so a trigger costs what arrived rather than the
    whole vocabulary.  ``read_word_counts`` folds the batches back into one
    table: a word's count is the one from the newest batch that touched it.
    """
    counts = words.count_words(words.document_lines(docs))
    return run_stream(counts, checkpoint, snapshot_writer(out, with_batch), output_mode="update", every=every)


WORD_COUNT_SCHEMA = "word string, count bigint, batch_id bigint"


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current count of every word seen so far, from the per-batch updates under ``out``."""
    updates = all_batches(spark, out, spark.createDataFrame([], WORD_COUNT_SCHEMA).schema)
    return updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word-count stream over the documents table and return the counts after the last trigger."""
    out, checkpoint = run_folder(spark, "word-counts"), run_folder(spark, "word-counts-ckpt")
    word_count_stream(table_stream(spark, data_dir, "documents"), out, checkpoint)
    return read_word_counts(spark, out)


def station_count_stream(records: DataFrame, out: str, checkpoint: str, every: float | None = None):
    """Cumulative call count per station; every station seen so far is written every trigger."""
    calls = distinct_stream_records(records.where(F.col("topic") == topics.CALLS_TOPIC))
    counts = topics.calls_per_station(calls)
    return run_stream(counts, checkpoint, snapshot_writer(out), output_mode="complete", every=every)


def _ranked(key: str, order_desc: str, k: int):
    def rank(batch: DataFrame, _batch_id: int) -> DataFrame:
        return top_k(batch, k, [F.desc(order_desc), F.asc(key)])

    return rank


def page_leaderboard_stream(records: DataFrame, out: str, checkpoint: str, k: int = 10, every: float | None = None):
    """Ten most successful pages over all messages so far, re-ranked every trigger."""
    pages = distinct_stream_records(records.where(F.col("topic") == topics.PAGES_TOPIC))
    ok = topics.decode_pages(pages, keep_non_objects=False).where(
        (F.col("status") == "success") & F.col("page_id").isNotNull()
    )
    counts = ok.groupBy("page_id").agg(F.count(F.lit(1)).alias("hits"))
    rank = _ranked("page_id", "hits", k)

    def ranked(batch, batch_id):
        return rank(batch, batch_id).select("rank", "page_id", "hits")

    return run_stream(counts, checkpoint, snapshot_writer(out, ranked), output_mode="complete", every=every)


def answer_report_stream(records: DataFrame, out: str, checkpoint: str, k: int = 10, every: float | None = None):
    """The four answer reports, decoded and counted once and ranked anew every trigger."""
    totals = answer_plans.report_totals(answer_plans.decode_answers(distinct_stream_records(records)))

    def rank(batch: DataFrame, _batch_id: int) -> DataFrame:
        return answer_plans.ranked_reports(batch, k)

    return run_stream(totals, checkpoint, snapshot_writer(out, rank), output_mode="complete", every=every)


# ---------------------------------------------------------------------------
# Row-level ETL, appended per batch


def each_record_once(records: DataFrame, out: str, write: Callable[[DataFrame, int], None]):
    """A ``foreachBatch`` function that hands ``write`` only records that no batch before had.

    What has been read is kept as ranges of offsets per topic and partition, so
    it grows with the gaps between them and not with the records.
    """
    spark, source = records.sparkSession, ["topic", "partition"]
    seen = CarriedTable(spark, f"{out.rstrip('/')}-offsets", "topic string, partition int, first bigint, last bigint")

    def write_new(batch: DataFrame, batch_id: int) -> None:
        known = seen.before(batch_id)
        fresh = outside_ranges(batch.dropDuplicates(RECORD_ID), known, source, "offset").persist()
        try:
            write(fresh, batch_id)
            seen.save(merge_ranges(known.unionByName(ranges_of(fresh, source, "offset")), source), batch_id)
        finally:
            fresh.unpersist()

    return write_new


def call_log_stream(records: DataFrame, out: str, checkpoint: str, needle: str = "success", every: float | None = None):
    """Forward call records whose raw value contains ``needle``; payload unchanged."""
    calls = records.where(F.col("topic") == topics.CALLS_TOPIC)
    write = snapshot_writer(out, lambda batch, _id: topics.calls_with_text(batch, needle))
    return run_stream(calls, checkpoint, each_record_once(records, out, write), every=every)


def page_status_stream(records: DataFrame, out: str, checkpoint: str, every: float | None = None):
    """Decode page-status messages, keep exact 'success' ones and encode them as JSON."""

    def decode(batch: DataFrame, _batch_id: int) -> DataFrame:
        return topics.successful_pages(topics.decode_pages(batch, keep_non_objects=False))

    pages = records.where(F.col("topic") == topics.PAGES_TOPIC)
    return run_stream(pages, checkpoint, each_record_once(records, out, snapshot_writer(out, decode)), every=every)


def _write_both(main: str, aside: str, split: Callable[[DataFrame], tuple[DataFrame, DataFrame]]):
    """A ``foreachBatch`` function writing the two parts of each batch to two tables."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for part, folder in zip(split(batch), (main, aside)):
                part.write.mode("overwrite").parquet(batch_path(folder, batch_id))
        finally:
            batch.unpersist()

    return write


def answer_ingest_stream(records: DataFrame, out: str, checkpoint: str, every: float | None = None):
    """Typed answers (``out/answers``) and, with their offsets, the records that are no JSON object (``out/quarantine``)."""

    def split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        answers = answer_plans.decode_answers(batch).select(*answer_plans.ANSWER_COLUMNS)
        return answers, answer_plans.quarantined_records(batch)

    write = _write_both(f"{out}/answers", f"{out}/quarantine", split)
    return run_stream(records, checkpoint, each_record_once(records, out, write), every=every)


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    empty = answer_plans.decode_answers(spark.createDataFrame([], RECORD_SCHEMA))
    return all_batches(spark, f"{out}/answers", empty.select(*answer_plans.ANSWER_COLUMNS).schema)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return all_batches(spark, f"{out}/quarantine", RECORD_SCHEMA)


def quarantine_count_stream(records: DataFrame, out: str, checkpoint: str, every: float | None = None):
    """Per micro-batch, the records it brought and how many of them are no JSON object."""

    def count(batch: DataFrame, batch_id: int) -> DataFrame:
        decodable = F.coalesce(answer_plans.is_json_object("value"), F.lit(False))
        counts = batch.agg(F.count(F.lit(1)).alias("records"), F.count_if(~decodable).alias("quarantined"))
        return with_batch(counts, batch_id).select("batch_id", "records", "quarantined").where(F.col("records") > 0)

    return run_stream(records, checkpoint, each_record_once(records, out, snapshot_writer(out, count)), every=every)


def record_line_stream(records: DataFrame, out: str, checkpoint: str, every: float | None = None):
    """Each record as one line of text, once, resuming after the last record written."""
    return run_stream(record_line(records), checkpoint, snapshot_writer(out), every=every)


# ---------------------------------------------------------------------------
# Dimension table


class RefreshedTable:
    """A table that is computed anew every ``seconds`` and replaced as a whole.

    Each refresh writes a new snapshot, so readers of the last one are not
    disturbed and rows that left the source disappear.  Snapshots go once two
    newer ones exist and nobody has them pinned.  Use it as a context manager: it
    refreshes on entry, then on a timer until exit.
    """

    def __init__(self, load: Callable[[], DataFrame], spark: SparkSession, seconds: float = 5):
        self.load, self.spark, self.seconds = load, spark, seconds
        self.folder = run_folder(spark, "refreshed-table")
        self.refreshes = 0
        self._kept: list[str] = []
        self._pins: list[str] = []
        self._changed = threading.Condition()

    def refresh(self) -> None:
        path = batch_path(self.folder, self.refreshes)
        self.load().write.parquet(path)
        with self._changed:
            self._kept.append(path)
            for old in [p for p in self._kept[:-2] if p not in self._pins]:
                remove_folder(self.spark, old)
                self._kept.remove(old)
            self.refreshes += 1
            self._changed.notify_all()

    def current(self) -> DataFrame:
        """The rows of the last finished refresh."""
        return self.spark.read.parquet(self._kept[-1])

    @contextlib.contextmanager
    def pinned(self, path: str | None = None) -> Iterator[str]:
        """Keep a snapshot, by default the newest, while the block runs; gives its path."""
        with self._changed:
            path = path or self._kept[-1]
            self._pins.append(path)
        try:
            yield path
        finally:
            with self._changed:
                self._pins.remove(path)

    def wait_for_refresh(self) -> None:
        """Block until the timer has refreshed the table once more, or raise what stopped it."""
        seen = self.refreshes
        with self._changed:
            while self.refreshes == seen:
                self._changed.wait(timeout=1)
                if self._timer.exception() is not None:
                    raise self._timer.exception()

    def __enter__(self) -> "RefreshedTable":
        self.refresh()
        clock = self.spark.readStream.format("rate").load()
        self._timer = run_stream(clock, f"{self.folder}-clock", lambda _ticks, _id: self.refresh(), every=self.seconds)
        return self

    def __exit__(self, *_error) -> None:
        self._timer.stop()


# ---------------------------------------------------------------------------
# Live sales board


def _local_day_window() -> F.Column:
    start = f"{(24 * 3600 - LOCAL_OFFSET_SECONDS) // 3600} hours"
    return F.window("sold_at", "1 day", "1 day", start)


DAY_TOTAL_SCHEMA = f"day date, category string, category_total {MONEY}"
BOARD_SCHEMA = f"day date, rank int, category string, category_total {MONEY}, day_total {MONEY}"


def _closed_days(spark: SparkSession, out: str) -> DayTable:
    return DayTable(spark, f"{out}/closed", f"category string, category_total {MONEY}")


def sales_board_stream(
    ticks: DataFrame, out: str, checkpoint: str, k: int = 3, delay: str = "2 hours", every: float | None = None
):
    """Day-to-date category totals, ranked every trigger: the top ``k`` categories of each open day and its total.

    A job that is kept running publishes a board ``every`` so many seconds,
    whether or not there were sales.  A sale counts once in its own day if it
    comes at most ``delay`` late.  The stream forgets a day and its sales after
    that; the day's totals are put aside (``out/closed``) once the day after it
    is over too, so what is merged and ranked each time does not grow.
    """
    spark = ticks.sparkSession
    if every is not None:
        beat = spark.readStream.format("rate").load().select(F.lit(None).cast("string").alias("category"))
        ticks = ticks.unionByName(beat, allowMissingColumns=True)
    valid = sales.valid_sales(ticks).withWatermark("sold_at", delay).dropDuplicatesWithinWatermark(["sale_id"])
    sums = valid.groupBy(_local_day_window().alias("w"), "category").agg(F.sum("amount").alias("category_total"))
    updates = sums.select(
        F.to_date(F.from_utc_timestamp(F.col("w.start"), "+08:00")).alias("day"),
        "category",
        F.col("category_total").cast(MONEY).alias("category_total"),
    )
    totals, closed = CarriedTable(spark, f"{out}/totals", DAY_TOTAL_SCHEMA), _closed_days(spark, out)
    board = CarriedTable(spark, f"{out}/board", BOARD_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            unchanged = totals.before(batch_id).join(batch, ["day", "category"], "left_anti")
            merged = unchanged.unionByName(batch).persist()
            newest = merged.agg(F.max("day")).first()[0]
            is_open = F.col("day") >= F.date_sub(F.lit(newest), 1)
            if newest is not None:
                closed.write(merged.where(~is_open).withColumn("day", F.unix_date("day")), batch_id)
            totals.save(merged.where(is_open), batch_id)
            board.save(sales.board(merged.where(is_open), k), batch_id)
            merged.unpersist()
        finally:
            batch.unpersist()

    return run_stream(updates, checkpoint, merge, output_mode="update", every=every)


def read_board(spark: SparkSession, out: str, k: int = 3) -> DataFrame:
    """The board of all days so far, closed ones included."""
    closed = _closed_days(spark, out).read().groupBy(F.date_from_unix_date("day").alias("day"), "category")
    closed = closed.agg(F.max_by("category_total", "batch").alias("category_total"))
    current = CarriedTable(spark, f"{out}/totals", DAY_TOTAL_SCHEMA).latest()
    return sales.board(closed.join(current, ["day", "category"], "left_anti").unionByName(current), k)


# ---------------------------------------------------------------------------
# Recommendations for answering students

_MODEL_CACHE: dict[str, tuple[int, recommend.CenteredModel]] = {}
_MODEL_LOCK = threading.Lock()


def _current_model(spark: SparkSession, registry: str):
    """The published model, reloaded only when the registry's version changes."""
    row = recommend.current_version(spark, registry)
    if row is None:
        return None
    with _MODEL_LOCK:
        cached = _MODEL_CACHE.get(registry)
        if cached is None or cached[0] != row["version"]:
            cached = (row["version"], recommend.CenteredModel.load(spark, row["path"]))
            _MODEL_CACHE[registry] = cached
    return cached[1]


def recommendations_text(recs: DataFrame) -> DataFrame:
    """(student_id, 'question_<id>,...') with the best question first."""
    ordered = F.array_sort(
        "recommendations", lambda a, b: F.when(a["rating"] > b["rating"], -1).when(a["rating"] < b["rating"], 1).otherwise(0)
    )
    labels = F.array_join(F.transform(ordered, lambda r: F.concat(F.lit("question_"), r["question_id"].cast("string"))), ",")
    return recs.select("student_id", labels.alias("recommendations"))


def recommend_answers(answers: DataFrame, model: recommend.CenteredModel, k: int = 10) -> DataFrame:
    """Each answer of a student the model knows, with that student's ``k`` recommended questions."""
    keyed = answers.withColumn("student_no", answer_plans.numeric_suffix("student_id"))
    students = keyed.select(F.col("student_no").alias("student_id")).where(F.col("student_id").isNotNull())
    recs = recommendations_text(recommend.recommend_for(model, students, k)).withColumnRenamed("student_id", "student_no")
    joined = keyed.join(recs, "student_no", "inner")
    return joined.select("partition", "offset", "student_id", "question_id", "score", "answer_time", "recommendations")


def recommendation_stream(records: DataFrame, registry: str, out: str, checkpoint: str, k: int = 10, every: float | None = None):
    """Per micro-batch: decode answers, recommend with the current model, append to ``out``."""
    spark = records.sparkSession
    decoded = answer_plans.decode_answers(distinct_stream_records(records))

    def write(batch: DataFrame, batch_id: int) -> None:
        model = _current_model(spark, registry)
        if model is None:
            return
        recommend_answers(batch, model, k).write.mode("overwrite").parquet(batch_path(out, batch_id))

    return run_stream(decoded, checkpoint, write, output_mode="append", every=every)


RECOMMENDED_ANSWER_SCHEMA = (
    "partition int, offset bigint, student_id string, question_id string, score int, "
    "answer_time string, recommendations string"
)


def answer_recommendation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a model, then run the answer stream through it and read the appended table."""
    registry = run_folder(spark, "model-registry")
    recommend.train_and_publish(spark, data_dir, registry)
    out, checkpoint = run_folder(spark, "recommended-answers"), run_folder(spark, "recommended-answers-ckpt")
    recommendation_stream(table_stream(spark, data_dir, "answer_feed"), registry, out, checkpoint)
    return all_batches(spark, out, spark.createDataFrame([], RECOMMENDED_ANSWER_SCHEMA).schema)
