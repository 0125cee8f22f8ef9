"""Stream jobs run over stored tables: take in everything there is, stop, and return the final table.

Each function streams the Parquet files of its tables through a job of
this package with a fresh output and
checkpoint folder.  To keep a job running or to resume it, call the job
itself with folders of its own.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.plans import orders, topics, users
from rivulet.session import run_folder
from rivulet.streaming import event_windows, histories, jobs, joins, order_reviews, outages, running
from rivulet.streaming.runner import all_batches, latest_snapshot, table_stream


def _run(spark: SparkSession, data_dir: str, job: Callable, *tables: str, files_at_once: int | None = 1000) -> str:
    """Run ``job`` over streams of ``tables`` until nothing is left; returns its output folder.

    A trigger takes in ``files_at_once`` files of each table, or all of them if that is None.
    """
    out = run_folder(spark, job.__name__)
    job(*[table_stream(spark, data_dir, t, files_at_once) for t in tables], out, f"{out}-checkpoint")
    return out


def _appended(spark: SparkSession, out: str, ddl: str) -> DataFrame:
    return all_batches(spark, out, StructType.fromDDL(ddl))


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live sales board after the last sale."""
    return jobs.read_board(spark, _run(spark, data_dir, jobs.sales_board_stream, "sale_ticks", files_at_once=None))


def answer_stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four live answer reports after the last answer."""
    return latest_snapshot(spark, _run(spark, data_dir, jobs.answer_report_stream, "answer_feed"))


def cumulative_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls of every station seen on the stream."""
    return latest_snapshot(spark, _run(spark, data_dir, jobs.station_count_stream, "topic_records"))


def page_status_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most successful pages after the last message."""
    return latest_snapshot(spark, _run(spark, data_dir, jobs.page_leaderboard_stream, "topic_records"))


def call_log_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call records forwarded to the output topic's folder."""
    out = _run(spark, data_dir, jobs.call_log_stream, "topic_records")
    return _appended(spark, out, "partition int, offset bigint, value string")


def page_status_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The successful page messages forwarded to the output topic's folder, re-encoded as JSON."""
    out = _run(spark, data_dir, jobs.page_status_stream, "topic_records")
    return _appended(
        spark, out, "partition int, offset bigint, user_id bigint, page_id bigint, status string, out_value string"
    )


def answer_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed answers taken in from the topic; undecodable records are in the quarantine table beside them."""
    return jobs.read_answers(spark, _run(spark, data_dir, jobs.answer_ingest_stream, "answer_feed"))


def answer_stream_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the answer stream, the records read and those quarantined."""
    out = _run(spark, data_dir, jobs.quarantine_count_stream, "answer_feed")
    return _appended(spark, out, "batch_id bigint, records bigint, quarantined bigint")


def broker_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text line per record of the answer topic."""
    out = _run(spark, data_dir, jobs.record_line_stream, "answer_feed")
    return _appended(spark, out, "topic string, partition int, offset bigint, line string")


def order_auto_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that got the default review because none came within five seconds.

    All stored reviews are taken in before the first deadline passes, so the
    result does not depend on how many files hold them.
    """
    out = _run(spark, data_dir, order_reviews.auto_review_stream, "timed_orders", "order_reviews", files_at_once=None)
    return order_reviews.read_auto_reviews(spark, out)


PRICED_ITEM_SCHEMA = (
    "goods_id string, goods_name string, goods_price decimal(18,2), item_id string, count decimal(10,0), "
    "total_money decimal(29,2), goods_event_ms bigint, item_event_ms bigint"
)


def goods_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items priced by the offers of the same five seconds; all stored rows are in before any is let go of."""
    out = _run(spark, data_dir, joins.goods_window_join_stream, "goods_offers", "order_items", files_at_once=None)
    return _appended(spark, out, f"window_start timestamp, {PRICED_ITEM_SCHEMA}")


def goods_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items priced by the offers around them; all stored rows are in before any is let go of."""
    out = _run(spark, data_dir, joins.goods_interval_join_stream, "goods_offers", "order_items", files_at_once=None)
    return _appended(spark, out, PRICED_ITEM_SCHEMA)


def _windows(spark: SparkSession, data_dir: str, job: event_windows.WindowJob) -> tuple[str, DataFrame]:
    """Run ``job`` over the stored orders, in one batch since their files need not be in order of arrival."""
    out = run_folder(spark, "order-windows")
    event_windows.window_stream(table_stream(spark, data_dir, "timed_orders", None), out, f"{out}-checkpoint", job)
    return out, event_windows.read_windows(spark, out, job, with_open=True)


def late_order_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money per user and window as last corrected, and the orders that came too late."""
    out, windows = _windows(spark, data_dir, event_windows.MONEY_WITH_LATE_ROWS)
    too_late = event_windows.read_too_late(spark, out, orders.orders(spark, data_dir).schema)
    return orders.windows_and_side(windows, too_late)


def user_order_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and money extremes per user and window, from SQL over the event-time view."""
    _, windows = _windows(spark, data_dir, event_windows.ORDER_STATS)
    return windows.withColumns({name: F.timestamp_millis(name) for name in ("window_start", "window_end")})


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the running total of money after every order."""
    out = _run(spark, data_dir, running.running_money_stream, "timed_orders", files_at_once=None)
    return _appended(spark, f"{out}/orders", "arrival_seq bigint, user_id bigint, money int, running_money bigint")


def count_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, money of each five consecutive orders."""
    out = _run(spark, data_dir, running.count_window_stream, "timed_orders", files_at_once=None)
    schema = "user_id bigint, window_no bigint, first_seq bigint, last_seq bigint, money_sum bigint"
    return _appended(spark, f"{out}/windows", schema)


def count_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, at every third order, the money of the last five."""
    job = functools.partial(running.count_window_stream, slide=3)
    out = _run(spark, data_dir, functools.update_wrapper(job, running.count_window_stream), "timed_orders", files_at_once=None)
    schema = "user_id bigint, fire_no bigint, last_seq bigint, rows bigint, money_sum bigint"
    return _appended(spark, f"{out}/windows", schema)


def retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retractions and insertions of the running count per event type."""
    out = _run(spark, data_dir, running.changelog_stream, "user_events", files_at_once=None)
    return _appended(spark, f"{out}/changes", "change_no bigint, is_add boolean, event_type string, count bigint")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every user, those still open at the end of the table included."""
    return histories.read_sessions(spark, _run(spark, data_dir, histories.session_stream, "user_events", files_at_once=None))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name and age each user had at any time."""
    out = _run(spark, data_dir, histories.profile_history_stream, "user_profiles", files_at_once=None)
    return histories.read_profile_history(spark, out)


def mistake_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student, the questions that they still get wrong."""
    return histories.read_mistake_book(spark, _run(spark, data_dir, histories.mistake_book_stream, "answer_feed"))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose calls failed several times in a row, outages still under way at the end included."""
    return outages.read_outages(spark, _run(spark, data_dir, outages.outage_stream, "topic_records", files_at_once=None))


def topic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which offsets of all topics have arrived."""
    streams = [table_stream(spark, data_dir, name).select(*topics.RANGE_INPUT) for name in topics.TOPIC_TABLES]
    out = run_folder(spark, "topic-coverage")
    histories.coverage_stream(functools.reduce(DataFrame.unionByName, streams), out, f"{out}-checkpoint")
    return histories.read_coverage(spark, out)


def user_event_enrichment(spark: SparkSession, data_dir: str, seconds: float = 5) -> DataFrame:
    """Events with the name and age that their user had, looked up in a table refreshed while the stream runs."""
    out = run_folder(spark, "enriched-events")
    with jobs.RefreshedTable(lambda: users.profiles(spark, data_dir), spark, seconds) as profiles:
        joins.event_enrichment_stream(table_stream(spark, data_dir, "user_events"), profiles, out, f"{out}-checkpoint")
    columns = users.enrich_events(users.events(spark, data_dir), users.profiles(spark, data_dir)).schema
    return all_batches(spark, f"{out}/events", columns)


def dimension_refresh(spark: SparkSession, data_dir: str, seconds: float = 5) -> DataFrame:
    """The user dimension after its first timed refresh."""
    dimension = jobs.RefreshedTable(lambda: users.current_profiles(users.profiles(spark, data_dir)), spark, seconds)
    with dimension:
        dimension.wait_for_refresh()
    return dimension.current()
