"""Stream forms equal their batch forms, across micro-batch boundaries and a restart."""

from __future__ import annotations

import datetime as dt
import functools
import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import duck_for, duck_rows, spark_rows
from rivulet.plans import answers, goods, sales, topics, users, words
from rivulet.plans import orders as order_plans
from rivulet.sources.broker import RECORD_SCHEMA
from rivulet.streaming import event_windows, histories, jobs, joins, live, order_reviews, outages, running
from rivulet.streaming.runner import folder_stream, latest_snapshot, run_stream, snapshot_writer, table_stream
from rivulet.tables import read_table


def _split_into_files(df, folder, order_col, parts):
    """Land ``df`` in ``folder`` as ``parts`` files written one after another in ``order_col`` order."""
    key = F.col(order_col)
    if df.schema[order_col].dataType.typeName() == "timestamp":
        key = F.unix_micros(key)
    cuts = df.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)], 100000)).first()[0]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(key > lo)
        if hi is not None:
            part = part.where(key <= hi)
        part.coalesce(1).write.mode("append").parquet(folder)


def _halves(df, order_col):
    """The rows up to the median of ``order_col`` and the rows after it."""
    key = F.col(order_col)
    if df.schema[order_col].dataType.typeName() == "timestamp":
        key = F.unix_micros(key)
    mid = df.agg(F.median(key)).first()[0]
    return df.where(key <= mid), df.where(key > mid)


@pytest.fixture()
def run_dir(tmp_path):
    return str(tmp_path)


def test_word_count_stream_survives_restart(spark, sf001, run_dir):
    docs = read_table(spark, sf001, "documents")
    first, second = _halves(docs, "doc_id")
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    _split_into_files(first, src, "doc_id", 2)
    jobs.word_count_stream(folder_stream(spark, src, docs.schema), out, ckpt)
    _split_into_files(second, src, "doc_id", 2)
    jobs.word_count_stream(folder_stream(spark, src, docs.schema), out, ckpt)
    got = jobs.read_word_counts(spark, out)
    assert spark_rows(got) == spark_rows(words.word_count(spark, sf001))


def test_station_counts_keep_every_station(spark, sf001, run_dir):
    recs = read_table(spark, sf001, "topic_records")
    first, second = _halves(recs, "timestamp")
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    _split_into_files(first, src, "timestamp", 2)
    jobs.station_count_stream(folder_stream(spark, src, recs.schema), out, ckpt)
    _split_into_files(second, src, "timestamp", 2)
    jobs.station_count_stream(folder_stream(spark, src, recs.schema), out, ckpt)
    assert spark_rows(latest_snapshot(spark, out)) == spark_rows(topics.cumulative_state(spark, sf001))


def test_call_log_stream_writes_each_record_once(spark, sf001, run_dir):
    recs = read_table(spark, sf001, "topic_records")
    first, second = _halves(recs, "timestamp")
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    _split_into_files(first, src, "timestamp", 2)
    jobs.call_log_stream(folder_stream(spark, src, recs.schema), out, ckpt)
    _split_into_files(second, src, "timestamp", 2)
    jobs.call_log_stream(folder_stream(spark, src, recs.schema), out, ckpt)
    got = spark.read.parquet(out).select("partition", "offset", "value")
    assert spark_rows(got) == spark_rows(topics.call_log_etl(spark, sf001))


def test_page_leaderboard_stream(spark, sf001, run_dir):
    recs = read_table(spark, sf001, "topic_records")
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    _split_into_files(recs, src, "timestamp", 3)
    jobs.page_leaderboard_stream(folder_stream(spark, src, recs.schema), out, ckpt)
    assert spark_rows(latest_snapshot(spark, out)) == spark_rows(topics.page_status_leaderboard(spark, sf001))


def test_answer_report_stream(spark, sf001, run_dir):
    recs = read_table(spark, sf001, "answer_feed")
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    _split_into_files(recs, src, "timestamp", 3)
    jobs.answer_report_stream(folder_stream(spark, src, recs.schema), out, ckpt)
    got = latest_snapshot(spark, out)
    assert spark_rows(got) == spark_rows(answers.answer_stream_reports(spark, sf001))


def test_sales_board_stream_matches_batch(spark, sf001, run_dir):
    ticks = read_table(spark, sf001, "sale_ticks")
    first, second = _halves(ticks, "sold_at")
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    _split_into_files(first, src, "sold_at", 2)
    jobs.sales_board_stream(folder_stream(spark, src, ticks.schema), out, ckpt)
    _split_into_files(second, src, "sold_at", 2)
    jobs.sales_board_stream(folder_stream(spark, src, ticks.schema), out, ckpt)
    got = jobs.read_board(spark, out)
    assert spark_rows(got) == spark_rows(sales.sales_dashboard(spark, sf001))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_word_count_equals_batch(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert spark_rows(jobs.stream_word_count(spark, data_dir)) == spark_rows(words.word_count(spark, data_dir))


def _time_slices(spark, folder_by_table, cuts):
    """Land, for each time range between ``cuts``, the matching rows of every table in its folder."""
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        for df, col, folder in folder_by_table:
            part = df
            if lo is not None:
                part = part.where(F.col(col) > lo)
            if hi is not None:
                part = part.where(F.col(col) <= hi)
            part.coalesce(1).write.mode("append").parquet(folder)
        yield


def test_auto_review_stream_matches_batch(spark, sf001, run_dir):
    from rivulet.plans import orders
    orders_df, reviews_df = orders.orders(spark, sf001), orders.reviews(spark, sf001)
    cuts = orders_df.agg(F.percentile_approx("event_ms", [0.3, 0.6], 100000)).first()[0]
    osrc, rsrc, out, ckpt = (os.path.join(run_dir, n) for n in ("orders", "reviews", "out", "ckpt"))
    tables = [(orders_df, "event_ms", osrc), (reviews_df, "review_ms", rsrc)]
    for _ in _time_slices(spark, tables, cuts):
        order_reviews.auto_review_stream(
            folder_stream(spark, osrc, orders_df.schema, None),
            folder_stream(spark, rsrc, reviews_df.schema, None),
            out,
            ckpt,
        )
    got = order_reviews.read_auto_reviews(spark, out)
    assert got.count() > 0
    assert spark_rows(got) == spark_rows(orders.order_auto_review(spark, sf001))


def test_late_orders_are_reviewed_once(spark, run_dir):
    """Orders made up for the test: ``late`` arrives after its deadline, and each order arrives twice."""
    osrc, rsrc, out, ckpt = (os.path.join(run_dir, n) for n in ("orders", "reviews", "out", "ckpt"))
    order_schema, review_schema = "order_id string, user_id bigint, event_ms bigint", "order_id string, review_ms bigint"
    arrivals = [
        ([("a", 1, 1_000), ("rated", 2, 1_500)], [("rated", 2_000), ("late-rated", 3_000)]),
        ([("b", 1, 60_000)], [("nobody", 5)]),
        ([("late", 3, 2_000), ("late-rated", 4, 2_500), ("a", 1, 1_000), ("rated", 2, 1_500)], []),
        ([("late", 3, 2_000), ("c", None, 90_000)], []),
    ]
    for order_rows, review_rows in arrivals:
        spark.createDataFrame(order_rows, order_schema).coalesce(1).write.mode("append").parquet(osrc)
        spark.createDataFrame(review_rows, review_schema).coalesce(1).write.mode("append").parquet(rsrc)
        orders = folder_stream(spark, osrc, spark.read.parquet(osrc).schema, None)
        reviews = folder_stream(spark, rsrc, spark.read.parquet(rsrc).schema, None)
        order_reviews.auto_review_stream(orders, reviews, out, ckpt)
    got = order_reviews.read_auto_reviews(spark, out)
    assert sorted((r.order_id, r.due_ms) for r in got.collect()) == [("a", 6_000), ("b", 65_000), ("late", 7_000)]


def test_default_reviews_keep_large_ids_and_forget_settled_orders(spark, run_dir):
    """Orders made up for the test, with user ids that floating-point numbers cannot hold."""
    osrc, rsrc, out, ckpt = (os.path.join(run_dir, n) for n in ("orders", "reviews", "out", "ckpt"))
    big = 2**53 + 1
    rows = [(f"o{i}", big + i, 1_000 * i) for i in range(40)]
    spark.createDataFrame([("o0", 10)], "order_id string, review_ms bigint").write.parquet(rsrc)
    for part in (rows[:20], rows[20:], rows[10:12]):
        spark.createDataFrame(part, "order_id string, user_id bigint, event_ms bigint").coalesce(1).write.mode("append").parquet(osrc)
        streams = [folder_stream(spark, f, spark.read.parquet(f).schema, None) for f in (osrc, rsrc)]
        order_reviews.auto_review_stream(*streams, out, ckpt)
    found = order_reviews.read_auto_reviews(spark, out).orderBy("created_ms").collect()
    assert [(r["order_id"], r["user_id"]) for r in found] == [(o, u) for o, u, _ in rows[1:35]]
    assert latest_snapshot(spark, f"{out}/waiting").count() == 5


def test_stored_reviews_count_however_many_files_hold_them(spark, tmp_path):
    """Orders and reviews made up for the test: the only timely review lies in the newest of 2,100 files."""
    orders = [("rated", 1, 1_000), ("unrated", 2, 1_000), ("newest", 3, 60_000)]
    pq.write_table(
        pa.table(dict(zip(("order_id", "user_id", "event_ms"), map(list, zip(*orders))))), tmp_path / "timed_orders.parquet"
    )
    reviews = tmp_path / "order_reviews.parquet"
    reviews.mkdir()
    for i in range(2_100):
        order_id = "rated" if i == 2_099 else "nobody"
        path = reviews / f"part-{i:05d}.parquet"
        pq.write_table(pa.table({"order_id": [order_id], "review_ms": [2_000]}), path)
        os.utime(path, (1_700_000_000 + i,) * 2)
    found = live.order_auto_review(spark, str(tmp_path)).collect()
    assert [(r.order_id, r.due_ms) for r in found] == [("unrated", 6_000)]


def test_quarantine_counts_survive_restart(spark, sf001, run_dir):
    recs = read_table(spark, sf001, "answer_feed")
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    for part in _halves(recs, "timestamp"):
        _split_into_files(part, src, "timestamp", 2)
        jobs.quarantine_count_stream(folder_stream(spark, src, recs.schema), out, ckpt)
    counts = spark.read.parquet(out).select("batch_id", "records", "quarantined").collect()
    assert len({r.batch_id for r in counts}) == len(counts) > 1
    assert sum(r.quarantined for r in counts) == answers.answer_quarantine(spark, sf001).count()
    assert sum(r.records for r in counts) == recs.dropDuplicates(["topic", "partition", "offset"]).count()


def test_ingest_keeps_undecodable_records_aside(spark, sf001, run_dir):
    recs = read_table(spark, sf001, "answer_feed")
    jobs.answer_ingest_stream(table_stream(spark, sf001, "answer_feed"), f"{run_dir}/out", f"{run_dir}/ckpt")
    aside = jobs.read_quarantine(spark, f"{run_dir}/out")
    assert spark_rows(aside.select(*recs.columns)) == spark_rows(answers.answer_quarantine(spark, sf001).select(*recs.columns))
    # What has been read is a few ranges of offsets, not a row per record.
    assert latest_snapshot(spark, f"{run_dir}/out-offsets").count() < recs.count() / 50


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_dimension(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = live.dimension_refresh(spark, data_dir, seconds=1)
    assert spark_rows(got) == duck_rows(duck_for(data_dir), users.CURRENT_PROFILES_SQL)


@pytest.mark.parametrize("name", ["goods_window_join", "goods_interval_join"])
def test_stream_joins_span_batches_and_let_go_of_old_rows(spark, sf001, run_dir, name):
    offers, items = goods.offers(spark, sf001), goods.items(spark, sf001)
    cuts = offers.agg(F.percentile_approx("event_ms", [0.25, 0.5, 0.75], 100000)).first()[0]
    osrc, isrc, out, ckpt = (os.path.join(run_dir, n) for n in ("offers", "items", "out", "ckpt"))
    held = []
    for _ in _time_slices(spark, [(offers, "event_ms", osrc), (items, "event_ms", isrc)], cuts):
        streams = (folder_stream(spark, osrc, offers.schema), folder_stream(spark, isrc, items.schema))
        query = getattr(joins, f"{name}_stream")(*streams, out, ckpt, delay="5 seconds")
        held.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    want = getattr(goods, name)(spark, sf001)
    assert spark_rows(spark.read.parquet(out).select(*want.columns)) == spark_rows(want)
    # The watermark follows one batch behind, so of four quarters the last two are still held.
    assert held[-1] < 0.55 * (offers.count() + items.count())


def _arrivals(spark, orders, folder, parts):
    """Land orders in ``folder`` in order of arrival, yielding after each part."""
    numbered = orders.withColumn("_part", F.ntile(parts).over(Window.orderBy("arrival_seq"))).persist()
    for part in range(1, parts + 1):
        numbered.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(folder)
        yield


def test_late_orders_correct_windows_across_batches_and_restarts(spark, sf001, run_dir):
    orders = order_plans.orders(spark, sf001)
    job = event_windows.MONEY_WITH_LATE_ROWS
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    for _ in _arrivals(spark, orders, src, 5):
        event_windows.window_stream(folder_stream(spark, src, orders.schema), out, ckpt, job)
    windows = event_windows.read_windows(spark, out, job, with_open=True)
    got = order_plans.windows_and_side(windows, event_windows.read_too_late(spark, out, orders.schema))
    assert spark_rows(got) == spark_rows(order_plans.late_order_window_sums(spark, sf001))
    open_windows = spark.read.parquet(f"{out}/open").groupBy("batch").count().orderBy("batch").collect()
    assert open_windows[-1]["count"] < windows.count() / 10


def test_a_window_is_published_corrected_and_let_go_of(spark, run_dir):
    """Orders made up for the test; the window from 0 to 5 s ends at 8 s and takes corrections until 11 s."""
    job = event_windows.MONEY_WITH_LATE_ROWS
    schema = "arrival_seq bigint, order_id string, user_id bigint, money int, event_ms bigint"
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    arrivals = [[(1, "a", 7, 5, 1_000)], [(2, "b", 8, 1, 8_000)], [(3, "c", 7, 6, 2_000)], [(4, "d", 8, 1, 11_000)], [(5, "e", 7, 9, 3_000)]]
    published = []
    for rows in arrivals:
        frame = spark.createDataFrame(rows, schema)
        frame.coalesce(1).write.mode("append").parquet(src)
        event_windows.window_stream(folder_stream(spark, src, frame.schema), out, ckpt, job)
        found = event_windows.read_windows(spark, out, job).where("user_id = 7").collect()
        published.append([(r["money_sum"], r["orders"], r["late_counted"]) for r in found])
    assert published == [[], [(5, 1, 0)], [(11, 2, 1)], [(11, 2, 1)], [(11, 2, 1)]]
    assert [r["order_id"] for r in event_windows.read_too_late(spark, out, frame.schema).collect()] == ["e"]


def test_a_repeated_batch_sees_the_profiles_it_saw_first(spark, run_dir):
    """Profiles and events made up for the test."""
    names = iter(["old", "new"])
    dimension = "user_id string, user_name string, user_age int, updated_at timestamp"
    long_ago, now = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    table = jobs.RefreshedTable(lambda: spark.createDataFrame([("u", next(names), 1, long_ago)], dimension), spark)
    events = spark.createDataFrame(
        [("u", None, "view", 1, now)], "user_id string, event_time string, event_type string, product_id int, received_at timestamp"
    )
    events.write.parquet(f"{run_dir}/src")
    for attempt in range(2):
        table.refresh()
        # A new checkpoint makes the stream repeat batch 0.
        stream = folder_stream(spark, f"{run_dir}/src", events.schema)
        joins.event_enrichment_stream(stream, table, f"{run_dir}/out", f"{run_dir}/ckpt{attempt}")
        assert [r["user_name"] for r in spark.read.parquet(f"{run_dir}/out/events").collect()] == ["old"]


def test_refreshed_table_keeps_two_snapshots_and_pinned_ones(spark):
    table = jobs.RefreshedTable(lambda: spark.range(1), spark)
    table.refresh()
    with table.pinned() as first:
        for _ in range(3):
            table.refresh()
        assert spark.read.parquet(first).count() == 1
        assert len(os.listdir(table.folder.removeprefix("file:"))) == 3
    table.refresh()
    assert len(os.listdir(table.folder.removeprefix("file:"))) == 2


def test_a_running_job_stops_and_resumes(spark, sf001, run_dir):
    records = read_table(spark, sf001, "topic_records")
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    for part in _halves(records, "timestamp"):
        part.coalesce(1).write.mode("append").parquet(src)
        query = jobs.call_log_stream(folder_stream(spark, src, records.schema), out, ckpt, every=0.2)
        assert query.isActive
        query.processAllAvailable()
        query.stop()
    got = spark.read.parquet(out).select("partition", "offset", "value")
    assert spark_rows(got) == spark_rows(topics.call_log_etl(spark, sf001))


def test_sales_board_is_published_without_sales_and_closes_days(spark, run_dir):
    """Sales made up for the test, one a day; the second day has its sale delivered twice."""
    schema = "sale_id bigint, category string, price double, sold_at timestamp"
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    day = lambda n: dt.datetime(2026, 11, 10 + n, 3)
    for rows in ([(1, "a", 1.5, day(0))], [(2, "a", 2.0, day(1)), (2, "a", 2.0, day(1))], [(3, "b", 4.0, day(2))], [(4, "b", 8.0, day(3))]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        jobs.sales_board_stream(folder_stream(spark, src, spark.createDataFrame([], schema).schema), out, ckpt)
    found = jobs.read_board(spark, out).orderBy("day").collect()
    assert [(r["category"], float(r["day_total"])) for r in found] == [("a", 1.5), ("a", 2.0), ("b", 4.0), ("b", 8.0)]
    board = latest_snapshot(spark, f"{out}/board")
    assert board.count() == 2

    live_out = f"{run_dir}/live"
    ticks = folder_stream(spark, src, spark.createDataFrame([], schema).schema, None)
    query = jobs.sales_board_stream(ticks, live_out, f"{run_dir}/live-ckpt", every=1)
    try:
        boards = set()
        for _ in range(600):
            boards.update(path.name for path in Path(live_out).glob("board/batch=*"))
            if len(boards) >= 4:
                break
            time.sleep(0.1)
    finally:
        query.stop()
    assert len(boards) >= 4
    assert spark_rows(jobs.read_board(spark, live_out)) == spark_rows(jobs.read_board(spark, out))


@pytest.mark.parametrize(
    "job,folder,order,batch_form",
    [
        (running.running_money_stream, "orders", "arrival_seq", order_plans.running_sum),
        (running.count_window_stream, "windows", "arrival_seq", order_plans.count_window_tumbling),
        (functools.partial(running.count_window_stream, slide=3), "windows", "arrival_seq", order_plans.count_window_sliding),
        (running.changelog_stream, "changes", "change_no", users.retract_changelog),
    ],
    ids=["running_sum", "count_window_tumbling", "count_window_sliding", "retract_changelog"],
)
def test_running_results_do_not_depend_on_batches_and_restarts(spark, sf001, run_dir, job, folder, order, batch_form):
    rows = order_plans.orders(spark, sf001)
    if order == "change_no":
        rows = users.events(spark, sf001)
        position = F.row_number().over(Window.orderBy(*[F.asc_nulls_first(c) for c in users.CHANGE_ORDER]))
        rows = rows.withColumn("arrival_seq", position)
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    for _ in _arrivals(spark, rows, src, 4):
        job(folder_stream(spark, src, rows.schema), out, ckpt)
    want = batch_form(spark, sf001)
    assert spark_rows(spark.read.parquet(f"{out}/{folder}").select(*want.columns)) == spark_rows(want)


@pytest.mark.parametrize(
    "table,time,job,read,batch_form",
    [
        ("user_events", "received_at", histories.session_stream, histories.read_sessions, users.user_sessions),
        ("user_profiles", "updated_at", histories.profile_history_stream, histories.read_profile_history, users.user_profile_history),
        ("topic_records", "timestamp", outages.outage_stream, outages.read_outages, topics.station_outages),
    ],
)
def test_kept_tables_do_not_depend_on_batches_and_restarts(spark, sf001, run_dir, table, time, job, read, batch_form):
    rows = read_table(spark, sf001, table)
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    for part in _halves(rows, time):
        _split_into_files(part, src, time, 2)
        job(folder_stream(spark, src, rows.schema), out, ckpt)
    assert spark_rows(read(spark, out)) == spark_rows(batch_form(spark, sf001))


def test_a_missing_record_joins_its_neighbours_when_it_arrives(spark, run_dir):
    """Records made up for the test."""
    schema = "topic string, partition int, offset bigint, timestamp timestamp"
    at = lambda n: dt.datetime(2026, 1, 1, 0, n)
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    found = []
    for offsets in ([1, 2, 4, 4, 9], [3, 2], [10]):
        rows = spark.createDataFrame([("t", 0, n, at(n)) for n in offsets], schema)
        rows.coalesce(1).write.mode("append").parquet(src)
        histories.coverage_stream(folder_stream(spark, src, rows.schema), out, ckpt)
        ranges = histories.read_coverage(spark, out).orderBy("first_offset").collect()
        found.append([(r["first_offset"], r["last_offset"], r["records"], r["repeats"]) for r in ranges])
    assert found == [[(1, 2, 2, 0), (4, 4, 1, 1), (9, 9, 1, 0)], [(1, 4, 4, 2), (9, 9, 1, 0)], [(1, 4, 4, 2), (9, 10, 2, 0)]]


def test_visits_end_only_after_more_than_the_pause(spark, run_dir):
    """Events made up for the test: pauses of exactly and of just over half an hour."""
    at = lambda minutes, seconds=0: dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minutes, seconds=seconds)
    times = [("u", at(0)), ("u", at(30)), ("u", at(60, 1)), ("v", at(61)), ("v", at(200))]
    rows = spark.createDataFrame([(u, None, "view", 1, t) for u, t in times], histories.EVENT_SCHEMA)
    rows.coalesce(1).write.parquet(f"{run_dir}/src")
    histories.session_stream(folder_stream(spark, f"{run_dir}/src", rows.schema), f"{run_dir}/out", f"{run_dir}/ckpt")
    ended = spark.read.parquet(f"{run_dir}/out/sessions").orderBy("session_start").collect()
    assert [(r["user_id"], r["events"]) for r in ended] == [("u", 2), ("u", 1), ("v", 1)]
    assert histories.read_sessions(spark, f"{run_dir}/out").count() == 4


def test_later_arrivals_never_get_an_earlier_stamp(spark, sf001, run_dir):
    items = goods.items(spark, sf001).select("item_id", "goods_id", "count", "event_ms")
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    started = dt.datetime.now(dt.timezone.utc).timestamp()
    for part in _halves(items, "event_ms"):
        part.coalesce(1).write.mode("append").parquet(src)
        stamped = goods.stamp_ingestion(folder_stream(spark, src, items.schema))
        run_stream(stamped, ckpt, snapshot_writer(out))
    found = spark.read.parquet(out)
    assert spark_rows(found.select(*items.columns)) == spark_rows(items)
    stamp = F.unix_micros("ingest_ts") / 1e6
    first, second = found.groupBy("batch").agg(F.min(stamp), F.max(stamp)).orderBy("batch").collect()
    assert started - 1 <= first[1] <= first[2] <= second[1] <= second[2] <= dt.datetime.now(dt.timezone.utc).timestamp()


def test_an_outage_is_reported_before_it_ends_and_completed_once(spark, run_dir):
    """Call records made up for the test: the fourth comes late, the second is sent again in every batch."""
    at = lambda minute: dt.datetime(2026, 1, 1, 1, minute)
    call = lambda n, status, station="s": ("station_calls", 0, n, None, f"{station},1,2,{status},5,0", at(n))
    src, out, ckpt = (os.path.join(run_dir, n) for n in ("src", "out", "ckpt"))
    batches = [
        [call(0, "success"), *[call(n, "busy") for n in (1, 2, 3, 5)], call(6, "busy", "t")],
        [call(2, "busy"), call(4, "Success")],
        [call(2, "busy"), call(30, "fail")],
        [call(2, "busy"), call(31, "success"), ("station_calls", 0, 32, None, "s,no call", at(32))],
        [call(50, "success"), call(7, "success")],
    ]
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        outages.outage_stream(folder_stream(spark, src, RECORD_SCHEMA), out, ckpt)
        seen.append([(r["offset"], r["station_id"], r["failed_calls"], r["recovered_at"]) for r in outages.read_outages(spark, out).collect()])
    ended = [(1, "s", 6, at(31))]
    assert seen == [[], [(1, "s", 5, None)], [(1, "s", 6, None)], ended, ended]
    assert spark.read.parquet(f"{out}/calls").where("batch = 4").count() == 2
