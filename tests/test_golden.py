"""Small hand-built inputs with known answers, one per rule that is easy to get wrong, and brute-force checks."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from conftest import duck_for
from rivulet.functions.text import normalized_tokens, score_band, split_on_space
from rivulet.plans import answers, goods, orders, topics, users, words
from rivulet.sources import jdbc
from rivulet.sources.broker import RECORD_SCHEMA, of_topic

ORDER_SCHEMA = "arrival_seq bigint, order_id string, user_id bigint, money int, event_ms bigint"


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_jvm_split_rules(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("   ",), ("x",)], "line string")
    got = [r[0] for r in df.select(split_on_space("line")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x"]]


def test_normalized_tokens(spark):
    df = spark.createDataFrame([("Who's there?",), ("Ünï café_1 x",)], "t string")
    got = [r[0] for r in df.select(normalized_tokens("t")).collect()]
    assert got == [["who", "s", "there"], ["n", "caf", "_1", "x"]]


def test_word_count_sample(spark):
    lines = spark.createDataFrame(
        [(1, 1, "hello me you her"), (1, 2, "hello you her"), (1, 3, "hello her"), (1, 4, "hello")],
        "doc_id bigint, line_no int, line string",
    )
    got = dict(words.count_words(lines).collect())
    assert got == {"hello": 4, "her": 3, "you": 2, "me": 1}


def test_word_count_with_symbols_sample(spark):
    lines = spark.createDataFrame(
        [
            (1, 1, "hadoop spark # hadoop spark spark"),
            (1, 2, "mapreduce ! spark spark hive !"),
            (1, 3, ""),
            (1, 4, "  \t"),
        ],
        "doc_id bigint, line_no int, line string",
    )
    got = {r["word"]: r["count"] for r in words.count_words_and_symbols(lines).collect()}
    assert got == {"spark": 5, "hadoop": 2, "hive": 1, "mapreduce": 1, None: 3}


def test_symbol_row_present_without_symbols(spark):
    lines = spark.createDataFrame([(1, 1, "a b")], "doc_id bigint, line_no int, line string")
    got = {r["word"]: r["count"] for r in words.count_words_and_symbols(lines).collect()}
    assert got == {"a": 1, "b": 1, None: 0}


def test_score_bands(spark):
    df = spark.createDataFrame([(s,) for s in [0, 3, 4, 8, 9, 11, None]], "s int")
    assert [r[0] for r in df.select(score_band("s")).collect()] == [3, 3, 2, 2, 1, 1, None]


def test_count_windows(spark):
    rows = [(i, f"o{i}", 7, i, i * 1000) for i in range(1, 12)]
    df = _orders(spark, rows)
    tumbling = orders.tumbling_count_sums(df).orderBy("window_no").collect()
    assert [r.money_sum for r in tumbling] == [15, 40]
    sliding = orders.sliding_count_sums(df).orderBy("fire_no").collect()
    assert [(r.money_sum, r.rows) for r in sliding] == [(6, 3), (20, 5), (35, 5)]


def test_lateness_side_output(spark):
    times = [1, 7, 2, 8, 3, 11, 4]
    df = _orders(spark, [(i + 1, f"o{i}", 1, 1, t * 1000) for i, t in enumerate(times)])
    out = orders.late_window_sums(df).collect()
    first = [r for r in out if r.kind == "window" and r.window_start == 0][0]
    assert (first.money_sum, first.orders, first.late_counted) == (3, 3, 1)
    assert [r.event_ms for r in out if r.kind == "side"] == [4000]


def test_watermark_drops_only_too_late_rows(spark):
    df = _orders(spark, [(1, "a", 1, 5, 10_000), (2, "b", 1, 6, 20_000), (3, "c", 1, 7, 11_000)])
    got = {r.window_start: r.money_sum for r in orders.windowed_money(df).collect()}
    assert got == {dt.datetime(1970, 1, 1, 0, 0, 20): 6, dt.datetime(1970, 1, 1, 0, 0, 10): 5}


def test_running_sum_and_nulls(spark):
    df = _orders(spark, [(1, "a", 1, None, 1), (2, "b", 1, 4, 2), (3, "c", 2, 5, 3), (4, "d", 1, 1, 4)])
    got = {r.arrival_seq: r.running_money for r in orders.running_money(df).collect()}
    assert got == {1: 0, 2: 4, 3: 5, 4: 5}


def test_every_order_keeps_its_own_deadline(spark):
    df = _orders(spark, [(1, "o1", 1, 1, 0), (2, "o2", 1, 1, 2000), (3, "o3", 1, 1, 10_000)])
    reviews = spark.createDataFrame(
        [], "review_id bigint, order_id string, user_id bigint, review_ms bigint, rating int, comment string"
    )
    got = sorted((r.order_id, r.due_ms) for r in orders.unreviewed_orders(df, reviews).collect())
    assert got == [("o1", 5000), ("o2", 7000)]


def test_review_inside_interval_settles_order(spark):
    df = _orders(spark, [(1, "o1", 1, 1, 0), (2, "o2", 1, 1, 0), (3, "o3", 1, 1, 20_000)])
    reviews = spark.createDataFrame(
        [(1, "o1", 1, 5000, 5, None), (2, "o2", 1, 5001, 5, None)],
        "review_id bigint, order_id string, user_id bigint, review_ms bigint, rating int, comment string",
    )
    got = [r.order_id for r in orders.unreviewed_orders(df, reviews).collect()]
    assert got == ["o2"]


def test_lowest_score_names_its_own_question(spark):
    t = dt.datetime(2026, 11, 10, 1, 0, 0)
    rows = [
        (0, 0, "s1", "q1", 9, t),
        (0, 1, "s1", "q2", 2, t + dt.timedelta(seconds=1)),
    ]
    df = spark.createDataFrame(rows, "partition int, offset bigint, student_id string, question_id string, score int, broker_ts timestamp")
    got = answers.lowest_minimum_scores(df).collect()
    assert [(r.minscore, r.question_id) for r in got] == [(2, "q2")]


def test_changelog_example(spark):
    t = dt.datetime(2026, 11, 10, 1, 0, 0)
    rows = [("u", None, kind, 1, t + dt.timedelta(seconds=i)) for i, kind in enumerate(["hello", "word", "hello"])]
    ev = spark.createDataFrame(rows, "user_id string, event_time string, event_type string, product_id int, received_at timestamp")
    got = [(r.is_add, r.event_type, r["count"]) for r in users.count_changelog(ev).orderBy("change_no").collect()]
    assert got == [(True, "hello", 1), (True, "word", 1), (False, "hello", 1), (True, "hello", 2)]


def _goods_and_items(spark, goods_s, items_s):
    g = spark.createDataFrame(
        [("g", "phone", 2.5, s * 1000) for s in goods_s], "goods_id string, goods_name string, goods_price double, event_ms bigint"
    ).withColumn("goods_price", F.col("goods_price").cast("decimal(18,2)"))
    i = spark.createDataFrame(
        [(f"i{s}", "g", 2, s * 1000) for s in items_s], "item_id string, goods_id string, count int, event_ms bigint"
    )
    return g, i


def test_window_join_pairs(spark):
    g, i = _goods_and_items(spark, [10, 11], [9, 14, 15])
    got = sorted((r.goods_event_ms // 1000, r.item_event_ms // 1000) for r in goods.window_join(g, i).collect())
    assert got == [(10, 14), (11, 14)]


def test_interval_join_bounds_inclusive(spark):
    g, i = _goods_and_items(spark, [10], [7, 8, 10, 11, 12])
    out = goods.interval_join(g, i).collect()
    assert sorted(r.item_event_ms // 1000 for r in out) == [8, 10, 11]
    assert {str(r.total_money) for r in out} == {"5.00"}


def test_key_range_filters_as_well_as_splits(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 10)], "id bigint")
    assert [r.id for r in jdbc.key_range(df, "id", 4, 6).orderBy("id").collect()] == [4, 5, 6]


def test_typed_query_quotes_reserved_names():
    q = jdbc.typed_query("t", [("id", "BIGINT"), ("group", "INT")], "id")
    assert q == 'SELECT CAST("id" AS BIGINT) AS "id", CAST("group" AS INT) AS "group" FROM t ORDER BY "id"'


def test_station_hour_success(spark):
    # Made-up call lines: stationId,caller,callee,status,callTimeMs,durationMs.
    hour = 3_600_000
    values = [
        (1, f"s1,a,b,success,{hour + 10},4000"),
        (2, f"s1,a,c,fail,{hour + 20},0"),
        (2, f"s1,a,c,fail,{hour + 20},0"),  # replayed copy of offset 2
        (3, f"s1,a,d,success,{2 * hour - 1},2000"),
        (4, f"s1,a,e,SUCCESS,{2 * hour},3000"),  # next hour; upper case is not a success
        (5, "s2,a,b,busy,100,0"),
        (6, "s2,a,b,success,200,n/a"),  # duration is not an integer
        (7, "s2,a,b,success"),  # too few fields
        (8, None),
    ]
    rows = [("station_calls", 0, off, None, v, None) for off, v in values]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = {
        (r["station_id"], r["hour_start"]): (r["calls"], r["successes"], r["success_rate"], r["avg_talk_ms"])
        for r in topics.station_hour_success(topics.parse_calls(of_topic(records, "station_calls"))).collect()
    }
    start = dt.datetime(1970, 1, 1)
    assert got == {
        ("s1", start + dt.timedelta(hours=1)): (3, 2, 2 / 3, 3000.0),
        ("s1", start + dt.timedelta(hours=2)): (1, 0, 0.0, None),
        ("s2", start): (1, 0, 0.0, None),
    }


def _rank_quantile(values, p):
    """Smallest value with at least a share ``p`` of the values at or below it."""
    v = sorted(values)
    return v[max(0, math.ceil(p * len(v)) - 1)]


def test_review_latency_by_user_matches_brute_force(spark):
    # Made-up orders: (arrival_seq, order_id, user_id, money, event_ms).
    order_rows = [
        (1, "o1", 1, 10, 1_000),
        (2, "o2", 1, 10, 2_000),
        (3, "o3", 1, 10, 3_000),
        (4, "o1", 9, 10, 1_500),  # second delivery: the earlier one names the user
        (5, "o4", 2, None, 4_000),
        (6, "o5", 2, 10, 5_000),  # never reviewed
        (7, None, 3, 10, 6_000),
    ]
    # Made-up reviews: (review_id, order_id, user_id, review_ms, rating, comment).
    review_rows = [
        (1, "o1", 1, 1_200, 5, None),
        (2, "o1", 1, 9_000, 4, "edited later"),
        (3, "o2", 1, 1_900, 5, None),  # before creation, ignored
        (4, "o2", 1, 8_500, 5, None),
        (5, "o3", 1, 3_000, 5, None),
        (6, "o4", 2, 4_700, 3, None),
        (7, "ghost", 4, 5_000, 1, None),  # review of an unknown order
    ]
    got = {
        r["user_id"]: tuple(r[1:])
        for r in orders.review_latency_by_user(
            _orders(spark, order_rows),
            spark.createDataFrame(
                review_rows,
                "review_id bigint, order_id string, user_id bigint, review_ms bigint, rating int, comment string",
            ),
        ).collect()
    }
    created, owner = {}, {}
    for _seq, oid, uid, _money, ms in order_rows:
        if oid is not None and (oid not in created or (ms, uid) < (created[oid], owner[oid])):
            created[oid], owner[oid] = ms, uid
    latencies = {}
    for oid in created:
        after = [ms for _rid, roid, _u, ms, _r, _c in review_rows if roid == oid and ms >= created[oid]]
        if after:
            latencies.setdefault(owner[oid], []).append(min(after) - created[oid])
    want = {
        uid: (
            len(v),
            min(v),
            _rank_quantile(v, 0.5),
            _rank_quantile(v, 0.9),
            max(v),
            sum(v) / len(v),
            sum(x <= 5000 for x in v) / len(v),
        )
        for uid, v in latencies.items()
    }
    assert want == {1: (3, 0, 200, 6500, 6500, 6700 / 3, 2 / 3), 2: (1, 700, 700, 700, 700, 700.0, 1.0)}
    assert got == want


# Exact per-user latency figures, and every latency per user for checking the sketch quantiles.
REVIEW_LATENCY_SQL = """
WITH c AS (
  SELECT order_id, arg_min_null(user_id, (event_ms, user_id)) AS user_id, MIN(event_ms) AS created_ms
  FROM timed_orders WHERE order_id IS NOT NULL GROUP BY order_id
), l AS (
  SELECT c.user_id, MIN(r.review_ms) - c.created_ms AS latency_ms
  FROM c JOIN order_reviews r ON r.order_id = c.order_id AND r.review_ms >= c.created_ms
  GROUP BY c.order_id, c.user_id, c.created_ms
)
SELECT user_id, COUNT(*), MIN(latency_ms), MAX(latency_ms), AVG(latency_ms),
       AVG(CASE WHEN latency_ms <= 5000 THEN 1.0 ELSE 0.0 END), list(latency_ms ORDER BY latency_ms)
FROM l GROUP BY user_id
"""


def test_review_latency_on_tables(spark, sf001):
    got = {r["user_id"]: r for r in orders.order_review_latency(spark, sf001).collect()}
    want = duck_for(sf001).execute(REVIEW_LATENCY_SQL).fetchall()
    assert len(got) == len(want) > 0
    for uid, n, lo, hi, avg, share, values in want:
        g = got[uid]
        assert (g["reviewed_orders"], g["min_latency_ms"], g["max_latency_ms"]) == (n, lo, hi)
        assert math.isclose(g["avg_latency_ms"], avg, rel_tol=1e-9)
        assert math.isclose(g["within_deadline_share"], float(share), rel_tol=1e-9)
        for p, col in [(0.5, "median_latency_ms"), (0.9, "p90_latency_ms")]:
            rank = math.ceil(p * n) - 1
            window = values[max(0, rank - 1) : rank + 2]
            assert g[col] in window


def test_symbols_come_from_a_table(spark):
    """A rule table with a repeated and a null entry."""
    lines = spark.createDataFrame([("a b a ,",), ("b c",)], "line string")
    rules = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "word string")
    got = {r["word"]: r["count"] for r in words.count_words_and_symbols(lines, rules).collect()}
    assert got == {"b": 2, ",": 1, None: 3}
