"""User-behaviour jobs over ``user_events`` and the ``user_profiles`` dimension.

The dimension is versioned: each profile row is valid from its
``updated_at`` until the user's next version.  Enrichment carries the latest
version forward through each user's events, in time chunks, so a hot user's
events spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.timefmt import LOCAL_OFFSET_SECONDS, local_date
from rivulet.operators import sequencing
from rivulet.operators.versions import latest_version
from rivulet.tables import read_table

EVENT_COLUMNS = ["user_id", "event_time", "event_type", "product_id", "received_at"]
CHANGE_ORDER = ["received_at", "user_id", "event_time", "product_id", "event_type"]


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_events")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


# ---------------------------------------------------------------------------
# Dimension lookup


HOUR_US = 3_600_000_000


def profile_versions(dim: DataFrame) -> DataFrame:
    """One row per user and version time (``at_us``, epoch microseconds).

    Versions sharing a time collapse to the greatest (name, age), nulls lowest.
    """
    best = dim.groupBy("user_id", "updated_at").agg(F.max(F.struct("user_name", "user_age")).alias("p"))
    return best.select("user_id", F.unix_micros("updated_at").alias("at_us"), "p.user_name", "p.user_age")


def enrich_events(ev: DataFrame, dim: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Each event with the profile version current at its arrival time.

    Events without one are dropped, or kept with nulls if ``keep_unmatched``.
    """
    timed = ev.select(*EVENT_COLUMNS, F.unix_micros("received_at").alias("at_us"))
    found = latest_version(
        timed, profile_versions(dim), ["user_id"], "at_us", ["user_name", "user_age"], "profile", HOUR_US
    )
    kept = found if keep_unmatched else found.where(F.col("profile").isNotNull())
    return kept.select(*EVENT_COLUMNS, "profile.user_name", "profile.user_age")


def user_event_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_events(events(spark, data_dir), profiles(spark, data_dir))


def current_profiles(dim: DataFrame) -> DataFrame:
    """One row per user: the latest version as it stands, ties by greatest name, then age, nulls lowest."""
    latest = dim.groupBy("user_id").agg(F.max(F.struct("updated_at", "user_name", "user_age")).alias("p"))
    return latest.select("user_id", "p.user_name", "p.user_age", "p.updated_at")


# ---------------------------------------------------------------------------
# Purchase funnel

FUNNEL_STAGES = {"view": "viewers", "click": "clickers", "cart": "carters", "purchase": "buyers"}


def purchase_funnel(ev: DataFrame) -> DataFrame:
    """Per UTC+8 day, the users who reached each stage in order.

    A user's earliest possible arrival at a stage is their first such event not
    before their arrival at the stage before it.  Arrivals are matched with later
    events hour by hour, so that a user with very many events is split by hour.
    """
    local_hour = F.floor((F.unix_seconds("received_at") + LOCAL_OFFSET_SECONDS) / 3600) % 24
    rows = ev.select(
        local_date("received_at").alias("day"), "user_id", "event_type", "received_at", local_hour.alias("hour")
    )
    first_event = F.min(F.struct("received_at", "hour")).alias("e")
    reached, counts = None, rows.select("day").distinct()
    for event_type, column in FUNNEL_STAGES.items():
        stage = rows.where(F.col("event_type") == event_type)
        if reached is not None:
            due = reached.select(
                "day", "user_id", F.col("e.received_at").alias("since"), F.explode(F.sequence("e.hour", F.lit(23).cast("bigint"))).alias("hour")
            )
            stage = stage.join(due, ["day", "user_id", "hour"]).where(F.col("received_at") >= F.col("since"))
        reached = stage.groupBy("day", "user_id").agg(first_event)
        counts = counts.join(reached.groupBy("day").agg(F.count(F.lit(1)).alias(column)), "day", "left")
    return counts.na.fill(0).select("day", *FUNNEL_STAGES.values())


def daily_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_funnel(events(spark, data_dir))


# ---------------------------------------------------------------------------
# Visits and profile changes

SESSION_GAP_MINUTES = 30


def sessions(ev: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each user's visits: events with no longer pause than ``gap_minutes`` between them.

    Pauses and the visit of each event are looked up hour by hour, so a user
    with very many events is split and a visit may last for days.
    """
    rows = ev.select(*EVENT_COLUMNS).distinct().withColumn("at_us", F.unix_micros("received_at"))
    instants = rows.select("user_id", "at_us").distinct()
    before = instants.select("user_id", (F.col("at_us") + 1).alias("at_us"), F.col("at_us").alias("last_us"))
    timed = latest_version(instants, before, ["user_id"], "at_us", ["last_us"], "before", HOUR_US)
    pause = F.col("at_us") - F.col("before.last_us")
    starts = timed.where(pause.isNull() | (pause > gap_minutes * HOUR_US // 60))
    starts = starts.select("user_id", "at_us", F.col("at_us").alias("start_us"))
    found = latest_version(rows, starts, ["user_id"], "at_us", ["start_us"], "session", HOUR_US)
    totals = found.groupBy("user_id", F.col("session.start_us").alias("start_us")).agg(
        F.max("received_at").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("product_id").alias("products"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    start = F.timestamp_micros("start_us").alias("session_start")
    return totals.select("user_id", start, "session_end", "events", "products", "purchases")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every user, how long they last and what they bring."""
    return sessions(events(spark, data_dir))


def profile_history(dim: DataFrame) -> DataFrame:
    """Every change of a user's name or age with the time for which it held; ``valid_to`` is null for the last."""
    by_time = Window.partitionBy("user_id").orderBy("at_us")
    own, last = F.struct("user_name", "user_age"), F.lag(F.struct("user_name", "user_age")).over(by_time)
    changes = profile_versions(dim).withColumn("changed", last.isNull() | ~own.eqNullSafe(last)).where("changed")
    return changes.select(
        "user_id",
        F.timestamp_micros("at_us").alias("valid_from"),
        F.timestamp_micros(F.lead("at_us").over(by_time)).alias("valid_to"),
        "user_name",
        "user_age",
    )


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name and age each user had at any time."""
    return profile_history(profiles(spark, data_dir))


# ---------------------------------------------------------------------------
# Set operation


def cart_or_purchase(ev: DataFrame, cart_above: int = 2500, purchase_above: int = 1000) -> DataFrame:
    """Distinct (user, product) of large-product carts union large-product purchases."""
    a = ev.where((F.col("event_type") == "cart") & (F.col("product_id") > cart_above))
    b = ev.where((F.col("event_type") == "purchase") & (F.col("product_id") > purchase_above))
    return a.select("user_id", "product_id").unionByName(b.select("user_id", "product_id")).distinct()


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_or_purchase(events(spark, data_dir))


# ---------------------------------------------------------------------------
# Changelog of a running count


def count_changelog(
    ev: DataFrame, key: str = "event_type", order: list[str] = CHANGE_ORDER, counted: DataFrame | None = None
) -> DataFrame:
    """Retract/insert changelog of a running count per ``key``, in ``order``.

    Row ``p`` of the total order with key count ``n`` emits ``+(key, 1)`` when
    ``n == 1`` and otherwise ``-(key, n-1), +(key, n)``.  Its first change
    number is ``2 (p - 1) - f + 1`` where ``f`` is the number of earlier
    first occurrences, a running count over positions.  ``counted`` holds the
    ``count`` of each key over earlier rows, whose log this one continues.
    """
    positioned = sequencing.global_row_number(ev.select(*order), [F.asc_nulls_first(c) for c in order], "p")
    numbered = sequencing.number_rows(positioned, [key], ["p"], out="n")
    changes_before = 0
    if counted is not None:
        changes_before = counted.agg(F.sum(2 * F.col("count") - 1)).first()[0] or 0
        known = counted.select(F.col(key).alias("_key"), F.col("count").alias("_count"))
        numbered = numbered.join(known, F.col(key).eqNullSafe(F.col("_key")), "left")
        numbered = numbered.withColumn("n", F.col("n") + F.coalesce("_count", F.lit(0))).drop("_key", "_count")
    firsts = numbered.withColumn("is_first", (F.col("n") == 1).cast("int"))
    with_f = sequencing.running_sum(firsts, [], ["p"], "is_first", "f_incl")
    base = 2 * (F.col("p") - 1) - (F.col("f_incl") - F.col("is_first")) + F.lit(changes_before)
    changes = F.when(
        F.col("n") == 1,
        F.array(F.struct((base + 1).alias("change_no"), F.lit(True).alias("is_add"), F.col("n").alias("count"))),
    ).otherwise(
        F.array(
            F.struct((base + 1).alias("change_no"), F.lit(False).alias("is_add"), (F.col("n") - 1).alias("count")),
            F.struct((base + 2).alias("change_no"), F.lit(True).alias("is_add"), F.col("n").alias("count")),
        )
    )
    out = with_f.select(F.col(key), F.explode(changes).alias("c"))
    return out.select(
        F.col("c.change_no").cast("bigint").alias("change_no"),
        "c.is_add",
        F.col(key).alias(key),
        F.col("c.count").cast("bigint").alias("count"),
    )


def retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_changelog(events(spark, data_dir))


# ---------------------------------------------------------------------------
# Oracle SQL

USER_EVENT_ENRICHMENT_SQL = """
WITH best AS (
  SELECT user_id, updated_at, arg_max_null(user_name, (user_name IS NOT NULL, user_name, user_age IS NOT NULL, user_age)) AS user_name,
         arg_max_null(user_age, (user_name IS NOT NULL, user_name, user_age IS NOT NULL, user_age)) AS user_age
  FROM user_profiles GROUP BY user_id, updated_at
), m AS (
  SELECT e.*, b.user_name, b.user_age,
         row_number() OVER (PARTITION BY e.rid ORDER BY b.updated_at DESC) AS rk
  FROM (SELECT *, row_number() OVER () AS rid FROM user_events) e
  JOIN best b ON b.user_id = e.user_id AND b.updated_at <= e.received_at
)
SELECT user_id, event_time, event_type, product_id, received_at, user_name, user_age FROM m WHERE rk = 1
"""

DAILY_PURCHASE_FUNNEL_SQL = """
WITH e AS (
  SELECT user_id, event_type, received_at, CAST(timezone('UTC', received_at) + INTERVAL 8 HOUR AS DATE) AS day
  FROM user_events
), v AS (
  SELECT day, user_id, MIN(received_at) AS t FROM e WHERE event_type = 'view' GROUP BY ALL
), c AS (
  SELECT e.day, e.user_id, MIN(received_at) AS t FROM e JOIN v USING (day, user_id)
  WHERE event_type = 'click' AND received_at >= v.t GROUP BY ALL
), k AS (
  SELECT e.day, e.user_id, MIN(received_at) AS t FROM e JOIN c USING (day, user_id)
  WHERE event_type = 'cart' AND received_at >= c.t GROUP BY ALL
), p AS (
  SELECT DISTINCT e.day, e.user_id FROM e JOIN k USING (day, user_id)
  WHERE event_type = 'purchase' AND received_at >= k.t
)
SELECT day, (SELECT COUNT(*) FROM v WHERE v.day = d.day) AS viewers,
       (SELECT COUNT(*) FROM c WHERE c.day = d.day) AS clickers,
       (SELECT COUNT(*) FROM k WHERE k.day = d.day) AS carters,
       (SELECT COUNT(*) FROM p WHERE p.day = d.day) AS buyers
FROM (SELECT DISTINCT day FROM e) d
"""

USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM user_events), g AS (
  SELECT *, lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at) AS last_at FROM e
), s AS (
  SELECT *, SUM(CASE WHEN last_at IS NULL OR received_at - last_at > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY received_at) AS session
  FROM g
)
SELECT user_id, MIN(received_at) AS session_start, MAX(received_at) AS session_end, COUNT(*) AS events,
       COUNT(DISTINCT product_id) AS products, COUNT(*) FILTER (event_type = 'purchase') AS purchases
FROM s GROUP BY user_id, session
"""

USER_PROFILE_HISTORY_SQL = """
WITH v AS (
  SELECT * FROM user_profiles
  QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY user_name DESC NULLS LAST, user_age DESC NULLS LAST) = 1
), c AS (
  SELECT *, lag(user_name) OVER w AS last_name, lag(user_age) OVER w AS last_age, row_number() OVER w AS k
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY updated_at)
)
SELECT user_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
       user_name, user_age
FROM c WHERE k = 1 OR user_name IS DISTINCT FROM last_name OR user_age IS DISTINCT FROM last_age
"""

CURRENT_PROFILES_SQL = """
SELECT user_id, user_name, user_age, updated_at FROM user_profiles
QUALIFY row_number() OVER (PARTITION BY user_id
  ORDER BY updated_at DESC, user_name DESC NULLS LAST, user_age DESC NULLS LAST) = 1
"""

UNION_DISTINCT_SQL = """
SELECT user_id, product_id FROM user_events WHERE event_type = 'cart' AND product_id > 2500
UNION
SELECT user_id, product_id FROM user_events WHERE event_type = 'purchase' AND product_id > 1000
"""

RETRACT_CHANGELOG_SQL = """
WITH o AS (
  SELECT event_type,
         row_number() OVER (ORDER BY received_at NULLS FIRST, user_id NULLS FIRST, event_time NULLS FIRST,
                            product_id NULLS FIRST, event_type NULLS FIRST) AS p
  FROM user_events
), n AS (
  SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY p) AS n FROM o
), e AS (
  SELECT event_type, p, n, CASE WHEN n = 1 THEN [(true, n)] ELSE [(false, n - 1), (true, n)] END AS ch FROM n
), x AS (
  SELECT event_type, p, unnest(ch) AS c, generate_subscripts(ch, 1) AS k FROM e
)
SELECT CAST(row_number() OVER (ORDER BY p, k) AS BIGINT) AS change_no, c[1] AS is_add, event_type,
       CAST(c[2] AS BIGINT) AS count
FROM x
"""
