"""Database extracts and table layout: the game-record snapshot, key-range reads, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.sequencing import global_row_number
from rivulet.session import run_folder
from rivulet.sources import files, jdbc
from rivulet.tables import read_table

# The game-record table's 27 columns and their SQL types, in table order.
GAME_RECORD_COLUMNS = [
    ("id", "BIGINT"),
    ("created_at", "VARCHAR(19)"),
    ("updated_at", "VARCHAR(19)"),
    ("deleted_at", "VARCHAR(19)"),
    ("date", "BIGINT"),
    ("player_id", "BIGINT"),
    ("player_name", "VARCHAR(255)"),
    ("seat", "INT"),
    ("role_id", "INT"),
    ("choose", "INT"),
    ("power_wolf", "INT"),
    ("operation_id", "INT"),
    ("day", "INT"),
    ("season_id", "INT"),
    ("group", "INT"),
    ("score", "DOUBLE"),
    ("points", "DOUBLE"),
    ("egg", "DOUBLE"),
    ("active_score", "DOUBLE"),
    ("total", "DOUBLE"),
    ("suicide", "BOOLEAN"),
    ("bottom", "BOOLEAN"),
    ("top_vote", "INT"),
    ("record_id", "BIGINT"),
    ("season_type_id", "INT"),
    ("deaths_id", "INT"),
    ("round", "INT"),
]

GAME_RECORD_QUERY = jdbc.typed_query("game_records", GAME_RECORD_COLUMNS, "id")


def numbered_by_id(records: DataFrame) -> DataFrame:
    """All columns unchanged, with ``pos`` numbering the rows in ascending id order."""
    out = global_row_number(records, [F.asc("id")], "pos")
    return out.select("pos", *[f"`{n}`" for n, _ in GAME_RECORD_COLUMNS])


def read_game_records(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The game-record table read over JDBC through the typed query, numbered by id."""
    return numbered_by_id(jdbc.read_query(spark, url, GAME_RECORD_QUERY, properties))


def game_record_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game-record extract as typed rows numbered by id."""
    return numbered_by_id(read_table(spark, data_dir, "game_records"))


def standings(records: DataFrame) -> DataFrame:
    """Players of each season ranked by points won; deleted rows and rows without a season don't count.

    Points are rounded to cents before they are added, so totals are exact.  The
    ranking sorts all players once over all tasks; a season's ranks start at its first player.
    """
    played = records.where(F.col("deleted_at").isNull() & F.col("season_id").isNotNull())
    players = played.groupBy("season_id", "player_id").agg(
        F.max_by("player_name", "id").alias("player_name"),
        F.count_distinct("record_id").alias("games"),
        F.coalesce(F.sum(F.round("points", 2).try_cast("decimal(28,2)")), F.lit(0)).cast("decimal(18,2)").alias("points_total"),
    )
    placed = global_row_number(players, [F.asc("season_id"), F.desc("points_total"), F.asc("player_id")], "pos")
    seasons = placed.groupBy("season_id").agg(F.min("pos").alias("first_pos"))
    return placed.join(seasons, "season_id").select(
        "season_id",
        "player_id",
        (F.col("pos") - F.col("first_pos") + 1).cast("int").alias("rank"),
        "player_name",
        "games",
        "points_total",
    )


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings(read_table(spark, data_dir, "game_records"))


def customers_in_key_range(spark: SparkSession, data_dir: str, lo: int = 100, hi: int = 600) -> DataFrame:
    """Customers with ``lo <= c_custkey <= hi`` from the customer extract."""
    df = jdbc.key_range(read_table(spark, data_dir, "customer"), "c_custkey", lo, hi)
    return df.select(
        "c_custkey",
        "c_name",
        F.col("c_nationkey").cast("int").alias("c_nationkey"),
        "c_acctbal",
        "c_mktsegment",
    )


def jdbc_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_in_key_range(spark, data_dir)


def compact_table(spark: SparkSession, data_dir: str, parts: int = 9) -> DataFrame:
    """The answer topic rewritten as ``parts`` files and read back."""
    return files.compact(read_table(spark, data_dir, "answer_feed"), parts, run_folder(spark, "answer-feed-compact"))


GAME_RECORD_SNAPSHOT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS pos, "
    + ", ".join(f'"{n}"' for n, _ in GAME_RECORD_COLUMNS)
    + " FROM game_records"
)

JDBC_RANGE_SCAN_SQL = """
SELECT c_custkey, c_name, CAST(c_nationkey AS INTEGER) AS c_nationkey, c_acctbal, c_mktsegment
FROM customer WHERE c_custkey BETWEEN 100 AND 600
"""

COMPACT_TABLE_SQL = 'SELECT topic, "partition", "offset", key, value, "timestamp" FROM answer_feed'

SEASON_STANDINGS_SQL = """
WITH p AS (
  SELECT season_id, player_id, arg_max_null(player_name, id) AS player_name, COUNT(DISTINCT record_id) AS games,
         CAST(COALESCE(SUM(round(TRY_CAST(CAST(CASE WHEN isfinite(points) THEN points END AS VARCHAR) AS DECIMAL(38,15)), 2)), 0)
              AS DECIMAL(18,2)) AS points_total
  FROM game_records WHERE deleted_at IS NULL AND season_id IS NOT NULL GROUP BY season_id, player_id
)
SELECT season_id, player_id,
       CAST(row_number() OVER (PARTITION BY season_id ORDER BY points_total DESC, player_id) AS INTEGER) AS rank,
       player_name, games, points_total
FROM p
"""
