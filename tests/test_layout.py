"""Compaction writes as many files as asked; count windows may leave gaps; streams keep late records."""

from __future__ import annotations

import pytest

from rivulet.operators.windows import count_windows
from rivulet.streaming.jobs import distinct_stream_records
from rivulet.streaming.runner import folder_stream


def test_count_windows_with_a_slide_beyond_the_size(spark):
    rows = spark.createDataFrame([("u", i) for i in range(1, 10)], "user string, seq bigint")
    found = count_windows(rows, ["user"], "seq", size=2, slide=4)
    assert sorted((r.window_no, r.seq) for r in found.collect()) == [(1, 3), (1, 4), (2, 7), (2, 8)]


def test_record_stream_keeps_records_days_behind_the_newest(spark, tmp_path):
    schema = "topic string, partition int, offset bigint, timestamp timestamp"
    source = str(tmp_path / "in")
    for part, day in enumerate(("2026-11-12", "2026-11-10", "2026-11-12")):
        rows = spark.sql(f"SELECT 't' AS topic, {part % 2} AS partition, id AS offset, timestamp'{day}' AS timestamp FROM range(5)")
        rows.coalesce(1).write.mode("append").parquet(source)
    stream = distinct_stream_records(folder_stream(spark, source, spark.createDataFrame([], schema).schema))
    query = stream.writeStream.format("memory").queryName("kept_records").trigger(availableNow=True)
    query.option("checkpointLocation", str(tmp_path / "state")).start().awaitTermination()
    assert spark.table("kept_records").count() == 10
