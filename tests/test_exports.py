"""What the export jobs leave behind for other programs."""

from __future__ import annotations

from conftest import spark_rows
from rivulet.plans import words


def test_sequence_files_keep_counts_on_both_sides_of_32_bits(spark, tmp_path):
    rows = [("small", 3), ("largest int", 2**31 - 1), ("beyond", 2**31), ("huge", 2**40)]
    words.save_sequence_file(spark.createDataFrame(rows, "word string, count bigint"), f"{tmp_path}/out")
    assert spark_rows(words.load_sequence_file(spark, f"{tmp_path}/out")) == sorted(rows, key=repr)


def test_count_lines_come_back_whole(spark, tmp_path):
    counts = spark.createDataFrame([("a,b)", 2), ("", 1), ("c\r", 5)], "word string, count bigint")
    words.save_count_lines(counts, f"{tmp_path}/out")
    assert spark_rows(words.load_count_lines(spark, f"{tmp_path}/out")) == sorted([("(a,b),2)",), ("(,1)",), ("(c\r,5)",)], key=repr)
