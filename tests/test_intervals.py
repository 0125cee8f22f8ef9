"""Sets of numbers kept as ranges, against plain sets."""

from __future__ import annotations

import random

from rivulet.operators.intervals import CHUNK, merge_ranges, outside_ranges, ranges_of


def test_ranges_equal_sets_of_numbers(spark):
    draw = random.Random(1)
    read = {(key, draw.randrange(60) + key * (CHUNK - 30)) for key in (0, 1, 2) for _ in range(45)}
    more = {(key, n) for key in (0, 1, 3) for n in range(key * (CHUNK - 30) - 5, key * (CHUNK - 30) + 70)}
    table = lambda rows: spark.createDataFrame(sorted(rows), "k int, n bigint")
    known = ranges_of(table(read), ["k"], "n")
    spread = [(r["k"], n) for r in known.collect() for n in range(r["first"], r["last"] + 1)]
    assert len(spread) == len(read) and set(spread) == read
    fresh = outside_ranges(table(more), known, ["k"], "n")
    assert {tuple(r) for r in fresh.select("k", "n").collect()} == more - read
    both = merge_ranges(known.unionByName(ranges_of(table(more), ["k"], "n")), ["k"]).collect()
    assert {(r["k"], n) for r in both for n in range(r["first"], r["last"] + 1)} == read | more
    assert all(a["k"] != b["k"] or a["last"] + 1 < b["first"] for a, b in zip(sorted(both), sorted(both)[1:]))
