"""Small lookup tables that expressions carry with them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(numbers: Iterable[int]) -> Column:
    """An array of whole numbers for use inside higher-order functions, where subqueries are not allowed.

    The planner folds it into a single constant, however many numbers it holds.
    """
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")
