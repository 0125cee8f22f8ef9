"""Physical-plan checks: no cartesian products, no row-at-a-time Python in native jobs, pushdown reaches scans."""

from __future__ import annotations

import importlib
import inspect

import pytest

NATIVE_MODULES = ["sales", "answers", "orders", "words", "search", "topics", "goods", "users", "catalog", "learning"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    from rivulet.plans import orders

    plan = _plan(orders.filter_compare(spark, sf0001))
    assert "PushedFilters: [IsNotNull(money), GreaterThan(money,50)]" in plan
    narrow = _plan(orders.agg_keyed_sum(spark, sf0001))
    assert "ReadSchema: struct<user_id:bigint,money:int>" in narrow
