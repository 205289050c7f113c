"""Plan shape checks: no row-at-a-time Python, pruned scans, partial top-k limits."""

import os

import pytest

from tablelab.plans import orders, scoring


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(orders.datetime_parts(spark, small_dir))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "amount" not in scan and "note" not in scan and "order_at" in scan


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(scoring.hard_negatives(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PushedFilters: [IsNotNull(label), EqualTo(label,0), IsNotNull(score)]" in plan


def test_library_names_no_data_folder():
    root = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tablelab")
    for base, _, files in os.walk(root):
        for f in files:
            if f.endswith(".py"):
                with open(os.path.join(base, f), encoding="utf-8") as fh:
                    assert "testdata" not in fh.read()
