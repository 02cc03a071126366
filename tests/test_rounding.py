"""Exact decimal rounding against Python's round, including ties and near-ties."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from downpour.functions.rounding import add_round_exact


def _check(spark, values, places):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = add_round_exact(df, {"r": "x"}, places).collect()
    for r in rows:
        want = round(r.x, places)
        assert r.r == want and math.copysign(1, r.r) == math.copysign(1, want), (r.x, places, r.r, want)


def test_known_ties_and_near_ties(spark):
    values = [1 / 32 * 100, 23 / 4000 * 100, 0.575, 2.675, -2.675, 0.125, -0.125, 0.0, -0.0, 3.0005, 0.0005,
              0.0015, 2.5255, 99.995, 100.0, 1e17, -1e-9]
    _check(spark, values, 2)
    _check(spark, values, 3)
    _check(spark, values, 0)


def test_percentages_of_counts(spark):
    rng = random.Random(7)
    values = [(k / n) * 100 for n in range(1, 400) for k in (0, 1, n // 3, n // 2, n - 1, rng.randint(0, n))]
    _check(spark, values, 2)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=200))
def test_random_doubles(spark, values):
    _check(spark, values, 3)


def test_nulls_stay_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert add_round_exact(df, {"r": "x"}, 2).collect()[0].r is None
