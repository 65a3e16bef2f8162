"""Checks for jobs whose result SQL cannot state exactly."""

import json
import os

import duckdb
import numpy as np
import pytest
import pandas as pd
from pyspark.sql import functions as F


def _usable_pdf(d):
    con = duckdb.connect()
    return con.sql(
        f"""SELECT adunit, date, hour, yield * fill_rate AS reward FROM read_parquet('{d}/feedback_log.parquet')
        WHERE date IS NOT NULL AND hour IS NOT NULL AND adunit IS NOT NULL AND upr IS NOT NULL
          AND yield IS NOT NULL AND fill_rate IS NOT NULL AND NOT isnan(upr) AND NOT isnan(yield) AND NOT isnan(fill_rate)"""
    ).df()


@pytest.mark.parametrize("counters", [400, 3])
def test_heavy_hitters_meet_their_bounds(spark, data_root, counters):
    from pricebandit.operators.profile import top_adunits
    from pricebandit.sources.tables import read_feedback_log

    d = os.path.join(data_root, "sf0.01")
    log = read_feedback_log(spark, d).repartition(5)
    exact = {r.adunit: r.n for r in log.where(F.col("adunit").isNotNull()).groupBy("adunit").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    got = {r.adunit: r.approx_rows for r in top_adunits(log, 0.01, counters).collect()}
    margin = n / counters
    for unit, est in got.items():
        assert exact[unit] <= est <= exact[unit] + margin
    if counters >= 200:
        assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
        assert all(exact[u] >= 0.005 * n for u in got)
