"""Jobs that repair the log, review the ad-unit tree, plan trials and compare or correct models, against plain Python."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pricebandit.operators.policy import FEATURES
from pricebandit.plans.repair import read_repaired, write_repaired
from pricebandit.plans.trials import plan_trials
from tests import brute_force as plain

LOG = "log_id bigint, date date, day int, hour int, adunit string, upr double, yield double, fill_rate double, loaded_at timestamp_ntz"
MONDAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def rows(odd_dir):
    return plain.usable_rows(odd_dir)


def round4(x):
    return float(np.rint(x * 1e4)) / 1e4


def test_repaired_rows(spark, tmp_path):
    row = lambda i, **changes: tuple({"log_id": i, "date": MONDAY, "day": 0, "hour": 5, "adunit": "/a/b", "upr": 1.5, "yield": 1.0, "fill_rate": 0.5, "loaded_at": dt.datetime(2024, 1, 2), **changes}.values())
    wanted = {
        1: (row(1), False, None),
        2: (row(2, adunit="\u3000/a b/\x85"), True, None),
        3: (row(3, upr=0.1 + 0.2), True, None),
        4: (row(4, day=1), True, None),
        5: (row(5, date=None), True, "missing_value"),
        6: (row(6, upr=float("nan"), hour=24), False, "missing_value"),
        7: (row(7, adunit=" \u2003"), True, "missing_value"),
        8: (row(8, **{"hour": 24, "yield": -1.0}), False, "hour_out_of_range"),
        9: (row(9, **{"yield": -1.0, "fill_rate": 2.0}), False, "negative_yield"),
        10: (row(10, fill_rate=1.5), False, "fill_rate_out_of_range"),
    }
    log = spark.createDataFrame([r for r, _, _ in wanted.values()] * 2, LOG)
    write_repaired(log, str(tmp_path / "log"))
    got = {r.log_id: r for r in read_repaired(spark, str(tmp_path / "log"), log).collect()}
    assert {i: (r.repaired, r.reason) for i, r in got.items()} == {i: w[1:] for i, w in wanted.items()}
    assert got[2].adunit == "/a b/" and got[3].upr == 0.3 and got[4].day == 0 and got[5].day is None and got[7].adunit == ""
    assert {r.log_id for r in read_repaired(spark, str(tmp_path / "log"), log, fit=True).collect()} == {1, 2, 3, 4}
    write_repaired(log.where("false"), str(tmp_path / "none"))
    assert read_repaired(spark, str(tmp_path / "none"), log).count() == 0


def handed_out(trials: dict, contexts: int) -> Counter:
    planned = Counter()
    for _ in range(contexts):
        planned[min(trials, key=lambda upr: (trials[upr] + planned[upr], upr))] += 1
    return planned


@pytest.mark.parametrize("trials", [{1.0: 3, 2.0: 3, 3.0: 3}, {1.0: 9, 2.0: 1, 3.0: 4, 4.0: 4}, {1.0: 50, 2.0: 1}])
def test_planned_trials_fill_up_from_below(spark, trials):
    rows = spark.createDataFrame([("a", upr) for upr, n in trials.items() for _ in range(n)], "adunit string, upr double")
    for n in (1, 7, 24):
        contexts = spark.createDataFrame([(MONDAY, "a", h) for h in range(n)], "date date, adunit string, hour int")
        plans = [sorted(map(tuple, plan_trials(rows, c, seed).collect())) for c, seed in ((contexts, 1), (contexts.repartition(3), 1), (contexts, 2))]
        assert plans[0] == plans[1]
        assert all(Counter(r[3] for r in plan) == handed_out(trials, n) for plan in plans)
