"""Learners and scorers against brute-force versions built in the test."""

import os
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pricebandit.operators import policy as pol
from pricebandit.operators.vocab import fit_action_vocabulary

FEATS = pol.FEATURES


def small_cells(spark):
    rng = np.random.default_rng(7)
    rows = []
    for upr in (1.0, 2.0):
        for day in range(3):
            for hour in (0, 5):
                for pt in ("AT_a", "BT_b"):
                    w = float(rng.integers(1, 30))
                    y = float(rng.normal(-1, 0.3) + (0.2 if pt == "AT_a" else 0) * upr)
                    rows.append((day, hour, "no", "yes" if day == 2 else "no", pt, "top", upr, w, y))
    return spark.createDataFrame(
        rows, "day int, hour int, is_holiday string, is_weekend string, page_type string, ad_position string, upr double, weight double, est_cost double"
    ), rows


def brute_ridge(rows, upr, penalty=1.0):
    sub = [r for r in rows if r[6] == upr]
    tokens = [("intercept", "")]
    for r in sub:
        for f, v in zip(FEATS, r[:6]):
            if (f, str(v)) not in tokens:
                tokens.append((f, str(v)))
    idx = {t: i for i, t in enumerate(tokens)}
    X = np.zeros((len(sub), len(tokens)))
    for i, r in enumerate(sub):
        X[i, 0] = 1
        for f, v in zip(FEATS, r[:6]):
            X[i, idx[(f, str(v))]] = 1
    w = np.array([r[7] for r in sub])
    y = np.array([r[8] for r in sub])
    P = np.diag([0.0] + [penalty] * (len(tokens) - 1))
    coef = np.linalg.solve(X.T @ (w[:, None] * X) + P, X.T @ (w * y))
    return {t: c for t, c in zip(tokens, coef)}


def test_ridge_matches_normal_equations(spark):
    cells, rows = small_cells(spark)
    got = pol.fit_ridge(cells).collect()
    for upr in (1.0, 2.0):
        want = brute_ridge(rows, upr)
        mine = {(r.feature, r.value): r.coef for r in got if r.upr == upr}
        assert set(mine) == set(want)
        for t, c in want.items():
            assert abs(mine[t] - c) < 1e-8


def test_large_feature_is_eliminated_exactly():
    rng = np.random.default_rng(5)
    sizes = {"intercept": 1, "hour": 24, "page_type": 900, "day": 7}
    feature = np.repeat(list(sizes), list(sizes.values()))
    values = np.hstack([np.eye(n)[rng.integers(0, n, 5000)] for n in sizes.values()])
    weight, cost = rng.integers(1, 1000, 5000), rng.normal(size=5000)
    gram = values.T @ (weight[:, None] * values) + np.diag(feature != "intercept")
    rhs = values.T @ (weight * cost)
    i, j = np.nonzero(np.triu(gram, 1))
    assert np.abs(pol.solve_one_hot(i, j, gram[i, j], gram.diagonal().copy(), rhs, feature) - np.linalg.solve(gram, rhs)).max() < 1e-8


def test_linear_scores_every_context_including_unseen(spark):
    cells, rows = small_cells(spark)
    coefs = pol.fit_ridge(cells)
    ctx = spark.createDataFrame(
        [(6, 23, "yes", "yes", "AT_a", "top"), (0, 0, "no", "no", None, "top"), (1, 5, "no", "no", "BT_b", "top")],
        "day int, hour int, is_holiday string, is_weekend string, page_type string, ad_position string",
    )
    out = pol.score_linear(ctx, coefs).collect()
    assert len(out) == 3
    c = {(r.feature, r.value, r.upr): r.coef for r in coefs.collect()}
    for r in out:
        preds = {}
        for upr in (1.0, 2.0):
            s = c[("intercept", "", upr)]
            for f in FEATS:
                v = getattr(r, f)
                s += c.get((f, None if v is None else str(v), upr), 0.0)
            preds[upr] = s
        best = min(preds, key=lambda u: (preds[u], u))
        assert r.upr == best and abs(r.predicted_cost - preds[best]) < 1e-9


def test_table_policy_ties_go_to_lower_price_and_fallback(spark):
    rows = [(0, 1, "no", "no", "AT_a", "top", 3.0, 1, -5000, 2), (0, 1, "no", "no", "AT_a", "top", 1.5, 1, -5000, 2)]
    cells = spark.createDataFrame(
        rows, "day int, hour int, is_holiday string, is_weekend string, page_type string, ad_position string, upr double, n_price long, sum_cost_e4 long, n_context long"
    )
    out = pol.table_policy(pol.ips_cells(cells)).collect()
    assert len(out) == 2
    assert {r.upr for r in out} == {1.5}


def test_equal_costs_from_different_terms_tie(spark):
    # Price 1.0: 7 * (-1 - 1 - 1) / 3 = -7; price 2.0: 7 * (-4 + 0 + 0) / 4 = -7; both weigh 21.
    rows = [(0, 1, "no", "no", "AT_a", "top", upr, n, cost, 7) for upr, n, costs in ((1.0, 3, (-1, -1, -1)), (2.0, 4, (-4, 0, 0))) for cost in costs]
    cells = spark.createDataFrame(
        rows, "day int, hour int, is_holiday string, is_weekend string, page_type string, ad_position string, upr double, n_price long, sum_cost_e4 long, n_context long"
    )
    ips = pol.ips_cells(cells)
    assert {(r.upr, r.num_e4, r.weight) for r in ips.collect()} == {(1.0, -7, 21.0), (2.0, -7, 21.0)}
    out = pol.table_policy(ips).collect()
    assert [r.upr for r in out] == [1.0, 1.0]
    assert sorted(r.day is None for r in out) == [False, True]


def test_costs_are_compared_as_exact_fractions(spark):
    # Mean costs -19999/20000 and -20000/20001 differ by 2.5e-9 in units of 1e-4.
    rng = np.random.default_rng(3)
    rows = [(0, 1.0, 20000, -19999, 40001), (0, 2.0, 20001, -20000, 40001)]
    big = 10**9
    rows += [(1, 1.0, big, -(big - 1), 2 * big + 1), (1, 2.0, big + 1, -big, 2 * big + 1)]
    for group in range(2, 60):
        # Few small numbers, so that many sums of different fractions are equal.
        for upr in (3.0, 2.0, 1.0):
            rows += [(group, upr, int(n), -int(rng.integers(0, 3) * n), int(n + rng.integers(0, 2) * 6)) for n in rng.choice([1, 2, 3, 4, 6, 7], 3)]
    cells = spark.createDataFrame(rows, "day int, upr double, n_price long, sum_cost_e4 long, n_context long")
    got = {r.day: r.upr for r in pol.table_policy(pol.ips_cells(cells, ["day"]), ["day"]).collect()}

    def best(rows):
        cost = {u: Fraction(sum(Fraction(s * c, n) for _, p, n, s, c in rows if p == u), sum(c for _, p, n, s, c in rows if p == u)) for u in {r[1] for r in rows}}
        return min(cost, key=lambda u: (cost[u], u))

    assert got == {None: best(rows), **{g: best([r for r in rows if r[0] == g]) for g in {r[0] for r in rows}}}
    assert got[0] == got[1] == 2.0


def test_schedule_changes_name_every_kind(spark):
    from pricebandit.operators.schedule import schedule_changes

    slots = lambda rows: spark.createDataFrame([("/a", 0, hour, upr) for hour, upr in rows], "adunit string, day int, hour int, upr double")
    out = schedule_changes(slots([(1, 1.0), (2, 1.0), (3, 1.0)]), slots([(2, 1.0), (3, 2.0), (4, 2.0)])).collect()
    assert {r.hour: r.change for r in out} == {1: "removed", 2: "unchanged", 3: "changed", 4: "added"}


def test_decode_rejects_unknown_ids(spark):
    import pytest
    from pricebandit.operators.vocab import decode_actions

    rows = spark.createDataFrame([(1.5,), (3.0,)], "upr double")
    vocab = fit_action_vocabulary(rows)
    ok = decode_actions(spark.createDataFrame([(0,), (1,)], "action_id int"), vocab).orderBy("action_id").collect()
    assert [r.upr for r in ok] == [1.5, 3.0]
    with pytest.raises(Exception):
        decode_actions(spark.createDataFrame([(5,)], "action_id int"), vocab).collect()


def test_recommendation_can_price_unseen_combinations_linearly(spark, data_root):
    from pricebandit.operators.schedule import contexts_to_price
    from pricebandit.plans import recommend
    from pricebandit.session import fresh_dir
    from pricebandit.sources.model_store import load_model
    from pricebandit.sources.tables import read_feedback_log, read_holidays, read_scoring_contexts

    d = os.path.join(data_root, "sf0.01")
    log, hol, ctx = read_feedback_log(spark, d), read_holidays(spark, d), read_scoring_contexts(spark, d)
    root = fresh_dir(spark, "m")
    run = recommend.recommend(spark, log, hol, ctx, root, fresh_dir(spark, "s"), unseen="linear")
    model = load_model(spark, root)
    keys = ["date", "adunit", "hour"]
    table = pol.choose_prices(contexts_to_price(ctx, hol), model["policy"]).select(*keys, F.col("upr").alias("t"))
    linear = pol.score_linear(contexts_to_price(ctx, hol), model["coefficients"]).select(*keys, F.col("upr").alias("l"))
    seen = model["policy"].where(F.col("day").isNotNull()).select(*FEATS, F.lit(True).alias("seen"))
    both = run.priced.join(table, keys).join(linear, keys)
    both = both.join(seen, [both[f].eqNullSafe(seen[f]) for f in FEATS], "left")
    assert run.priced.count() == table.count()
    assert both.where(F.col("seen") & (F.col("upr") != F.col("t"))).count() == 0
    assert both.where(F.col("seen").isNull() & (F.col("upr") != F.col("l"))).count() == 0
    assert both.where(F.col("seen").isNull()).count() > 0
