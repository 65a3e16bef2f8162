"""Pricing jobs against the same jobs in plain Python with exact fractions."""

import datetime as dt
from collections import Counter

import pytest
from pricebandit.sources.model_store import load_serving_model, save_model, serve_model, serving_version
from tests import brute_force as plain


@pytest.fixture(scope="module")
def rows(odd_dir):
    return plain.usable_rows(odd_dir)


@pytest.fixture(scope="module")
def policy(rows):
    return plain.policy(rows)


def near(a, b):
    return (a is None) == (b is None) and (a is None or abs(a - float(b)) < 1e-9 * max(1, abs(a)))


def test_pricing_without_a_model_fails(spark, odd_dir, tmp_path):
    from pricebandit.plans.recommend import price_with_model

    with pytest.raises(Exception):
        price_with_model(spark, spark.createDataFrame([], "date date, adunit string, hour int"), spark.createDataFrame([], "date date"), str(tmp_path))


def trial(rows, train):
    """Matched rows and cost of the policy of ``train`` on ``rows``."""
    best, fallback = plain.policy(train)
    rows = [r for r in rows if r.placement]
    matched = [r for r in rows if r.upr == best.get(r.features, fallback)[1]]
    of_price, of_context = Counter((r.context, r.upr) for r in rows), Counter(r.context for r in rows)
    inverse = [of_context[r.context] / of_price[r.context, r.upr] for r in matched]
    return len(matched), sum(r.cost * w for r, w in zip(matched, inverse)) / sum(inverse) / 1e4 if matched else None


def test_losing_or_failed_candidate_leaves_the_serving_model(spark, tmp_path):
    from pricebandit.operators.policy import FEATURES, ips_cells
    from pricebandit.plans.serving import serve_if_better

    root, shape = str(tmp_path), "day int, hour int, is_holiday string, is_weekend string, page_type string, ad_position string, "
    key = (0, 1, "no", "no", "AT_a", "top")
    trial = ips_cells(spark.createDataFrame([(*key, 1.0, 5, -50, 10), (*key, 2.0, 5, -90, 10)], shape + "upr double, n_price bigint, sum_cost_e4 bigint, n_context bigint"))

    def save(upr, columns=FEATURES):
        vocabulary = spark.createDataFrame([(upr, 0)], "upr double, action_id int")
        chosen = spark.createDataFrame([(*key, upr), (*[None] * 6, upr)], shape + "upr double").select(*columns, "upr")
        return save_model(spark, root, action_vocabulary=vocabulary, feature_vocabulary=vocabulary, policy=chosen)

    good, bad, unmatched, broken, better = save(1.0), save(1.0), save(9.0), save(2.0, ["day"]), save(2.0)
    serve_model(spark, root, good)
    for loser in (bad, unmatched):
        serve_if_better(spark, root, loser, trial)
        assert serving_version(spark, root) == good
    with pytest.raises(Exception):
        serve_if_better(spark, root, broken, trial)
    assert load_serving_model(spark, root)["policy"].first().upr == 1.0
    serve_if_better(spark, root, better, trial)
    assert serving_version(spark, root) == better
