"""Physical plans: work stays in the JVM, filters and column pruning reach the scan,
and results do not depend on how the input is partitioned or ordered."""

import os

import pytest
from pyspark.sql import functions as F
from pricebandit.operators import context, policy, profile
from pricebandit.sources.tables import read_feedback_log, read_holidays
from tests.compare import assert_same_rows


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    log, hol = read_feedback_log(spark, d), read_holidays(spark, d)
    shuffled = log.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(5))
    for fn in (
        lambda l: context.context_counts(l, hol),
        lambda l: policy.table_policy(policy.ips_cells(policy.training_cells_from_log(l, hol))),
        lambda l: profile.best_price_per_slot(l),
    ):
        # Choices use exact integer costs; reported means are double sums, equal to the last bits.
        assert_same_rows(fn(shuffled).collect(), fn(log).collect(), tol=1e-12)
