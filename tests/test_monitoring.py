"""Backtests, drift of new loans, moves between segments, and jobs that start from saved outputs."""

import datetime
import math
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from riskloom.operators import drift
from riskloom.plans import drift as drift_plans


def monthly(values, key):
    return [(key, datetime.date(2020 + i // 12, i % 12 + 1, 1), v) for i, v in enumerate(values)]


def test_stability_index_by_hand(spark):
    old = spark.createDataFrame([(float(i), "x" if i < 15 else "y", 1.0) for i in range(1, 21)] + [(None, None, 1.0)] * 5,
                                "n double, t string, same double")
    new = spark.createDataFrame([(100.0, "z", 1.0), (-5.0, "x", 1.0), (None, "x", 1.0), (2.9, None, 1.0)], old.schema)
    deciles = drift.reference_deciles(old, ["n", "same"])
    sides = [drift.histograms(df, deciles, ["n", "same"], ["t"]) for df in (old, new)]
    found = {r.feature: r for r in drift.stability(*sides, ["n", "same", "t"]).collect()}

    def index(shares):
        return sum((q - p) * math.log(q / p) for p, q in shares)

    e = 0.0001
    assert found["t"].psi == pytest.approx(index([(14 / 25, 2 / 4), (6 / 25, e), (e, 1 / 4), (5 / 25, 1 / 4)]))
    # Deciles of 1 to 20 are 2.9, 4.8 and so on: two values in each bin, and 2.9 itself belongs to the first.
    assert found["n"].psi == pytest.approx(index([(2 / 25, 2 / 4), *[(2 / 25, e)] * 8, (2 / 25, 1 / 4), (5 / 25, 1 / 4)]))
    assert (found["same"].psi, found["n"].baseline_loans, found["n"].new_loans) == (0.0, 25, 4)
    none = drift.stability(sides[0], sides[1].where("false"), ["n"]).first()
    assert (none.baseline_loans, none.new_loans, none.psi) == (25, 0, None)


def test_drift_job_compares_all_predictors(spark, small_dir, tmp_path):
    rows = drift_plans.score_drift(spark, small_dir, str(tmp_path)).collect()
    assert len({r.feature for r in rows}) == 23 and all(r.new_loans > 0 and r.psi >= 0 for r in rows)
    assert spark.read.parquet(str(tmp_path / "new_loan_scores")).count() == rows[0].new_loans
