"""Expected loss and worsening repayment, on rows built here and on whole jobs."""

import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import exposure
from riskloom.plans import exposure as jobs
from riskloom.plans.inputs import later_snapshot, master_table
from tests.conftest import data_root


def test_outstanding_principal(spark):
    rows = [(1200.0, 0.0, 12, 3), (1200.0, 12.0, 12, 0), (1200.0, 12.0, 12, 12), (1200.0, 12.0, 12, 6), (5.0, 1.0, 0, 0)]
    loans = spark.createDataFrame(rows, "p double, r double, n long, k long")
    found = [r[0] for r in loans.select(exposure.outstanding_principal(*map(F.col, "prnk"))).collect()]
    left, payment = 1200.0, 1200 * 0.01 / (1 - 1.01 ** -12)
    for _ in range(6):
        left = left * 1.01 - payment
    assert found[:4] == pytest.approx([900, 1200, 0, left]) and found[4] is None


def test_calibration_takes_the_default_share_of_the_score_bin(spark):
    test = spark.createDataFrame([(i / 100, int(i > 90)) for i in range(1, 101)], "default_probability double, is_default int")
    scores = spark.createDataFrame([(0.0,), (0.5,), (0.9,), (0.95,), (1.0,)], "default_probability double")
    found = {r[0]: r[1] for r in exposure.calibrate(scores, test).select("default_probability", "calibrated_probability").collect()}
    assert found == {0.0: 0.0, 0.5: 0.0, 0.9: 0.0, 0.95: 1.0, 1.0: 1.0}


def test_worsening_loans(spark):
    histories = {
        "later each time": [("Paid", 0), ("Paid", 3), ("Paid", 9)],
        "missed twice": [("Paid", 50), ("Missed", None), ("Missed", None)],
        "paid after a missed one": [("Paid", 1), ("Missed", None), ("Paid", 90)],
        "unknown delay": [("Paid", None), ("Paid", 3), ("Paid", 9)],
        "too short": [("Paid", 0), ("Missed", None)],
        "better at the end": [("Paid", 0), ("Paid", 3), ("Paid", 9), ("Paid", 9)],
    }
    rows = [(name, n, *record) for name, records in histories.items() for n, record in enumerate(records, 1)]
    rows += [("later each time", 3, "Missed", None), ("later each time", None, "Unallocated", None)]
    table = spark.createDataFrame(rows, "loan_id string, installment_no long, payment_status string, days_late long")
    found = {r[0]: tuple(r)[1:] for r in exposure.worsening_loans(table).collect()}
    assert found == {"later each time": (3, 0, 9), "missed twice": (3, 2, None)}


def test_jobs_write_what_they_return(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    losses = jobs.expected_credit_loss(spark, folder, str(tmp_path))
    active = master_table(spark, folder).where("loan_status = 'Active'")
    assert losses.count() == active.count() == losses.select("loan_id").distinct().count()
    assert losses.where("outstanding_principal < -0.01 or calibrated_probability is null").isEmpty()
    totals = spark.read.parquet(str(tmp_path / "totals")).agg(F.sum("expected_loss")).first()[0]
    assert totals == pytest.approx(losses.agg(F.sum("expected_loss")).first()[0])

    watched = jobs.early_delinquency_watchlist(spark, folder, str(tmp_path))
    assert watched.count() == watched.select("loan_id").distinct().count()
    later = master_table(spark, later_snapshot(spark, folder))
    assert watched.join(later.where("loan_status = 'Active'"), "loan_id", "left_anti").isEmpty()
