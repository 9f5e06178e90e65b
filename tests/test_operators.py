"""Edge cases of the operators on small inputs built here (odd rows included)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from riskloom.functions.expressions import (
    income_band,
    level_instalment,
    risk_band,
    risk_tier,
    round_even,
    round_half_up_ratio,
    scorecard_z,
    sigmoid,
)
from riskloom.operators import evaluation as ev
from riskloom.operators import portfolio as pf
from riskloom.operators.cleaning import apply_caps, exact_quantiles, group_median_fill, winsor_caps
from riskloom.operators.dedupe import count_duplicates, dedupe_first
from riskloom.operators.features import tenure_years
from riskloom.operators.repayment import distinct_installments, repayment_summary
from riskloom.operators.sampling import class_quotas, mask_shares, stratified_split
from riskloom.operators.schedule import installment_schedule
from riskloom.sources.schemas import INSTALLMENTS


def one(df):
    return [tuple(r) for r in df.collect()]


def test_level_instalment(spark):
    df = spark.createDataFrame([(100000.0, 12.0, 12), (120000.0, 0.0, 12)], "a double, r double, m long")
    assert [r[0] for r in df.select(level_instalment("a", "r", "m")).collect()] == [8884.88, 10000.0]


def test_scorecard_example(spark):
    df = spark.createDataFrame([(650.0, 0.5, "Business Owner", 13.0, 38)], "s double, d double, e string, r double, a long")
    z, p = df.select(scorecard_z("s", "d", "e", "r", "a").alias("z")).select("z", sigmoid("z")).first()
    assert z == pytest.approx(-1.8, abs=1e-12)
    assert round(p, 6) == 0.141851


def test_scorecard_missing_score_and_variant_employment(spark):
    df = spark.createDataFrame([(None, 5.0, "salaried", 13.0, 38)], "s double, d double, e string, r double, a long")
    z = df.select(scorecard_z("s", "d", "e", "r", "a")).first()[0]
    # score read as 680, DTI clipped to 3, lower-case spelling gets no employment shift
    assert z == pytest.approx(-2.6 - 0.012 * 30 + 1.6 * 3, abs=1e-12)


def test_schedule_clamps_month_end(spark):
    loans = spark.createDataFrame([("L1", dt.date(2024, 1, 31), 6, 100.0), ("L0", dt.date(2024, 1, 31), 0, 1.0)],
                                  "loan_id string, origination_date date, tenure_months long, emi_amount double")
    rows = one(installment_schedule(loans, dt.date(2024, 3, 31)).orderBy("installment_no"))
    assert rows == [("L1", 1, dt.date(2024, 2, 29), 100.0), ("L1", 2, dt.date(2024, 3, 31), 100.0)]
    assert installment_schedule(loans, dt.date(2024, 2, 28)).count() == 0


def test_tenure_negative(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1), dt.date(2024, 1, 1))], "o date, a date")
    assert df.select(tenure_years(F.col("o"), F.col("a"))).first()[0] == -1.0


def test_bands_are_right_closed(spark):
    inc = spark.createDataFrame([(0.0,), (300000.0,), (300001.0,), (None,)], "x double")
    assert [r[0] for r in inc.select(income_band("x")).collect()] == [None, "Low (<3L)", "Mid (3-6L)", None]
    sc = spark.createDataFrame([(600.0,), (600.5,), (750.0,), (900.0,), (901.0,), (0.0,)], "x double")
    assert [r[0] for r in sc.select(risk_band("x")).collect()] == [
        "High Risk", "Moderate Risk", "Low Risk", "Prime", None, None]
    p = spark.createDataFrame([(0.0,), (0.1,), (0.5,), (1.0,)], "x double")
    assert [r[0] for r in p.select(risk_tier("x")).collect()] == [None, "Low", "High", "Very High"]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,)], "x double")
    assert [r[0] for r in df.select(round_even("x", 2)).collect()] == [0.12, 0.55, 1.01]
    ints = spark.createDataFrame([(201, 200), (10, 3), (-201, 200), (5, 0)], "s long, c long")
    assert [r[0] for r in ints.select(round_half_up_ratio("s", "c", 2)).collect()] == [1.01, 3.33, -1.01, None]


def test_repayment_summary_example_and_repeats(spark):
    rows = [("L", 1, dt.date(2024, 1, 1), 5.0, "Paid", 0), ("L", 2, dt.date(2024, 2, 1), 5.0, "Paid", 10),
            ("L", 3, dt.date(2024, 3, 1), 5.0, "Missed", 0), ("L", 3, dt.date(2024, 3, 1), 5.0, "Missed", 0),
            ("S", None, dt.date(2024, 3, 1), 7.0, "Unallocated", None)]
    out = {r["loan_id"]: r for r in repayment_summary(spark.createDataFrame(rows, INSTALLMENTS)).collect()}
    assert (out["L"]["total_installments_due"], out["L"]["missed_installments"], out["L"]["avg_days_late"],
            out["L"]["max_days_late"]) == (3, 1, 3.33, 10)
    assert out["S"]["avg_days_late"] is None and out["S"]["max_days_late"] is None


def test_repayment_summary_shuffles_a_loan_once_and_spreads_large_ones(spark):
    day = dt.date(2024, 1, 1)
    # Made-up records: one loan with most of them, one without an id, 150 small ones, and every record twice.
    rows = [("BIG", i, day, 5.0, "Paid", i % 7) for i in range(3000)] + [(None, 1, day, 5.0, "Missed", None)]
    rows += [(f"L{i}", n, day, 5.0, "Missed" if n else "Paid", n) for i in range(150) for n in range(2)]
    records = spark.createDataFrame(rows + rows, INSTALLMENTS)
    summary = repayment_summary(records)
    got = {r["loan_id"]: (r["total_installments_due"], r["missed_installments"], r["max_days_late"]) for r in summary.collect()}
    assert got == {"BIG": (3000, 0, 6), None: (1, 1, None), **{f"L{i}": (2, 1, 1) for i in range(150)}}
    # What is shuffled by all columns scatters a loan's records over all tasks, and they are shuffled again.
    plan = summary.select("*")._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2 and not any("emi_amount" in line for line in shuffles)


def test_installments_are_compared_after_the_shuffle(spark):
    day = dt.date(2024, 1, 1)
    rows = [("L", 1, day, 0.0, "Paid", 0), ("L", 1, day, -0.0, "Paid", 0), ("L", 1, day, 1.0, "Paid", 0), (None, None, day, 1.0, "Paid", None)]
    found = distinct_installments(spark.createDataFrame(rows + rows, INSTALLMENTS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    assert found.count() == 3


def test_group_median_fill_keeps_null_groups(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 30.0), ("a", None), ("b", None), (None, None), (None, 5.0)],
                               "g string, v double")
    got = sorted(one(group_median_fill(df, "v", "g")), key=str)
    assert got == sorted([("a", 10.0), ("a", 30.0), ("a", 20.0), ("b", None), (None, None), (None, 5.0)], key=str)


def test_winsor_caps_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    caps = winsor_caps(df, ["x"])
    lo, hi = caps.select("lower_cap", "upper_cap").first()
    assert lo == pytest.approx(1.03) and hi == pytest.approx(9.79)
    capped = [r[0] for r in apply_caps(df, caps, ["x"]).collect()]
    assert capped[1:3] == [2.0, 3.0] and capped[4] is None
    assert capped[0] == pytest.approx(1.03) and capped[3] == pytest.approx(9.79)


def test_dedupe_first_nulls_last(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", "x", 2), ("a", "x", 1), ("b", "y", None), ("b", "y", None)],
                               "k string, s string, n int")
    got = sorted(one(dedupe_first(df, "k", count_col="dups")))
    assert got == [("a", "x", 1, 2), ("b", "y", None, 1)]
    assert count_duplicates(df, "k").first()[0] == 3


def test_box_stats_example(spark):
    df = spark.createDataFrame([(float(x), 0) for x in (1, 2, 3, 4, 100)], "v double, g int")
    r = pf.box_stats(df, ["v"], "g").first()
    assert (r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (
        2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, None, 5.0), (3.0, 2.0, 5.0), (4.0, 7.0, 5.0)],
                               "a double, b double, c double")
    out = {(r[0], r[1]): r[2] for r in pf.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert round(out[("a", "b")], 6) == 0.848555 and out[("b", "a")] == out[("a", "b")]
    assert out[("a", "c")] is None and out[("c", "c")] is None and out[("a", "a")] == 1.0
    assert len(out) == 9


def test_monthly_trends_and_series(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5), 10.0, 1), (dt.date(2024, 3, 1), 20.0, 0),
                                (dt.date(2024, 4, 30), 5.0, 0)], "origination_date date, loan_amount double, is_default int")
    assert pf.monthly_trends(df).count() == 3
    s = {r["ds"]: r for r in pf.monthly_series(df).collect()}
    assert len(s) == 4
    feb = s[dt.date(2024, 2, 1)]
    assert (feb["loans_originated"], feb["total_disbursed"], feb["default_rate"]) == (0, 0.0, None)


def test_forecast_calendar_example(spark):
    months = [(dt.date(2020 + (i // 12), i % 12 + 1, 1), 1.0, 0) for i in range(49)]
    df = spark.createDataFrame(months, "origination_date date, loan_amount double, is_default int")
    cal = pf.forecast_calendar(pf.monthly_series(df)).orderBy("ds").collect()
    hist = [r["ds"] for r in cal if not r["is_future"]]
    fut = [r["ds"] for r in cal if r["is_future"]]
    assert hist[0] == dt.date(2020, 1, 1) and hist[-1] == dt.date(2023, 12, 1)
    assert fut == [dt.date(2024, m, 1) for m in range(1, 7)]


def test_split_quotas_and_weights(spark):
    assert class_quotas({0: 80, 1: 20}, 0.25) == {0: 20, 1: 5}
    assert sum(class_quotas({0: 7, 1: 3, 2: 1}, 0.25).values()) == 3
    df = spark.createDataFrame([(f"L{i:03d}", 1 if i < 20 else 0) for i in range(100)], "loan_id string, is_default int")
    split = stratified_split(df, "is_default", "loan_id")
    counts = {(r[0], r[1]): r[2] for r in split.groupBy("split", "is_default").count().collect()}
    assert counts[("test", 0)] == 20 and counts[("test", 1)] == 5
    again = stratified_split(df.repartition(7), "is_default", "loan_id")
    assert split.exceptAll(again).count() == 0
    from riskloom.operators.models import balanced_weights
    w = {r[0]: r[2] for r in balanced_weights(df).collect()}
    assert w == {0: 0.625, 1: 2.5}


def test_mask_shares_nested(spark):
    df = spark.createDataFrame([(f"C{i:04d}", 1.0, 2.0, "x") for i in range(1000)],
                               "customer_id string, annual_income double, credit_score double, education string")
    out = mask_shares(df, "customer_id", {"annual_income": 0.02, "credit_score": 0.015, "education": 0.01})
    c = out.agg(F.count_if(F.col("annual_income").isNull()), F.count_if(F.col("credit_score").isNull()),
                F.count_if(F.col("education").isNull()), F.sum("masked_columns")).first()
    assert tuple(c) == (20, 15, 10, 45)
    assert out.where(F.col("education").isNull() & F.col("annual_income").isNotNull()).count() == 0


def test_auc_curve_confusion_report(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "is_default int, probability double")
    assert ev.roc_auc(df).first()["auc"] == pytest.approx(0.875)
    curve = ev.roc_curve(df).collect()
    assert curve[0]["threshold"] is None and len(curve) == 4
    pts = {r["threshold"]: (r["fpr"], r["tpr"]) for r in curve[1:]}
    assert pts[0.4] == (0.5, 1.0) and pts[0.8] == (0.0, 0.5) and pts[0.1] == (1.0, 1.0)
    labels = spark.createDataFrame([(0, 0.1), (0, 0.2), (0, 0.9), (1, 0.9), (1, 0.2)], "is_default int, probability double")
    cm = {(r[0], r[1]): r[2] for r in ev.confusion_matrix(labels).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    rep = {r["label"]: r for r in ev.classification_report(ev.confusion_matrix(labels)).collect()}
    assert rep["1"]["precision"] == 0.5 and rep["1"]["recall"] == 0.5
    assert rep["accuracy"]["f1"] == pytest.approx(0.6) and rep["accuracy"]["precision"] is None
    empty = spark.createDataFrame([(0, 0.3)], "is_default int, probability double")
    assert ev.roc_auc(empty).first()["auc"] is None


def test_one_hot_unseen_is_zero(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer
    train = spark.createDataFrame([("a",), ("b",)], "c string")
    test = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "c string")
    model = Pipeline(stages=[StringIndexer(inputCol="c", outputCol="i", handleInvalid="keep",
                                           stringOrderType="alphabetAsc"),
                             OneHotEncoder(inputCol="i", outputCol="o")]).fit(train)
    vecs = [list(r[0].toArray()) for r in model.transform(test).select("o").collect()]
    assert vecs == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]


def test_loan_status_rule(spark):
    from riskloom.functions.expressions import loan_status
    df = spark.createDataFrame([(1, True), (1, False), (0, True), (0, False), (0, None)], "d int, c boolean")
    assert [r[0] for r in df.select(loan_status("d", "c")).collect()] == [
        "Defaulted", "Defaulted", "Closed - Paid", "Active", "Active"]


def test_raw_tables_as_sql_views(spark, small_dir):
    from riskloom.plans.master import REPAYMENT_SUMMARY_SQL
    from riskloom.sources.tables import register_raw_tables
    from riskloom.operators.repayment import repayment_summary
    raw = register_raw_tables(spark, small_dir)
    by_sql = spark.sql("SELECT loan_id, count(*) AS n FROM (SELECT DISTINCT * FROM installments) GROUP BY loan_id")
    by_api = repayment_summary(raw.installments).select("loan_id", F.col("total_installments_due").alias("n"))
    assert by_sql.exceptAll(by_api).count() == 0 and by_api.exceptAll(by_sql).count() == 0
    assert REPAYMENT_SUMMARY_SQL.startswith("WITH")


def test_calibration_deciles_against_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = [(f"L{i:04d}", rng.choice([0.1, 0.2, 0.2, 0.5, rng.random()]), rng.randint(0, 1)) for i in range(503)]
    rows.append(("L9999", None, 1))  # a loan without a score is left out
    df = spark.createDataFrame(rows, "loan_id string, probability double, is_default int")
    got = {r["score_group"]: r for r in ev.calibration_by_decile(df).collect()}
    scored = sorted((p, k, y) for k, p, y in rows if p is not None)
    n = len(scored)
    for g in range(1, 11):
        members = [t for i, t in enumerate(scored, start=1) if math.ceil(i * 10 / n) == g]
        assert got[g]["loans"] == len(members)
        assert got[g]["mean_probability"] == pytest.approx(sum(t[0] for t in members) / len(members))
        assert got[g]["observed_default_rate"] == pytest.approx(sum(t[2] for t in members) / len(members))


def test_roll_rates_small_example(spark):
    from riskloom.operators.repayment import roll_rates
    d = dt.date(2024, 1, 1)
    rows = [("A", 1, d, 1.0, "Paid", 0), ("A", 2, d, 1.0, "Missed", 0), ("A", 2, d, 1.0, "Paid", 45),
            ("A", 3, d, 1.0, "Missed", None), ("A", 5, d, 1.0, "Paid", 0),
            ("B", 1, d, 1.0, "Paid", 3), ("B", 2, d, 1.0, "Paid", 0), ("S", None, d, 9.0, "Unallocated", None)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in roll_rates(spark.createDataFrame(rows, INSTALLMENTS)).collect()}
    assert got == {("on_time", "late_31_60"): (1, 1.0), ("late_31_60", "missed"): (1, 1.0),
                   ("late_1_30", "on_time"): (1, 1.0)}


def test_exact_quantiles_equal_the_percentile_of_all_values(spark):
    odd = [None, 0.0, -0.0, -1.5, 1e-320, -1e300, float("inf"), 7.0, 7.0, 7.0]
    rows = [(g, v) for g in (None, "a") for v in odd] + [("b", float(v * v % 997) / 8 - 40) for v in range(3000)] + [("c", None), ("d", 5.0)]
    table = spark.createDataFrame(rows, "kind string, amount double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    want = table.where("amount IS NOT NULL").groupBy("kind").agg(F.percentile("amount", F.array(*map(F.lit, probs))).alias("q"))
    assert dict(exact_quantiles(table, "amount", probs, ["kind"]).collect()) == dict(want.collect())
    assert exact_quantiles(table.where("kind = 'b'"), "amount", [0.3]).collect() == table.where("kind = 'b'").agg(
        F.array(F.percentile("amount", 0.3)).alias("q")).collect()
    assert exact_quantiles(table.limit(0), "amount", [0.5]).count() == 0


def test_exact_quantiles_shuffle_only_the_values_that_can_hold_them(spark):
    values = spark.range(1000).selectExpr("id % 2 AS g", "CAST(id AS double) AS v")
    plan = exact_quantiles(values, "v", [0.5], ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
