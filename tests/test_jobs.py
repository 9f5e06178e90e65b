"""Properties of the model, segmentation, forecast, streaming and restartable jobs."""

import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.plans import incremental, master, modeling, quality
from riskloom.plans.inputs import master_table, raw_tables
from riskloom.sources.schemas import INSTALLMENTS, LOAN_ACCOUNTS
from riskloom.sources.store import VersionedTable
from riskloom.sources.tables import SchemaMismatch, read_csv, read_table, write_csv
from riskloom.streaming import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def trained_small(spark, small_dir):
    return modeling.trained(spark, small_dir)


def test_models_beat_chance_and_compare(spark, trained_small):
    comp = {r["Model"]: r for r in trained_small.comparison.collect()}
    assert set(comp) == {"Logistic Regression", "Random Forest"}
    assert sum(r["selected"] for r in comp.values()) == 1
    for r in comp.values():
        assert r["AUC_ROC"] >= 0.70
    best = max(comp.values(), key=lambda r: (r["AUC_ROC"], r["Model"] == "Random Forest"))
    assert best["selected"]
    p = trained_small.scores.agg(F.min("default_probability"), F.max("default_probability"), F.count("*")).first()
    assert 0.0 <= p[0] and p[1] <= 1.0


def test_saved_model_reloads_with_identical_scores(spark, trained_small):
    model = trained_small.model()
    again = model.transform(trained_small.splits).select(
        "loan_id", F.element_at(__import__("pyspark.ml.functions", fromlist=["x"]).vector_to_array("probability"), 2)
        .alias("p"))
    joined = again.join(trained_small.scores, "loan_id")
    assert joined.where(F.col("p") != F.col("default_probability")).count() == 0
    assert joined.count() == trained_small.scores.count()


def test_logistic_fit_is_at_its_optimum(spark, trained_small):
    """Weighted log loss plus half the squared coefficients: the fit is within 0.1% of the minimum."""
    from pyspark.ml.functions import vector_to_array
    from riskloom.operators.models import balanced_weights, with_weights
    train = trained_small.splits.where(F.col("split") == "train").drop("split")
    weighted = with_weights(train, balanced_weights(train))
    pipe = modeling.mdl.fit_logistic(weighted)
    lr = pipe.stages[-1]
    feats = pipe.transform(weighted).select(vector_to_array("features").alias("x"), "is_default", "weight").toPandas()
    X = np.column_stack([np.vstack(feats["x"].to_numpy()), np.ones(len(feats))])
    y, w = feats["is_default"].to_numpy(float), feats["weight"].to_numpy(float)
    pen = np.ones(X.shape[1])
    pen[-1] = 0.0

    def objective(b):
        z = X @ b
        return float(np.sum(w * (np.logaddexp(0.0, z) - y * z)) + 0.5 * np.sum(pen * b * b))

    b = np.append(np.array(lr.coefficients.toArray()), lr.intercept)
    fitted = objective(b)
    for _ in range(30):
        p = 1.0 / (1.0 + np.exp(-(X @ b)))
        grad = X.T @ (w * (p - y)) + pen * b
        hess = X.T @ (X * (w * p * (1 - p))[:, None]) + np.diag(pen) + 1e-9 * np.eye(len(b))
        b = b - np.linalg.solve(hess, grad)
    assert fitted <= objective(b) * 1.001


def test_feature_importance_laws(spark, small_dir, trained_small):
    fi = modeling.feature_importance(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in fi] == list(range(1, 16))
    vals = [r["importance"] for r in fi]
    assert all(v >= 0 for v in vals) and vals == sorted(vals, reverse=True) and sum(vals) <= 1.0 + 1e-9
    assert "credit_score" in [r["feature"] for r in fi[:3]]


def test_feature_matrix_shape(spark, small_dir, trained_small):
    fm = modeling.feature_matrix(spark, small_dir)
    vocab = modeling.category_vocabulary(spark, small_dir).count()
    n_loans = master_table(spark, small_dir).count()
    assert fm.count() == n_loans * (16 + vocab)
    assert fm.where((F.col("feature_index") >= 16) & ~F.col("value").isin(0.0, 1.0)).count() == 0
    # the saved model sees the same features, though the matrix is made without it
    model = trained_small.model()
    seen = modeling.mdl.feature_matrix(trained_small.splits, modeling.PipelineModel(stages=model.stages[:-1]))
    assert fm.exceptAll(seen).count() == 0


def _split_files(spark, df, folder, parts):
    for i in range(parts):
        df.where(F.abs(F.hash(*df.columns)) % parts == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def test_streaming_dedupe_and_summary_survive_restart(spark, small_dir):
    inst = raw_tables(spark, small_dir).installments
    tmp = tempfile.mkdtemp(prefix="stream-src-")
    src = os.path.join(tmp, "src")
    parts = _split_files(spark, inst, os.path.join(tmp, "parts"), 3)
    out_d, out_s = os.path.join(tmp, "dedupe"), os.path.join(tmp, "summary")
    shutil.copytree(parts[0], os.path.join(src, "a"))
    jobs.installment_dedupe_stream(spark, src + "/*", out_d, files_per_batch=1)
    jobs.repayment_summary_stream(spark, src + "/*", out_s, files_per_batch=1)
    # the stream stops; more files arrive, including copies of rows already delivered
    shutil.copytree(parts[1], os.path.join(src, "b"))
    shutil.copytree(parts[2], os.path.join(src, "c"))
    shutil.copytree(parts[0], os.path.join(src, "d"))
    rows = jobs.installment_dedupe_stream(spark, src + "/*", out_d, files_per_batch=1)
    summary = jobs.repayment_summary_stream(spark, src + "/*", out_s, files_per_batch=1)
    expect = inst.distinct()
    assert rows.count() == expect.count() and rows.exceptAll(expect).count() == 0
    batch = master.repayment_summary(spark, small_dir)
    assert summary.exceptAll(batch).count() == 0 and batch.exceptAll(summary).count() == 0


def test_upsert_reapply_changes_nothing(spark, small_dir):
    tmp = tempfile.mkdtemp(prefix="upsert-")
    table = VersionedTable(spark, os.path.join(tmp, "summary"))
    inst = raw_tables(spark, small_dir).installments
    first = inst.where(F.col("due_date") < F.lit("2024-01-01"))
    assert incremental.apply_delivery(table, first, "early")
    v = table.latest_version()
    assert not incremental.apply_delivery(table, first, "early")
    assert table.latest_version() == v
    assert incremental.apply_delivery(table, inst.where(F.col("due_date") >= F.lit("2024-01-01")), "late")
    got = incremental.current_summary(table)
    want = master.repayment_summary(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_delivery_writes_only_its_own_loans(spark, small_dir, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE_EVERY", 3)
    table = VersionedTable(spark, os.path.join(tempfile.mkdtemp(prefix="upsert-"), "summary"))
    inst = raw_tables(spark, small_dir).installments
    parts = [inst.where(F.pmod(F.hash("loan_id", "due_date"), F.lit(5)) == i) for i in range(5)]
    for i, part in enumerate(parts):
        assert incremental.apply_delivery(table, part, str(i))
    loans = [p.select("loan_id").distinct().count() for p in parts]
    written = [table.read(n).count() for n in range(1, 6)]
    assert [written[i] for i in (0, 1, 3, 4)] == [loans[i] for i in (0, 1, 3, 4)] and written[2] > loans[2]
    got, want = incremental.current_summary(table), master.repayment_summary(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_schema_mismatch_fails(spark):
    tmp = tempfile.mkdtemp(prefix="schema-")
    spark.createDataFrame([("L1", 1)], "loan_id string, customer_id int").write.parquet(os.path.join(tmp, "t"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, os.path.join(tmp, "t"), LOAN_ACCOUNTS, "loan_accounts")


def test_csv_round_trip_keeps_odd_text(spark):
    import datetime as dt
    # made-up rows for the test: blanks, spaces, a no-break space, quotes, commas, non-Latin script
    rows = [("L1", "C1", 1.5, 0.0, 6, 10.25, None, dt.date(2024, 2, 29), 0.123, "Active", 0),
            ("L2", "", 2.0, 12.0, 12, 1.0, "  Home Renovation ", None, None, "Closed - Paid", 1),
            ("L3", "C 3", 3.0, 1e-9, 60, 2.0, 'say "hi", ok', dt.date(2022, 7, 1), 3.5, "नम", None)]
    df = spark.createDataFrame(rows, LOAN_ACCOUNTS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "loans")
    write_csv(df, path)
    back = read_csv(spark, path, LOAN_ACCOUNTS)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_roundtrip_job_on_odd_tables(spark):
    odd = os.path.join(data_root(), "odd")
    back = quality.csv_roundtrip(spark, odd)
    raw = raw_tables(spark, odd).loan_accounts
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_validation_quarantines_odd_rows(spark):
    odd = os.path.join(data_root(), "odd")
    q = quality.validate_borrowers(spark, odd)
    assert q.count() > 0
    assert q.where(F.col("failed_rules").rlike("(^|,)duplicate_key$|untrimmed_text|unknown_category|bad_age")).count() > 0


def test_streaming_scores_equal_batch_scores(spark, small_dir, trained_small):
    from riskloom.plans import streams
    streamed = streams.streaming_loan_scoring(spark, small_dir)
    batch = trained_small.scores
    joined = streamed.alias("s").join(batch.alias("b"), "loan_id", "full_outer")
    assert joined.where(F.col("s.default_probability").isNull() | F.col("b.default_probability").isNull()).count() == 0
    assert joined.where(F.abs(F.col("s.default_probability") - F.col("b.default_probability")) > 1e-12).count() == 0
    assert streamed.count() == streamed.select("loan_id").distinct().count()


def test_streaming_trends_keep_each_loans_first_row_across_batches(spark):
    import datetime as dt
    tmp = tempfile.mkdtemp(prefix="loan-stream-")
    src = os.path.join(tmp, "src")
    # made-up loans: L1's refreshed 'Closed - Paid' row arrives first; its 'Active' row sorts first and comes later
    b1 = [("L1", "C1", 100.0, 10.0, 12, 9.0, "Auto", dt.date(2024, 1, 5), 0.1, "Closed - Paid", 0),
          ("L2", "C2", 50.0, 10.0, 12, 5.0, None, dt.date(2024, 2, 1), 0.2, "Defaulted", 1)]
    b2 = [("L1", "C1", 100.0, 10.0, 12, 9.0, "Auto", dt.date(2024, 1, 5), 0.1, "Active", 0),
          ("L2", "C2", 50.0, 10.0, 12, 5.0, None, dt.date(2024, 2, 1), 0.2, "Defaulted", 1),
          ("L3", "C3", 70.0, 10.0, 12, 7.0, "Auto", dt.date(2024, 1, 20), 0.3, "Active", 1)]
    spark.createDataFrame(b1, LOAN_ACCOUNTS).coalesce(1).write.parquet(os.path.join(src, "b1"))
    out = os.path.join(tmp, "out")
    first = jobs.origination_trends_stream(spark, src + "/*", out)
    assert {r[0]: r[1] for r in first.select("origination_month", "loans_originated").collect()} == {
        "2024-01": 1, "2024-02": 1}
    spark.createDataFrame(b2, LOAN_ACCOUNTS).coalesce(1).write.parquet(os.path.join(src, "b2"))
    final = {r["origination_month"]: r for r in jobs.origination_trends_stream(spark, src + "/*", out).collect()}
    assert final["2024-01"]["loans_originated"] == 2 and final["2024-01"]["total_disbursed"] == 170.0
    assert final["2024-01"]["default_rate"] == 0.5 and final["2024-02"]["loans_originated"] == 1


def _loan_batches():
    """Made-up loans: the third batch brings L1 a row that sorts first, of another month, customer and amount."""
    import datetime as dt
    jan, feb, mar = dt.date(2024, 1, 5), dt.date(2024, 2, 5), dt.date(2024, 3, 5)
    return [
        [("L1", "C1", 100.0, 10.0, 12, 9.0, "Auto", feb, 0.1, "Active", 1), ("L2", "C2", 50.0, 10.0, 12, 5.0, None, mar, 0.2, "Active", 0),
         ("L4", "C2", None, 10.0, 12, 5.0, None, mar, 0.2, "Active", None)],
        [("L3", "C9", 70.0, 10.0, 12, 7.0, "Auto", mar, 0.3, "Active", 1), ("L2", "C2", 50.0, 10.0, 12, 5.0, None, mar, 0.2, "Active", 0)],
        [("L1", "C0", 80.0, 10.0, 12, 9.0, "Auto", jan, 0.1, "Active", 0)],
        [("L1", "C1", None, 10.0, 12, 9.0, "Auto", feb, 0.1, "Active", 1), (None, "C1", float("nan"), None, None, None, None, None, None, None, None)],
    ]


def test_a_loan_moves_to_another_month_and_band_when_its_first_row_changes(spark, tmp_path):
    from riskloom.operators.dedupe import dedupe_first
    from riskloom.sources.schemas import BORROWERS
    people = spark.createDataFrame([(c, *[None] * 7, score, *[None] * 4) for c, score in (("C0", 550.0), ("C1", 650.0), ("C2", 720.0))], BORROWERS)
    src, trends, bands = (str(tmp_path / n) for n in ("src", "trends", "bands"))
    seen = []
    for i, rows in enumerate(_loan_batches()):
        seen += rows
        spark.createDataFrame(rows, LOAN_ACCOUNTS).coalesce(1).write.parquet(f"{src}/b{i}")
        # every call restarts the stream
        got = jobs.origination_trends_stream(spark, src + "/*", trends)
        once = dedupe_first(spark.createDataFrame(seen, LOAN_ACCOUNTS), "loan_id")
        from riskloom.operators.portfolio import monthly_trends
        assert sorted(map(str, got.collect())) == sorted(map(str, monthly_trends(once).collect()))
        got = {r.risk_band: (r.loans, r.defaults) for r in jobs.default_rate_by_band_stream(spark, src + "/*", people, bands).collect()}
        assert got == [{"Moderate Risk": (1, 1), "Low Risk": (2, 0)}, {"Moderate Risk": (1, 1), "Low Risk": (2, 0)},
                       {"High Risk": (1, 0), "Low Risk": (2, 0)}, {"High Risk": (1, 0), "Low Risk": (2, 0), "Moderate Risk": (1, 0)}][i]
    third = VersionedTable(spark, f"{trends}/changes").read(3)
    assert {r.origination_month: r.loans for r in third.collect()} == {"2024-01": 1, "2024-02": -1}


def _rank_bounds(values, target_pos, tol):
    """The values whose 0-based ascending positions lie within ``tol`` of ``target_pos``."""
    vs = sorted(values)
    lo, hi = int(np.floor(target_pos - tol)), int(np.ceil(target_pos + tol))
    return {vs[i] for i in range(max(lo, 0), min(hi, len(vs) - 1) + 1)}


def test_approximate_caps_and_medians_within_rank_error(spark, medium_dir):
    from riskloom.operators.cleaning import group_median_fill
    from riskloom.plans.inputs import joined_table, loans_with_borrowers
    filled = group_median_fill(joined_table(spark, medium_dir), "annual_income", "employment_type").toPandas()
    for r in master.approx_winsor_caps(spark, medium_dir).collect():
        v = filled[r["column_name"]].dropna().to_numpy()
        n = len(v)
        assert r["lower_cap"] in _rank_bounds(v, 0.01 * (n - 1), 0.001 * n)
        assert r["upper_cap"] in _rank_bounds(v, 0.99 * (n - 1), 0.001 * n)
        assert r["below"] == int((v < r["lower_cap"]).sum()) and r["above"] == int((v > r["upper_cap"]).sum())
    lb = loans_with_borrowers(spark, medium_dir).toPandas()
    for r in master.approx_income_median_by_employment(spark, medium_dir).collect():
        v = lb.loc[lb["employment_type"] == r["employment_type"], "annual_income"].dropna().to_numpy()
        if len(v) == 0:
            assert r["median_income"] is None
            continue
        assert r["income_loans"] == len(v)
        assert r["median_income"] in _rank_bounds(v, 0.5 * (len(v) - 1), max(1.0, 0.001 * len(v)))


def test_approximate_box_stats_within_rank_error(spark, medium_dir):
    from riskloom.plans import reports
    m = master_table(spark, medium_dir).toPandas()
    for r in reports.approx_box_stats(spark, medium_dir).collect():
        v = m.loc[m["is_default"] == r["is_default"], r["column_name"]].dropna().to_numpy()
        n = len(v)
        assert r["n"] == n
        for q, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert r[q] in _rank_bounds(v, p * (n - 1), max(1.0, 0.001 * n))
        iqr = r["q3"] - r["q1"]
        lo, hi = r["q1"] - 1.5 * iqr, r["q3"] + 1.5 * iqr
        assert r["lower_whisker"] == v[v >= lo].min() and r["upper_whisker"] == v[v <= hi].max()
        assert r["outliers"] == int(((v < lo) | (v > hi)).sum())


def test_installment_and_loan_streams_keep_no_state_beside_their_tables(spark, small_dir, tmp_path):
    raw = os.path.join(small_dir, "installments.parquet"), os.path.join(small_dir, "loan_accounts.parquet")
    jobs.installment_dedupe_stream(spark, raw[0], str(tmp_path / "dedupe"))
    jobs.repayment_summary_stream(spark, raw[0], str(tmp_path / "summary"))
    jobs.origination_trends_stream(spark, raw[1], str(tmp_path / "trends"))
    assert all((tmp_path / name / "_checkpoint").exists() for name in ("dedupe", "summary", "trends"))
    assert not list(tmp_path.glob("*/_checkpoint/state"))


def test_logistic_scores_need_no_forest(spark, small_dir, trained_small, monkeypatch):
    want = {r.loan_id: r.probability for r in trained_small.test_scores["logistic"].collect()}

    def grow(*args, **kwargs):
        raise AssertionError("a forest was grown")

    monkeypatch.setattr(modeling.mdl, "_forest", grow)
    monkeypatch.setattr(modeling, "trained", grow)
    got = {r.loan_id: r.probability for r in modeling.logistic_default_model(spark, small_dir).collect()}
    assert got == pytest.approx(want, abs=1e-6)


def test_importances_need_no_scored_loans(spark, small_dir, monkeypatch):
    def score(*args, **kwargs):
        raise AssertionError("loans were scored")

    settings = modeling.mdl._forest
    monkeypatch.setattr(modeling.mdl, "_forest", lambda trees: settings(trees=20))
    monkeypatch.setattr(modeling, "_TRAINED", {})
    for name in ("trained", "train_models"):
        monkeypatch.setattr(modeling, name, score)
    found = modeling.feature_importance(spark, small_dir).orderBy("rank").collect()
    assert len(found) == 15 and "credit_score" in [r.feature for r in found[:3]]
    assert [r.importance for r in found] == sorted((r.importance for r in found), reverse=True)
