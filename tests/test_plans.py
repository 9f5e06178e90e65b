"""Physical-plan properties that matter at scale."""

import re

from riskloom.plans import master, modeling, quality, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_loan_level_jobs_run_without_python_rows(spark, small_dir):
    for job in (master.master_dataset, master.repayment_summary, quality.loan_book_join,
                master.schedule_reconciliation, master.scorecard_scores, quality.validate_loans):
        p = plan_of(job(spark, small_dir))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, job.__name__


def test_dedupe_is_a_combining_aggregate(spark, small_dir):
    p = plan_of(quality.dedupe_loans(spark, small_dir))
    assert "partial_min" in p and "Window" not in p


def test_split_ranks_within_hash_buckets(spark, small_dir):
    from riskloom.operators.sampling import stratified_split
    df = stratified_split(master.master_dataset(spark, small_dir), "is_default", "loan_id")
    p = df._jdf.queryExecution().executedPlan().toString()
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", p)
    assert windows and any("_bucket" in w for w in windows)
    row_windows = [w for w in windows if "_bucket" in w]
    assert all("is_default" in w for w in row_windows)


def test_reports_read_only_needed_columns(spark, small_dir):
    p = reports.default_rate_by_risk_band(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", p)
    assert schemas and all(set(s.split(",")) <= {"risk_band:string", "is_default:int"} for s in schemas)
    assert "PushedFilters: [IsNotNull(risk_band)]" in p


def test_model_scoring_needs_no_shuffle(spark, small_dir):
    t = modeling.trained(spark, small_dir)
    scored = modeling.mdl.predict_default(t.model(), t.splits)
    assert "Exchange" not in plan_of(scored)
