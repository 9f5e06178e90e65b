"""Command line: run the full lending job, one named job, or one stage from saved outputs.

    python -m riskloom refresh DATA_DIR OUT_DIR
    python -m riskloom job reports.default_rate_by_risk_band DATA_DIR OUT_PATH
    python -m riskloom save DATA_DIR MASTER_PATH MODEL_PATH
    python -m riskloom stage loan_risk_scores MASTER_PATH MODEL_PATH OUT_PATH
    python -m riskloom score-stream DATA_DIR MODEL_PATH OUT_DIR

DATA_DIR holds the raw tables as ``<name>.parquet``.  ``job`` names a
function ``module.function`` of ``riskloom.plans`` and writes its result as
Parquet to OUT_PATH.  ``save`` builds the master table and the default model
once; ``stage`` and ``score-stream`` then start from them, without rebuilding or
training anything.  Set ``spark.checkpoint.dir`` (for example with
``--conf`` in spark-submit) to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import importlib

from riskloom.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riskloom")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="build every output table; rerun to resume after a stop")
    r.add_argument("data_dir")
    r.add_argument("out_dir")
    j = sub.add_parser("job", help="run one job and write its result")
    j.add_argument("name", help="module.function under riskloom.plans, e.g. reports.monthly_trends")
    j.add_argument("data_dir")
    j.add_argument("out_path")
    s = sub.add_parser("save", help="build and save the master table and the default model")
    s.add_argument("data_dir")
    t = sub.add_parser("stage", help="run one stage from the saved master table and model")
    t.add_argument("name", help="a stage of riskloom.plans.saved, e.g. monthly_trends")
    for p in (s, t):
        p.add_argument("master_path")
        p.add_argument("model_path")
    t.add_argument("out_path")
    c = sub.add_parser("score-stream", help="score streamed loans with the saved model")
    c.add_argument("data_dir")
    c.add_argument("model_path")
    c.add_argument("out_dir")
    args = parser.parse_args(argv)
    spark = build_session("riskloom")
    if args.command == "refresh":
        from riskloom.plans.refresh import full_refresh
        full_refresh(spark, args.data_dir, args.out_dir).show(truncate=False)
    elif args.command == "save":
        from riskloom.plans.saved import save_default_model, save_master
        save_master(spark, args.data_dir, args.master_path)
        save_default_model(spark, args.data_dir, args.model_path)
    elif args.command == "stage":
        from riskloom.plans.saved import run_stage
        run_stage(spark, args.name, args.master_path, args.model_path, args.out_path)
    elif args.command == "score-stream":
        from riskloom.plans.saved import score_loan_stream
        score_loan_stream(spark, args.data_dir, args.model_path, args.out_dir)
    else:
        module, func = args.name.rsplit(".", 1)
        job = getattr(importlib.import_module(f"riskloom.plans.{module}"), func)
        job(spark, args.data_dir).write.parquet(args.out_path)


if __name__ == "__main__":
    main()
