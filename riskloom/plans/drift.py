"""Whether the saved default model still fits the loans that come in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import risk_tier
from riskloom.operators import drift
from riskloom.operators.master import apply_cleaning
from riskloom.operators.models import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS, predict_default
from riskloom.plans.inputs import joined_table, later_snapshot, raw_tables
from riskloom.plans.modeling import load_scoring_model, trained
from riskloom.session import scratch_path


def score_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stability index of the predictors and scores of the later extract's new loans against the training loans.

    New loans are cleaned with the statistics saved with the model and scored by it as it is. Writes their
    scores, the training loans' histograms and the drift table.
    """
    out_dir = out_dir or scratch_path(spark, "score-drift")
    models = trained(spark, data_dir)
    model, cleaning = load_scoring_model(spark, models.model_path)
    predictors, score = [*NUMERIC_PREDICTORS, *CATEGORICAL_PREDICTORS], "default_probability"

    known = raw_tables(spark, data_dir).loan_accounts.select(F.col("loan_id").alias("known_id"))
    later = joined_table(spark, later_snapshot(spark, data_dir)).join(known, F.expr("loan_id <=> known_id"), "left_anti")
    scored = predict_default(model, apply_cleaning(later, cleaning), ["loan_id", "customer_id", *predictors], score)
    scored.withColumn("predicted_risk_tier", risk_tier(F.col(score))).write.parquet(os.path.join(out_dir, "new_loan_scores"))
    new = spark.read.parquet(os.path.join(out_dir, "new_loan_scores"))

    training = models.splits.where("split = 'train'").join(models.scores.select("loan_id", score), "loan_id")
    numeric = [*NUMERIC_PREDICTORS, score]
    deciles = drift.reference_deciles(training, numeric)
    drift.histograms(training, deciles, numeric, CATEGORICAL_PREDICTORS).write.parquet(os.path.join(out_dir, "training_histograms"))
    reference = spark.read.parquet(os.path.join(out_dir, "training_histograms"))
    drift.stability(reference, drift.histograms(new, deciles, numeric, CATEGORICAL_PREDICTORS), [*predictors, score]).write.parquet(
        os.path.join(out_dir, "score_drift"))
    return spark.read.parquet(os.path.join(out_dir, "score_drift"))
