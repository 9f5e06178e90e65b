"""Default-model jobs: split, weights, features, two classifiers, comparison and scores.

Training is the expensive part, so one run fits both models once per
application and input folder, writes the held-out scores, the comparison,
the saved winning model and the scores of every loan under the work root,
and every job below reads those outputs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import risk_tier
from riskloom.operators import models as mdl
from riskloom.operators.evaluation import roc_auc
from riskloom.operators.sampling import stratified_split
from riskloom.operators.master import cleaning_statistics
from riskloom.plans.inputs import _fingerprint, joined_table, split_table
from riskloom.session import scratch_path

_TRAINED: dict[tuple, "TrainedModels"] = {}


def split_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table with a ``split`` column: 'train' or 'test' (exact 75/25 per class)."""
    return split_table(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """loan_id, is_default and the split each master loan falls in."""
    return split_master(spark, data_dir).select("loan_id", "is_default", "split")


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_master(spark, data_dir).where(F.col("split") == "train").drop("split")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights that balance defaulted and repaid training loans."""
    return mdl.balanced_weights(_training(spark, data_dir))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training categories of each categorical predictor with their one-hot positions."""
    return mdl.category_vocabulary(_training(spark, data_dir))


@dataclass
class TrainedModels:
    """Outputs of one training run (all written under ``root``)."""

    root: str
    splits: DataFrame
    test_scores: dict[str, DataFrame]
    comparison: DataFrame
    winner: str
    model_path: str
    scores: DataFrame
    importances: list[tuple[str, float]]

    def model(self) -> PipelineModel:
        return PipelineModel.load(self.model_path)


def train_models(spark: SparkSession, data_dir: str, out_dir: str | None = None, trees: int = 300,
                 master: DataFrame | None = None) -> TrainedModels:
    """Fit both models on training loans, compare them on test loans, save the winner, score every loan.

    Writes ``splits``, ``test_scores_<model>``, ``model_comparison``,
    ``default_model`` (the winning pipeline with its preprocessing) and
    ``loan_risk_scores`` under ``out_dir``.
    """
    root = out_dir or scratch_path(spark, "default-models")
    if master is None:
        splits = split_table(spark, data_dir)
    else:
        splits_path = os.path.join(root, "splits")
        stratified_split(master, "is_default", "loan_id", 0.25, seed=42).write.parquet(splits_path)
        splits = spark.read.parquet(splits_path)
    train = splits.where(F.col("split") == "train").drop("split")
    test = splits.where(F.col("split") == "test").drop("split")
    fitted = mdl.fit_default_models(mdl.with_weights(train, mdl.balanced_weights(train)), trees=trees)
    # Preprocess once and score every loan with both models in one pass.
    prep = PipelineModel(stages=fitted["forest"].stages[:-1])
    scored = prep.transform(splits)
    for name, model in fitted.items():
        scored = mdl.with_default_probability(model.stages[-1], scored, name)
    both_path = os.path.join(root, "scores_both_models")
    scored.select("loan_id", "customer_id", "is_default", "split", *fitted).write.parquet(both_path)
    both = spark.read.parquet(both_path)
    test_scores = {name: both.where(F.col("split") == "test").select("loan_id", "is_default",
                                                                       F.col(name).alias("probability"))
                   for name in fitted}
    with ThreadPoolExecutor(max_workers=2) as pool:
        aucs = dict(zip(test_scores, pool.map(lambda n: roc_auc(test_scores[n]).first()["auc"], test_scores)))
    winner = "forest" if (aucs["forest"] or 0.0) >= (aucs["logistic"] or 0.0) else "logistic"
    comparison = spark.createDataFrame(
        [(mdl.MODEL_NAMES[n], aucs[n], n == winner) for n in ("logistic", "forest")],
        "Model string, AUC_ROC double, selected boolean")
    comparison.write.parquet(os.path.join(root, "model_comparison"))
    model_path = os.path.join(root, "default_model")
    fitted[winner].write().save(model_path)
    save_cleaning_statistics(spark, data_dir, model_path)
    both.select("loan_id", "customer_id", "is_default", F.col(winner).alias("default_probability")).select(
        "*", risk_tier(F.col("default_probability")).alias("predicted_risk_tier")).write.parquet(
        os.path.join(root, "loan_risk_scores"))
    return TrainedModels(root, splits, test_scores, spark.read.parquet(os.path.join(root, "model_comparison")),
                         winner, model_path, spark.read.parquet(os.path.join(root, "loan_risk_scores")), mdl.importances(fitted["forest"]))


def save_cleaning_statistics(spark: SparkSession, data_dir: str, model_path: str) -> None:
    """Store the master table's fill values and caps beside the model, for scoring new loans."""
    for name, df in cleaning_statistics(joined_table(spark, data_dir)).items():
        df.write.parquet(os.path.join(model_path, "cleaning", name))


def load_scoring_model(spark: SparkSession, model_path: str) -> tuple[PipelineModel, dict[str, DataFrame]]:
    """The saved default model and the cleaning statistics stored with it."""
    stats = {name: spark.read.parquet(os.path.join(model_path, "cleaning", name))
             for name in ("employment_medians", "score_median", "caps")}
    return PipelineModel.load(model_path), stats


def _run_key(spark: SparkSession, data_dir: str) -> tuple:
    return spark.sparkContext.applicationId, data_dir.rstrip("/"), _fingerprint(spark, data_dir)


def trained(spark: SparkSession, data_dir: str) -> TrainedModels:
    """The training run for ``data_dir`` in this application, fitted on first use."""
    key = _run_key(spark, data_dir)
    if key not in _TRAINED:
        _TRAINED[key] = train_models(spark, data_dir)
    return _TRAINED[key]


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized numeric predictors and one-hot indicators per loan, long form. No model is trained for it."""
    return mdl.feature_matrix(split_master(spark, data_dir), mdl.fit_preprocessing(_training(spark, data_dir)))


def logistic_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out default probabilities of the class-weighted logistic regression. No forest is grown for it."""
    train = _training(spark, data_dir)
    model = mdl.fit_logistic(mdl.with_weights(train, mdl.balanced_weights(train)))
    return mdl.predict_default(model, split_master(spark, data_dir).where("split = 'test'"))


def forest_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out default probabilities of the class-weighted random forest."""
    return trained(spark, data_dir).test_scores["forest"]


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC AUC of both models and which one was chosen."""
    return trained(spark, data_dir).comparison


def loan_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every master loan scored by the chosen model, with its risk tier."""
    return trained(spark, data_dir).scores


def _importances(spark: SparkSession, data_dir: str) -> list[tuple[str, float]]:
    """Those of the training run if there was one. Otherwise only the forest is grown, and no loan is scored."""
    known = _TRAINED.get(_run_key(spark, data_dir))
    if known:
        return known.importances
    train = _training(spark, data_dir)
    return mdl.importances(mdl.fit_forest(mdl.with_weights(train, mdl.balanced_weights(train))))


def feature_importance(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` predictors with the largest forest impurity importance."""
    ranked = sorted(_importances(spark, data_dir), key=lambda t: (-t[1], t[0]))[:k]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted default probability and observed default rate per score decile of the chosen model.

    Class-balanced training raises predicted probabilities above observed
    rates; this table shows by how much, decile by decile.
    """
    from riskloom.operators.evaluation import calibration_by_decile
    scores = trained(spark, data_dir).scores
    return calibration_by_decile(scores, score="default_probability")
