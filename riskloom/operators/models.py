"""Default models: preprocessing pipeline, class weights, logistic regression and random forest.

Preprocessing is fitted on training loans only and saved with the model:
numeric predictors are z-scored with training means and population
deviations (a missing value becomes 0, the mean), and each categorical
predictor becomes one indicator per training category in code-point order,
with unseen values and nulls all zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators import forest

NUMERIC_PREDICTORS = [
    "age", "annual_income", "credit_score", "existing_loans_count", "existing_debt", "loan_amount",
    "interest_rate", "tenure_months", "dti_ratio", "avg_monthly_balance", "avg_monthly_inflow",
    "avg_monthly_outflow", "num_bounced_payments_last_year", "num_active_credit_lines",
    "loan_to_income_ratio", "customer_tenure_years",
]
CATEGORICAL_PREDICTORS = ["gender", "state", "city_tier", "employment_type", "education", "loan_purpose"]
MODEL_NAMES = {"logistic": "Logistic Regression", "forest": "Random Forest"}


def balanced_weights(train: DataFrame, label: str = "is_default") -> DataFrame:
    """Per class present: training rows and the weight ``n / (k * n_c)``."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).cast("long").alias("training_loans"))
    totals = counts.agg(F.sum("training_loans").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return counts.crossJoin(F.broadcast(totals)).select(
        label, "training_loans", (F.col("_n") / (F.col("_k") * F.col("training_loans"))).alias("weight"))


def with_weights(train: DataFrame, weights: DataFrame, label: str = "is_default") -> DataFrame:
    """Attach each training row's class weight (the weights table has one row per class)."""
    return train.join(F.broadcast(weights.select(label, "weight")), label, "inner")


def category_vocabulary(train: DataFrame, cols: Sequence[str] = CATEGORICAL_PREDICTORS) -> DataFrame:
    """Per categorical column, each non-null training value with its one-hot position and count."""
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in cols])).alias("kv")).select(
        "kv.column_name", "kv.category").where(F.col("category").isNotNull())
    counts = stacked.groupBy("column_name", "category").agg(F.count(F.lit(1)).cast("long").alias("training_loans"))
    w = Window.partitionBy("column_name").orderBy("category")
    return counts.select("column_name", "category", (F.row_number().over(w) - 1).cast("int").alias("category_index"),
                         "training_loans")


def numeric_scaler(train: DataFrame, cols: Sequence[str] = NUMERIC_PREDICTORS) -> SQLTransformer:
    """A saved-with-the-model transformer z-scoring ``cols`` with training statistics.

    The statistics are one aggregated row; they become literals in the
    transformer's statement, so scoring needs no join.
    """
    stats = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                      *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    parts = []
    for i, c in enumerate(cols):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if m is None or s is None or s == 0:
            parts.append(f"CAST(0.0 AS DOUBLE) AS z_{c}")
        else:
            parts.append(f"coalesce((CAST({c} AS DOUBLE) - CAST({float(m)!r} AS DOUBLE)) / CAST({float(s)!r} AS DOUBLE),"
                         f" CAST(0.0 AS DOUBLE)) AS z_{c}")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def preprocessing_stages(train: DataFrame, numeric: Sequence[str] = NUMERIC_PREDICTORS,
                         categorical: Sequence[str] = CATEGORICAL_PREDICTORS) -> list:
    """Scaler, indexers, encoder and assembler; the scaler is already fitted on ``train``."""
    scaler = numeric_scaler(train, numeric)
    indexer = StringIndexer(inputCols=list(categorical), outputCols=[f"i_{c}" for c in categorical],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"i_{c}" for c in categorical], outputCols=[f"o_{c}" for c in categorical],
                            dropLast=True)
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in numeric] + [f"o_{c}" for c in categorical],
                                outputCol="features")
    return [scaler, indexer, encoder, assembler]


def fit_preprocessing(train: DataFrame) -> PipelineModel:
    """Scaling and one-hot encoding learned from ``train``, without a classifier."""
    return Pipeline(stages=preprocessing_stages(train)).fit(train)


def _logistic(total_weight: float, max_iter: int = 1000, tol: float = 1e-6) -> LogisticRegression:
    """Class-weighted logistic regression with an L2 penalty of half the squared coefficients (C = 1).

    Spark minimises the weighted mean log loss plus ``regParam/2 * |b|^2``;
    with ``regParam = 1 / sum(weights)`` that is the weighted total log loss
    plus half the squared norm, the intercept unpenalised.
    """
    return LogisticRegression(featuresCol="features", labelCol="_label", weightCol="weight",
                              regParam=1.0 / float(total_weight), elasticNetParam=0.0, standardization=False,
                              fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")


def _forest(trees: int = 300, depth: int = 10, min_leaf: int = 20, seed: int = 42) -> RandomForestClassifier:
    """Settings of the class-weighted random forest: bootstrap samples, Gini, square-root feature sampling."""
    return RandomForestClassifier(featuresCol="features", labelCol="_label", weightCol="weight", numTrees=trees,
                                  maxDepth=depth, minInstancesPerNode=min_leaf, impurity="gini",
                                  featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0, seed=seed,
                                  cacheNodeIds=False)


def fit_default_models(train: DataFrame, label: str = "is_default", trees: int = 300,
                       kinds: Sequence[str] = ("logistic", "forest")) -> dict[str, PipelineModel]:
    """Fit the preprocessing once, then each classifier on the assembled features.

    Both classifiers train concurrently; each returned pipeline is the
    preprocessing followed by its classifier, so it scores raw master rows.
    """
    from concurrent.futures import ThreadPoolExecutor

    labelled = train.withColumn("_label", F.col(label).cast("double"))
    prep = fit_preprocessing(labelled)
    # Not cached: each learner reads the vectors a few times and keeps its own compact form of them.
    feats = prep.transform(labelled).select("features", "_label", "weight")
    total_weight = feats.agg(F.sum("weight")).first()[0]
    makers = {"logistic": lambda: _logistic(total_weight).fit(feats), "forest": lambda: forest.fit(_forest(trees), feats)}
    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        fitted = dict(zip(kinds, pool.map(lambda k: makers[k](), kinds)))
    return {k: PipelineModel(stages=[*prep.stages, m]) for k, m in fitted.items()}


def fit_logistic(train: DataFrame, label: str = "is_default") -> PipelineModel:
    return fit_default_models(train, label, kinds=("logistic",))["logistic"]


def fit_forest(train: DataFrame, label: str = "is_default", trees: int = 300) -> PipelineModel:
    return fit_default_models(train, label, trees=trees, kinds=("forest",))["forest"]


def with_default_probability(classifier: Model, feats: DataFrame, out: str) -> DataFrame:
    """Add a fitted classifier's probability of default (class 1) to preprocessed rows; no shuffle."""
    nodes = forest.nodes_of(classifier, feats.sparkSession) if isinstance(classifier, RandomForestClassificationModel) else None
    if nodes:
        return forest.with_probability(nodes, feats, out)
    named = classifier.copy()
    named.setProbabilityCol("_probability").setRawPredictionCol("_raw").setPredictionCol("_prediction")
    return named.transform(feats).withColumn(out, vector_to_array(F.col("_probability"))[1]).drop("_probability", "_raw", "_prediction")


def predict_default(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("loan_id", "is_default"),
                    out: str = "probability") -> DataFrame:
    """Probability of default (class 1) for each row; no shuffle."""
    feats = PipelineModel(stages=model.stages[:-1]).transform(df)
    return with_default_probability(model.stages[-1], feats, out).select(*keep, out)


def feature_names(model: PipelineModel, numeric: Sequence[str] = NUMERIC_PREDICTORS,
                  categorical: Sequence[str] = CATEGORICAL_PREDICTORS) -> list[str]:
    """Names of the assembled features: numeric columns, then ``column=category`` indicators."""
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    names = list(numeric)
    for c, labels in zip(categorical, indexer.labelsArray):
        names += [f"{c}={v}" for v in labels]
    return names


def importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Name and impurity importance of each feature of a fitted forest."""
    return list(zip(feature_names(model), map(float, model.stages[-1].featureImportances.toArray())))


def feature_matrix(df: DataFrame, prep: PipelineModel, key: str = "loan_id",
                   numeric: Sequence[str] = NUMERIC_PREDICTORS,
                   categorical: Sequence[str] = CATEGORICAL_PREDICTORS) -> DataFrame:
    """Model inputs, as fitted preprocessing makes them, in long form: one row per loan and feature (index, name, value)."""
    names = feature_names(prep, numeric, categorical)
    feats = prep.transform(df).select(key, vector_to_array("features").alias("_v"))
    name_arr = F.array(*[F.lit(n) for n in names])
    return feats.select(key, F.posexplode("_v").alias("feature_index", "value")).select(
        key, F.element_at(name_arr, F.col("feature_index") + 1).alias("feature"),
        F.col("feature_index").cast("int").alias("feature_index"), "value")
