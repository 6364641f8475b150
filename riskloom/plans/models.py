"""Model jobs: stratified split, forest training, importances, batch scoring, explanations,
multi-model scoring and inference inputs."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import contracts, explain, lineage, models, monitoring, retrieval, rules, stats
from riskloom.operators.history import FEATURE_COLUMNS, FLAG_COLUMNS
from riskloom.plans import events, scoring
from riskloom.plans.catalog import materialized, stored
from riskloom.plans.features import silver, training
from riskloom.session import scratch_path
from riskloom.sources.tables import load

# Jobs of this module, in the order they are documented.
QUERIES = (
    "stratified_split",
    "train_fraud_model",
    "feature_importance",
    "backtest_model",
    "batch_scoring",
    "explain_shap",
    "explain_high_risk",
    "explain_importance",
    "score_models",
    "rank_model_versions",
    "inference_features",
    "serving_skew",
)

_LOCK = threading.RLock()
_MODELS: dict[tuple[str, str, str], PipelineModel] = {}


def split(spark: SparkSession, root: str) -> DataFrame:
    return materialized(spark, root, "split", lambda: models.stratified_split(training(spark, root)))


def _rows(spark: SparkSession, root: str, side: str) -> DataFrame:
    return training(spark, root).join(split(spark, root).filter(F.col("split") == side)
                                      .select("transaction_id"), "transaction_id", "left_semi")


def train_contract(spark: SparkSession, root: str) -> DataFrame:
    """Contract fitted on the training split only (the model's category codes and ranges)."""
    return materialized(spark, root, "train_contract",
                        lambda: contracts.fit_contract(_rows(spark, root, "train")))


def model(spark: SparkSession, root: str, kind: str = "forest",
          as_of: dt.date = dt.date(2026, 1, 1)) -> PipelineModel:
    """The fitted model of ``kind`` for this session and tables folder, trained on first use and
    saved with its contract and data version (tagged ``as_of``) under the checkpoint folder."""
    key = (spark.sparkContext.applicationId, root, kind)
    with _LOCK:
        m = _MODELS.get(key)
        if m is None:
            enc = models.encode_for_model(_rows(spark, root, "train"), train_contract(spark, root))
            pipe = models.forest_pipeline() if kind == "forest" else models.logistic_pipeline()
            m = models.train(enc, pipe)
            path = scratch_path(spark, f"model-{kind}")
            m.write().save(f"{path}/model")
            train_contract(spark, root).write.parquet(f"{path}/contract")
            lineage.data_version(silver(spark, root), as_of).write.parquet(f"{path}/data_version")
            _MODELS[key] = m
    return m


def scored(spark: SparkSession, root: str, rows: DataFrame, kind: str = "forest") -> DataFrame:
    return models.score(model(spark, root, kind), models.encode_for_model(rows, train_contract(spark, root)))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact 80/20 train/test split per label by a seeded hash of the id."""
    return split(spark, root)


def train_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    """Test-row probabilities of the class-weighted forest trained on the train split."""
    return scored(spark, root, _rows(spark, root, "test")).select("transaction_id", "final_label",
                                                                  "fraud_probability")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Ranked importances of the trained forest."""
    return models.feature_importance(model(spark, root), spark=spark)


def adjusted(spark: SparkSession, root: str) -> DataFrame:
    """Every training row scored and adjusted by the live rules."""
    return adjust(spark, root, training(spark, root))


def adjust(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    s = scored(spark, root, rows).select("transaction_id", "fraud_probability")
    return rules.adjust_scores(s, events.velocity(spark, root))


def decided(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Score, adjusted score, decision and risk level of each training-table row in ``rows``."""
    d = rules.decide(F.col("adjusted_score"))
    return adjust(spark, root, rows).select("transaction_id", "fraud_probability", "adjusted_score",
                                            d["decision"].alias("decision"), d["risk_level"].alias("risk_level"))


def batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every training row scored, adjusted by live rules, with decision and risk level."""
    return decided(spark, root, training(spark, root))


def backtest_model(spark: SparkSession, root: str) -> DataFrame:
    """Scores of each month's transactions by a forest that was trained on the months before only."""
    return materialized(spark, root, "backtest", lambda: models.backtest(training(spark, root), stored))


def backtest_report(scored: DataFrame) -> DataFrame:
    """Rows, frauds, precision, recall and exact ROC AUC of each month that ``backtest_model`` scored."""
    judged = scored.withColumn("fraud_prediction", (F.col("fraud_probability") >= 0.5).cast("int"))
    auc = stats.auc_by_group(scored, ["month"], "fraud_probability", "final_label").select("month", F.col("auc").alias("roc_auc"))
    return monitoring.confusion_metrics(judged, ["month"], "final_label").join(auc, "month").select(
        "month", "rows", F.col("positives").alias("frauds"), "precision", "recall", "roc_auc")


def forest_trees(spark: SparkSession, root: str) -> list:
    """Node arrays of the trained forest (read once per session from its saved node table)."""
    key = (spark.sparkContext.applicationId, root, "trees")
    with _LOCK:
        trees = _MODELS.get(key)
        if trees is None:
            trees = explain.forest_trees(spark, model(spark, root).stages[-1], scratch_path(spark, "forest"))
            _MODELS[key] = trees
    return trees


def explained(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Exact contributions of all features to the score of each training-table row in ``rows``."""
    encoded = models.encode_for_model(rows, train_contract(spark, root))
    return explain.explain(encoded, forest_trees(spark, root), FEATURE_COLUMNS)


def explain_shap(spark: SparkSession, root: str) -> DataFrame:
    """Top five exact Shapley contributions per test transaction, with the shared base value."""
    return explain.top_factors(explained(spark, root, _rows(spark, root, "test")))


def explain_high_risk(spark: SparkSession, root: str) -> DataFrame:
    """Why each transaction that the live rules decide as fraud was scored so: top factors and fired rules."""
    flagged = materialized(spark, root, "flagged", lambda: adjusted(spark, root).filter(
        rules.decide(F.col("adjusted_score"))["decision"] == 1).select("transaction_id", "fraud_probability", "adjusted_score", "rules"))
    rows = training(spark, root).join(flagged.select("transaction_id"), "transaction_id", "left_semi")
    rest = F.aggregate(F.slice("factors", 6, len(FEATURE_COLUMNS)), F.lit(0.0), lambda total, f: total + f["contribution"])
    return flagged.join(explained(spark, root, rows), "transaction_id").select(
        "transaction_id", "fraud_probability", "adjusted_score", "base_value", F.slice("factors", 1, 5).alias("factors"),
        rest.alias("other_contribution"), "rules")


def explain_importance(spark: SparkSession, root: str) -> DataFrame:
    """Cheap explanation of every transaction from signed global importances."""
    rows = training(spark, root)
    s = scored(spark, root, rows).select("transaction_id", "fraud_probability")
    return models.explain_importance(rows.join(s, "transaction_id"), feature_importance(spark, root))


def score_models(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction scored by every registered model version that has a saved model."""
    runs = load(spark, root, "model_runs").filter("model_name = 'fraud_detector' AND status = 'FINISHED'").select(
        "run_id", "model_name", "model_version", F.col("stage").alias("model_stage"))
    registry = load(spark, root, "saved_models").join(runs, "run_id")
    rows = models.encode_for_model(training(spark, root), train_contract(spark, root))
    return models.score_registry(rows, registry)


def rank_model_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every saved fraud model measured on the same recent transactions, best first."""
    versions = load(spark, root, "model_runs").filter("model_name = 'fraud_detector' and status = 'FINISHED'")
    return models.rank_versions(versions, load(spark, root, "saved_models"), training(spark, root))


# Features that a request itself carries; the others describe the customer's past.
REQUEST_FEATURES = tuple(c for c in FLAG_COLUMNS if c in FEATURE_COLUMNS)


def inference_features(spark: SparkSession, root: str) -> DataFrame:
    """Ordered, encoded model input of every logged request.

    A feature comes from the request's own transaction if that carries it, else from the newest
    feature row of the customer before the request, else it is the default of its type.
    """
    return served_features(spark, root, train_contract(spark, root))


def serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per model feature, how often requests were served another value than the training table holds."""
    contract = materialized(spark, root, "feature_contract", lambda: scoring.fit_feature_contract(spark, root))
    return models.feature_gaps(served_features(spark, root, contract), models.encode_for_model(training(spark, root), contract))


def served_features(spark: SparkSession, root: str, contract: DataFrame) -> DataFrame:
    log = load(spark, root, "prediction_log").select("result_id", "transaction_id", "customer_id", "request_timestamp")
    table = training(spark, root)
    return assemble_features(log, table.select("transaction_id", *REQUEST_FEATURES), table, contract)


def assemble_features(requests: DataFrame, own: DataFrame, stored: DataFrame, contract: DataFrame) -> DataFrame:
    past = retrieval.point_in_time_join(requests, stored, "customer_id", "request_timestamp", "event_timestamp",
                                        FEATURE_COLUMNS, tie="transaction_id")
    asked = own.select("transaction_id", F.struct(*REQUEST_FEATURES).alias("_own"))
    joined = past.join(asked, "transaction_id", "left")
    value = {c: F.coalesce(F.col("_own")[c], F.col(c)) if c in REQUEST_FEATURES else F.col(c) for c in FEATURE_COLUMNS}
    source = F.concat_ws("+", F.when(F.col("_own").isNotNull(), F.lit("request")), F.when(F.col("_ft").isNotNull(), F.lit("store")))
    chosen = joined.select("result_id", "transaction_id", F.when(source == "", "defaults").otherwise(source).alias("feature_source"),
                           *[value[c].alias(c) for c in FEATURE_COLUMNS])
    return models.encode_for_model(chosen, contract).select("result_id", "transaction_id", "feature_source", *FEATURE_COLUMNS)
