"""Lapse and claim-approval models with Spark ML.

Features are aggregated per policy (or per claim) with ordinary grouped
aggregations, so building the training set is a few shuffles on the
entity key; the learners are Spark ML's distributed gradient-boosted trees
(lapse) and a regularised logistic regression (approval).
Fitted pipelines are saved under the given model folder so new policies
and claims can be scored later without refitting.

Hold-out rule: entities whose identifier ends in the digit 0 or 1 are
scored, the rest train the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assura.session import materialize


TEXT_GROUPS = 256


def is_holdout(key: Column) -> Column:
    return F.substring(key, -1, 1).isin("0", "1")


def _pipeline(categorical: list[str], numeric: list[str], seed: int = 7, learner: str = "gbt") -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                            outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in categorical], outputCol="features",
                                handleInvalid="keep")
    if learner == "logistic":
        model = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.01,
                                   elasticNetParam=0.0, standardization=True)
    else:
        model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=3, stepSize=0.1,
                              subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def text_group(column: str) -> Column:
    """One of ``TEXT_GROUPS`` groups for a free text, as fitting gathers every value of a category on the driver."""
    return F.when(F.col(column).isNotNull(), F.pmod(F.xxhash64(column), F.lit(TEXT_GROUPS)).cast("string"))


def _fill(df: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    return df.fillna({c: "none" for c in categorical}).fillna({c: 0.0 for c in numeric})


# ---- lapse propensity -------------------------------------------------------

LAPSE_CATEGORICAL = ["product_type", "channel", "payment_method"]
LAPSE_NUMERIC = ["coverage_amount", "annual_premium", "premium_events", "due_events", "paid_events",
                 "overdue_events", "grace_events", "warning_events", "lapse_risk_events", "max_days_overdue",
                 "mean_days_overdue", "late_payments", "mean_amount", "warning_share", "risk_share", "catalog_active"]


def lapse_features(policy_history: DataFrame, premium_history: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """One row per policy with both policy and premium rows: label and features.

    Policy rows contribute only their attributes (first row by time),
    never their event types or count, which would reveal the label.
    """
    et = F.col("event_type")
    premium = premium_history.groupBy("policy_number").agg(
        F.count(F.lit(1)).alias("premium_events"),
        F.count_if(et == "PREMIUM_DUE").alias("due_events"),
        F.count_if(et == "PREMIUM_PAID").alias("paid_events"),
        F.count_if(et == "PREMIUM_OVERDUE").alias("overdue_events"),
        F.count_if(et == "PREMIUM_GRACE_PERIOD").alias("grace_events"),
        F.count_if(et == "LAPSE_WARNING").alias("warning_events"),
        F.count_if(F.col("is_lapse_risk")).alias("lapse_risk_events"),
        F.max("days_overdue").alias("max_days_overdue"),
        F.avg("days_overdue").alias("mean_days_overdue"),
        F.count_if(F.col("payment_date") > F.col("due_date")).alias("late_payments"),
        F.avg("amount").alias("mean_amount"),
        F.max(F.struct("event_timestamp", "event_id", "payment_method")).alias("_last"),
    ).withColumn("payment_method", F.col("_last.payment_method")).withColumn("payment_method", text_group("payment_method")).drop("_last")
    policy = policy_history.groupBy("policy_number").agg(
        F.count_if(et == "POLICY_LAPSED").alias("_lapsed"),
        F.min(F.struct("event_timestamp", "event_id", "product_code", "channel", "coverage_amount",
                       "annual_premium")).alias("_first"))
    policy = policy.select(
        "policy_number", (F.col("_lapsed") > 0).cast("double").alias("label"),
        F.col("_first.product_code").alias("product_code"), F.col("_first.channel").alias("channel"),
        F.col("_first.coverage_amount").cast("double").alias("coverage_amount"),
        F.col("_first.annual_premium").cast("double").alias("annual_premium"))
    catalog = product_catalog.select("product_code", "product_type",
                                     F.col("is_active").cast("double").alias("catalog_active"))
    rows = (policy.join(premium, "policy_number", "inner").join(catalog, "product_code", "left")
            .withColumn("warning_share", F.col("warning_events") / F.col("premium_events"))
            .withColumn("risk_share", F.col("lapse_risk_events") / F.col("premium_events")))
    for c in LAPSE_NUMERIC:
        rows = rows.withColumn(c, F.col(c).cast("double"))
    return _fill(rows, LAPSE_CATEGORICAL, LAPSE_NUMERIC)


def fit_and_score(features: DataFrame, key: str, categorical: list[str], numeric: list[str],
                  model_path: str, score_column: str, learner: str = "gbt") -> DataFrame:
    features = materialize(features, "model-features")  # read by every indexer, the fit and the scoring
    train = features.where(~is_holdout(F.col(key)))
    model = _pipeline(categorical, numeric, learner=learner).fit(train)
    model.write().overwrite().save(model_path)
    return score(PipelineModel.load(model_path), features.where(is_holdout(F.col(key))), key, score_column)


def score(model: PipelineModel, rows: DataFrame, key: str, score_column: str) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(key, vector_to_array(F.col("probability"))[1].alias(score_column))


def lapse_propensity(policy_history: DataFrame, premium_history: DataFrame, product_catalog: DataFrame,
                     model_path: str) -> DataFrame:
    features = lapse_features(policy_history, premium_history, product_catalog)
    return fit_and_score(features, "policy_number", LAPSE_CATEGORICAL, LAPSE_NUMERIC, model_path,
                         "lapse_probability")


# ---- claim approval ----------------------------------------------------------

# Decided claims are few, so the approval model stays small: claim type and claimed amount carry the signal.
APPROVAL_CATEGORICAL = ["claim_type"]
APPROVAL_NUMERIC = ["log_claim_amount"]


def approval_features(claim_history: DataFrame) -> DataFrame:
    """One row per decided claim: the label and features from its events before the decision."""
    et = F.col("event_type")
    decided = claim_history.where(et.isin("CLAIM_APPROVED", "CLAIM_REJECTED")).groupBy("claim_id").agg(
        F.max(F.struct("event_timestamp", "event_id", "event_type")).alias("_d"))
    labels = decided.select("claim_id", (F.col("_d.event_type") == "CLAIM_APPROVED").cast("double").alias("label"))
    early = claim_history.where(et.isin("CLAIM_SUBMITTED", "CLAIM_REVIEWING")).groupBy("claim_id").agg(
        F.min("claim_type").alias("claim_type"), F.max("claim_amount").alias("claim_amount"))
    rows = labels.join(early, "claim_id", "left").select(
        "claim_id", "label", text_group("claim_type").alias("claim_type"),
        F.log1p(F.greatest(F.col("claim_amount"), F.lit(0)).cast("double")).alias("log_claim_amount"))
    return _fill(rows, APPROVAL_CATEGORICAL, APPROVAL_NUMERIC)


def claim_approval(claim_history: DataFrame, model_path: str) -> DataFrame:
    features = approval_features(claim_history)
    return fit_and_score(features, "claim_id", APPROVAL_CATEGORICAL, APPROVAL_NUMERIC, model_path,
                         "approval_probability", learner="logistic")
