"""A learned fraud classifier as the data-driven counterpart of the hand-set rules.

Features use only what is known when the payment happens: the transaction itself (amount,
channel, type), the merchant's master-data attributes (risk tier, base and historical fraud
rates), and from the shared feature table the card's recent activity and the merchant's tier,
size and chargeback rate as they stood that day. The stored upstream score and decision are never features. A standardised logistic
regression keeps the model small, fast to fit on a cluster (Spark ML's distributed L-BFGS) and
stable on modest label counts; it replaces the additive weights with fitted ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions import amount_weight
from payrisk.operators import scoring

CATEGORICAL = ("channel", "risk_tier", "merchant_risk_tier", "transaction_type")
COUNTS = ("txn_count_1h", "txn_count_24h", "txn_count_7d", "merchant_transactions")
NUMERIC = ("log_amount", "amount_band", "history_rate", "base_rate", "merchant_chargeback_rate", *COUNTS)


def _category(name: str) -> Column:
    """Category text for indexing; missing and empty values share one explicit level."""
    c = F.col(name)
    return F.when(c.isNull() | (c == ""), F.lit("(missing)")).otherwise(c)


def model_features(silver: DataFrame, merchants: DataFrame, as_known: DataFrame) -> DataFrame:
    """One feature row per silver transaction (label kept when known).

    ``as_known`` is the feature table that ``history.transaction_features`` makes. Counts enter as logarithms.
    """
    known = as_known.select("transaction_id", "merchant_risk_tier", "merchant_chargeback_rate", *[F.log1p(c).alias(c) for c in COUNTS])
    base = scoring.attach_merchant_risk(silver, merchants).join(known, "transaction_id")
    rates = merchants.select(F.col("merchant_id").alias("_m"), F.col("base_fraud_rate").alias("_base"))
    joined = base.join(rates, base["merchant_id"] == rates["_m"], "left")
    amount = F.col("amount_usd")
    safe_amount = F.when(F.isnan(amount), F.lit(0.0)).otherwise(F.greatest(amount, F.lit(0.0)))
    return joined.select(
        "transaction_id", "transaction_date", "is_fraudulent",
        *[_category(c).alias(c) for c in CATEGORICAL],
        F.log1p(safe_amount).alias("log_amount"),
        amount_weight(amount).alias("amount_band"),
        F.col("historical_fraud_rate").alias("history_rate"),
        F.coalesce("_base", F.col("historical_fraud_rate")).alias("base_rate"), "merchant_chargeback_rate", *COUNTS)


def build_pipeline(reg: float = 0.001) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC),
                                outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=reg)
    return Pipeline(stages=indexers + [encoder, assembler, scaler, lr])


@dataclass
class TrainedModel:
    model: PipelineModel
    holdout_auc: float
    rule_auc: float


def auc(df: DataFrame, score_col: str) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label",
                                       metricName="areaUnderROC")
    return float(ev.evaluate(df))


def train(feats: DataFrame, rule_scores: DataFrame, split_date) -> TrainedModel:
    """Fit on labelled rows dated before ``split_date``; report the hold-out AUC (labelled
    rows on or after it) of the model and of the rule score."""
    labelled = feats.filter(F.col("is_fraudulent").isNotNull()) \
        .withColumn("label", F.col("is_fraudulent").cast("double"))
    before = F.col("transaction_date") < F.lit(split_date).cast("date")
    holdout = labelled.filter(~before)
    fitted = build_pipeline().fit(labelled.filter(before))
    scored = predict(fitted, holdout).join(labelled.select("transaction_id", "label"), "transaction_id")
    rule = holdout.select("transaction_id", "label").join(
        rule_scores.select("transaction_id", F.col("score").alias("rule_score")), "transaction_id")
    return TrainedModel(fitted, auc(scored, "fraud_probability"), auc(rule, "rule_score"))


def predict(fitted: PipelineModel, feats: DataFrame) -> DataFrame:
    return fitted.transform(feats).select(
        "transaction_id", vector_to_array("probability")[1].alias("fraud_probability"))
