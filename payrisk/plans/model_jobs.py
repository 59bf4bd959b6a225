"""Training and batch scoring of the learned fraud classifier over a lake folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import model, scoring
from payrisk.plans.history_jobs import transaction_features
from payrisk.plans.silver_jobs import load_silver
from payrisk.session import new_run_dir
from payrisk.sources import lake

TRAIN_BEFORE = _dt.date(2024, 5, 1)


def learned_fraud_model(spark: SparkSession, lake_dir: str, out_dir: str | None = None,
                        split_date=TRAIN_BEFORE) -> DataFrame:
    """Train on labelled history before ``split_date``, store the model with its hold-out
    AUC (and the rule score's AUC on the same rows), and score every silver transaction."""
    out_dir = out_dir or new_run_dir(spark, "learned_fraud_model")
    merchants = lake.read_table(spark, lake_dir, "merchants")
    silver = load_silver(spark, lake_dir, columns=("merchant_id", "amount_usd", "transaction_type", "channel", "is_fraudulent"))
    rules = scoring.score_transactions(silver, merchants).select("transaction_id", "score")
    # Stored with the rule score, since fitting and evaluation read them many times.
    feats = lake.stored(model.model_features(silver, merchants, transaction_features(spark, lake_dir)).join(rules, "transaction_id"),
                        f"{new_run_dir(spark, 'model-features')}/features")
    rules = feats.select("transaction_id", "score")
    trained = model.train(feats, rules, split_date)
    trained.model.write().overwrite().save(f"{out_dir}/model")
    spark.createDataFrame([(str(split_date), trained.holdout_auc, trained.rule_auc)],
                          "trained_before string, holdout_auc double, rule_auc double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return model.predict(trained.model, feats)
