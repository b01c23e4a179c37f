"""Trained-model jobs end to end: shapes, laws and the quality bars each job promises."""

import math

import numpy as np
from pyspark.sql import functions as F

from cinder.plans import churn, churn_models


def test_churn_network_beats_majority_class(spark, sf01):
    cm = {(r["actual"], r["predicted"]): r["rows"] for r in churn_models.churn_training(spark, sf01).collect()}
    assert sorted(cm) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    split = churn.churn_split(spark, sf01).join(churn.churn_ingest(spark, sf01), "customer_id").where("is_test")
    n_test = split.count()
    positives = split.where("exited = 1").count()
    assert sum(cm.values()) == n_test and cm[(1, 0)] + cm[(1, 1)] == positives
    accuracy = (cm[(0, 0)] + cm[(1, 1)]) / n_test
    assert accuracy >= max(positives, n_test - positives) / n_test

    history = churn_models.churn_epoch_history(spark, sf01).orderBy("epoch").collect()
    assert [h["epoch"] for h in history] == list(range(1, 21))
    assert all(h["train_loss"] >= 0 and h["test_loss"] >= 0 and 0 <= h["test_accuracy"] <= 1 for h in history)
    train = churn.churn_split(spark, sf01).join(churn.churn_ingest(spark, sf01), "customer_id").where("not is_test")
    rate = train.agg(F.avg("exited")).collect()[0][0]
    test_rate = positives / n_test
    constant = -(test_rate * math.log(rate) + (1 - test_rate) * math.log(1 - rate))
    assert history[-1]["test_loss"] < constant

    scores = churn_models.churn_scoring(spark, sf01)
    assert scores.count() == churn.churn_ingest(spark, sf01).count()
    assert scores.where("(probability >= 0.5) != (predicted = 1)").count() == 0


def test_shuffling_two_customers_swaps_their_values(spark, sf001):
    model = churn_models.load_churn_model(spark, sf001)
    pair = churn.stable_clean(spark, sf001).orderBy("customer_id").limit(2).toPandas()
    pair["salary"] = 50000.0
    pair.loc[0, "country"], pair.loc[1, "country"] = model["features"].country.levels[:2]
    found = {r["attribute"]: r["shuffled_loss"] for r in churn_models.feature_importance(
        model, spark.createDataFrame(pair)).collect()}

    def loss(rows):
        scores = churn_models.score_customers(model, spark.createDataFrame(rows)).toPandas().set_index("customer_id")
        p, y = scores.loc[rows["customer_id"], "probability"].to_numpy(), rows["exited"].to_numpy()
        return float(-np.mean(np.log(np.where(y == 1, p, 1 - p).clip(1e-7))))

    assert set(found) == set(churn_models.ATTRIBUTES)
    assert abs(found["salary"] - loss(pair)) < 1e-9
    for attribute in ("country", "age", "credit_score"):
        swapped = pair.copy()
        swapped[attribute] = pair[attribute].to_numpy()[::-1]
        assert abs(found[attribute] - loss(swapped)) < 1e-9
