"""Churn network jobs: training with per-epoch evaluation, scoring, cross-validation and grid search.

The network is 11 inputs -> 100 ReLU -> 50 ReLU -> 1 sigmoid with binary
cross-entropy.  Models, fitted encoders and scalers live in the shared work
folder, keyed by the input table's identity, so scoring reuses the model a
training run saved, and a stopped run resumes from its last finished epoch.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.functions.random import keyed_hash
from cinder.operators import metrics
from cinder.operators.ordering import hash_bucket, row_index
from cinder.operators.splits import approx_split, contiguous_folds
from cinder.operators.store import digest, exists, file_signature, load_arrays, load_state, save_arrays, save_state
from cinder.operators.training import DenseLayers, ModelSpec, Trainer, held_out_scores, score, shard_count
from cinder.plans import churn
from cinder.session import work_dir
from cinder.sources.tables import table_path

ROWS_PER_SHARD = 4000
# Part of the model folder name: bump when training changes, so old weights are not reused.
MODEL_VERSION = 3
EPOCHS = 20
BATCH = 10
# Candidate settings for the grid search: batch size slowest, optimiser fastest.
GRID = [(b, e, o) for b in (5, 10) for e in (5, 10) for o in ("adam", "rmsprop")]
# Candidates of the network search: hidden layers, first weights, dropout, optimiser.
NETWORKS = [
    ([100, 50], "glorot", 0.0, "adam"), ([100, 50], "uniform", 0.0, "adam"),
    ([100, 50], "glorot", 0.1, "adam"), ([50], "glorot", 0.0, "rmsprop"),
]
# Values in a customer's feature vector.
FEATURES = 11
# What is known of a customer, before encoding.
ATTRIBUTES = ["credit_score", "country", "gender", "age", "tenure", "balance", "products", "has_card", "is_active", "salary"]


def model_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    path = table_path(data_dir, churn.TABLE)
    return f"{work_dir(spark)}/models/{job}/{digest(path, file_signature(spark, path), MODEL_VERSION, EPOCHS, BATCH)}"


def train_churn(spark: SparkSession, data_dir: str) -> dict:
    """Fit the churn network on the training split; returns the saved model's parts.

    Saves the encoders and scaler with the network, checkpoints every epoch,
    and writes test-split probabilities per customer.
    """
    base = model_dir(spark, data_dir, "churn_network")
    table, fitted = churn.feature_table(spark, data_dir)
    table = table.repartition(spark.sparkContext.defaultParallelism, "customer_id").checkpoint(eager=True)
    save_state(spark, f"{base}/features", fitted.to_state())
    train_rows = table.where(~F.col("is_test")).count()
    spec = ModelSpec(0, "churn", "adam", 0.001, BATCH, EPOCHS, seed=0)
    # Both splits ride along in the training jobs: each epoch's job also scores the
    # weights the previous epoch ended with, on training and test rows alike.
    trainer = Trainer(spark, [spec], f"{base}/network", shard_count(train_rows, ROWS_PER_SHARD),
                      eval_names={0: "train", 1: "test"})
    frame = table.select(
        F.col("customer_id").alias("key"), F.col("features").alias("x"),
        F.col("label").cast("double").alias("y"), (~F.col("is_test")).alias("_train"),
        F.when(F.col("is_test"), F.lit(1)).otherwise(F.lit(0)).alias("_group"),
    )
    thetas = trainer.fit(frame)
    theta = thetas[0]
    test = score(table.where(F.col("is_test")), {0: ("churn", theta)}, keep=["customer_id", "label"],
                 x_col="features").withColumnRenamed("output", "probability")
    test.write.mode("overwrite").parquet(f"{base}/test_scores")
    return {"base": base, "theta": theta, "features": fitted, "history": trainer.history}


def load_churn_model(spark: SparkSession, data_dir: str) -> dict:
    """The saved model for this input, trained first when there is none."""
    base = model_dir(spark, data_dir, "churn_network")
    state = load_state(spark, f"{base}/features")
    arrays = load_arrays(spark, f"{base}/network")
    if state is None or arrays is None or arrays[1].get("epoch", 0) < EPOCHS or not exists(spark, f"{base}/test_scores/_SUCCESS"):
        return train_churn(spark, data_dir)
    return {
        "base": base,
        "theta": arrays[0]["0.theta"].ravel(),
        "features": churn.ChurnFeatures.from_state(state),
        "history": arrays[1]["history"],
    }


def churn_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split confusion matrix of the trained churn network (threshold 0.5)."""
    model = load_churn_model(spark, data_dir)
    scores = spark.read.parquet(f"{model['base']}/test_scores")
    scored = scores.select(F.col("label").alias("actual"), metrics.predicted_class(F.col("probability")).alias("predicted"))
    return metrics.confusion_matrix(scored, "actual", "predicted", levels=(0, 1))


def churn_epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out loss, and held-out accuracy, after every epoch."""
    model = load_churn_model(spark, data_dir)
    rows = [(int(h["epoch"]), h["train_loss"], h["test_loss"], h["test_accuracy"]) for h in model["history"]]
    return spark.createDataFrame(rows, "epoch int, train_loss double, test_loss double, test_accuracy double")


def churn_campaign_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the held-out leavers that a campaign reaches, contacting those most likely to leave first."""
    scores = spark.read.parquet(f"{load_churn_model(spark, data_dir)['base']}/test_scores")
    return metrics.campaign_gains(scores, "customer_id")


def _fit_export(customers: DataFrame, store: str) -> dict:
    """Encoders, scaler and network learnt from the clean customers of an export that are not ``is_test``."""
    customers = customers.checkpoint()
    fitted = churn.ChurnFeatures.fit(customers)
    train = customers.where("not is_test").select(
        F.col("customer_id").alias("key"), fitted.features().alias("x"), F.col("exited").cast("double").alias("y"))
    rows, network = train.count(), DenseLayers(fitted.width, (100, 50))
    theta = Trainer(customers.sparkSession, [ModelSpec(0, network, "adam", 0.001, BATCH, EPOCHS)], store, shard_count(rows, ROWS_PER_SHARD)).fit(train)[0]
    return {"features": fitted, "network": network, "theta": theta, "rows": rows}


def _serve(spark: SparkSession, store: str, name: str, model: dict) -> None:
    """Put a model in service: weights, encoders and scaler in one complete version, or none of them."""
    save_arrays(spark, f"{store}/in_service", {"theta": model["theta"]}, {"model": name, "features": model["features"].to_state()})


def refresh_model(current: DataFrame, new: DataFrame, store: str) -> DataFrame:
    """Retrain on a new customer export, and replace the model of the current one only if the new one is better.

    Both are raw exports.  A customer's key decides whether it is held out, so nobody moves from one side to
    the other between exports.  Both models are judged on the held-out customers of the new export whose
    country and gender the current model knows.  ``store`` belongs to this pair of exports; its folder
    ``in_service`` always holds a complete model, and a stopped run goes on from its last epoch.
    """
    spark = new.sparkSession
    sides = [approx_split(churn.clean_customers_from(raw), "customer_id", churn.TEST_FRACTION, churn.SEED) for raw in (current, new)]
    models = {"current": _fit_export(sides[0], f"{store}/current")}
    if load_arrays(spark, f"{store}/in_service") is None:
        _serve(spark, store, "current", models["current"])
    models["new"] = _fit_export(sides[1], f"{store}/new")
    known = models["current"]["features"]
    test = sides[1].where("is_test").where(F.col("country").isin(*known.country.levels) & F.col("gender").isin(*known.gender.levels)).checkpoint()
    found = []
    for name, model in models.items():
        scored = score(test.select("exited", model["features"].features().alias("x")), {0: (model["network"], model["theta"])}, keep=["exited"])
        right = metrics.predicted_class(F.col("output")) == F.col("exited")
        found.append((name, model["rows"], *scored.agg(
            F.count(F.lit(1)), F.avg(metrics.clipped_log_loss_term(F.col("exited"), F.col("output"))), F.avg(right.cast("double"))).first()))
    better = found[1][3] is not None and found[1][3] < found[0][3]
    _serve(spark, store, *(("new", models["new"]) if better else ("current", models["current"])))
    return spark.createDataFrame([(*row, (row[0] == "new") == better) for row in found],
                                 "model string, trained_rows bigint, test_rows bigint, loss double, accuracy double, in_service boolean")


def score_customers(model: dict, customers: DataFrame) -> DataFrame:
    """(customer_id, row_no, probability, predicted) for clean customer rows; unseen levels raise."""
    fitted = model["features"]
    staged = customers.select("customer_id", "row_no", fitted.features(strict=True).alias("features"))
    scored = score(staged, {0: ("churn", model["theta"])}, keep=["customer_id", "row_no"], x_col="features")
    return scored.select(
        "customer_id", "row_no", F.col("output").alias("probability"),
        metrics.predicted_class(F.col("output")).alias("predicted"),
    )


def churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and predicted class for every clean customer, from the saved model."""
    model = load_churn_model(spark, data_dir)
    clean = churn.churn_ingest(spark, data_dir)
    return score_customers(model, clean).select("customer_id", "probability", "predicted")


def write_churn_scores(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    churn_scoring(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/churn_scores")


def feature_importance(model: dict, customers: DataFrame, seed: int = churn.SEED) -> DataFrame:
    """How much the loss over labelled ``customers`` grows when one attribute is shuffled among them.

    The customers stand in one pseudo-random circle.  For each attribute, everybody takes the value of the
    customer a certain number of places ahead, so one numbering and one join serve all attributes.
    Returns ``attribute`` and ``shuffled_loss``; no rows for no customers.
    """
    n = customers.count()
    drawn = customers.withColumn("draw", keyed_hash(seed, F.col("customer_id"), "importance"))
    circle = row_index(drawn, ["draw", "customer_id"], bucket=hash_bucket(F.col("draw"), n)).checkpoint(eager=True)
    donors = circle.select(F.col("position").alias("donor_position"), F.struct(*ATTRIBUTES).alias("donor"))
    ahead = 1 + F.pmod(keyed_hash(seed, F.col("attribute")), F.lit(max(n - 1, 1)))
    shuffled = circle.withColumn("attribute", F.explode(F.array(*map(F.lit, ATTRIBUTES)))).withColumn(
        "donor_position", F.pmod(F.col("position") + ahead, F.lit(max(n, 1)))).join(donors, "donor_position")
    mixed = shuffled.select("attribute", "exited", *[
        F.when(F.col("attribute") == a, F.col("donor")[a]).otherwise(F.col(a)).alias(a) for a in ATTRIBUTES])
    vectors = mixed.select("attribute", "exited", model["features"].features().alias("features"))
    scored = score(vectors, {0: ("churn", model["theta"])}, keep=["attribute", "exited"], x_col="features")
    return scored.groupBy("attribute").agg(
        F.avg(metrics.clipped_log_loss_term(F.col("exited"), F.col("output"))).alias("shuffled_loss"))


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of the churn network's held-out loss when one customer attribute is shuffled."""
    model = load_churn_model(spark, data_dir)
    test = churn.split_customers(churn.stable_clean(spark, data_dir)).where("is_test")
    base = F.lit(model["history"][-1]["test_loss"])
    return feature_importance(model, test.select("customer_id", "exited", *ATTRIBUTES)).select(
        "attribute", base.alias("base_loss"), "shuffled_loss", (F.col("shuffled_loss") - base).alias("importance"))


def _training_folds(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    table, _ = churn.feature_table(spark, data_dir)
    train = table.where(~F.col("is_test")).checkpoint(eager=True)
    return contiguous_folds(train, "customer_id", k).checkpoint(eager=True)


def _labelled(folded: DataFrame) -> DataFrame:
    return folded.select(F.col("customer_id").alias("key"), F.col("features").alias("x"), F.col("label").cast("double").alias("y"), "fold")


def _cross_validate(folded: DataFrame, specs: list[ModelSpec], k: int, store: str) -> DataFrame:
    """Fit all models in shared jobs, each without the fold it holds out, and score it there.

    The customers are stored and read once, however many models there are.  Returns (model_id, rows, accuracy).
    """
    rows = folded.count() * (k - 1) // k
    thetas = Trainer(folded.sparkSession, specs, store, shard_count(rows, ROWS_PER_SHARD)).fit(_labelled(folded))
    return held_out_scores(_labelled(folded), {s.model_id: (s.network, thetas[s.model_id]) for s in specs},
                           {s.model_id: s.held_out for s in specs})


def churn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the churn network on each of 5 contiguous folds of the training split."""
    k = 5
    folded = _training_folds(spark, data_dir, k)
    specs = [ModelSpec(f, "churn_uniform", "adam", 0.001, BATCH, EPOCHS, seed=f, held_out=f) for f in range(k)]
    store = model_dir(spark, data_dir, "churn_cross_validation")
    per_fold = _cross_validate(folded, specs, k, store).withColumn("fold", F.col("model_id").cast("int"))
    w = Window.partitionBy()
    return per_fold.select(
        "fold", "rows", "accuracy",
        F.avg("accuracy").over(w).alias("mean_accuracy"), F.stddev_pop("accuracy").over(w).alias("std_accuracy"),
    )


def _search(spark: SparkSession, data_dir: str, candidates: list[ModelSpec], store: str, k: int = 3) -> DataFrame:
    """Cross-validate candidates (numbered by model_id from 0), refit the best on all training rows and save it.

    Returns candidate_id, mean_accuracy, std_accuracy and is_best.  ``store`` gets the accuracy of every
    fold (fold_scores/) and the best candidate's weights (best/).
    """
    folded = _training_folds(spark, data_dir, k)
    ids = [(c, fold) for c in candidates for fold in range(k)]
    specs = [replace(c, model_id=c.model_id * k + fold, seed=c.model_id * k + fold, held_out=fold) for c, fold in ids]
    per_model = _cross_validate(folded, specs, k, f"{store}/folds").checkpoint(eager=True)
    per_fold = per_model.select(
        (F.col("model_id") / k).cast("int").alias("candidate_id"), (F.col("model_id") % k).cast("int").alias("fold"),
        "rows", "accuracy",
    )
    per_fold.write.mode("overwrite").parquet(f"{store}/fold_scores")
    summary = per_fold.groupBy("candidate_id").agg(
        F.avg("accuracy").alias("mean_accuracy"), F.stddev_pop("accuracy").alias("std_accuracy")
    )
    ranked = summary.withColumn(
        "is_best", F.row_number().over(Window.orderBy(F.desc("mean_accuracy"), "candidate_id")) == 1
    ).checkpoint(eager=True)
    best = candidates[ranked.where("is_best").first()["candidate_id"]]
    Trainer(spark, [replace(best, model_id=0, seed=1000)], f"{store}/best",
            shard_count(folded.count(), ROWS_PER_SHARD)).fit(_labelled(folded))
    return ranked


def churn_grid_search(spark: SparkSession, data_dir: str, grid: list[tuple[int, int, str]] = GRID) -> DataFrame:
    """Mean 3-fold accuracy of (batch size, epochs, optimiser) candidates; the best is refitted."""
    candidates = [ModelSpec(c, "churn_uniform", opt, 0.001, batch, epochs) for c, (batch, epochs, opt) in enumerate(grid)]
    store = f"{model_dir(spark, data_dir, 'churn_grid_search')}/{digest(grid)}"
    settings = spark.createDataFrame(
        [(c, *g) for c, g in enumerate(grid)], "candidate_id int, batch_size int, epochs int, optimizer string"
    )
    return settings.join(_search(spark, data_dir, candidates, store), "candidate_id")


def churn_network_search(spark: SparkSession, data_dir: str, networks: list[tuple] = NETWORKS) -> DataFrame:
    """Mean 3-fold accuracy of the user's networks (hidden layers, first weights, dropout, optimiser); the best is refitted."""
    candidates = [ModelSpec(c, DenseLayers(FEATURES, tuple(hidden), init, dropout), opt, 0.001, BATCH, EPOCHS)
                  for c, (hidden, init, dropout, opt) in enumerate(networks)]
    store = f"{model_dir(spark, data_dir, 'churn_network_search')}/{digest(networks)}"
    settings = spark.createDataFrame(
        [(c, list(hidden), init, float(dropout), opt) for c, (hidden, init, dropout, opt) in enumerate(networks)],
        "candidate_id int, hidden array<int>, init string, dropout double, optimizer string")
    return settings.join(_search(spark, data_dir, candidates, store), "candidate_id")
