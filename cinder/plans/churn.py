"""Churn jobs over the customer export ``bank_customers``.

Cleaning keeps one valid row per customer (the latest export), encodes the
two categories, splits customers into training and test sets by a keyed hash,
standardises features with training statistics and scores simple rules and
the dense network.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.operators import metrics
from cinder.operators.encoders import LabelCodes, one_hot_drop_first, with_label_codes
from cinder.operators.profile import preview, profile
from cinder.operators.scaling import ArrayStandardScaler, StandardScaler
from cinder.operators.splits import approx_split, contiguous_folds, epoch_batches, exact_split
from cinder.operators.store import cached_table, derived_path, load_state, save_state
from cinder.sources.tables import read_table

TABLE = "bank_customers"
COLUMNS = [
    "row_no", "customer_id", "surname", "credit_score", "country", "gender", "age",
    "tenure", "balance", "products", "has_card", "is_active", "salary", "exited",
]
# Numeric features standardised on their own by churn_standard_scale.
NUMERIC_FEATURES = ["credit_score", "age", "tenure", "balance", "products", "has_card", "is_active", "salary"]
# Positions of the raw feature vector after the country indicators.
VECTOR_TAIL = ["credit_score", "gender_code", "age", "tenure", "balance", "products", "has_card", "is_active", "salary"]
SEED = 42
TEST_FRACTION = 0.2


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE, COLUMNS)


def _normalised(raw: DataFrame) -> DataFrame:
    country = F.trim(F.col("country"))
    gender = F.lower(F.trim(F.col("gender")))
    return raw.withColumns(
        {
            "surname": F.trim(F.col("surname")),
            "country": F.concat(F.upper(F.substring(country, 1, 1)), F.lower(F.substring(country, 2, 1 << 30))),
            "gender": F.when(gender.isin("f", "female"), F.lit("Female")).when(gender.isin("m", "male"), F.lit("Male")),
            "_gender_given": F.col("gender").isNotNull(),
        }
    )


def _reject_reason() -> Column:
    """The first rule a normalised row breaks, or null for a valid row."""
    checks = [
        (F.col("customer_id").isNull(), "missing customer_id"),
        (F.col("credit_score").isNull(), "missing credit_score"),
        (F.col("country").isNull(), "missing country"),
        (~F.col("_gender_given"), "missing gender"),
        (F.col("gender").isNull(), "unrecognised gender"),
        (F.col("age").isNull(), "missing age"),
        (~F.col("age").between(18, 100), "age outside 18..100"),
        (F.col("tenure").isNull(), "missing tenure"),
        (F.col("balance").isNull(), "missing balance"),
        (F.col("balance") < 0, "negative balance"),
        (F.col("products").isNull(), "missing products"),
        (F.col("has_card").isNull() | ~F.col("has_card").isin(0, 1), "has_card not 0 or 1"),
        (F.col("is_active").isNull() | ~F.col("is_active").isin(0, 1), "is_active not 0 or 1"),
        (F.col("salary").isNull(), "missing salary"),
        (F.col("exited").isNull() | ~F.col("exited").isin(0, 1), "exited not 0 or 1"),
    ]
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        expr = F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


def checked_customers(raw: DataFrame) -> DataFrame:
    """Normalised rows with ``reason`` (null when the row is valid)."""
    return _normalised(raw).withColumn("reason", _reject_reason()).drop("_gender_given")


def clean_customers_from(raw: DataFrame) -> DataFrame:
    """Valid rows, the one with the largest row_no kept per customer.

    ``max_by`` runs as a hash aggregate with a map-side partial step, so a
    customer exported many times never gathers all its rows in one place.
    """
    valid = checked_customers(raw).where(F.col("reason").isNull()).drop("reason")
    latest = valid.groupBy("customer_id").agg(F.max_by(F.struct(*COLUMNS), F.col("row_no")).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in COLUMNS])


def churn_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customer table: validated, normalised, one row per customer_id."""
    return clean_customers_from(raw_customers(spark, data_dir))


def churn_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected export rows with the reason each one failed."""
    return checked_customers(raw_customers(spark, data_dir)).where(F.col("reason").isNotNull())


def write_churn_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the clean and quarantine tables; a rerun overwrites, never appends."""
    churn_ingest(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/customers_clean")
    churn_quarantine(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/customers_quarantine")


def stable_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table, written once per input to the shared work folder and reused by the
    jobs that run several actions over it."""
    path = f"{data_dir.rstrip('/')}/{TABLE}.parquet"
    return cached_table(spark, "customers_clean", [path], lambda: churn_ingest(spark, data_dir))


def churn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, and type and non-null count of every raw column."""
    return profile(spark.read.parquet(f"{data_dir.rstrip('/')}/{TABLE}.parquet"))


def churn_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five raw rows with the smallest row_no, exactly as stored."""
    return preview(raw_customers(spark, data_dir), "row_no", 5)


def churn_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and gender codes: distinct values numbered in ascending order."""
    clean = stable_clean(spark, data_dir).select("customer_id", "country", "gender")
    coded = with_label_codes(with_label_codes(clean, "country", "country_code"), "gender", "gender_code")
    return coded.select("customer_id", "country", "country_code", "gender", "gender_code")


def churn_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country indicators with the first level dropped as the all-zero baseline."""
    clean = stable_clean(spark, data_dir)
    country = LabelCodes.fit(clean, "country")
    code = country.code()
    return clean.select(
        "customer_id", code.alias("country_code"), one_hot_drop_first(code, country.size).alias("country_onehot")
    )


def split_customers(clean: DataFrame, n: int | None = None) -> DataFrame:
    return exact_split(clean, "customer_id", TEST_FRACTION, SEED, n=n)


def churn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(20%) of clean customers as test, chosen by hash(42, customer_id)."""
    clean = stable_clean(spark, data_dir)
    return split_customers(clean).select("customer_id", "is_test")


def write_churn_split(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    churn_split(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/customer_split")


def churn_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 20% test: a customer is test when its keyed uniform draw is below 0.2."""
    return approx_split(churn_ingest(spark, data_dir), "customer_id", TEST_FRACTION, SEED).select(
        "customer_id", "is_test"
    )


def churn_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous folds of clean customers in customer_id order."""
    clean = stable_clean(spark, data_dir)
    return contiguous_folds(clean.select("customer_id"), "customer_id", 5).select("customer_id", "fold")


def churn_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight numeric features standardised with training-split statistics."""
    clean = stable_clean(spark, data_dir)
    split = split_customers(clean)
    scaler = StandardScaler.fit(split.where(~F.col("is_test")), NUMERIC_FEATURES)
    return split.select("customer_id", "is_test", *[scaler.column(c).alias(c) for c in NUMERIC_FEATURES])


@dataclass(frozen=True)
class ChurnFeatures:
    """Fitted feature builder: category codes over all clean rows, scaling over training rows."""

    country: LabelCodes
    gender: LabelCodes
    scaler: ArrayStandardScaler

    @property
    def width(self) -> int:
        return self.country.size - 1 + len(VECTOR_TAIL)

    def raw_vector(self, strict: bool = True) -> Column:
        return raw_vector(self.country, self.gender, strict)

    def features(self, strict: bool = True) -> Column:
        return self.scaler.apply(self.raw_vector(strict))

    def to_state(self) -> dict:
        return {
            "country_levels": list(self.country.levels),
            "gender_levels": list(self.gender.levels),
            "width": self.scaler.width,
            "means": list(self.scaler.means),
            "stds": list(self.scaler.stds),
        }

    @classmethod
    def from_state(cls, state: dict) -> "ChurnFeatures":
        return cls(
            LabelCodes("country", tuple(state["country_levels"])),
            LabelCodes("gender", tuple(state["gender_levels"])),
            ArrayStandardScaler(state["width"], tuple(state["means"]), tuple(state["stds"])),
        )

    @classmethod
    def fit(cls, split: DataFrame) -> "ChurnFeatures":
        country = LabelCodes.fit(split, "country")
        gender = LabelCodes.fit(split, "gender")
        width = country.size - 1 + len(VECTOR_TAIL)
        train = split.where(~F.col("is_test")).select(raw_vector(country, gender).alias("raw"))
        return cls(country, gender, ArrayStandardScaler.fit(train, "raw", width))


def raw_vector(country: LabelCodes, gender: LabelCodes, strict: bool = True) -> Column:
    """[country indicators (c - 1), credit_score, gender_code, age, tenure, balance,
    products, has_card, is_active, salary] as doubles."""
    onehot = one_hot_drop_first(country.code(strict=strict), country.size)
    tail = [
        (gender.code(strict=strict) if c == "gender_code" else F.col(c)).cast("double") for c in VECTOR_TAIL
    ]
    return F.concat(onehot, F.array(*tail))


def feature_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ChurnFeatures]:
    """(customer_id, features, label, is_test) and the fitted builder.

    Both are written once per input to the shared work folder (the table as
    Parquet, the codes, levels and scaling statistics as state next to it), so
    training, cross-validation, grid search and scoring share one fit.
    """
    path = f"{data_dir.rstrip('/')}/{TABLE}.parquet"
    state_path = derived_path(spark, "churn_features", [path]) + "/_state"

    def fit() -> tuple[DataFrame, ChurnFeatures]:
        split = split_customers(stable_clean(spark, data_dir))
        fitted = ChurnFeatures.fit(split)
        save_state(spark, state_path, fitted.to_state())
        return split, fitted

    def build() -> DataFrame:
        split, fitted = fit()
        return split.select(
            "customer_id",
            fitted.features().alias("features"),
            F.col("exited").cast("int").alias("label"),
            "is_test",
        )

    table = cached_table(spark, "churn_features", [path], build)
    state = load_state(spark, state_path)
    fitted = ChurnFeatures.from_state(state) if state is not None else fit()[1]
    return table, fitted


def write_churn_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the feature table and the fitted codes, levels and scaling statistics next to it."""
    table, fitted = feature_table(spark, data_dir)
    table.write.mode("overwrite").parquet(f"{out_dir}/churn_features")
    save_state(spark, f"{out_dir}/churn_feature_state", fitted.to_state())


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled 11-value feature vector, label and split flag of every clean customer."""
    table, _ = feature_table(spark, data_dir)
    return table


def churn_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training customers cut into shuffled batches of 10 for each of 20 epochs."""
    clean = stable_clean(spark, data_dir)
    train = split_customers(clean).where(~F.col("is_test")).select("customer_id").checkpoint(eager=True)
    return epoch_batches(train, "customer_id", batch_size=10, epochs=20, seed=SEED)


def age_probability() -> Column:
    """Stand-in churn probability (age - 18) / 82 in double precision."""
    return (F.col("age").cast("double") - F.lit(18.0)) / F.lit(82.0)


def churn_rule_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age-based stand-in probability and its class at threshold 0.5 (0.5 maps to 1)."""
    p = age_probability()
    return churn_ingest(spark, data_dir).select(
        "customer_id", p.alias("probability"), metrics.predicted_class(p, 0.5).alias("predicted")
    )


def inactive_rule() -> Column:
    """Stand-in prediction: an inactive member is predicted to leave."""
    return F.when(F.col("is_active") == 0, F.lit(1)).otherwise(F.lit(0))


def churn_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the inactive-member rule against exited, empty cells included."""
    scored = churn_ingest(spark, data_dir).select(
        F.col("exited").alias("actual"), inactive_rule().alias("predicted")
    )
    return metrics.confusion_matrix(scored, "actual", "predicted", levels=None)


def churn_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, clipped log loss and squared error of the age-based stand-in probability."""
    p = age_probability()
    scored = churn_ingest(spark, data_dir).select(F.col("exited").alias("y"), p.alias("p"))
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg((metrics.predicted_class(F.col("p")) == F.col("y")).cast("double")).alias("accuracy"),
        F.avg(metrics.clipped_log_loss_term(F.col("y"), F.col("p"))).alias("log_loss"),
        F.avg(F.pow(F.col("y").cast("double") - F.col("p"), 2)).alias("mse"),
    )


def _fold_summary(per_fold: DataFrame, by=()) -> DataFrame:
    w = Window.partitionBy(*by)
    return per_fold.withColumns(
        {"mean_accuracy": F.avg("accuracy").over(w), "std_accuracy": F.stddev_pop("accuracy").over(w)}
    )


def churn_rule_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the inactive-member rule on each of five contiguous folds, with mean and std."""
    clean = stable_clean(spark, data_dir)
    folded = contiguous_folds(clean, "customer_id", 5)
    per_fold = folded.groupBy("fold").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg((inactive_rule() == F.col("exited")).cast("double")).alias("accuracy"),
    )
    return _fold_summary(per_fold).select("fold", "rows", "accuracy", "mean_accuracy", "std_accuracy")


THRESHOLDS = [0.3, 0.4, 0.5, 0.6, 0.7]


def churn_threshold_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the age-rule threshold with the best 3-fold accuracy (ties to the earliest)."""
    clean = stable_clean(spark, data_dir)
    folded = contiguous_folds(clean, "customer_id", 3)
    p = age_probability()
    # One pass over the rows scores every candidate on every fold.
    per_fold = folded.groupBy("fold").agg(
        *[
            F.avg(((p >= F.lit(t)).cast("int") == F.col("exited")).cast("double")).alias(f"acc_{i}")
            for i, t in enumerate(THRESHOLDS)
        ]
    )
    long = per_fold.select(
        "fold",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("candidate_id"), F.lit(t).alias("threshold"), F.col(f"acc_{i}").alias("accuracy"))
                    for i, t in enumerate(THRESHOLDS)
                ]
            )
        ).alias("c"),
    ).select("fold", "c.*")
    summary = long.groupBy("candidate_id", "threshold").agg(
        F.avg("accuracy").alias("mean_accuracy"), F.stddev_pop("accuracy").alias("std_accuracy")
    )
    rank = Window.orderBy(F.desc("mean_accuracy"), F.asc("candidate_id"))
    return summary.withColumn("is_best", F.row_number().over(rank) == 1).select(
        F.col("candidate_id").cast("int"), F.col("threshold").cast("double"), "mean_accuracy", "std_accuracy", "is_best"
    )
