"""Price jobs: typed daily prices per ticker, ordered series, scaling and look-back windows.

Each ticker's series is numbered by trading day, scaled to [0, 1] with its
history's range and cut into 60-row windows.  A per-ticker window is bounded by
the number of trading days, so ticker is a safe partition key however many
tickers there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.operators.ordering import row_index
from cinder.operators.scaling import minmax_restored, minmax_scaled
from cinder.operators.store import cached_table, finish_replacing, part_of, replace_partitions
from cinder.sources.tables import read_table, table_path

HISTORY = "price_history"
RECENT = "price_recent"
RAW_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume"]
# Text forms accepted: month/day/year with 1- or 2-digit month and day and a
# 4-digit year; volumes as plain digits or digits grouped by thousands commas.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
VOLUME_PATTERN = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$"
LOOKBACK = 60


def parse_trade_date(text: Column) -> Column:
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def parse_volume(text: Column) -> Column:
    return F.when(text.rlike(VOLUME_PATTERN), F.regexp_replace(text, ",", "").try_cast("bigint"))


def checked_prices(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """Typed rows with ``reason`` (null when the row is valid); ``keep`` columns pass through."""
    typed = raw.select(
        *keep,
        F.upper(F.trim(F.col("ticker"))).alias("ticker"),
        F.col("trade_date").alias("trade_text"),
        parse_trade_date(F.col("trade_date")).alias("trade_date"),
        "open", "high", "low", "close",
        parse_volume(F.col("volume")).alias("volume"),
        F.col("volume").alias("volume_text"),
    )
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    missing = prices[0].isNull() | prices[1].isNull() | prices[2].isNull() | prices[3].isNull()
    not_positive = (prices[0] <= 0) | (prices[1] <= 0) | (prices[2] <= 0) | (prices[3] <= 0)
    reason = (
        F.when(F.col("trade_date").isNull(), F.lit("trade_date is not a M/d/yyyy date"))
        .when(missing, F.lit("missing price"))
        .when(not_positive, F.lit("price not above 0"))
    )
    return typed.withColumn("reason", reason)


def latest_per_day(valid: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date): the greatest by (open, high, low, close, volume),
    a null volume ranking lowest.  A hash aggregate with partial aggregation."""
    best = F.max(
        F.struct(
            "open", "high", "low", "close",
            F.coalesce(F.col("volume"), F.lit(-1)).alias("_vkey"),
            "volume",
        )
    )
    return valid.groupBy("ticker", "trade_date").agg(best.alias("b")).select(
        "ticker", "trade_date", "b.open", "b.high", "b.low", "b.close", "b.volume"
    )


def clean_prices(raw: DataFrame) -> DataFrame:
    return latest_per_day(checked_prices(raw).where(F.col("reason").isNull()))


def price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history: one valid row per ticker and trading day."""
    return clean_prices(read_table(spark, data_dir, HISTORY, RAW_COLUMNS))


def price_quarantine(spark: SparkSession, data_dir: str, table: str = HISTORY) -> DataFrame:
    return checked_prices(read_table(spark, data_dir, table, RAW_COLUMNS)).where(F.col("reason").isNotNull())


def write_price_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed table partitioned by ticker, and the quarantine; reruns overwrite."""
    clean = price_ingest(spark, data_dir).write.mode("overwrite").option("partitionOverwriteMode", "static")
    clean.partitionBy("ticker").parquet(f"{out_dir}/prices")
    price_quarantine(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/prices_quarantine")


def clean_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed history written once per input file, tickers spread over its parts, so jobs that need
    a few tickers (such as each micro-batch of the recent-price stream) read only their parts."""
    return cached_table(
        spark, "prices_in_parts", [table_path(data_dir, HISTORY)],
        lambda: price_ingest(spark, data_dir).withColumn("part", part_of("ticker")).hint("rebalance", "part"), "part"
    ).select(*PRICE_COLUMNS, "part")


def recent_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_prices(read_table(spark, data_dir, RECENT, RAW_COLUMNS))


def price_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's clean days numbered 0, 1, 2, ... in date order."""
    history = price_ingest(spark, data_dir)
    return row_index(history, ["trade_date"], by=["ticker"]).select("ticker", "trade_date", "position", "open")


def _series(days: DataFrame) -> DataFrame:
    """Number each ticker's history days, then its recent days after the last history day.

    ``days`` holds one row per (ticker, segment, trade_date) and is already
    clustered by ticker, so every later step is a window over the same
    partitioning: the whole series costs one shuffle.  Recent days on or
    before the last history day (corrections) and tickers without history
    are left out.
    """
    by_ticker = Window.partitionBy("ticker")
    is_history = F.col("segment") == "history"
    last_history = F.max(F.when(is_history, F.col("trade_date"))).over(by_ticker)
    kept = days.withColumn("_last", last_history).where(is_history | (F.col("trade_date") > F.col("_last")))
    seg_order = F.when(is_history, F.lit(0)).otherwise(F.lit(1))
    return row_index(kept.drop("_last"), [seg_order, F.col("trade_date")], by=["ticker"])


def series_from(history: DataFrame, recent: DataFrame) -> DataFrame:
    """History then later recent days per ticker, numbered from 0 over the whole series."""
    both = history.select("ticker", "trade_date", "open", F.lit("history").alias("segment")).unionByName(
        recent.select("ticker", "trade_date", "open", F.lit("recent").alias("segment"))
    )
    return _series(both.repartition("ticker"))


def concat_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined series from the raw tables: parsed, de-duplicated, then numbered per ticker."""
    raw = read_table(spark, data_dir, HISTORY, RAW_COLUMNS).withColumn("segment", F.lit("history")).unionByName(
        read_table(spark, data_dir, RECENT, RAW_COLUMNS).withColumn("segment", F.lit("recent"))
    )
    valid = checked_prices(raw, keep=("segment",)).where(F.col("reason").isNull())
    best = F.max(F.struct("open", "high", "low", "close", F.coalesce(F.col("volume"), F.lit(-1)).alias("_v")))
    # Repeated rows collapse in the map-side partial aggregate before any shuffle, so a
    # ticker with many copies does not load one task; the de-duplicated days are then
    # clustered by ticker once for all the windows.
    days = valid.groupBy("ticker", "segment", "trade_date").agg(best.alias("b")).select(
        "ticker", "segment", "trade_date", "b.open"
    )
    return _series(days.repartition("ticker"))


def price_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's history followed by its later recent days, one position per day."""
    return concat_series(spark, data_dir).select("ticker", "trade_date", "segment", "position", "open")


def tail_of(series: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Per ticker with r >= 1 recent rows, its last r + lookback rows."""
    w = Window.partitionBy("ticker")
    return (
        series.withColumns(
            {
                "_r": F.sum(F.when(F.col("segment") == "recent", 1).otherwise(0)).over(w),
                "_top": F.max("position").over(w),
            }
        )
        .where((F.col("_r") >= 1) & (F.col("position") > F.col("_top") - F.col("_r") - F.lit(lookback)))
        .drop("_r", "_top")
    )


def price_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the last r + 60 days of each ticker's series (r = its recent days)."""
    return tail_of(concat_series(spark, data_dir)).select("ticker", "trade_date", "segment", "position", "open")


def history_range(series: DataFrame) -> DataFrame:
    """Per-ticker lo and hi of the history opens: the fitted min-max scaler."""
    return series.where(F.col("segment") == "history").groupBy("ticker").agg(
        F.min("open").alias("lo"), F.max("open").alias("hi")
    )


def scaled_series(series: DataFrame) -> DataFrame:
    """Add lo, hi (history range of the ticker, as window columns) and ``scaled``."""
    w = Window.partitionBy("ticker")
    hist_open = F.when(F.col("segment") == "history", F.col("open"))
    ranged = series.withColumns({"lo": F.min(hist_open).over(w), "hi": F.max(hist_open).over(w)})
    return ranged.withColumn("scaled", minmax_scaled(F.col("open"), F.col("lo"), F.col("hi")))


def price_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opens scaled to [0, 1] by each ticker's history range, and mapped back."""
    scaled = scaled_series(concat_series(spark, data_dir))
    return scaled.select(
        "ticker", "trade_date", "segment", "open", "scaled",
        minmax_restored(F.col("scaled"), F.col("lo"), F.col("hi")).alias("restored"),
    )


def write_price_scaling(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    history_range(concat_series(spark, data_dir)).write.mode("overwrite").parquet(f"{out_dir}/price_ranges")


def windows_over(scaled: DataFrame, value: str = "scaled", lookback: int = LOOKBACK) -> DataFrame:
    """Add ``window``: the ``lookback`` previous values per ticker, oldest first (null until full)."""
    w = Window.partitionBy("ticker").orderBy("position").rowsBetween(-lookback, -1)
    lst = F.collect_list(F.col(value)).over(w)
    return scaled.withColumn("window", F.when(F.size(lst) == lookback, lst))


def lookback_windows(series: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    history = series.where(F.col("segment") == "history")
    scaled = scaled_series(history)
    return windows_over(scaled, lookback=lookback).where(F.col("window").isNotNull()).select(
        "ticker", "trade_date", "window", F.col("scaled").alias("target")
    )


def price_lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 60-day window of scaled history opens with the next day's scaled open as target."""
    history = price_ingest(spark, data_dir)
    series = row_index(history, ["trade_date"], by=["ticker"]).withColumn("segment", F.lit("history"))
    return lookback_windows(series)


def holdout_windows(series: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """One window per recent day from the actual scaled opens before it.

    Only each ticker's last r + lookback rows are windowed (r = its recent days).
    """
    tail = tail_of(scaled_series(series), lookback)
    return windows_over(tail, lookback=lookback).where(
        (F.col("segment") == "recent") & F.col("window").isNotNull()
    ).select("ticker", "trade_date", "window", F.col("scaled").alias("target"), "open", "lo", "hi")


def price_holdout_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 60-day input window per recent day, built from actual opens only."""
    return holdout_windows(concat_series(spark, data_dir)).select("ticker", "trade_date", "window", "target")


def baseline_forecasts(series: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Per recent day with a full window: the mean of the previous 60 opens."""
    tail = tail_of(series, lookback)
    w = Window.partitionBy("ticker").orderBy("position").rowsBetween(-lookback, -1)
    return (
        tail.withColumns({"_n": F.count("open").over(w), "forecast": F.avg("open").over(w)})
        .where((F.col("segment") == "recent") & (F.col("_n") == lookback))
        .select("ticker", "trade_date", "open", "forecast")
    )


def price_window_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: RMSE of forecasting each recent open by the mean of the previous 60."""
    fc = baseline_forecasts(concat_series(spark, data_dir))
    return fc.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("forecasts"),
        F.sqrt(F.avg(F.pow(F.col("open") - F.col("forecast"), 2))).alias("rmse"),
        F.avg("open").alias("mean_open"),
    )


def price_naive_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recent open against the previous day's open, matched by ticker and date."""
    series = concat_series(spark, data_dir)
    tail = tail_of(series, 1)
    w = Window.partitionBy("ticker").orderBy("position")
    paired = tail.withColumn("predicted", F.lag("open").over(w)).where(F.col("segment") == "recent")
    return paired.select(
        "ticker", "trade_date", F.col("open").alias("actual"), "predicted",
        F.pow(F.col("open") - F.col("predicted"), 2).alias("squared_error"),
    )


def price_ticker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history ticker: raw, invalid, kept and repeated rows, date range, recent days and corrections."""
    checked = checked_prices(read_table(spark, data_dir, HISTORY, RAW_COLUMNS))
    raw_counts = checked.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("invalid"),
    )
    history = latest_per_day(checked.where(F.col("reason").isNull()))
    day_counts = history.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"), F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
    )
    recent = recent_clean(spark, data_dir)
    series = series_from(history, recent)
    recent_days = series.where(F.col("segment") == "recent").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("recent_days")
    )
    corrections = (
        recent.join(day_counts.select("ticker", "last_date"), "ticker")
        .where(F.col("trade_date") <= F.col("last_date"))
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("corrections"))
    )
    out = raw_counts.join(day_counts, "ticker", "left").join(recent_days, "ticker", "left").join(
        corrections, "ticker", "left"
    )
    days = F.coalesce(F.col("days"), F.lit(0))
    return out.select(
        "ticker",
        F.col("raw_rows").cast("bigint"),
        F.col("invalid").cast("bigint"),
        days.cast("bigint").alias("days"),
        (F.col("raw_rows") - F.col("invalid") - days).cast("bigint").alias("repeats"),
        "first_date",
        "last_date",
        F.coalesce(F.col("recent_days"), F.lit(0)).cast("bigint").alias("recent_days"),
        F.coalesce(F.col("corrections"), F.lit(0)).cast("bigint").alias("corrections"),
    )


def merged_prices(history: DataFrame, recent: DataFrame) -> DataFrame:
    """One row per key of either table; a recent row replaces the history row entirely."""
    both = history.withColumn("_prio", F.lit(0)).unionByName(recent.withColumn("_prio", F.lit(1)))
    best = F.max_by(F.struct(*PRICE_COLUMNS[2:]), F.col("_prio"))
    return both.groupBy("ticker", "trade_date").agg(best.alias("b")).select(
        "ticker", "trade_date", "b.open", "b.high", "b.low", "b.close", "b.volume"
    )


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean history with the recent days merged in, recent rows winning on equal keys."""
    return merged_prices(price_ingest(spark, data_dir), recent_clean(spark, data_dir))


def upsert_into(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    """Merge recent days into a stored price table partitioned by ticker, in place.

    Only the ticker partitions that the recent rows touch are rewritten.  The merged rows
    are kept beside the table until they are in place, so a stop loses nothing and a rerun
    gives the same table.
    """
    finish_replacing(spark, table_dir, "ticker")
    recent = recent_clean(spark, data_dir)
    stored = spark.read.parquet(table_dir)
    touched = recent.select("ticker").distinct()
    current = stored.join(touched, "ticker", "left_semi").select(*PRICE_COLUMNS)
    replace_partitions(merged_prices(current, recent).select(*PRICE_COLUMNS), table_dir, "ticker")
