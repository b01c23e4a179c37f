import pytest

from cinder.plans import prices, prices_sql
from tests.oracle import assert_same, duck

CASES = {
    "price_ingest": (prices.price_ingest, prices_sql.PRICE_INGEST),
    "price_row_index": (prices.price_row_index, prices_sql.PRICE_ROW_INDEX),
    "price_concat": (prices.price_concat, prices_sql.PRICE_CONCAT),
    "price_tail": (prices.price_tail, prices_sql.PRICE_TAIL),
    "price_minmax_scale": (prices.price_minmax_scale, prices_sql.PRICE_MINMAX_SCALE),
    "price_lookback_windows": (prices.price_lookback_windows, prices_sql.PRICE_LOOKBACK_WINDOWS),
    "price_holdout_windows": (prices.price_holdout_windows, prices_sql.PRICE_HOLDOUT_WINDOWS),
    "price_window_mean_baseline": (prices.price_window_mean_baseline, prices_sql.PRICE_WINDOW_MEAN_BASELINE),
    "price_naive_alignment": (prices.price_naive_alignment, prices_sql.PRICE_NAIVE_ALIGNMENT),
    "price_ticker_profile": (prices.price_ticker_profile, prices_sql.PRICE_TICKER_PROFILE),
    "price_upsert": (prices.price_upsert, prices_sql.PRICE_UPSERT),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_job_matches_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
