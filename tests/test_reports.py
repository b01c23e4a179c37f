"""Campaign gains, model refresh and spikes on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinder.operators import spikes
from cinder.plans import churn, churn_models


def test_a_refreshed_model_serves_only_if_it_is_better(spark, sf001, tmp_path):
    """The current export lacks a country, so its model knows fewer; a second run trains nothing anew."""
    new = churn.raw_customers(spark, sf001)
    current = new.where("row_no % 2 = 0 and lower(trim(country)) <> 'corvath'")
    rows = {r.model: r for r in churn_models.refresh_model(current, new, str(tmp_path)).collect()}
    a, b = rows["current"], rows["new"]
    assert a.test_rows == b.test_rows > 0 and b.trained_rows > a.trained_rows
    assert (a.in_service, b.in_service) == ((False, True) if b.loss < a.loss else (True, False))
    arrays, meta = churn_models.load_arrays(spark, f"{tmp_path}/in_service")
    assert meta["model"] == ("new" if b.in_service else "current") and len(arrays["theta"])
    assert {r.model: r for r in churn_models.refresh_model(current, new, str(tmp_path)).collect()} == rows


def test_spikes_over_blocks(spark, monkeypatch):
    """Spikes at the ends, across blocks and alone in their block; constant channels have none."""
    monkeypatch.setattr(spikes, "BLOCK", 10)
    values = [[float(k % 5), 0.1] for k in range(60)]
    for k in (0, *range(18, 29), 45, 59):
        values[k] = [1000.0, 0.1]
    rows = [(1, 2 * k, v) for k, v in enumerate(values)] + [(2, 5, [3.0])]
    found = {(r.g, r.seq): r for r in spikes.repaired_spikes(
        spark.createDataFrame(rows, "g int, seq long, channels array<double>").repartition(4), "g").collect()}
    assert len(found) == 61 and {k for k in range(60) if found[1, 2 * k].spike} == {0, *range(18, 29), 45, 59}
    assert found[1, 0].repaired == values[1] and found[1, 118].repaired == values[58] and found[2, 5].repaired == [3.0]
    assert np.allclose([found[1, 2 * k].repaired[0] for k in range(18, 29)], np.interp(range(18, 29), [17, 29], [2.0, 4.0]))


def test_spikes_in_a_long_series_take_steady_time_a_reading(spark):
    """No window runs from a row to the end of its series: its time would grow with the square of the length."""
    readings = spark.range(100).selectExpr("1 as g", "id as seq", "array(cast(if(id in (50, 51), 1000, id % 7) as double)) as channels")
    found = spikes.repaired_spikes(readings, "g")
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()
    repaired = {r.seq: r.repaired[0] for r in found.where("spike").collect()}
    assert repaired == pytest.approx({50: 49 % 7 + (52 % 7 - 49 % 7) / 3, 51: 49 % 7 + 2 * (52 % 7 - 49 % 7) / 3})
