import pytest

from cinder.plans import sensors, sensors_sql
from tests.oracle import assert_same, duck

CASES = {
    "sensor_ingest": (sensors.sensor_ingest, sensors_sql.SENSOR_INGEST),
    "sensor_recording_profile": (sensors.sensor_recording_profile, sensors_sql.SENSOR_RECORDING_PROFILE),
    "sensor_channel_means": (sensors.sensor_channel_means, sensors_sql.SENSOR_CHANNEL_MEANS),
    "sensor_center": (sensors.sensor_center, sensors_sql.SENSOR_CENTER),
    "sensor_channel_columns": (sensors.sensor_channel_columns, sensors_sql.SENSOR_CHANNEL_COLUMNS),
    "sensor_linear_map": (sensors.sensor_linear_map, sensors_sql.SENSOR_LINEAR_MAP),
    "sensor_outer_product": (sensors.sensor_outer_product, sensors_sql.SENSOR_OUTER_PRODUCT),
    "sensor_gaussian_contrast": (sensors.sensor_gaussian_contrast, sensors_sql.SENSOR_GAUSSIAN_CONTRAST),
    "sensor_periodic_features": (sensors.sensor_periodic_features, sensors_sql.SENSOR_PERIODIC_FEATURES),
    "sensor_add_noise": (sensors.sensor_add_noise, sensors_sql.SENSOR_ADD_NOISE),
    "sensor_time_axis": (sensors.sensor_time_axis, sensors_sql.SENSOR_TIME_AXIS),
    "sensor_cross_correlation": (sensors.sensor_cross_correlation, sensors_sql.SENSOR_CROSS_CORRELATION),
    "sensor_spike_repair": (sensors.sensor_spike_repair, sensors_sql.SENSOR_SPIKE_REPAIR),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sensor_job_matches_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir), sql, places=5)
