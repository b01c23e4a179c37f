"""Every job by name, for the command line and for applications that pick jobs by name."""

from __future__ import annotations

from cinder.plans import churn, churn_models, image_models, images, price_models, prices, sensors
from cinder.streaming import churn as churn_stream
from cinder.streaming import images as image_stream
from cinder.streaming import prices as price_stream
from cinder.streaming import sensors as sensor_stream

_MODULES = [churn, churn_models, prices, price_models, sensors, images, image_models,
            churn_stream, price_stream, sensor_stream, image_stream]
_PREFIXES = ("churn_", "price_", "sensor_", "image_")


def registry() -> dict:
    """Name -> job function taking (spark, data_dir), for every public job of the plans and streams."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith(_PREFIXES) and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                jobs[name] = fn
    return dict(sorted(jobs.items()))
