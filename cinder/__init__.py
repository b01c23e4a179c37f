"""cinder: DataFrame-native jobs for preparing data, training models and scoring them on Spark.

Four families of jobs share one set of building blocks:

* churn     -- customer-export cleaning, encoding, splitting, scaling, a dense
               classifier with cross-validation and grid search, scoring.
* prices    -- daily price ingestion, per-ticker series, min-max scaling,
               look-back windows and a stacked recurrent forecaster.
* images    -- PNG ingestion from file records, resizing, augmentation and a
               convolutional classifier.
* sensors   -- multichannel readings, centring, SVD, whitening and FastICA
               source separation, run per recording.

Stateless steps are ``DataFrame -> DataFrame`` functions built from Spark SQL
expressions; fitted steps keep only model-sized state on the driver.
"""

__version__ = "0.9.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's task code inside the pickled functions, so executors
    # need no separate installation of it.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:
    pass
