"""The job registry and the command line."""

import tempfile

from cinder.__main__ import main
from cinder.jobs import registry


def test_run_writes_the_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/tail"
    assert main(["run", "price_tail", sf001, out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", sf001, out]) == 2
