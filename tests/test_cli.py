import os
import tempfile

import pytest

from fleetlens.__main__ import find_job, main
from fleetlens.plans import waits


def test_find_job_by_name():
    assert find_job("pair_ticks") is waits.pair_ticks
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_main_writes_the_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["top_waits_per_cluster_day", small_dir, "--out", out, "--master", "local[2]"]) == 0
    from fleetlens.plans import fleet
    assert spark.read.parquet(out).count() == fleet.top_waits_per_cluster_day(spark, small_dir).count()
    assert spark.read.parquet(out).columns == ["day", "cluster_group", "rank", "wait_type", "wait_sec"]
