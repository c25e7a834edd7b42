"""Host counters of job runs, from made-up files and against SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eddy.plans import resources
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_against_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(resources.ingest_host_counters(spark, folder), duck(folder), resources.INGEST_HOST_COUNTERS_SQL)


# Made-up counter files for the test.
FILES = [
    (1, "a", "before", "diskstats", 0, " 8 0 vda 1 1 10 5 1 1 20 5 0 1 1\n 8 1 vda1 1 1 10 5 1 1 20 5 0 1 1"),
    (1, "a", "after", "diskstats", 60, " 8 0 vda 1 1 30 5 1 1 20 5 0 1 1 0 0 0 0\n 8 0 vda 9 9 99 9 9 9 99 9 9 9 9\n 8 1 vd"),
    (1, "a", "before", "netdev", 0, " face |bytes\n eth0:100 0 0 0 0 0 0 0 7 0 0 0 0 0 0 0\n"),
    (1, "a", "after", "netdev", 60, "eth0 : 400 0 0 0 0 0 0 0 7 0 0 0 0 0 0 0"),
    (1, "b", "before", "netdev", 0, "eth0: 400 0 0 0 0 0 0 0 7 0 0 0 0 0 0 0"),
    (1, "b", "after", "netdev", 60, None),
    (1, "b", "after", "meminfo", 60, "x"),
]


def test_counter_files_of_a_run(spark, tmp_path):
    rows = spark.createDataFrame(FILES, "run_id long, host string, phase string, source string, t long, text string")
    rows = rows.select("run_id", "host", "phase", "source", F.timestamp_seconds("t").alias("taken_at"), "text")
    rows.unionAll(rows).write.parquet(str(tmp_path / "host_counters.parquet"))
    (run,) = resources.run_resource_use(spark, str(tmp_path)).collect()
    assert (run.hosts, run.hosts_left_out, run.seconds) == (1, 1, 60.0)
    assert (run.disk_read_bytes, run.disk_write_bytes, run.net_received_bytes, run.net_sent_bytes) == (20 * 512, 0, 300, 0)
    resources.write_host_counters(spark, str(tmp_path), str(tmp_path / "good"), str(tmp_path / "bad"))
    assert spark.read.parquet(str(tmp_path / "good")).count() == 18
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert sorted((r.source, r.reason) for r in bad.collect()) == [
        ("diskstats", "not a counter line"), ("meminfo", "unknown source"), ("netdev", "no text"),
    ]
