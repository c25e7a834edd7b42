"""Disk and network bytes a job used, from host counters taken before and after it.

Every host's counters are cumulative since boot, so a job's use on a host is
the ``after`` value minus the ``before`` value.  Hosts are summed; bandwidth
divides the summed bytes by the longest host interval, since the hosts ran
the job side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.sources.tables import read_table

FILE = ["run_id", "host", "phase", "source"]
NUMBER = "[0-9]{1,16}"
DISK_LINE = rf"\A\s*{NUMBER}\s+{NUMBER}\s+(\S+)(?:\s+{NUMBER}){{11,}}\s*\z"
NET_LINE = rf"\A\s*(\S+?)\s*:\s*({NUMBER}(?:\s+{NUMBER}){{15}})\s*\z"
USE = ("disk_read_bytes", "disk_write_bytes", "net_received_bytes", "net_sent_bytes")
MB = 1024 * 1024
# Bytes per sector in /proc/diskstats, fixed by the kernel whatever the device.
SECTOR_BYTES = 512

# Whole-disk device names; partitions (sda1, nvme0n1p1) are left out so that
# their traffic is not counted twice.
WHOLE_DISK = r"^(sd[a-z]+|vd[a-z]+|xvd[a-z]+|hd[a-z]+|nvme[0-9]+n[0-9]+|mmcblk[0-9]+)$"


def split_host_counters(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed counters of landed files, and the lines and files that cannot be used.

    A file landed twice counts once.  The second table has the file's columns,
    the ``line`` (or the whole text) and a ``reason``.
    """
    source, line = F.col("source"), F.col("line")
    reason = F.when(F.col("text").isNull(), "no text").when(~source.isin("diskstats", "netdev"), "unknown source")
    once = files.dropDuplicates(FILE).select(*FILE, "text", reason.alias("reason"))
    lines = once.filter("reason IS NULL").select(*FILE, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.filter(line.rlike(r"\S") & ~((source == "netdev") & line.contains("|")))
    is_disk = source == "diskstats"
    parsed = lines.withColumn("device", F.when(is_disk, F.regexp_extract(line, DISK_LINE, 1)).otherwise(F.regexp_extract(line, NET_LINE, 1)))
    rejected = once.filter("reason IS NOT NULL").select(*FILE, F.col("text").alias("line"), "reason").unionByName(
        parsed.filter("device = ''").select(*FILE, "line", F.lit("not a counter line").alias("reason"))
    )
    first = parsed.filter("device <> ''").groupBy(*FILE, "device").agg(F.min_by("line", "line_no").alias("line"))
    numbers = F.when(is_disk, line).otherwise(F.regexp_extract(line, NET_LINE, 2))
    fields = first.withColumn("f", F.regexp_extract_all(numbers, F.lit(r"\S+"), F.lit(0)))
    metric = lambda name, place, size=1: F.struct(F.lit(name).alias("metric"), (F.get("f", F.lit(place)).try_cast("long") * size).alias("value"))
    disk = F.array(
        metric("disk_read_bytes", 5, SECTOR_BYTES), metric("disk_read_ms", 6),
        metric("disk_write_bytes", 9, SECTOR_BYTES), metric("disk_write_ms", 10),
    )
    net = F.array(metric("net_received_bytes", 0), metric("net_sent_bytes", 8))
    return fields.select("run_id", "host", "phase", "device", F.inline(F.when(is_disk, disk).otherwise(net))), rejected


def ingest_host_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Disk and network counters of every host, device and phase of every job run."""
    return split_host_counters(read_table(spark, folder, "host_counters"))[0]


def write_host_counters(spark: SparkSession, folder: str, target: str, quarantine: str) -> None:
    """Append the landed counters to ``target``, and what cannot be used to ``quarantine``."""
    for rows, path in zip(split_host_counters(read_table(spark, folder, "host_counters")), (target, quarantine), strict=True):
        rows.write.mode("append").parquet(path)


INGEST_HOST_COUNTERS_SQL = r"""
WITH f AS (
  SELECT DISTINCT run_id, host, phase, source, text FROM host_counters WHERE source IN ('diskstats', 'netdev')
), l AS (
  SELECT *, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS n FROM f
), p AS (
  SELECT *, CASE source
    WHEN 'diskstats' THEN regexp_extract(line, '^\s*\d{1,16}\s+\d{1,16}\s+(\S+)(\s+\d{1,16}){11,}\s*$', 1)
    ELSE regexp_extract(line, '^\s*([^\s:|]+)\s*:\s*\d{1,16}(\s+\d{1,16}){15}\s*$', 1) END AS device,
    regexp_extract_all(CASE source WHEN 'diskstats' THEN line ELSE regexp_replace(line, '^[^:]*:', '') END, '\S+') AS v
  FROM l
), d AS (
  SELECT * FROM p WHERE device <> '' QUALIFY row_number() OVER (PARTITION BY run_id, host, phase, source, device ORDER BY n) = 1
), m AS (
  SELECT *, unnest(CASE source WHEN 'diskstats'
    THEN [('disk_read_bytes', v[6], 512), ('disk_read_ms', v[7], 1), ('disk_write_bytes', v[10], 512), ('disk_write_ms', v[11], 1)]
    ELSE [('net_received_bytes', v[1], 1), ('net_sent_bytes', v[9], 1)] END) AS x
  FROM d
)
SELECT run_id, host, phase, device, x[1] AS metric, x[2]::BIGINT * x[3] AS value FROM m
"""


def run_resource_use(spark: SparkSession, folder: str) -> DataFrame:
    """Disk and network bytes that each job run used, over its hosts, and MB/s.

    A host's use is its counters after the run less those before it, over whole
    disks and all interfaces but loopback.  Hosts without both files, or that
    restarted in between so that a counter fell, are not summed; they are
    counted in ``hosts_left_out``.  ``seconds`` is the longest host's time.
    """
    files = read_table(spark, folder, "host_counters")
    after = F.col("phase") == "after"
    times = files.groupBy("run_id", "host").agg(
        (F.unix_micros(F.max(F.when(after, F.col("taken_at")))) - F.unix_micros(F.min(F.when(~after, F.col("taken_at"))))).alias("micros")
    )
    whole = F.when(F.col("metric").startswith("disk"), F.col("device").rlike(WHOLE_DISK)).otherwise(F.col("device") != "lo")
    change = lambda m: F.sum(F.when((F.col("metric") == m) & after, F.col("value"))) - F.sum(F.when((F.col("metric") == m) & ~after, F.col("value")))
    used = split_host_counters(files)[0].filter(whole).groupBy("run_id", "host").agg(*(change(m).alias(m) for m in USE))
    usable = F.coalesce(F.col("micros").isNotNull() & F.forall(F.array(*USE), lambda x: x >= 0), F.lit(False))
    hosts = times.join(used, ["run_id", "host"], "left").withColumn("usable", usable)
    total = lambda m: F.sum(F.when(F.col("usable"), F.col(m))).alias(m)
    runs = hosts.groupBy("run_id").agg(
        F.count_if("usable").alias("hosts"), F.count_if(~F.col("usable")).alias("hosts_left_out"),
        (F.max(F.when(F.col("usable"), F.col("micros"))) / 1e6).alias("seconds"), *map(total, USE),
    )
    rate = lambda m: F.when(F.col("seconds") > 0, F.col(m) / MB / F.col("seconds")).alias(m.replace("_bytes", "_mb_per_s"))
    return runs.select("*", *map(rate, USE))
