"""Days and hours are those of UTC in a session of any time zone."""

from __future__ import annotations

import pytest

from eddy.functions.times import utc_day, utc_hour


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Chatham", "America/St_Johns"])
def test_days_and_hours_are_utc(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.sql(
            "SELECT timestamp'2025-03-03 23:59:59.999999Z' AS t UNION ALL SELECT timestamp'2025-03-04 00:00:00Z'"
            " UNION ALL SELECT timestamp'1969-12-31 23:30:00Z' UNION ALL SELECT cast(null AS timestamp)"
        )
        got = rows.select(utc_day("t").cast("string"), utc_hour("t").cast("long")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert list(map(tuple, got)) == [
        ("2025-03-03", 1_741_042_800), ("2025-03-04", 1_741_046_400), ("1969-12-31", -3600), (None, None)
    ]
