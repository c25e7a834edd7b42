"""Unions of overlapping sets against brute force."""

from __future__ import annotations

import random

import pytest
from eddy.plans import tweets as q


def test_audience_is_found_once_for_each_url(spark):
    """Two thousand requests for one URL with a thousand posters share its followers' rows."""
    requests = spark.range(2000).selectExpr("id AS request_id", "'reach' AS func", "'u' AS args")
    posters = spark.range(1000).selectExpr("'u' AS url", "id AS poster")
    fans = spark.range(1000).selectExpr("id AS poster", "explode(sequence(1, 20)) AS follower_id")
    found = q.audience(requests, posters, fans)
    assert found.count() == 2000 * 20
    assert found.filter("request_id = 1999").distinct().count() == 20
