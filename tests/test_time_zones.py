"""Results that involve instants do not depend on the session time zone."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from tempatlas.operators.aggregates import annual_means
from tempatlas.plans import inputs, tables


def batch_annual(spark, sf001):
    return tables.annual_batch_deltas(inputs.readings(spark, sf001), inputs.stations(spark, sf001))


def test_annual_means_do_not_depend_on_the_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = annual_means(inputs.located_totals(spark, sf001, "year")).collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = annual_means(inputs.located_totals(spark, sf001, "year")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(shifted, utc)
