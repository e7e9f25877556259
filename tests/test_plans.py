"""Plan shapes and invariances of the report."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same_rows
from tempatlas.operators.locate import locate_readings
from tempatlas.plans import inputs, report
from tempatlas.operators.readings import parse_reading_lines
from tempatlas.plans.report import StrictInputs, key_year_totals, position_totals
from tempatlas.sources.tables import read_reading_lines, read_station_lines, year_file_names


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_located_readings_broadcast_the_measured_catalogue_and_stay_in_the_jvm(spark, sf001):
    plan = plan_text(inputs.located(spark, sf001).groupBy("latitude").count())
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan


def test_year_range_is_pushed_to_the_scan(spark, sf001):
    names = year_file_names(1990, 1991)
    plan = plan_text(parse_reading_lines(read_reading_lines(spark, sf001, names)))
    assert "PushedFilters: [In(file_name" in plan
    assert "ReadSchema: struct<line_id:bigint,file_name:string,received_at:timestamp,line:string>" in plan


def test_parse_splits_each_line_once_even_under_a_filter(spark, sf001):
    parsed = parse_reading_lines(read_reading_lines(spark, sf001))
    plan = plan_text(parsed.where(F.col("reason").isNull()).select("stn", "temperature_c"))
    assert plan.count("split(") == 1


def test_multi_year_report_equals_union_of_single_years(spark, sf001):
    both = report.annual_report(spark, read_station_lines(spark, sf001), read_reading_lines(spark, sf001),
                                None, 1990, 1992).collect()
    singles = []
    for year in (1990, 1991, 1992):
        singles += report.annual_report_year(spark, sf001, year).collect()
    assert_same_rows(both, singles)


def test_result_does_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = report.annual_report_with_support_job(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = report.annual_report_with_support_job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [tuple(r) for r in one] == [tuple(r) for r in many]


def test_join_size_is_sum_over_keys_of_station_rows_times_reading_rows(spark, sf001):
    st = inputs.stations(spark, sf001)
    rd = inputs.readings(spark, sf001)
    expected = rd.groupBy("stn", "wban").count().join(
        st.groupBy("stn", "wban").count().withColumnRenamed("count", "s"), ["stn", "wban"]).select(
        F.sum(F.col("count") * F.col("s"))).first()[0]
    assert locate_readings(rd, st).count() == expected


def test_key_totals_sum_to_the_located_readings(spark, sf001):
    names = year_file_names(1975, 2015)
    totals = key_year_totals(parse_reading_lines(read_reading_lines(spark, sf001, names)))
    valid = totals.where(F.col("reading_count") > 0).drop("invalid_lines", "lines")
    joined = position_totals(StrictInputs(valid, inputs.stations(spark, sf001)))
    located = inputs.located(spark, sf001).where(F.year("date").between(1975, 2015))
    assert joined.agg(F.sum("reading_count")).first()[0] == located.count()


def test_salted_fallback_join_equals_the_broadcast_join(spark, sf001):
    from tempatlas.operators import joins

    readings = inputs.readings(spark, sf001)
    dim = inputs.stations(spark, sf001).select("stn", "wban", "latitude", "longitude")
    broadcast = joins.join_dimension(readings, dim, ["stn", "wban"]).collect()
    salted = joins.join_dimension(readings, dim, ["stn", "wban"], row_limit=0)
    assert "_salt" in plan_text(salted)
    assert_same_rows(salted.collect(), broadcast)
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k in settings:
            spark.conf.set(k, "-1")
        shuffled = joins.join_dimension(readings, dim, ["stn", "wban"], row_limit=0)
        rows = shuffled.collect()
        assert "SortMergeJoin" in plan_text(shuffled) or "ShuffledHashJoin" in plan_text(shuffled)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert_same_rows(rows, broadcast)
    anti = joins.join_dimension(readings.select("stn", "wban", "date"), dim.select("stn", "wban").distinct(),
                                ["stn", "wban"], "left_anti", row_limit=0).count()
    assert anti == readings.join(dim.select("stn", "wban").distinct(), ["stn", "wban"], "left_anti").count()
