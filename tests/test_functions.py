import datetime as dt

from pyspark.sql import functions as F

from chanscope.functions.counters import digits_count
from chanscope.functions import (
    counter_form,
    month_key,
    month_label,
    months_before,
    resolve_whole_branch,
    to_count,
    utc_date,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_to_count_accepts_both_integer_forms_exactly(spark):
    values = ["12", "12.0", "12.000", "", None, "12.5", "9007199254740993", " 12", "-3",
              "1e3", "99999999999999999999", "007"]
    got = [r[0] for r in one_column(spark, values).select(to_count("c")).collect()]
    assert got == [12, 12, 12, None, None, None, 9007199254740993, None, None, None, None, 7]


def test_a_final_newline_is_no_part_of_a_counter(spark):
    df = one_column(spark, ["12\n", "12.0\n"])
    assert [tuple(r) for r in df.select(to_count("c"), digits_count("c"), counter_form("c"))
            .collect()] == [(None, None, "other")] * 2


def test_counter_form_classes(spark):
    values = ["12", "12.0", "", None, "12.5", " 1", "x"]
    got = [r[0] for r in one_column(spark, values).select(counter_form("c")).collect()]
    assert got == ["integer", "whole_float", "empty", "null", "other", "other", "other"]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Singapore")
    try:
        df = one_column(spark, ["2024-08-31T20:00:00Z", "2024-08-31T23:59:59+00:00",
                                "2024-09-01T01:00:00+08:00"])
        got = [r[0] for r in df.select(utc_date("c")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2024, 8, 31), dt.date(2024, 8, 31), dt.date(2024, 8, 31)]


def test_month_key_label_and_window_start(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31),), (dt.date(2024, 9, 10),)], "d date")
    got = df.select(month_key("d"), month_label(month_key("d")), months_before(F.col("d"), 11)).collect()
    assert [tuple(r) for r in got] == [(202401, "Jan 2024", dt.date(2023, 2, 28)),
                                       (202409, "Sep 2024", dt.date(2023, 10, 10))]


def test_lossless_choice_resolution(spark):
    rows = [((5, None, None),), ((None, 518.0, None),), ((None, 2.5, None),),
            ((None, None, "7.0"),), ((None, None, "x"),), (None,), ((None, 1e19, None),)]
    df = spark.createDataFrame(rows, "c struct<long:bigint,double:double,string:string>")
    got = [r[0] for r in df.select(resolve_whole_branch("c")).collect()]
    assert got == [5, 518, None, 7, None, None, None]


def test_no_python_udf_in_expressions(spark):
    df = one_column(spark, ["12.0"]).select(to_count("c"), utc_date(F.lit("2024-01-01T00:00:00Z")))
    assert "PythonUDF" not in df._jdf.queryExecution().executedPlan().toString()


def test_malformed_timestamps_give_null_not_an_error(spark):
    df = one_column(spark, ["not a time", "2024-13-40T00:00:00Z", None])
    assert [r[0] for r in df.select(utc_date("c")).collect()] == [None, None, None]
