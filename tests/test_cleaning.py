import datetime as dt

import pytest
from pyspark.sql import functions as F

from qamine.functions.cleaning import (
    bad_integer_text,
    blank_to_null,
    normalize_newlines,
    parse_date_text,
    parse_datetime_text,
    parse_int_text,
    truncate_text,
)


def one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("v")).first()["v"]


@pytest.mark.parametrize("text,expected", [
    ("2010-07-19 06:55:01", dt.datetime(2010, 7, 19, 6, 55, 1)),
    ("2010-07-19T06:55:01.123", dt.datetime(2010, 7, 19, 6, 55, 1, 123000)),
    ("2010/07/19 6:55", dt.datetime(2010, 7, 19, 6, 55)),
    ("2010/07/19 16:55", dt.datetime(2010, 7, 19, 16, 55)),
    ("2010-07-19 06:55:01\n", None),
    ("2010-07-19T06:55:01.123\n", None),
    ("2010/07/19 6:55\n", None),
    ("0000-00-00 00:00:00", None),
    ("2015-02-30 10:00:00", None),
    ("2015-02-28 24:00:00", None),
    ("2015-02-28 10:00:60", None),
    ("2016-02-29 00:00:00", dt.datetime(2016, 2, 29)),
    ("", None),
    (None, None),
    ("2010-07-19", None),
    (" 2010-07-19 06:55:01", None),
])
def test_datetime_layouts(spark, text, expected):
    assert one(spark, text, parse_datetime_text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2015-03-01", dt.date(2015, 3, 1)), ("0000-00-00", None), ("2015-02-29", None), ("", None),
    ("2015-3-1", None), (None, None),
])
def test_date_only(spark, text, expected):
    assert one(spark, text, parse_date_text) == expected


@pytest.mark.parametrize("text,expected", [
    (" 31 ", 31), ("+7", 7), ("-3", -3), ("007", 7), ("\t8\n", 8), ("1.0", None), ("x", None),
    ("NA", None), ("99999999999", None), ("2147483647", 2147483647), ("-2147483649", None), (None, None),
])
def test_integer_text(spark, text, expected):
    assert one(spark, text, parse_int_text) == expected


def test_integer_text_strict_fails(spark):
    df = spark.createDataFrame([("12",), ("twelve",)], "s string")
    with pytest.raises(Exception):
        df.select(parse_int_text(F.col("s"), on_error="fail")).collect()
    assert df.where(bad_integer_text(F.col("s"))).count() == 1


def test_text_repairs(spark):
    assert one(spark, "", blank_to_null) is None
    assert one(spark, " ", blank_to_null) == " "
    assert one(spark, "NA", blank_to_null) == "NA"
    assert one(spark, "a\r\nb\rc\n", normalize_newlines) == "a\nb\rc\n"
    long = "é" * 300
    assert one(spark, long, lambda c: truncate_text(c, 255)) == "é" * 255
    emoji = "😀" * 256
    assert one(spark, emoji, lambda c: truncate_text(c, 255)) == "😀" * 255


def test_date_text_with_a_final_newline_is_no_date(spark):
    assert one(spark, "2010-07-19\n", parse_date_text) is None


def test_dates_are_read_whole_not_part_by_part(spark, capsys):
    dates = spark.createDataFrame([("2010-07-19 06:55:01",)], "s string")
    dates.select(parse_datetime_text(F.col("s")), parse_date_text(F.col("s"))).explain()
    assert "regexp_extract" not in capsys.readouterr().out
