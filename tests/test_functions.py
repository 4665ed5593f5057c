"""Hand-worked cases of the coded fields and calendar parts."""

import datetime as dt

from pyspark.sql import functions as F

from bidsmith.functions import codes as C
from bidsmith.sources.log import days_before


def _one_col(spark, values, ddl, fn):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_calendar_parts_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1704067207179,)], "ms bigint")
        cal = C.calendar_features("ms")
        row = df.select(*[v.alias(k) for k, v in cal.items()]).first()
        assert (row.month, row.dayOfMonth, row.hour, row.minute, row.dayofweek) == (1, 1, 0, 0, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_age(spark):
    got = _one_col(spark, ["25", " 25 ", "25.7", "abc", "", "99999999999", None, "4O", "-3"], "string", C.parse_age)
    assert got == [25, 25, 25, None, None, None, None, None, -3]


def test_fill_blank(spark):
    assert _one_col(spark, [None, "", " ", "x"], "string", C.fill_blank) == ["None", "None", " ", "x"]


def test_codes(spark):
    assert _one_col(spark, ["WIFI", "wifi", None, " WIFI"], "string", C.connection_type_code) == [1, 3, 3, 3]
    assert _one_col(spark, ["None", None, "Video"], "string", C.inventory_type_code) == [3, 4, 0]
    assert _one_col(spark, ["M", "F", None, "male"], "string", C.gender_flag) == [True, False, False, False]
    assert _one_col(spark, ["Android", "android", None], "string", C.device_os_code) == [1, 0, 0]
    assert _one_col(spark, ["Won", "InvalidResponse", "lostonprice", None], "string",
                    C.response_status_code) == [0, 11, None, None]


def test_first_category(spark):
    got = _one_col(spark, [["a", "b"], [], None], "array<string>", C.first_category)
    assert got == ["a", None, None]


def test_days_before():
    assert days_before(dt.date(2024, 3, 1), 2) == ["2024-02-28", "2024-02-29"]
