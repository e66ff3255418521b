import datetime as dt

from pyspark.sql import functions as F

from starweave.operators import calendar
from starweave.operators.checks import duplicate_keys, first_rows, range_profile


def test_default_range(spark):
    cal = calendar(spark)
    profile = range_profile(cal, "date").first()
    assert (profile.rows, profile.min_date, profile.max_date) == (1826, dt.date(2018, 1, 1), dt.date(2022, 12, 31))
    assert cal.where("is_weekend").count() == 521
    assert duplicate_keys(cal, ["date_key"]).count() == 0


def test_week_numbers_and_names(spark):
    expected = {
        dt.date(2018, 1, 1): ("Monday", 1),
        dt.date(2018, 1, 6): ("Saturday", 1),
        dt.date(2018, 1, 7): ("Sunday", 2),
        dt.date(2018, 12, 31): ("Monday", 53),
        dt.date(2020, 2, 29): ("Saturday", 9),
        dt.date(2021, 1, 1): ("Friday", 1),
        dt.date(2022, 1, 2): ("Sunday", 2),
        dt.date(2000, 12, 31): ("Sunday", 54),
    }
    cal = calendar(spark, "2000-01-01", "2022-12-31")
    rows = {r.date: (r.day_name, r.week_of_year) for r in cal.where(F.col("date").isin(list(expected))).collect()}
    assert rows == expected


def test_week_number_matches_a_day_by_day_counter(spark):
    rows = calendar(spark, "1990-01-01", "2030-12-31").select("date", "week_of_year").collect()
    week, year = 0, None
    for r in sorted(rows):
        if r.date.year != year:
            year, week = r.date.year, 1
        elif r.date.isoweekday() == 7:
            week += 1
        assert r.week_of_year == week, r.date


def test_columns_of_one_day(spark):
    row = calendar(spark, "2018-01-01", "2018-01-01").first()
    assert row.asDict() == {
        "date_key": 20180101,
        "date": dt.date(2018, 1, 1),
        "year": 2018,
        "quarter": 1,
        "month": 1,
        "day": 1,
        "month_name": "January",
        "day_name": "Monday",
        "week_of_year": 1,
        "is_weekend": False,
    }


def test_start_after_end_gives_no_rows(spark):
    assert calendar(spark, "2020-01-02", "2020-01-01").count() == 0


def test_first_dates_and_weekends(spark):
    cal = calendar(spark)
    dates = [r.date for r in first_rows(cal, ["date"], 10).collect()]
    assert dates == [dt.date(2018, 1, d) for d in range(1, 11)]
    weekends = first_rows(cal, ["date"], 10, where=F.col("is_weekend"), cols=["date", "day_name", "is_weekend"])
    got = weekends.collect()
    assert [r.date for r in got][0] == dt.date(2018, 1, 6) and got[-1].date == dt.date(2018, 2, 4)
    assert {r.day_name for r in got} == {"Saturday", "Sunday"}
