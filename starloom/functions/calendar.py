"""Calendar attributes as column expressions.

Each function maps a date column to one attribute of the calendar dimension, so
the same definitions build ``dim_date`` and derive attributes directly on any
large table without a join. Names are English and weeks start on Sunday; week 1
of a month or year is the week holding its first day (not ISO weeks).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Quarter names exactly as the calendar stores them: only the first is capitalised.
QUARTER_NAMES = ("First", "second", "third", "fourth")


def date_key(d: Column) -> Column:
    """yyyymmdd as an integer, e.g. 20160101."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_suffix(d: Column) -> Column:
    day = F.dayofmonth(d)
    return (F.when(day.isin(1, 21, 31), "st").when(day.isin(2, 22), "nd")
            .when(day.isin(3, 23), "rd").otherwise("th"))


def weekday(d: Column) -> Column:
    """1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(d)


def weekday_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def short_upper(name: Column) -> Column:
    return F.upper(F.substring(name, 1, 3))


def first_letter(name: Column) -> Column:
    return F.substring(name, 1, 1)


def week_of_month(d: Column) -> Column:
    """Sunday-started weeks, week 1 holding the 1st of the month (1..6)."""
    return (F.floor((F.dayofmonth(d) + F.dayofweek(F.trunc(d, "month")) - 2) / 7) + 1).cast("int")


def week_of_year(d: Column) -> Column:
    """Sunday-started weeks, week 1 holding January 1 (1..54)."""
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def quarter_name(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in QUARTER_NAMES]), F.quarter(d))


def mmyyyy(d: Column) -> Column:
    return F.date_format(d, "MMyyyy")


def month_year(d: Column) -> Column:
    """Year first, e.g. 2016JAN."""
    return F.concat(F.year(d).cast("string"), short_upper(month_name(d)))


def is_weekend(d: Column) -> Column:
    return F.dayofweek(d).isin(1, 7)


def calendar_columns(d: Column) -> list[Column]:
    """All calendar attributes of ``d``, in the dimension's column order."""
    return [
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.dayofmonth(d).alias("day"),
        day_suffix(d).alias("day_suffix"),
        weekday(d).alias("weekday"),
        weekday_name(d).alias("weekday_name"),
        short_upper(weekday_name(d)).alias("weekday_name_short"),
        first_letter(weekday_name(d)).alias("weekday_name_first_letter"),
        F.dayofmonth(d).alias("dow_in_month"),
        F.dayofyear(d).alias("day_of_year"),
        week_of_month(d).alias("week_of_month"),
        week_of_year(d).alias("week_of_year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        short_upper(month_name(d)).alias("month_name_short"),
        first_letter(month_name(d)).alias("month_name_first_letter"),
        F.quarter(d).alias("quarter"),
        quarter_name(d).alias("quarter_name"),
        F.year(d).alias("year"),
        mmyyyy(d).alias("mmyyyy"),
        month_year(d).alias("month_year"),
        is_weekend(d).alias("is_weekend"),
    ]


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day in ``[start, end)``; the end is excluded."""
    days = (end - start).days
    if days <= 0:
        return spark.range(0).select(*calendar_columns(F.lit(start)))
    parts = max(1, min(days // 4096 + 1, 64))
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, days, 1, parts).select(*calendar_columns(d))


def year_span(first: dt.date | dt.datetime, last: dt.date | dt.datetime) -> tuple[dt.date, dt.date]:
    """Whole years covering ``first`` .. ``last``: Jan 1 of the first year up to,
    not including, Jan 1 after the last year."""
    return dt.date(first.year, 1, 1), dt.date(last.year + 1, 1, 1)


def calendar_over(spark: SparkSession, dates: DataFrame, column: str) -> DataFrame:
    """Calendar of whole years covering every non-NULL value of ``dates[column]``."""
    row = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return build_calendar(spark, dt.date(2000, 1, 1), dt.date(2000, 1, 1))
    return build_calendar(spark, *year_span(row["lo"], row["hi"]))
