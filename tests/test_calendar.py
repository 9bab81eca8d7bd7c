"""Calendar attributes against hand-checked days."""

import datetime as dt

from starloom.functions.calendar import build_calendar, year_span

# date_key: (day_suffix, weekday, weekday_name, day_of_year, week_of_month, week_of_year,
#            quarter_name, mmyyyy, month_year, is_weekend)
EXPECTED = {
    20160101: ("st", 6, "Friday", 1, 1, 1, "First", "012016", "2016JAN", False),
    20160102: ("nd", 7, "Saturday", 2, 1, 1, "First", "012016", "2016JAN", True),
    20160103: ("rd", 1, "Sunday", 3, 2, 2, "First", "012016", "2016JAN", True),
    20160229: ("th", 2, "Monday", 60, 5, 10, "First", "022016", "2016FEB", False),
    20160411: ("th", 2, "Monday", 102, 3, 16, "second", "042016", "2016APR", False),
    20160731: ("st", 1, "Sunday", 213, 6, 32, "third", "072016", "2016JUL", True),
    20161022: ("nd", 7, "Saturday", 296, 4, 43, "fourth", "102016", "2016OCT", True),
    20161230: ("th", 6, "Friday", 365, 5, 53, "fourth", "122016", "2016DEC", False),
}
COLS = ["day_suffix", "weekday", "weekday_name", "day_of_year", "week_of_month", "week_of_year",
        "quarter_name", "mmyyyy", "month_year", "is_weekend"]


def test_half_open_range_excludes_its_end(spark):
    cal = build_calendar(spark, dt.date(2016, 1, 1), dt.date(2016, 12, 31))
    rows = {r.date_key: r for r in cal.collect()}
    assert len(rows) == 365
    assert sum(r.is_weekend for r in rows.values()) == 104
    assert max(rows) == 20161230
    for key, want in EXPECTED.items():
        assert tuple(rows[key][c] for c in COLS) == want, key


def test_week_54_and_names(spark):
    cal = build_calendar(spark, dt.date(2000, 12, 31), dt.date(2001, 1, 1)).first()
    assert cal.week_of_year == 54
    assert (cal.weekday_name_short, cal.weekday_name_first_letter, cal.month_name) == ("SUN", "S", "December")
    assert (cal.month_name_short, cal.dow_in_month, cal.quarter) == ("DEC", 31, 4)


def test_year_span_covers_whole_years():
    assert year_span(dt.datetime(2021, 3, 4, 5), dt.datetime(2024, 12, 31, 23)) == (
        dt.date(2021, 1, 1), dt.date(2025, 1, 1))
