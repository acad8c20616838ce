"""Calendar expressions: strict date parsing, season, weekday, age and US federal holidays.

All of these are plain Column expressions, so they stay inside whole-stage codegen
and need no join or Python.  The holiday calendar in particular is an expression,
not a lookup table: each rule is evaluated against the row's own date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Default span of the holiday calendar, inclusive on both ends.
HOLIDAY_START = dt.date(2017, 1, 1)
HOLIDAY_END = dt.date(2024, 12, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict_date(text: Column | str) -> Column:
    """Date from text written exactly yyyy-MM-dd naming a real calendar day, else null.

    The pattern test rejects other layouts, one-digit months or days and surrounding
    blanks; the pattern-based parser resolves strictly, so days such as 2021-02-30
    give null instead of rolling over.
    """
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def season(date: Column | str) -> Column:
    """Meteorological season of a date; null for a null date."""
    m = F.month(_col(date))
    return (F.when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer")
            .when(m.isin(9, 10, 11), "Fall")
            .when(m.isNotNull(), "Winter"))


def weekday_name(date: Column | str) -> Column:
    """Full English weekday name, e.g. Monday; null for a null date."""
    return F.date_format(_col(date), "EEEE")


def age_in_years(birth: Column | str, on: Column | str) -> Column:
    """Completed years from `birth` to `on`.

    A 29 February birthday is reached on 1 March in common years, because the
    (month, day) pair of the later date is compared with that of the birth date.
    """
    b, o = _col(birth), _col(on)
    before_birthday = (F.month(o) * 100 + F.dayofmonth(o)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(o) - F.year(b) - before_birthday.cast("int")).cast("int")


def _observed(d: Column) -> Column:
    """Weekend rule for fixed-date holidays: Saturday moves to Friday, Sunday to Monday."""
    dow = F.dayofweek(d)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 7, F.date_sub(d, 1)).when(dow == 1, F.date_add(d, 1)).otherwise(d)


def _nth_weekday(year: Column, month: int, weekday: str, n: int) -> Column:
    first = F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(1)), 1), weekday)
    return F.date_add(first, 7 * (n - 1))


def _last_weekday(year: Column, month: int, last_day: int, weekday: str) -> Column:
    return F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(last_day)), 7), weekday)


def holiday_name(date: Column | str) -> Column:
    """Name of the observed US federal holiday falling on `date`, or null.

    Rules: New Year's Day, Juneteenth (from 2021), Independence Day, Veterans Day and
    Christmas are observed on the nearest weekday (Saturday to Friday, Sunday to
    Monday); Martin Luther King Jr. Day and Washington's Birthday are the third Monday
    of January and February, Memorial Day the last Monday of May, Labor Day the first
    Monday of September, Columbus Day the second Monday of October and Thanksgiving the
    fourth Thursday of November.  New Year's Day of the next year can be observed on
    31 December.
    """
    d = _col(date)
    y = F.year(d)

    def fixed(month: int, day: int, year: Column = y) -> Column:
        return _observed(F.make_date(year, F.lit(month), F.lit(day)))

    juneteenth = fixed(6, 19)
    return (F.when(d == fixed(1, 1), "New Year's Day")
            .when(d == fixed(1, 1, y + 1), "New Year's Day")
            .when(d == _nth_weekday(y, 1, "Mon", 3), "Martin Luther King Jr. Day")
            .when(d == _nth_weekday(y, 2, "Mon", 3), "Washington's Birthday")
            .when(d == _last_weekday(y, 5, 31, "Mon"), "Memorial Day")
            .when((d == juneteenth) & (juneteenth >= F.lit(dt.date(2021, 6, 18))), "Juneteenth")
            .when(d == fixed(7, 4), "Independence Day")
            .when(d == _nth_weekday(y, 9, "Mon", 1), "Labor Day")
            .when(d == _nth_weekday(y, 10, "Mon", 2), "Columbus Day")
            .when(d == fixed(11, 11), "Veterans Day")
            .when(d == _nth_weekday(y, 11, "Thu", 4), "Thanksgiving Day")
            .when(d == fixed(12, 25), "Christmas Day"))


def holiday_flag(date: Column | str, start: dt.date = HOLIDAY_START, end: dt.date = HOLIDAY_END) -> Column:
    """1 when `date` is an observed holiday within [start, end], else 0 (also for null)."""
    d = _col(date)
    hit = holiday_name(d).isNotNull() & d.between(F.lit(start), F.lit(end))
    return F.coalesce(hit, F.lit(False)).cast("int")


def holiday_calendar(spark: SparkSession, start: dt.date = HOLIDAY_START,
                     end: dt.date = HOLIDAY_END) -> DataFrame:
    """Observed holiday dates in [start, end] with their names, one row per date."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    return (days.withColumn("holiday", holiday_name("date"))
            .where(F.col("holiday").isNotNull())
            .orderBy("date"))
