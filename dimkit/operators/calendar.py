"""Calendar operators: date spines, date parts, fiscal parts, labels and flags.

Each ``with_*`` operator takes any DataFrame and a date column and appends
columns in one projection, so it enriches a billion-row fact table as cheaply
as it builds a calendar: the work is a narrow, codegen'd ``Project`` with no
shuffle.  Only :func:`with_business_days` joins, against the distinct observed
holiday dates, which are at most one row per calendar day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.functions import dates as D

DateLike = _dt.date | str


def _as_date(value: DateLike) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def rolling_end(today: DateLike | None = None) -> _dt.date:
    """1 January of the year after next, seen from ``today`` (the current date unless given)."""
    return _dt.date(_as_date(today or _dt.date.today()).year + 2, 1, 1)


def date_spine(spark: SparkSession, start: DateLike, end: DateLike | None = None, inclusive: bool = False,
               col: str = "full_date", today: DateLike | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` (exclusive unless ``inclusive``);
    without an end, to the :func:`rolling_end`."""
    first, last = _as_date(start), _as_date(end or rolling_end(today))
    days = (last - first).days + (1 if inclusive else 0)
    return spark.range(max(days, 0)).select(
        F.date_add(D.date_lit(first), F.col("id").cast("int")).alias(col)
    )


def date_part_columns(d: Column, sunday: int = 1, prefix: str = "", week: str | None = None) -> list[Column]:
    cols = [
        D.day_of_week(d, sunday).alias(f"{prefix}day_of_week"),
        F.dayofmonth(d).alias(f"{prefix}day_of_month"),
        D.day_of_quarter(d).alias(f"{prefix}day_of_quarter"),
        F.dayofyear(d).alias(f"{prefix}day_of_year"),
        F.month(d).alias(f"{prefix}month_of_year"),
        F.quarter(d).alias(f"{prefix}quarter_of_year"),
        F.year(d).alias(f"{prefix}year"),
    ]
    if week is not None:
        cols.append(D.week_of_year(d, week).alias(f"{prefix}week_of_year"))
    return cols


def with_date_parts(df: DataFrame, col: str, sunday: int = 1) -> DataFrame:
    """Add day_of_week (Sunday = ``sunday``), day_of_month, day_of_quarter,
    day_of_year, month_of_year, quarter_of_year and year."""
    return df.select("*", *date_part_columns(F.col(col), sunday))


def date_name_columns(d: Column, abbrev: str = "extended") -> list[Column]:
    return [
        D.day_name(d).alias("day_of_week_name"),
        D.day_abbrev(d, abbrev).alias("day_of_week_abbrev"),
        D.month_name(d).alias("month_name"),
        D.month_abbrev(d, abbrev).alias("month_name_abbrev"),
    ]


def with_date_names(df: DataFrame, col: str, abbrev: str = "extended") -> DataFrame:
    """Add English day and month names and abbreviations (locale independent)."""
    return df.select("*", *date_name_columns(F.col(col), abbrev))


def with_week_of_year(df: DataFrame, col: str, system: str = "us", name: str = "week_of_year") -> DataFrame:
    """Add a US (Sunday start, 1-54) or ISO-8601 (1-53) week number."""
    return df.select("*", D.week_of_year(F.col(col), system).alias(name))


def sequence_columns(d: Column, start: DateLike, week_offset: int | None = None) -> list[Column]:
    first = _as_date(start)
    if week_offset is None:
        week_offset = first.isoweekday() % 7  # Sunday-based weekday of start minus one
    n = F.datediff(d, D.date_lit(first)).cast("long")
    return [
        (n + F.lit(1)).alias("sequential_day"),
        F.floor((n + F.lit(week_offset)) / F.lit(7)).cast("long").alias("sequential_week"),
        ((F.year(d) - F.lit(first.year)) * 12 + (F.month(d) - F.lit(first.month)) + 1).cast("long").alias("sequential_month"),
    ]


def with_sequence_numbers(df: DataFrame, col: str, start: DateLike, week_offset: int | None = None) -> DataFrame:
    """Add sequential_day (from 1), sequential_week (Sunday-start, from 0) and
    sequential_month (from 1) counted from ``start``; earlier dates go negative."""
    return df.select("*", *sequence_columns(F.col(col), start, week_offset))


def fiscal_columns(fiscal_date: Column, week: str) -> list[Column]:
    f = fiscal_date
    return [
        F.dayofmonth(f).alias("fiscal_day_of_month"),
        D.day_of_quarter(f).alias("fiscal_day_of_quarter"),
        F.dayofyear(f).alias("fiscal_day_of_year"),
        D.week_of_year(f, week).alias("fiscal_week_of_year"),
        F.month(f).alias("fiscal_month_of_year"),
        F.quarter(f).alias("fiscal_quarter_of_year"),
        F.year(f).alias("fiscal_year"),
    ]


def with_fiscal_by_months(df: DataFrame, col: str, shift_months: int = 4, week: str = "us") -> DataFrame:
    """Fiscal parts of the date shifted by whole months, clamped at month end."""
    return df.select("*", *fiscal_columns(D.fiscal_date_by_months(F.col(col), shift_months), week))


def with_fiscal_by_days(df: DataFrame, col: str, shift_days: int = 122, week: str = "iso") -> DataFrame:
    """Fiscal parts of the date shifted by a fixed number of days."""
    return df.select("*", *fiscal_columns(D.fiscal_date_by_days(F.col(col), shift_days), week))


def label_columns(d: Column, fiscal_date: Column, style: str = "slash") -> list[Column]:
    cols = [D.yyyymm(d).alias("yyyymm"), D.yyyymmdd(d).alias("yyyymmdd")]
    if style == "slash":
        cols += [D.mmmyyyy(d).alias("mmmyyyy"), D.mmyyyy(d).alias("mmyyyy")]
    cols += [D.year_quarter_label(d, style).alias("yyyyqq"), D.year_quarter_label(fiscal_date, style).alias("yyyyfq")]
    return cols


def with_period_labels(df: DataFrame, col: str, fiscal_date: Column | None = None, style: str = "slash") -> DataFrame:
    """Add yyyymm, yyyymmdd, mmmyyyy, mmyyyy, yyyyqq and fiscal yyyyfq labels.

    ``fiscal_date`` defaults to the four-month clamped shift; ``compact`` style
    writes quarters as '202003' and omits mmmyyyy and mmyyyy.
    """
    d = F.col(col)
    f = fiscal_date if fiscal_date is not None else D.fiscal_date_by_months(d, 4)
    return df.select("*", *label_columns(d, f, style))


def holiday_dates(holidays: DataFrame | None, spark: SparkSession, name: str = "_holiday_date") -> DataFrame:
    """Distinct observed holiday dates; a time of day on observed_date is ignored.

    The result has at most one row per calendar day, so its size is bounded by
    the span of the holiday list, not by any fact table.
    """
    if holidays is None:
        return spark.createDataFrame([], T.StructType([T.StructField(name, T.DateType())]))
    return holidays.select(F.to_date("observed_date").alias(name)).where(F.col(name).isNotNull()).distinct()


def with_business_days(df: DataFrame, col: str, holidays: DataFrame | None = None) -> DataFrame:
    """Add is_weekday, is_holiday and is_business_day; NULL dates give NULL flags.

    is_holiday matches the date part of observed_date (never actual_date) and
    can be true on a weekend.  The holiday side is deduplicated first, so rows
    never multiply.
    """
    hdays = holiday_dates(holidays, df.sparkSession)
    d = F.col(col)
    joined = df.join(hdays, d == F.col("_holiday_date"), "left")
    weekday = D.is_weekday(d)
    holiday = F.when(d.isNotNull(), F.col("_holiday_date").isNotNull())
    return joined.select(
        *[F.col(c) for c in df.columns],
        weekday.alias("is_weekday"),
        holiday.alias("is_holiday"),
        (weekday & ~holiday).alias("is_business_day"),
    )


def _weekdays_until(d: Column) -> Column:
    """Mondays to Fridays from 1969-12-29, a Monday, up to and including ``d``; negative before it."""
    days = F.unix_date(d) + F.lit(3)
    return F.floor(days / F.lit(7)) * F.lit(5) + F.least(F.pmod(days, F.lit(7)) + F.lit(1), F.lit(5))


def with_business_days_between(df: DataFrame, start_col: str, end_col: str, holidays: DataFrame | None = None,
                               name: str = "business_days") -> DataFrame:
    """Add the number of business days d with start < d <= end (negated when
    end is before start); NULL when either date is NULL.

    Weekdays are calculated.  Only the holidays among them are looked up, in a
    table with their number up to each day from the first holiday to the last,
    so its size depends on the holiday list alone and ``df`` is read once.
    """
    between = _weekdays_until(F.col(end_col)) - _weekdays_until(F.col(start_col))
    off = holiday_dates(holidays, df.sparkSession).where(D.is_weekday(F.col("_holiday_date")))
    first, last = off.agg(F.min("_holiday_date"), F.max("_holiday_date")).first()
    if first is None:
        return df.withColumn(name, between.cast("int"))
    spine = date_spine(df.sparkSession, first, last, inclusive=True, col="_d").join(off, F.col("_d") == F.col("_holiday_date"), "left")
    so_far = spine.select("_d", F.count("_holiday_date").over(Window.orderBy("_d")).alias("_off"))

    def until(col: str, label: str) -> tuple[DataFrame, Column]:
        """The holidays up to each day, and the condition that finds those up to ``col``; none before the first holiday."""
        return so_far.select(F.col("_d").alias(f"_{label}"), F.col("_off").alias(f"_{label}_off")), (
            F.when(F.col(col) > F.lit(last), F.lit(last)).otherwise(F.col(col)) == F.col(f"_{label}"))

    joined = df.join(*until(start_col, "start"), "left").join(*until(end_col, "end"), "left")
    holidays_between = F.coalesce("_end_off", F.lit(0)) - F.coalesce("_start_off", F.lit(0))
    return joined.select(*df.columns, (between - holidays_between).cast("int").alias(name))


def with_unknown_member(dim: DataFrame, key: str = "full_date", value: DateLike = "1900-01-01") -> DataFrame:
    """Append one placeholder row: ``value`` for the key, 0 for numbers, '' for
    strings and false for flags, so facts with unknown keys still join."""
    row = []
    for field in dim.schema.fields:
        t = field.dataType
        if field.name == key:
            row.append(_as_date(value))
        elif isinstance(t, T.StringType):
            row.append("")
        elif isinstance(t, T.BooleanType):
            row.append(False)
        elif isinstance(t, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            row.append(0)
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            row.append(0.0)
        else:
            raise TypeError(f"no placeholder value for {field.name}: {t}")
    placeholder = dim.sparkSession.createDataFrame([tuple(row)], dim.schema)
    return dim.unionByName(placeholder)


# --- calendar presets --------------------------------------------------------------------

def fiscal_shift_months(fiscal_start: DateLike) -> int:
    """Whole months from the fiscal start to the first 1 January on or after it."""
    fs = _as_date(fiscal_start)
    return 0 if (fs.month, fs.day) == (1, 1) else 12 - fs.month + 1


def fiscal_shift_days(fiscal_start: DateLike) -> int:
    """Days from the fiscal start to the first 1 January on or after it."""
    fs = _as_date(fiscal_start)
    jan1 = fs if (fs.month, fs.day) == (1, 1) else _dt.date(fs.year + 1, 1, 1)
    return (jan1 - fs).days


CLASSIC_COLUMNS = [
    "full_date", "day_of_week", "day_of_week_name", "day_of_week_abbrev", "day_of_month",
    "day_of_quarter", "day_of_year", "week_of_year", "month_of_year", "month_name",
    "month_name_abbrev", "quarter_of_year", "year", "fiscal_day_of_month", "fiscal_day_of_quarter",
    "fiscal_day_of_year", "fiscal_week_of_year", "fiscal_month_of_year", "fiscal_quarter_of_year",
    "fiscal_year", "is_business_day", "is_weekday", "is_holiday", "yyyymm", "yyyymmdd",
    "mmmyyyy", "mmyyyy", "yyyyqq", "yyyyfq",
]
SEQUENTIAL_COLUMNS = CLASSIC_COLUMNS[:1] + ["sequential_day", "sequential_week", "sequential_month"] + CLASSIC_COLUMNS[1:]
DAY_SHIFT_COLUMNS = [c for c in CLASSIC_COLUMNS if c not in ("mmmyyyy", "mmyyyy")]


def build_calendar(
    spark: SparkSession,
    start: DateLike,
    end: DateLike | None,
    fiscal_start: DateLike,
    holidays: DataFrame | None = None,
    *,
    inclusive: bool = False,
    sunday: int = 1,
    week: str = "us",
    abbrev: str = "extended",
    fiscal: str = "months",
    label_style: str = "slash",
    sequential: bool = False,
    placeholder: bool = False,
) -> DataFrame:
    """The calendar dimension, configured by the options the presets set.  With
    ``end`` None it reaches to the :func:`rolling_end`."""
    spine = date_spine(spark, start, end, inclusive)
    d = F.col("full_date")
    if fiscal == "months":
        fdate = D.fiscal_date_by_months(d, fiscal_shift_months(fiscal_start))
    elif fiscal == "days":
        fdate = D.fiscal_date_by_days(d, fiscal_shift_days(fiscal_start))
    else:
        raise ValueError(f"unknown fiscal shift {fiscal!r}")
    cols = [d, *date_part_columns(d, sunday, week=week), *date_name_columns(d, abbrev),
            *fiscal_columns(fdate, week), *label_columns(d, fdate, label_style)]
    if sequential:
        cols += sequence_columns(d, start)
    cal = with_business_days(spine.select(*cols), "full_date", holidays)
    order = SEQUENTIAL_COLUMNS if sequential else (CLASSIC_COLUMNS if label_style == "slash" else DAY_SHIFT_COLUMNS)
    cal = cal.select(*order)
    if placeholder:
        cal = with_unknown_member(cal)
    return cal


def date_dimension(spark: SparkSession, start: DateLike, end: DateLike | None, fiscal_start: DateLike,
                   holidays: DataFrame | None = None) -> DataFrame:
    """29-column calendar: US weeks, extended abbreviations, placeholder row."""
    return build_calendar(spark, start, end, fiscal_start, holidays, placeholder=True)


def date_dimension_sequential(spark: SparkSession, start: DateLike, end: DateLike | None, fiscal_start: DateLike,
                              holidays: DataFrame | None = None) -> DataFrame:
    """32-column calendar with day, week and month counters, no placeholder."""
    return build_calendar(spark, start, end, fiscal_start, holidays, sequential=True)


def date_dimension_iso(spark: SparkSession, start: DateLike, end: DateLike | None, fiscal_start: DateLike,
                       holidays: DataFrame | None = None) -> DataFrame:
    """The 32-column calendar with ISO-8601 calendar and fiscal weeks."""
    return build_calendar(spark, start, end, fiscal_start, holidays, sequential=True, week="iso")


def date_dimension_day_shift(spark: SparkSession, start: DateLike, end: DateLike | None, fiscal_start: DateLike,
                             holidays: DataFrame | None = None) -> DataFrame:
    """27-column calendar: inclusive end, Sunday = 0, ISO weeks, short
    abbreviations, fiscal parts from a fixed day shift, compact quarter labels."""
    return build_calendar(spark, start, end, fiscal_start, holidays, inclusive=True, sunday=0,
                          week="iso", abbrev="short", fiscal="days", label_style="compact")
