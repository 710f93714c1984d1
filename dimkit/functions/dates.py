"""Column builders for calendar attributes.

Every function takes and returns ``Column`` objects built only from Spark's
native date functions, so the same formula can derive a generated calendar
dimension or enrich a fact table of any size inside whole-stage codegen.
Names come from fixed English lists rather than locale-dependent formatting,
and labels are assembled from integer parts, so results never depend on the
session time zone or locale.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Sunday first (Spark's dayofweek: Sunday = 1).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
# Warehouse abbreviations: the first three letters, except Tues, Thur and Sept.
DAY_ABBREVS_EXTENDED = ["Sun", "Mon", "Tues", "Wed", "Thur", "Fri", "Sat"]
MONTH_ABBREVS_EXTENDED = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sept", "Oct", "Nov", "Dec"]


def date_lit(value: _dt.date | str) -> Column:
    """A DATE literal that does not pass through the session time zone."""
    text = value.isoformat() if isinstance(value, _dt.date) else str(value)
    return F.lit(text).cast("date")


def _pick(values: list[str], index: Column) -> Column:
    """1-based lookup into a fixed string list; a NULL index gives NULL.

    The explicit guard matters: generated code can read a NULL index as its
    default value and return an element instead of NULL.
    """
    return F.when(index.isNotNull(), F.element_at(F.array(*[F.lit(v) for v in values]), index))


def day_of_week(d: Column, sunday: int = 1) -> Column:
    """Day of week with Sunday = ``sunday`` (1 gives 1-7, 0 gives 0-6)."""
    dow = F.dayofweek(d)
    return dow if sunday == 1 else dow - F.lit(1 - sunday)


def day_of_quarter(d: Column) -> Column:
    return F.datediff(d, F.trunc(d, "quarter")) + F.lit(1)


def us_week_of_year(d: Column) -> Column:
    """Sunday-start weeks with 1 January always in week 1 (range 1-54)."""
    jan1_dow = F.dayofweek(F.trunc(d, "year"))
    return ((F.dayofyear(d) + jan1_dow - F.lit(2)) / F.lit(7)).cast("int") + F.lit(1)


def iso_week_of_year(d: Column) -> Column:
    """ISO-8601 week number (Monday start, week 1 holds the first Thursday)."""
    return F.weekofyear(d)


def week_of_year(d: Column, system: str = "us") -> Column:
    if system == "us":
        return us_week_of_year(d)
    if system == "iso":
        return iso_week_of_year(d)
    raise ValueError(f"unknown week system {system!r}; use 'us' or 'iso'")


def day_name(d: Column) -> Column:
    return _pick(DAY_NAMES, F.dayofweek(d))


def month_name(d: Column) -> Column:
    return _pick(MONTH_NAMES, F.month(d))


def day_abbrev(d: Column, style: str = "extended") -> Column:
    if style == "extended":
        return _pick(DAY_ABBREVS_EXTENDED, F.dayofweek(d))
    if style == "short":
        return F.substring(day_name(d), 1, 3)
    raise ValueError(f"unknown abbreviation style {style!r}")


def month_abbrev(d: Column, style: str = "extended") -> Column:
    if style == "extended":
        return _pick(MONTH_ABBREVS_EXTENDED, F.month(d))
    if style == "short":
        return F.substring(month_name(d), 1, 3)
    raise ValueError(f"unknown abbreviation style {style!r}")


def fiscal_date_by_months(d: Column, shift_months: int = 4) -> Column:
    """Shift forward by whole months, clamping to the end of the target month."""
    return F.add_months(d, shift_months)


def fiscal_date_by_days(d: Column, shift_days: int = 122) -> Column:
    return F.date_add(d, shift_days)


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def yyyymm(d: Column) -> Column:
    return F.concat(_pad(F.year(d), 4), _pad(F.month(d), 2))


def yyyymmdd(d: Column) -> Column:
    return F.concat(_pad(F.year(d), 4), _pad(F.month(d), 2), _pad(F.dayofmonth(d), 2))


def mmmyyyy(d: Column) -> Column:
    return F.concat(month_abbrev(d, "extended"), F.lit(" "), _pad(F.year(d), 4))


def mmyyyy(d: Column) -> Column:
    return F.concat(_pad(F.month(d), 2), F.lit("-"), _pad(F.year(d), 4))


def year_quarter_label(d: Column, style: str = "slash") -> Column:
    """'2020/Q3' (slash) or '202003' (compact)."""
    if style == "slash":
        return F.concat(_pad(F.year(d), 4), F.lit("/Q"), F.quarter(d).cast("string"))
    if style == "compact":
        return F.concat(_pad(F.year(d), 4), _pad(F.quarter(d), 2))
    raise ValueError(f"unknown label style {style!r}")


def strict_iso_date(text: Column) -> Column:
    """A real calendar date written exactly as yyyy-MM-dd; anything else is NULL."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def is_weekday(d: Column) -> Column:
    return F.dayofweek(d).between(2, 6)
