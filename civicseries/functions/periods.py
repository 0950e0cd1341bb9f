"""Period parsing, calendar parts and period labels.

Dates are always the first day of a month.  Two fiscal years are in use: the
territory's, starting in July, and the federal one, starting in October; they
are never substituted for one another.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month abbreviations searched in price-sheet labels, in calendar order.
SPANISH_MONTH_ABBREVIATIONS = ["ene", "feb", "mar", "abr", "may", "jun",
                               "jul", "ago", "sep", "oct", "nov", "dic"]

# Full Spanish month names of the indicator grids, in calendar order.
SPANISH_MONTH_NAMES = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio",
                       "agosto", "septiembre", "octubre", "noviembre", "diciembre"]

# Price-sheet labels that stand in for another month: label -> (year, month).
PRICE_LABEL_OVERRIDES = {"2016-05-15 00:00:00": (2015, 5)}

GRAINS = ("monthly", "quarterly", "yearly", "fiscal")


def check_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    return grain


def period_bounds(year: int, grain: str = "fiscal", quarter: int | None = None,
                  month: int | None = None) -> tuple[str, str]:
    """First and last ISO date of one period, as text for a range filter.

    ``fiscal`` is the July-June year ending in ``year``; ``yearly`` the
    calendar year; ``quarterly`` calendar quarter ``quarter`` of ``year``;
    ``monthly`` month ``month`` of ``year``.  ISO text orders like the dates,
    so the range reaches a Parquet scan of the landed text.
    """
    check_grain(grain)
    if grain == "fiscal":
        return f"{year - 1:04d}-07-01", f"{year:04d}-06-30"
    if grain == "yearly":
        return f"{year:04d}-01-01", f"{year:04d}-12-31"
    if grain == "quarterly":
        if quarter not in (1, 2, 3, 4):
            raise ValueError("quarterly periods need a quarter from 1 to 4")
        first, last = 3 * quarter - 2, 3 * quarter
    else:
        if month is None or not 1 <= month <= 12:
            raise ValueError("monthly periods need a month from 1 to 12")
        first = last = month
    end = calendar.monthrange(year, last)[1]
    return f"{year:04d}-{first:02d}-01", f"{year:04d}-{last:02d}-{end:02d}"


def safe_date(year: Column, month: Column) -> Column:
    """First of the month, or null when the parts do not form a real month."""
    ok = year.isNotNull() & month.between(1, 12) & year.between(1, 9999)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def fiscal_year(date: Column, start_month: int = 7) -> Column:
    """Fiscal year named by its end: July 2020 is in July-year 2021."""
    return (F.year(date) + F.when(F.month(date) >= start_month, 1).otherwise(0)).cast("int")


def calendar_columns(date: Column) -> dict[str, Column]:
    """year, month, calendar quarter and July fiscal year of a date."""
    return {
        "year": F.year(date).cast("int"),
        "month": F.month(date).cast("int"),
        "quarter": F.quarter(date).cast("int"),
        "fiscal": fiscal_year(date, 7),
    }


def _two_digit_year(text: Column) -> Column:
    """Two-digit years below 80 are in the 2000s, others in the 1900s."""
    y = text.try_cast("int")
    short = F.length(text) <= 2
    return F.when(short & (y < 80), y + 2000).when(short, y + 1900).otherwise(y)


def price_label_date(label: Column, strict: bool = False, guard: Column | None = None) -> Column:
    """Month of a price-sheet label: ``ene-84`` style, or a ``yyyy-MM-...`` timestamp.

    The first Spanish abbreviation found (in calendar order) gives the month and
    the text after the hyphen the year; two-digit years below 80 are 20xx.
    Otherwise the first two hyphen fields are year and month.  Overrides map
    known stand-in labels.  With ``strict`` an unreadable label raises, only
    where ``guard`` holds when one is given (see ``workbook_amount``).
    """
    low = F.lower(label)
    month = None
    for i, abbr in enumerate(SPANISH_MONTH_ABBREVIATIONS, start=1):
        cond = F.instr(low, abbr) > 0
        month = F.when(cond, F.lit(i)) if month is None else month.when(cond, F.lit(i))
    after_hyphen = strip(F.substr(low, F.instr(low, "-") + 1, F.lit(1 << 20)))
    text_year = _two_digit_year(after_hyphen)
    iso_year = F.split(low, "-").getItem(0)
    iso_month = F.split(low, "-").getItem(1)
    iso = safe_date(F.regexp_replace(iso_year, r"\s", "").try_cast("int"),
                    F.regexp_replace(iso_month, r"\s", "").try_cast("int"))
    named = F.when(F.instr(low, "-") > 0, safe_date(text_year, month.otherwise(F.lit(None))))
    parsed = F.when(month.otherwise(F.lit(None)).isNotNull(), named).otherwise(iso)
    for text, (y, m) in PRICE_LABEL_OVERRIDES.items():
        parsed = F.when(label == F.lit(text), F.make_date(F.lit(y), F.lit(m), F.lit(1))).otherwise(parsed)
    if strict:
        fails = parsed.isNull() & label.isNotNull()
        if guard is not None:
            fails = fails & guard
        parsed = F.when(fails,
                        F.raise_error(F.concat(F.lit("unreadable month label: "), label)).cast("date")
                        ).otherwise(parsed)
    return parsed


def activity_period_date(text: Column) -> Column:
    """``2020M01``: lowercase, first ``m`` becomes a hyphen, read as year-month."""
    low = F.lower(text)
    pos = F.instr(low, "m")
    swapped = F.when(pos > 0, F.concat(F.substr(low, F.lit(1), pos - 1), F.lit("-"),
                                        F.substr(low, pos + 1, F.lit(1 << 20)))).otherwise(low)
    m = F.regexp_extract(swapped, r"^\s*(\d+)-(\d+)\s*$", 0)
    year = F.nullif(F.regexp_extract(swapped, r"^\s*(\d+)-(\d+)\s*$", 1), F.lit("")).try_cast("int")
    month = F.nullif(F.regexp_extract(swapped, r"^\s*(\d+)-(\d+)\s*$", 2), F.lit("")).try_cast("int")
    return F.when(m != "", safe_date(year, month))


def ledger_period_date(text: Column) -> Column:
    """``2020-7``: leading digits are the year, trailing digits the month."""
    year = F.nullif(F.regexp_extract(text, r"^\s*(\d+)", 1), F.lit("")).try_cast("int")
    month = F.nullif(F.regexp_extract(text, r"(\d+)\s*$", 1), F.lit("")).try_cast("int")
    return safe_date(year, month)


def energy_date(text: Column) -> Column:
    """``7/1/1999`` or ``07/01/1999``; an impossible date is null."""
    return F.try_to_date(strip(text), "M/d/yyyy")


def strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def month_abbr(date: Column) -> Column:
    return F.date_format(date, "MMM")


def month_full(date: Column) -> Column:
    return F.date_format(date, "MMMM")


# Period label styles per dataset: (month label, quarter label) builders.
def _q(date: Column) -> Column:
    return F.quarter(date).cast("string")


def _y(date: Column) -> Column:
    return F.year(date).cast("string")


STYLE_LABELS = {
    "awards": (lambda d: F.concat(_y(d), month_abbr(d)),
               lambda d: F.concat(_y(d), F.lit("q"), _q(d))),
    "energy": (lambda d: F.concat(_y(d), month_abbr(d)),
               lambda d: F.concat(_y(d), F.lit("-q"), _q(d))),
    "ledgers": (lambda d: F.concat(_y(d), F.lit("-"), month_abbr(d)),
                lambda d: F.concat(_y(d), F.lit("-q"), _q(d))),
    "indicators": (lambda d: F.date_format(d, "yyyy-MM"),
                   lambda d: F.concat(_y(d), F.lit("-q"), _q(d))),
    "prices": (lambda d: F.date_format(d, "yyyy-MM"),
               lambda d: F.concat(_y(d), F.lit("-q"), _q(d))),
    "cycles": (None,
               lambda d: F.concat(_y(d), F.lit("Q"), _q(d))),
    "population": (lambda d: F.concat(_y(d), F.lit("-"), F.month(d).cast("string")),
                   lambda d: F.concat(_y(d), F.lit("-q"), _q(d))),
}


def period_start(date: Column, grain: str) -> Column:
    """First month of the period holding ``date`` (fiscal years start in July)."""
    check_grain(grain)
    if grain == "monthly":
        return date
    if grain == "quarterly":
        return F.trunc(date, "quarter")
    if grain == "yearly":
        return F.trunc(date, "year")
    return F.make_date(fiscal_year(date, 7) - 1, F.lit(7), F.lit(1))


def period_label(date: Column, grain: str, style: str) -> Column:
    """Label of the period holding ``date``: month and quarter by ``style``; years bare."""
    check_grain(grain)
    if grain == "monthly":
        return STYLE_LABELS[style][0](date)
    if grain == "quarterly":
        return STYLE_LABELS[style][1](date)
    if grain == "yearly":
        return _y(date)
    return fiscal_year(date, 7).cast("string")


def decode_ordinal(grain: Column, period: Column) -> tuple[Column, Column]:
    """Period ordinals counted from 1970: months, quarters or years.

    Returns ``(time_period, start_date)``; 600 monthly is ``2020-01``, 200
    quarterly is ``2020Q1``.
    """
    base = F.make_date(F.lit(1970), F.lit(1), F.lit(1))
    months = (F.when(grain == "monthly", period)
              .when(grain == "quarterly", period * 3)
              .when(grain == "yearly", period * 12)).cast("int")
    start = F.add_months(base, months)
    label = (F.when(grain == "monthly", F.date_format(start, "yyyy-MM"))
             .when(grain == "quarterly",
                   F.concat(F.year(start).cast("string"), F.lit("Q"), F.quarter(start).cast("string")))
             .when(grain == "yearly", F.year(start).cast("string")))
    return label, start
