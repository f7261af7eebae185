"""Date parsing with explicit formats.

Formats are tried in order and the first that yields a real calendar date wins. A date
whose text has a format's shape but an impossible day can fall back to the first day of
its month, or of its year. Spark's ``try_to_date`` is strict, so '2021-02-30' and
'2021-2-5' give null rather than a guess.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_white


@dataclass(frozen=True)
class DateFormat:
    """A date pattern, the regular expression of its shape and the groups holding y, m, d."""

    pattern: str
    shape: str
    year_group: int
    month_group: int
    day_group: int


ISO = DateFormat("yyyy-MM-dd", r"^(\d{4})-(\d{2})-(\d{2})$", 1, 2, 3)
DMY_SLASH = DateFormat("dd/MM/yyyy", r"^(\d{2})/(\d{2})/(\d{4})$", 3, 2, 1)
DMY_COMPACT = DateFormat("ddMMyyyy", r"^(\d{2})(\d{2})(\d{4})$", 3, 2, 1)


def _part(text: Column, fmt: DateFormat, group: int) -> Column:
    return F.regexp_extract(text, fmt.shape, group).try_cast("int")


def _valid_year(y: Column) -> Column:
    return y.between(1, 9999)


def parse_exact(c: Column, fmt: DateFormat) -> Column:
    """The date if the trimmed text has the format's shape and is a real calendar date, else null."""
    text = strip_white(c)
    parsed = F.try_to_date(text, fmt.pattern)
    ok = text.rlike(fmt.shape) & _valid_year(_part(text, fmt, fmt.year_group))
    return F.when(ok, parsed)


def parse_first(c: Column, formats: list[DateFormat]) -> Column:
    """First format giving a real date."""
    return F.coalesce(*[parse_exact(c, f) for f in formats])


def parse_with_fallback(c: Column, formats: list[DateFormat]) -> tuple[Column, Column]:
    """(date, kind): exact by the first matching format; else, for text having a format's
    shape, the first of its month when year and month are valid, or 1 January when only
    the year is. kind is 'exact', 'month' or 'year'; both null when nothing applies."""
    text = strip_white(c)
    exact = parse_first(c, formats)
    month_dates, year_dates = [], []
    for f in formats:
        shaped = text.rlike(f.shape)
        y, m = _part(text, f, f.year_group), _part(text, f, f.month_group)
        good_y = shaped & _valid_year(y)
        month_dates.append(F.when(good_y & m.between(1, 12), F.make_date(y, m, F.lit(1))))
        year_dates.append(F.when(good_y, F.make_date(y, F.lit(1), F.lit(1))))
    by_month = F.coalesce(*month_dates)
    by_year = F.coalesce(*year_dates)
    date = F.coalesce(exact, by_month, by_year)
    kind = (
        F.when(exact.isNotNull(), "exact")
        .when(by_month.isNotNull(), "month")
        .when(by_year.isNotNull(), "year")
    )
    return date, kind


def parse_death_date(c: Column) -> Column:
    """Death certificate date ``ddMMyyyy``: day '00' is the 1st of the month and '0000'
    before the year is 1 January; anything else that is not a real date is null."""
    text = strip_white(c)
    shaped = text.rlike(DMY_COMPACT.shape)
    d = F.substring(text, 1, 2)
    m = F.substring(text, 3, 2)
    y = F.substring(text, 5, 4)
    year_ok = shaped & _valid_year(y.try_cast("int"))
    unknown_day_month = F.when(year_ok & (d == "00") & (m == "00"), F.make_date(y.try_cast("int"), F.lit(1), F.lit(1)))
    unknown_day = F.when(
        year_ok & (d == "00") & m.try_cast("int").between(1, 12),
        F.make_date(y.try_cast("int"), m.try_cast("int"), F.lit(1)),
    )
    return F.coalesce(parse_exact(text, DMY_COMPACT), unknown_day_month, unknown_day)
