"""Calendar buckets: Gregorian units, epidemiological weeks, fiscal years and the
Ethiopian calendar. All are integer or date arithmetic on built-in functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_UNITS = ("day", "week", "month", "quarter", "half", "year")


def week_start(d: Column, first_day: str = "monday") -> Column:
    """The first day of the week holding ``d``; weeks start on Monday or Sunday."""
    dow = F.dayofweek(d)  # Sunday = 1 ... Saturday = 7
    if first_day == "monday":
        return F.date_sub(d, (dow + 5) % 7)
    if first_day == "sunday":
        return F.date_sub(d, dow - 1)
    raise ValueError(f"unknown week start {first_day!r}")


def half_start(d: Column) -> Column:
    return F.make_date(F.year(d), F.when(F.month(d) <= 6, 1).otherwise(7), F.lit(1))


def bucket_start(d: Column, unit: str) -> Column:
    """First day of the calendar unit holding ``d``."""
    if unit == "day":
        return d
    if unit == "week":
        return week_start(d)
    if unit == "month":
        return F.trunc(d, "MM")
    if unit == "quarter":
        return F.trunc(d, "quarter")
    if unit == "half":
        return half_start(d)
    if unit == "year":
        return F.trunc(d, "YYYY")
    raise ValueError(f"unknown calendar unit {unit!r}")


def bucket_end(start: Column, unit: str) -> Column:
    """Exclusive end of the unit starting at ``start``."""
    if unit == "day":
        return F.date_add(start, 1)
    if unit == "week":
        return F.date_add(start, 7)
    months = {"month": 1, "quarter": 3, "half": 6, "year": 12}
    if unit in months:
        return F.add_months(start, months[unit])
    raise ValueError(f"unknown calendar unit {unit!r}")


# --- Epidemiological weeks -------------------------------------------------------------

EPI_SYSTEMS = {"who": "monday", "cdc": "sunday"}


def epi_week(d: Column, system: str = "who") -> tuple[Column, Column, Column]:
    """(week_start, epi_year, epi_week). Week 1 holds 4 January; days before it belong to
    the last week of the previous epi year. The epi year is the year of the week's fourth day."""
    first = EPI_SYSTEMS[system]
    ws = week_start(d, first)
    epi_year = F.year(F.date_add(ws, 3))
    week1 = week_start(F.make_date(epi_year, F.lit(1), F.lit(4)), first)
    number = (F.datediff(ws, week1) / 7).cast("int") + 1
    return ws, epi_year, number


# --- Fiscal calendar -----------------------------------------------------------------

FISCAL_MONTHS = {"quarter": 3, "half": 6, "year": 12}


def fiscal_year_start(d: Column, start_month: int) -> Column:
    months_in = (F.month(d) - start_month + 12) % 12
    return F.add_months(F.trunc(d, "MM"), -months_in)


def fiscal_period_start(d: Column, unit: str, start_month: int = 7) -> Column:
    """First day of the fiscal quarter, half or year holding ``d``."""
    size = FISCAL_MONTHS[unit]
    months_in = (F.month(d) - start_month + 12) % 12
    return F.add_months(fiscal_year_start(d, start_month), (F.floor(months_in / size) * size).cast("int"))


def fiscal_year(d: Column, start_month: int = 7) -> Column:
    """Calendar year in which the fiscal year holding ``d`` ends."""
    return F.year(F.add_months(fiscal_year_start(d, start_month), 11))


# --- Ethiopian calendar ----------------------------------------------------------------

# Month names of the Ethiopian calendar, in order (12 months of 30 days, then Pagume).
ETHIOPIAN_MONTHS = [
    "Meskerem", "Tikimt", "Hidar", "Tahsas", "Tir", "Yekatit",
    "Megabit", "Miazia", "Genbot", "Sene", "Hamle", "Nehase", "Pagume",
]

# Days from the Ethiopian epoch (day 0 = 1 Meskerem of year 0, a leap cycle start) to 1970-01-01.
_ETHIOPIAN_EPOCH_OFFSET = 716732


def ethiopian_date(d: Column) -> tuple[Column, Column, Column]:
    """(year, month 1..13, day) of a Gregorian date. Every fourth year (year mod 4 = 3) has
    a sixth day of Pagume, so a four-year cycle is 1461 days."""
    n = F.unix_date(d) + _ETHIOPIAN_EPOCH_OFFSET
    r = F.pmod(n, F.lit(1461))
    k = F.least(F.floor(r / 365), F.lit(3)).cast("int")
    year = (F.floor(n / 1461) * 4 + k).cast("int")
    doy = r - k * 365
    month = (F.floor(doy / 30) + 1).cast("int")
    day = (F.pmod(doy, F.lit(30)) + 1).cast("int")
    return year, month, day


def ethiopian_month_name(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in ETHIOPIAN_MONTHS]), month)


def ethiopian_quarter(month: Column) -> Column:
    """Quarters start in months 1, 4, 7 and 10; month 13 joins the fourth."""
    return F.least(F.floor((month - 1) / 3) + 1, F.lit(4)).cast("int")


def ethiopian_fiscal(year: Column, month: Column) -> tuple[Column, Column]:
    """(fiscal_year, fiscal_quarter). The fiscal year starts in month 11 and carries the next
    year's number. Quarters start in months 11, 2, 5, 8; the short month 13 is in the first one,
    like the month 1 that follows it."""
    fy = F.when(month >= 11, year + 1).otherwise(year).cast("int")
    shifted = F.when(month == 13, 2).otherwise(F.pmod(month - 11, F.lit(12)))  # 0 for month 11 ... 11 for month 10
    fq = (F.floor(shifted / 3) + 1).cast("int")
    return fy, fq
