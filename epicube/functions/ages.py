"""Age decoding and age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_white


def unit_prefixed_age(c: Column) -> Column:
    """Age in whole years from a unit-prefixed code: a first digit 0 to 3 (minutes, hours,
    days, months) is under a year, 4 is years given by the last two digits, 5 is 100 plus
    them. Anything else ('999', blank, text) is null."""
    t = strip_white(c)
    shaped = t.rlike(r"^[0-5]\d\d$")
    unit = F.substring(t, 1, 1)
    n = F.substring(t, 2, 2).try_cast("int")
    return F.when(shaped, F.when(unit == "4", n).when(unit == "5", n + 100).otherwise(F.lit(0)))


def number_with_unit_age(number: Column, unit: Column) -> Column:
    """Age in years from a number and its unit (1 days, 2 months, 3 years). Negative or
    non-integer numbers and other units are null."""
    t = strip_white(number)
    u = strip_white(unit)
    whole = F.when(t.rlike(r"^-?\d+$"), t.try_cast("double"))
    most = float(2**31 - 1)
    n = F.when(whole > most, most).otherwise(whole).try_cast("int")
    return F.when(n >= 0, F.when(u == "3", n).when(u.isin("1", "2"), F.lit(0)))


def decade_band(age: Column, top: int = 80) -> Column:
    """'0-9', '10-19', ... up to '<top>+'; null age gives null."""
    low = (F.floor(age / 10) * 10).try_cast("int")
    return (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when(age >= top, F.lit(f"{top}+"))
        .otherwise(F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))
    )
