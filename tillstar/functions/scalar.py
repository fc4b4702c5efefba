"""Scalar column functions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock timestamp layout used in CSV hand-offs and text dates.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c: Column | str) -> Column:
    """True when a value is null or, for doubles, NaN (pandas' notion of missing)."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def present(c: Column | str) -> Column:
    return ~missing(c)


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def positive(c: Column | str) -> Column:
    """Strictly positive; null and NaN fail (Spark alone would call NaN > 0 true)."""
    c = _col(c)
    return F.coalesce((c > 0) & ~F.isnan(c.cast("double")), F.lit(False))


# Strict 'yyyy-MM-dd HH:mm:ss' text, captured part by part.
WALL_CLOCK_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def try_parse_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to a wall-clock timestamp; other or impossible text
    (31 February, hour 25) gives null. No time zone is involved."""
    c = _col(c)
    part = [F.regexp_extract(c, WALL_CLOCK_PATTERN, i).cast("int") for i in range(1, 7)]
    return F.when(
        c.rlike(WALL_CLOCK_PATTERN),
        F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5].cast("decimal(8,6)")),
    )


def to_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Round a double to cents, half away from zero, decided on its shortest text.

    Going through text means 1.005 gives 1.01 and 0.001 gives 0.00, as a
    database reading the value from a CSV file would store it.
    """
    return _col(c).cast("string").cast(f"decimal({precision},{scale})")


def exact_decimal(c: Column | str) -> Column:
    """The exact decimal of a double's shortest text, e.g. 20514.0 -> 20514.000..."""
    return _col(c).cast("string").cast("decimal(38,18)")


def customer_number(c: Column | str) -> Column:
    """Decimal customer id to integer, rounding half away from zero (a plain cast truncates)."""
    return F.round(_col(c), 0).cast("int")


def date_parts(c: Column | str) -> list[Column]:
    c = _col(c)
    return [
        F.dayofmonth(c).alias("day"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
    ]


def weekday_name(c: Column | str) -> Column:
    """English day name, capitalised and right-padded with blanks to nine characters."""
    return F.rpad(F.date_format(_col(c), "EEEE"), 9, " ")


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times decimal price, exact (decimal(21,2) for int x decimal(10,2))."""
    return _col(quantity) * _col(price)


def day_start(c: Column | str) -> Column:
    """A calendar date as its midnight timestamp."""
    return _col(c).cast("timestamp_ntz")


def currency_text(c: Column | str) -> Column:
    """'$1,234,567.80' with two decimals rounded half-even; '-$...' when negative.

    format_number rounds half-even on the exact value of its argument, so a
    decimal sum rounds exactly and a double rounds on its binary value.
    """
    c = _col(c)
    body = F.format_number(F.abs(c), 2)
    return F.when(c < 0, F.concat(F.lit("-$"), body)).otherwise(F.concat(F.lit("$"), body))


def fixed2_text(c: Column | str) -> Column:
    """A number with two decimals and no separators, like Python's '{:.2f}'."""
    c = _col(c)
    return F.regexp_replace(F.format_number(c, 2), ",", "")
