"""Next month's demand as a straight line through each product's monthly units.

Months without sales count as 0 but are never created: a least-squares line
needs only sums over the months, and an empty month adds nothing to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_at_end(units: Column, months_units: Column, months: int) -> Column:
    """Value at ``months`` of the line through the points at 0 to ``months - 1``, or 0 if it is negative.

    ``units`` is the sum of the values and ``months_units`` the sum of month number
    times value. A single point gives its own value.
    """
    mean = units / F.lit(float(months))
    if months == 1:
        return F.greatest(mean, F.lit(0.0))
    middle = (months - 1) / 2
    spread = months * (months * months - 1) / 12
    slope = (months_units - F.lit(middle) * units) / F.lit(spread)
    return F.greatest(mean + slope * F.lit(months - middle), F.lit(0.0))


def forecast_demand(lines: DataFrame) -> DataFrame:
    """(stock_code, forecast_month, forecast, last_units, last_forecast) for each product sold in a complete month.

    The month of the latest line is incomplete, so it is forecast and not used.
    ``last_forecast`` is what the months before the last complete one gave for it,
    null if there are none. Lines without a product or a time are left out.
    """
    dated = lines.where(F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull())
    ends = dated.agg(F.min("InvoiceDate").alias("first"), F.max("InvoiceDate").alias("last")).first()
    first, last = (ends[k] or ends["last"] for k in ("first", "last"))
    months = 12 * (last.year - first.year) + last.month - first.month if last else 0
    month = 12 * (F.year("InvoiceDate") - (first.year if first else 0)) + F.month("InvoiceDate") - (first.month if first else 0)
    units = F.col("Quantity").cast("long")
    before_last = F.col("month") < months - 1

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("double")

    sums = (
        dated.withColumn("month", month)
        .where(F.col("month") < months)
        .groupBy(F.col("StockCode").alias("stock_code"))
        .agg(
            total(units).alias("units"),
            total(F.col("month") * units).alias("months_units"),
            total(F.when(before_last, units)).alias("old_units"),
            total(F.when(before_last, F.col("month") * units)).alias("old_months_units"),
            F.coalesce(F.sum(F.when(~before_last, units)), F.lit(0)).alias("last_units"),
        )
    )
    known = line_at_end(F.col("old_units"), F.col("old_months_units"), months - 1) if months > 1 else F.lit(None).cast("double")
    return sums.select(
        "stock_code",
        F.lit(last.date().replace(day=1) if last else None).cast("date").alias("forecast_month"),
        line_at_end(F.col("units"), F.col("months_units"), max(months, 1)).alias("forecast"),
        "last_units",
        known.alias("last_forecast"),
    )
