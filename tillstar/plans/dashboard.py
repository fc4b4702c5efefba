"""The dashboard's jobs: load the analysis rows once, then KPIs, rankings, models.

The analysis rows are the wide warehouse rows cleaned a second time (new
limits over the joined rows) with line totals added. They are stored once as a
table partitioned by year, so year filters prune whole partitions and every
report reads the stored rows instead of redoing the joins and the trim. The
products of an ambiguous code share one stored row, which names the first of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.scalar import line_amount
from tillstar.operators import cleaning, reports
from tillstar.operators.approx import approx_monthly_kpis as _approx_monthly
from tillstar.operators.features import train_test_split as _split
from tillstar.operators.models import (
    fit_linear,
    formula_text,
    kmeans_segments,
    predict_linear,
    regression_scores,
)
from tillstar.operators.warehouse import product_groups, single_rows
from tillstar.plans.warehouse_jobs import warehouse_for, write_table
from tillstar.schemas import ANALYSIS_COLUMNS, EXPORT_COLUMNS
from tillstar.sources.csv_io import read_sales_csv, write_sales_csv


def analysis_rows(grouped: DataFrame) -> DataFrame:
    """Second cleaning pass over grouped wide rows, plus total_price = quantity x unit_price."""
    clean, _ = cleaning.clean_sales(grouped, cleaning.WIDE, times=F.size("product_description"))
    return clean.withColumn("total_price", line_amount("quantity", "unit_price"))


_ANALYSIS: dict[tuple[str, str], DataFrame] = {}


def analysis_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored analysis rows of a data folder's warehouse, built once per session."""
    key = (spark.sparkContext.applicationId, data_dir)
    wh = warehouse_for(spark, data_dir)
    if key not in _ANALYSIS:
        rows = analysis_rows(wh.grouped_wide()).drop("product_description")
        _ANALYSIS[key] = write_table(rows, wh.path("analysis"), partition_by=["year"])
    names = product_groups(wh.table("dim_product")).select("product_id", F.col("description").alias("product_description"))
    return single_rows(_ANALYSIS[key].join(names, "product_id")).select(*ANALYSIS_COLUMNS)


def filtered(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    countries: Sequence[str] | None = None,
    date_range: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    analysis = analysis_for(spark, data_dir)
    if date_range is None:
        date_range = reports.date_bounds(analysis)
        if date_range[0] is None:
            date_range = None
    return reports.filter_analysis(analysis, years, countries, date_range, default_range=False)


def _date_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return filtered(spark, data_dir)


# ----------------------------------------------------------------------------
# Query entry points: each takes (spark, data_dir) and returns a DataFrame.
# ----------------------------------------------------------------------------


def dashboard_load_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_for(spark, data_dir)


def filtered_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return filtered(spark, data_dir)


def analysis_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.has_rows(analysis_for(spark, data_dir))


def dashboard_overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_kpis(filtered(spark, data_dir))


def sales_kpis_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_kpis(analysis_for(spark, data_dir))


def sales_kpis_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_kpis(filtered(spark, data_dir), order_key="invoice_no")


def kpis_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_kpis_by(_date_filtered(spark, data_dir), "year").select(
        "year", "total_sales", "total_orders", "total_customers", "avg_order_value"
    )


def kpis_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_kpis_by(_date_filtered(spark, data_dir), "country").select(
        "country", "total_sales", "total_orders", "total_customers", "avg_order_value"
    )


def kpi_report_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_report_text(reports.sales_kpis(filtered(spark, data_dir)))


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_options(analysis_for(spark, data_dir))


def quantity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quantity_by(filtered(spark, data_dir), "product_description")


def quantity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quantity_by(filtered(spark, data_dir), "country")


def dashboard_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_by_quantity(filtered(spark, data_dir), "product_description")


def dashboard_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_by_quantity(filtered(spark, data_dir), "country")


def top_products_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_by_quantity_per(_date_filtered(spark, data_dir), "year", "product_description")


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_by_quantity_per(_date_filtered(spark, data_dir), "country", "product_description")


def dashboard_ranking_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = filtered(spark, data_dir)
    products = reports.ranking_insight(
        reports.top_by_quantity(rows, "product_description"), "product_description", "product"
    )
    countries = reports.ranking_insight(reports.top_by_quantity(rows, "country"), "country", "country")
    return products.unionByName(countries)


def dashboard_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all analysis rows (unfiltered, as the export button does) and read them back."""
    analysis = analysis_for(spark, data_dir).select(*EXPORT_COLUMNS)
    path = warehouse_for(spark, data_dir).path("export_csv")
    write_sales_csv(analysis, path)
    return read_sales_csv(spark, path, analysis.schema)


def dashboard_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means segments over quantity, unit price and line total of filtered rows."""
    return kmeans_segments(filtered(spark, data_dir), ["quantity", "unit_price", "total_price"])


def _segmented(rows: DataFrame) -> DataFrame:
    seg = kmeans_segments(rows, ["quantity", "unit_price", "total_price"], carry=["unit_price", "quantity"])
    return seg.select("sales_id", "unit_price", "quantity", "cluster")


def segmentation_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data of the segmentation: unit price, quantity and cluster per row."""
    return _segmented(filtered(spark, data_dir))


def _split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(filtered(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_rows(spark, data_dir).select("sales_id", "is_test")


def fit_linear_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split_rows(spark, data_dir)
    slope, intercept, n = fit_linear(split.where(~F.col("is_test")), "total_price", "quantity")
    return spark.createDataFrame([(slope, intercept, n)], "slope double, intercept double, train_rows bigint")


def _linear_scored(split: DataFrame):
    slope, intercept, n = fit_linear(split.where(~F.col("is_test")), "total_price", "quantity")
    test = split.where(F.col("is_test")).select(
        "sales_id",
        F.col("total_price").cast("double").alias("total_price"),
        F.col("quantity").cast("double").alias("actual"),
    )
    return predict_linear(test, "total_price", slope, intercept), slope, intercept, n


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, *_ = _linear_scored(_split_rows(spark, data_dir))
    return scored.select("sales_id", "total_price", "actual", "predicted")


def dashboard_sales_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope, intercept, split sizes, MAE, R², explained share and the formula text."""
    scored, slope, intercept, n = _linear_scored(_split_rows(spark, data_dir))
    scores = regression_scores(scored)
    return scores.select(
        F.lit(slope).alias("slope"),
        F.lit(intercept).alias("intercept"),
        F.lit(n).cast("bigint").alias("train_rows"),
        F.col("rows").cast("bigint").alias("test_rows"),
        F.col("mae"),
        F.col("r2"),
        (F.lit(100.0) * F.col("r2")).alias("explained_pct"),
        formula_text(F.lit(slope), F.lit(intercept), F.col("r2")).alias("formula"),
    )


@dataclass(frozen=True)
class SelectionPage:
    """The dashboard for the analysis rows that a user picked."""

    rows: DataFrame

    def figures(self) -> DataFrame:
        """(section, rank, name, value): key figures, both top tens and the quantity model.

        Key figures are 0 without rows. The model is left out if fewer than two rows are there to learn from.
        """

        def listed(section: str, row: DataFrame, names: Sequence[str]) -> DataFrame:
            cells = [F.struct(F.lit(i).alias("rank"), F.lit(n).alias("name"), F.col(n).cast("double").alias("value")) for i, n in enumerate(names, 1)]
            return row.select(F.inline(F.array(*cells))).select(F.lit(section).alias("section"), "rank", "name", "value")

        def ranked(section: str, key: str) -> DataFrame:
            top = reports.top_by_quantity(self.rows, key)
            return top.select(F.lit(section).alias("section"), "rank", F.col(key).alias("name"), F.col("quantity").cast("double").alias("value"))

        page = listed("kpi", reports.sales_kpis(self.rows), ("total_sales", "total_orders", "total_customers", "avg_order_value"))
        page = page.union(ranked("product", "product_description")).union(ranked("country", "country"))
        split = _split(self.rows)
        if split.where(~F.col("is_test")).limit(2).count() < 2:
            return page
        scored, slope, intercept, _ = _linear_scored(split)
        model = regression_scores(scored).withColumns({"slope": F.lit(slope), "intercept": F.lit(intercept)})
        return page.union(listed("prediction", model, ("slope", "intercept", "mae", "r2")))

    def segments(self) -> DataFrame:
        """Unit price, quantity and segment of each picked row, segmented among these rows alone."""
        return _segmented(self.rows)


def page_for_selection(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (),
    countries: Sequence[str] = (),
    date_range: tuple[dt.date | None, dt.date | None] | None = None,
) -> SelectionPage:
    """The page for the given years, countries and dates; an empty list selects all.

    A date range with only one end is an error.
    """
    return SelectionPage(filtered(spark, data_dir, years, countries, date_range))


#: A year-on-year look at the two Iberian markets.
IBERIA = {"years": (2023, 2025), "countries": ("Portugal", "Spain"), "date_range": (dt.date(2023, 12, 11), dt.date(2025, 6, 30))}


def dashboard_for_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page's figures for Portugal and Spain in 2023 and 2025."""
    return page_for_selection(spark, data_dir, **IBERIA).figures()


def segments_for_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page's segmentation chart for the same selection."""
    return page_for_selection(spark, data_dir, **IBERIA).segments()


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums per product are small after the first aggregation, so even for long histories they are exact."""
    return reports.top_by_quantity(filtered(spark, data_dir), "product_description")


def approx_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx_monthly(filtered(spark, data_dir))
