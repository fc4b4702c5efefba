"""Products that are bought together more often than chance.

An invoice's products are a sorted list, cut into parts of bounded length. Each
pair of parts goes to a task of its own, where its pairs of products are formed
and counted at once, so neither a very large invoice nor a very common product
lands in one task, and only counts are exchanged. Products are numbered first,
as billions of pairs of numbers are far smaller than pairs of codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.keys import add_dense_key
from tillstar.session import stored

#: Products of one invoice that are paired at once.
PART = 500


def pair_counts(baskets: DataFrame, part: int = PART) -> DataFrame:
    """(p, q, together) for products p < q on a common invoice; ``baskets`` has distinct (invoice, product)."""

    def piece(number: str) -> Column:
        return F.slice("products", (F.col(number) - 1) * part + 1, F.lit(part))

    lists = baskets.groupBy("invoice").agg(F.sort_array(F.collect_list("product")).alias("products"))
    return (
        lists.where(F.size("products") > 1)
        .withColumn("parts", F.ceil(F.size("products") / part).cast("int"))
        .withColumn("i", F.explode(F.sequence(F.lit(1), "parts")))
        .withColumn("j", F.explode(F.sequence("i", "parts")))
        .select("invoice", "i", "j", piece("i").alias("left"), piece("j").alias("right"))
        .repartition("invoice", "i", "j")
        .withColumn("p", F.explode("left"))
        .withColumn("q", F.explode("right"))
        .where(F.col("p") < F.col("q"))
        .groupBy("p", "q")
        .agg(F.count(F.lit(1)).alias("together"))
    )


def companions(lines: DataFrame, invoice: str = "InvoiceNo", product: str = "StockCode", top: int = 5) -> DataFrame:
    """(stock_code, rank, companion, together, expected): each product's ``top`` companions.

    ``together`` counts invoices with both products, ``expected`` is that count if
    products were bought independently. Companions are ranked by the difference,
    compared as whole numbers, ties by code; only those above chance count. A
    product is on an invoice once, however many lines it has there; lines without
    an invoice or a product are left out.
    """
    baskets = stored(
        lines.select(F.col(invoice).alias("invoice"), F.col(product).alias("product")).na.drop().distinct(), "baskets"
    )
    invoices = baskets.select("invoice").distinct().count()
    # numbers follow the codes' order, so ties by number are ties by code
    sold = stored(add_dense_key(baskets.groupBy("product").agg(F.count(F.lit(1)).alias("n")), ["product"], "number"), "sold")
    sold = sold.withColumn("number", F.col("number").cast("int"))
    counted = (
        pair_counts(baskets.join(sold, "product").select("invoice", F.col("number").alias("product")))
        .join(sold.select(F.col("number").alias("p"), F.col("n").alias("n_p")), "p")
        .join(sold.select(F.col("number").alias("q"), F.col("n").alias("n_q")), "q")
    )
    # no product of two counts exceeds the invoices' square
    whole = "long" if invoices < 3_000_000_000 else "decimal(19,0)"
    above = F.lit(invoices).cast(whole) * F.col("together").cast(whole) - F.col("n_p").cast(whole) * F.col("n_q").cast(whole)
    pairs = counted.withColumn("above", above).where("above > 0")
    ways = [F.struct(F.col(one).alias("p"), F.col(other).alias("q")) for one, other in ("pq", "qp")]
    both = pairs.select("together", "above", "n_p", "n_q", F.inline(F.array(*ways)))
    order = Window.partitionBy("p").orderBy(F.desc("above"), "q")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (
        best.join(sold.select(F.col("number").alias("p"), F.col("product").alias("stock_code")), "p")
        .join(sold.select(F.col("number").alias("q"), F.col("product").alias("companion")), "q")
        .select(
            "stock_code", "rank", "companion", "together",
            (F.col("n_p").cast("double") * F.col("n_q") / F.lit(max(invoices, 1))).alias("expected"),
        )
    )
