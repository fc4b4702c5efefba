"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a target number of words. As many complete epochs of the
source as fit are taken first. The rest is a weighted sample without
replacement: every document draws an exponential key divided by its quality
weight, keys are sorted within the source, and documents are taken while
their running word count stays within the budget. Keys derive from the
document id, so reruns take the same documents; a document without an id gets
its key from its place in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.common import numbered
from tillstar.llm.quality_lines import LineField, fit_field, judge
from tillstar.session import materialize

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words in the mix for each word in the corpus.
SHARE = 1.5
#: No source and no document is used more often than this.
MOST_EPOCHS = 2
#: Key ranges that a source is cut into, so that no task sorts a whole source.
KEY_RANGES = 4096
#: Weight of documents with less content than that, so that none is impossible.
LEAST_WEIGHT = 0.05


def _even_place(keyed: DataFrame) -> Column:
    """Where a key lies among all keys, from 0 to 1, by the exponential laws that the keys were drawn from.

    Weights are grouped, by quarters of a power of two, and each group is one law.
    """
    group = F.round(4 * F.log2("weight"))
    laws = keyed.groupBy(group.alias("group")).agg(F.avg("weight"), F.count(F.lit(1))).orderBy("group").collect()
    total = sum(n for *_, n in laws)
    place = F.lit(0.0)
    for _, weight, n in laws:
        place += F.lit(n / total) * (1 - F.exp(-F.lit(weight) * F.col("key")))
    return place


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    Sources share ``SHARE`` of all words by weight. A source whose share exceeds
    ``MOST_EPOCHS`` of its size is held there and the excess goes to the others.
    Ordered by how soon they fill up, the sources held are a first stretch: a
    source is held if the level at which it fills is below what all that
    follow would then get.
    """
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))
    most = F.col("source_size") * float(MOST_EPOCHS)
    by_level = Window.orderBy("level", "rank")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("level", most / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum(most).over(before), F.lit(0.0)))
        .withColumn("offer", F.col("left") / F.sum("weight").over(onwards))
        .withColumn("held", F.max(F.when(F.col("level") > F.col("offer"), 1).otherwise(0)).over(by_level) == 0)
        .withColumn("free", F.first(F.when(~F.col("held"), F.col("offer")), ignorenulls=True).over(everything))
        .select("source", "source_size", F.when(F.col("held"), most).otherwise(F.col("weight") * F.col("free")).alias("target"))
    )


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often each document is used: (__row, doc_id, source, size, source_size, target, repeats, taken).

    ``docs`` has ``doc_id``, ``source``, ``size`` and a positive ``weight``, and may
    bring the number ``__row`` of each row; rows are numbered here otherwise. The
    document at which a source's running count passes its budget is taken if
    that brings the source nearer its target. Documents without words are never
    in the fractional part. Repeated rows are independent documents.
    """
    row = F.col("__row") if "__row" in docs.columns else F.monotonically_increasing_id().alias("__row")
    docs = materialize(docs.select(row, "doc_id", "source", "size", "weight"))
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    # the hash passes over nulls, so a row number only counts where there is no id
    unnamed = F.when(F.col("doc_id").isNull(), F.col("__row"))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", unnamed), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = docs.withColumn("key", -F.log(uniform) / F.col("weight"))
    keyed = keyed.withColumn("range", F.floor(_even_place(keyed) * KEY_RANGES))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("in_range"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        F.col("source").alias("of"), "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("earlier")
    ).join(targets.withColumnRenamed("source", "of2"), F.col("of").eqNullSafe(F.col("of2"))).drop("of2")
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "__row").rowsBetween(Window.unboundedPreceding, 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    middle = F.col("upto") - F.col("size") / 2
    chosen = (F.col("size") > 0) & (middle <= F.col("target") - F.col("epochs") * F.col("source_size"))
    return (
        keyed.withColumn("upto", F.sum("size").over(within))
        .join(ranges.withColumnRenamed("range", "r"), F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("r")))
        .withColumn("upto", F.col("upto") + F.col("earlier"))
        .withColumn("epochs", epochs)
        .withColumn("repeats", (F.col("epochs") + F.when(chosen & (F.col("epochs") < MOST_EPOCHS), 1).otherwise(0)).cast("int"))
        .select("__row", "doc_id", "source", "size", "source_size", "target", "repeats", (F.col("repeats") * F.col("size")).alias("taken"))
    )


def sized(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, source, size, weight) of documents, with their ``__row`` if they are numbered.

    A document weighs as much as the share of its words that ``field`` finds in
    lines of content. A text without words, null ones too, has size 0 and the least weight.
    """
    number = [c for c in docs.columns if c == "__row"]
    judged = docs.select(*number, "doc_id", "source", judge(field, F.col("text")).alias("q"))
    weight = F.greatest("q.content_share", F.lit(LEAST_WEIGHT))
    return judged.select(*number, "doc_id", "source", F.col("q.n_words").cast("long").alias("size"), weight.alias("weight"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mixed = mix(sized(docs, fit_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "repeats", "source")


def repeat_for_mix(docs: DataFrame, field: LineField) -> DataFrame:
    """``docs`` with each row as often as the mix uses it; columns unchanged."""
    rows = numbered(docs)
    used = mix(sized(rows, field)).where("repeats > 0").select("__row", F.col("repeats").alias("__repeats"))
    return rows.join(used, "__row").withColumn("__copy", F.explode(F.sequence(F.lit(1), "__repeats"))).select(*docs.columns)
