"""Fill-in-the-middle examples, which teach a model to write what lies between two parts of a text.

A text is split into units (characters or lines) and cut at two random places.
The parts are put out of order, each behind a mark that says which part it is:
prefix, suffix, middle (form ``psm``) or suffix, prefix, middle (``spm``). Some
texts stay ``plain``, so that the model keeps writing from left to right too.

All texts of an Arrow batch go through one chain of column operations: units
are split into lists, flattened with the number of their text, ranked within
it, dealt to the three parts and joined again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks in front of prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
#: Percent of the texts that are cut, and percent of those in the form ``spm``.
CUT_PERCENT, SPM_PERCENT = 90, 20
#: Text handled at once; each character takes about 60 bytes on the way.
CHUNK_BYTES = 1 << 20

_EXAMPLES = "doc_id long, n long, form string, prefix_units long, middle_units long, output string"


def split_units(texts: pa.StringArray, unit: str) -> pa.ListArray:
    """The units of each text; joined, they give the text. Lines keep their line end."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    data = b"".join(texts.cast(pa.binary()).to_pylist())
    letters = np.frombuffer(data, np.uint8)
    if unit == "character":
        begins = (letters & 0xC0) != 0x80
    elif unit == "line":
        begins = np.concatenate([[False], letters[:-1] == ord("\n")])[: len(letters)]
        begins[ends[:-1][sizes > 0]] = True
    else:
        raise ValueError(f"unit must be character or line, not {unit!r}")
    at = np.append(np.flatnonzero(begins), len(data)).astype(np.int32)
    units = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, ends).astype(np.int32)), units)


def cut_and_join(units: pa.ListArray, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, cut after ``first`` and after ``second`` units."""
    parent = pc.list_parent_indices(units)
    ordinal = pc.subtract(pa.array(np.arange(len(parent))), pc.take(units.offsets.cast(pa.int64()), parent))
    behind = [pc.greater_equal(ordinal, pc.take(pa.array(cut), parent)).cast(pa.int8()) for cut in (first, second)]
    role = pc.add(*behind)
    flat = pc.list_flatten(units)
    lengths = pc.list_value_length(units).to_numpy(zero_copy_only=False)
    parts = []
    for number, size in enumerate((first, second - first, lengths - second)):
        offsets = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, flat.filter(pc.equal(role, number))), ""))
    return parts


def _examples(rows: pa.RecordBatch, unit: str, marks: tuple[str, str, str], cut: int, spm: int) -> pa.RecordBatch:
    texts = pc.fill_null(rows.column("text").cast(pa.string()), "")
    units = split_units(texts, unit)
    n = pc.list_value_length(units).to_numpy(zero_copy_only=False).astype(np.int64)
    draws = [rows.column(f"draw{k}").to_numpy() for k in range(1, 5)]
    cuts = draws[0] % (n + 1), draws[1] % (n + 1)
    first, second = np.minimum(*cuts), np.maximum(*cuts)
    prefix, middle, suffix = cut_and_join(units, first, second)
    plain = (n == 0) | (draws[2] % 100 >= cut)
    for mark in marks:
        plain |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    p, s, m = marks
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, "")
    swapped = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, "")
    by_suffix = pa.array(draws[3] % 100 < spm)
    is_plain = pa.array(plain)
    return pa.RecordBatch.from_arrays(
        [
            rows.column("doc_id"),
            pa.array(n),
            pc.if_else(is_plain, "plain", pc.if_else(by_suffix, "spm", "psm")),
            pa.array(first, mask=plain),
            pa.array(second - first, mask=plain),
            pc.if_else(is_plain, texts, pc.if_else(by_suffix, swapped, psm)),
        ],
        ["doc_id", "n", "form", "prefix_units", "middle_units", "output"],
    )


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``CHUNK_BYTES`` of text each; a text is never cut."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def fill_in_middle(
    docs: DataFrame,
    unit: str = "character",
    seed: int = 1,
    marks: tuple[str, str, str] = MARKS,
    cut_percent: int = CUT_PERCENT,
    spm_percent: int = SPM_PERCENT,
) -> DataFrame:
    """(doc_id, n, form, prefix_units, middle_units, output) for each row of ``docs`` (doc_id, text).

    ``n`` counts the text's units. Cuts and form follow from ``seed`` and ``doc_id``
    alone, so reruns agree; rows that share an id share their draws. A null text
    counts as empty. Empty texts, and texts that hold one of the marks, stay plain,
    and their counts of units are null. A null ``doc_id`` draws like an empty one.
    Other columns of ``docs`` are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k + 1}") for k in range(4)]

    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices(batch):
                yield _examples(rows, unit, marks, cut_percent, spm_percent)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *draws)
    return rows.mapInArrow(examples, _EXAMPLES)


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an example was made from."""
    p, s, m = marks

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, m, -1)
    return (
        F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
        .when(form == "spm", F.concat(between(p, m), middle, between(s, p)))
        .otherwise(output)
    )


def infilling_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form",
        F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
