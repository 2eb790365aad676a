"""Column helpers, small batches and running totals shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_SPACES = " \t\n\x0b\x0c\r"
ROWS_AT_ONCE = 256


def few_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, as texts take several times their size in Python."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def running_total(rows: DataFrame, groups: list[str], piece: str, order: list[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group before this one.

    ``piece`` cuts each group into consecutive parts of bounded size, so rows
    are ordered by ``(piece, *order)``.  Each part is summed in its own task
    and shifted by the total of the parts before it; a group of any size never
    meets in one task.  ``rows`` is read twice and should be a stored table.
    """
    first = Window.unboundedPreceding
    sums = rows.groupBy(*groups, piece).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy(piece).rowsBetween(first, -1)
    shifts = sums.select(*groups, piece, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(*groups, piece).orderBy(*order).rowsBetween(first, -1)
    return (
        rows.withColumn(out, F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(shifts, [*groups, piece])
        .withColumn(out, F.col(out) + F.col("_shift"))
        .drop("_shift")
    )
