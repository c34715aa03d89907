"""Reading groups of any size in order.

A window over a group runs in one task, which a group with much of a table's
rows would overload.  ``in_parts`` therefore cuts a table, in order of its
groups and their rows, into parts of about equal row counts.  Given the name of
that column, ``neighbours`` and ``running_sum`` open their windows within parts
only; a summary with one row per group and part carries on what lies before or
after a part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from textmill.session import materialize

PART = "_part"


def in_parts(df: DataFrame, group: Sequence[str], order: Sequence[str], n_parts: int | None = None) -> DataFrame:
    """``df``, checkpointed, with its part in the column ``_part``; parts follow the order of ``group`` and ``order``.

    The cuts come from a sample, so they may differ between runs.  They decide
    where rows are worked on, not what comes out.
    """
    cut = df.repartitionByRange(*([n_parts] if n_parts else []), *group, *order)
    return materialize(cut.withColumn(PART, F.spark_partition_id()))


def _before(within: Sequence[str], order: Sequence[str], backwards: bool = False) -> WindowSpec:
    """The rows before each row, or after it when read ``backwards``."""
    by = [F.col(c).desc() if backwards else F.col(c).asc() for c in order]
    return Window.partitionBy(*within).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)


def neighbours(df: DataFrame, group: Sequence[str], order: Sequence[str], lookups: dict[str, tuple[Column, bool]],
               part: str | None = None) -> DataFrame:
    """Add, per name, the nearest non-null value of an expression among the rows before each row (``True``: after it) in its group."""

    def nearest(value: Column, within: Sequence[str], along: Sequence[str], after: bool) -> Column:
        return F.last(value, ignorenulls=True).over(_before(within, along, after))

    if part is None:
        return df.select("*", *[nearest(value, group, order, after).alias(name) for name, (value, after) in lookups.items()])
    within, place = [*group, part], F.struct(*order)
    ends = [(F.min_by if after else F.max_by)(value, F.when(value.isNotNull(), place)).alias(name) for name, (value, after) in lookups.items()]
    summary = df.groupBy(*within).agg(*ends)
    beyond = summary.select(*within, *[nearest(F.col(name), group, [part], after).alias(f"_beyond_{name}") for name, (_, after) in lookups.items()])
    found = df.select("*", *[nearest(value, within, order, after).alias(name) for name, (value, after) in lookups.items()])
    found = found.join(beyond, within, "left")
    return found.withColumns({name: F.coalesce(name, f"_beyond_{name}") for name in lookups}).drop(*beyond.columns[len(within):])


def running_sum(df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, name: str, part: str | None = None) -> DataFrame:
    """Add the sum of ``value`` over the rows of the group up to each row."""
    if part is None:
        return df.withColumn(name, F.sum(value).over(_before(group, order).rowsBetween(Window.unboundedPreceding, 0)))
    within = [*group, part]
    sums = df.groupBy(*within).agg(F.sum(value).alias("_sum"))
    earlier = sums.select(*within, F.coalesce(F.sum("_sum").over(_before(group, [part])), F.lit(0)).alias("_earlier"))
    own = F.sum(value).over(_before(within, order).rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumn(name, own).join(earlier, within, "left").withColumn(name, F.col(name) + F.col("_earlier")).drop("_earlier")
