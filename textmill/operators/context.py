"""Context revision: short, near-good and heading paragraphs take their final
class from their neighbours.

The sequential passes of the classifier have closed forms over ordered
windows (each pass reads one snapshot of the previous classes):

* a heading that is short becomes neargood when the nearest later good
  paragraph starts within ``max_heading_distance`` bytes of skipped text:
  with ``cum`` the running byte sum through a row and ``before = cum - len``,
  the nearest later good row *j* qualifies iff ``before[j] - cum[i] <= d``;
* a short paragraph looks at its nearest good/bad neighbours on both sides
  (``bad`` past the ends) and, if they differ, at the nearest
  good/bad/neargood one on the side that is bad;
* every run of neargood paragraphs becomes bad iff the good/bad neighbours
  before and after the run are both bad, else good;
* a heading that ended bad (but was not bad context-free) becomes good when
  a good paragraph follows within the distance.

Look-ahead uses ``last(ignoreNulls)`` over the descending order, never a
``1 following .. unbounded following`` frame, so each lookup is one pass.

Neighbour lookups run per group (a page).  Where groups can be very large
(documents of one source taken as one page), cut the rows with
``ordered.in_parts`` first and pass its column as ``part``; no task then holds
a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.operators.classify import BAD, GOOD, NEARGOOD, SHORT
from textmill.operators.ordered import neighbours, running_sum

GB = (GOOD, BAD)
GBN = (GOOD, BAD, NEARGOOD)


def _in(c: Column, values: Sequence[str]) -> Column:
    return c.isin(*values)


def revise(df: DataFrame, group: Sequence[str], order: str, cls: str = "cfclass",
           heading: str | None = "heading", length: str = "length", max_heading_distance: int = 200,
           part: str | None = None) -> DataFrame:
    """Add ``finalclass`` to classified paragraphs (see module docstring).

    ``heading=None`` switches the heading passes off.
    """
    group = list(group)
    c0 = F.col(cls)
    use_headings = heading is not None

    if use_headings:
        df = running_sum(df, group, [order], F.col(length), "_cum", part)
        df = df.withColumn("_before", F.col("_cum") - F.col(length))
        df = neighbours(df, group, [order], {"_next_good0": (F.when(c0 == GOOD, F.col("_before")), True)},
                         part)
        near = F.col("_next_good0").isNotNull() & (F.col("_next_good0") - F.col("_cum") <= max_heading_distance)
        df = df.withColumn("_c1", F.when(F.col(heading) & (c0 == SHORT) & near, F.lit(NEARGOOD)).otherwise(c0))
    else:
        df = df.withColumn("_c1", c0)

    c1 = F.col("_c1")
    # Lookups in the direction of the last sort come first, which saves a sort.
    df = neighbours(df, group, [order], {
        "_n_gb": (F.when(_in(c1, GB), c1), True),
        "_n_gbn": (F.when(_in(c1, GBN), c1), True),
        "_p_gb": (F.when(_in(c1, GB), c1), False),
        "_p_gbn": (F.when(_in(c1, GBN), c1), False),
    }, part)
    p_gb, n_gb = F.coalesce(F.col("_p_gb"), F.lit(BAD)), F.coalesce(F.col("_n_gb"), F.lit(BAD))
    p_gbn, n_gbn = F.coalesce(F.col("_p_gbn"), F.lit(BAD)), F.coalesce(F.col("_n_gbn"), F.lit(BAD))
    short_new = (
        F.when((p_gb == GOOD) & (n_gb == GOOD), F.lit(GOOD))
        .when((p_gb == BAD) & (n_gb == BAD), F.lit(BAD))
        .when(((p_gb == BAD) & (p_gbn == NEARGOOD)) | ((n_gb == BAD) & (n_gbn == NEARGOOD)), F.lit(GOOD))
        .otherwise(F.lit(BAD))
    )
    df = df.withColumn("_c2", F.when(c1 == SHORT, short_new).otherwise(c1))

    c2 = F.col("_c2")
    df = neighbours(df, group, [order], {
        "_p2": (F.when(_in(c2, GB), c2), False),
        "_n2": (F.when(_in(c2, GB), c2), True),
    }, part)
    both_bad = (F.coalesce(F.col("_p2"), F.lit(BAD)) == BAD) & (F.coalesce(F.col("_n2"), F.lit(BAD)) == BAD)
    df = df.withColumn("_c3", F.when(c2 == NEARGOOD, F.when(both_bad, F.lit(BAD)).otherwise(F.lit(GOOD))).otherwise(c2))

    if use_headings:
        c3 = F.col("_c3")
        df = neighbours(df, group, [order], {"_next_good3": (F.when(c3 == GOOD, F.col("_before")), True)},
                         part)
        near3 = F.col("_next_good3").isNotNull() & (F.col("_next_good3") - F.col("_cum") <= max_heading_distance)
        df = df.withColumn(
            "finalclass",
            F.when(F.col(heading) & (c3 == BAD) & (c0 != BAD) & near3, F.lit(GOOD)).otherwise(c3),
        )
        df = df.drop("_cum", "_before", "_next_good0", "_next_good3")
    else:
        df = df.withColumn("finalclass", F.col("_c3"))
    return df.drop("_c1", "_c2", "_c3", "_p_gb", "_n_gb", "_p_gbn", "_n_gbn", "_p2", "_n2")
