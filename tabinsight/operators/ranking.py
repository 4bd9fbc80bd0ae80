"""Positions in a global order, without funnelling a group through one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY v)`` sends each group to a single
task, so one hot group (a third of the rows, say) becomes one huge sort.  Here the
rows are range-partitioned by (group, order) instead, so a hot group is spread over
many sorted partitions; each row's position is its offset inside its partition plus
the row counts of the partitions before it (a table with one row per partition),
minus the position where its group starts (a table with one row per
(partition, group) segment).

The sorted rows are written once with their partition and offset and read back, because
they are needed twice: for the per-partition counts and for the positions.  Sorting again
for the second read could cut the partitions elsewhere, and rows would be lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabinsight.session import written_once

_OFFSET_BITS = 33
_OFFSET_MASK = (1 << _OFFSET_BITS) - 1


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null keys matching null keys; keeps the left columns and the
    right's other columns.  Both sides are aliased, so frames derived from the same
    source join without ambiguity."""
    lf, rt = left.alias("_jl"), right.alias("_jr")
    cond = None
    for k in keys:
        e = F.col(f"_jl.`{k}`").eqNullSafe(F.col(f"_jr.`{k}`"))
        cond = e if cond is None else cond & e
    rest = [c for c in right.columns if c not in set(keys)]
    return lf.join(rt, cond, how).select("_jl.*", *[F.col(f"_jr.`{c}`") for c in rest])


def with_positions(
    df: DataFrame,
    order_by: Sequence[Column],
    within: Sequence[str] = (),
    pos_col: str = "pos",
    size_col: str | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in ``order_by`` order, restarting in each
    group of ``within`` (null keys form their own group), and optionally the group size.

    Ties in ``order_by`` get distinct positions in an unspecified order; callers that
    need a stable order put a unique key last.
    """
    within = list(within)
    keys = [F.col(c).asc_nulls_first() for c in within] + list(order_by)
    rid = F.monotonically_increasing_id()
    ordered = df.orderBy(*keys).withColumn("_ti_rid", rid)
    ordered = ordered.withColumn("_ti_part", F.shiftright("_ti_rid", _OFFSET_BITS)).withColumn(
        "_ti_off", F.col("_ti_rid").bitwiseAND(F.lit(_OFFSET_MASK))
    )
    ordered = written_once(ordered, "ordered")
    # One row per partition: bounded by the partition count, so broadcasting is safe.
    per_part = ordered.groupBy("_ti_part").agg(F.count(F.lit(1)).alias("_ti_n"))
    running = Window.orderBy("_ti_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    starts = per_part.select(
        "_ti_part",
        (F.sum("_ti_n").over(running) - F.col("_ti_n")).alias("_ti_start"),
        F.sum("_ti_n").over(everything).alias("_ti_total"),
    )
    placed = ordered.join(F.broadcast(starts), "_ti_part").withColumn(
        "_ti_g", F.col("_ti_start") + F.col("_ti_off")
    )
    if not within:
        out = placed.withColumn(pos_col, F.col("_ti_g"))
        if size_col:
            out = out.withColumn(size_col, F.col("_ti_total"))
        return out.drop("_ti_rid", "_ti_part", "_ti_off", "_ti_start", "_ti_total", "_ti_g")

    # One row per (partition, group) segment: at most groups + partitions rows.
    segs = placed.groupBy("_ti_part", *within).agg(
        F.min("_ti_g").alias("_ti_seg_first"), F.count(F.lit(1)).alias("_ti_seg_n")
    )
    group_w = Window.partitionBy(*within)
    segs = segs.select(
        "_ti_part",
        *within,
        F.min("_ti_seg_first").over(group_w).alias("_ti_first"),
        F.sum("_ti_seg_n").over(group_w).alias("_ti_size"),
    )
    # The join key includes the partition, so a hot group stays spread over its partitions.
    s = segs.alias("s")
    p = placed.alias("p")
    cond = F.col("p._ti_part") == F.col("s._ti_part")
    for c in within:
        cond = cond & F.col(f"p.`{c}`").eqNullSafe(F.col(f"s.`{c}`"))
    joined = p.join(s, cond).select(
        "p.*", F.col("s._ti_first").alias("_ti_first"), F.col("s._ti_size").alias("_ti_size")
    )
    out = joined.withColumn(pos_col, F.col("_ti_g") - F.col("_ti_first"))
    if size_col:
        out = out.withColumn(size_col, F.col("_ti_size"))
    return out.drop(
        "_ti_rid", "_ti_part", "_ti_off", "_ti_start", "_ti_total", "_ti_g", "_ti_first", "_ti_size"
    )


def with_running_sums(df: DataFrame, order_by: str, within: str, values: Sequence[str]) -> DataFrame:
    """Add ``run_<value>``: the sum of each value up to the row, in ``order_by`` order within
    each group, which must have no ties.

    The rows are cut into sorted ranges, so a group of any size is summed in parts; what the
    parts before add up to is a table with a row per part and group.
    """
    cut = df.repartitionByRange(within, order_by).withColumn("_ti_part", F.spark_partition_id())
    cut = written_once(cut, "ranges")
    upto = Window.partitionBy("_ti_part", within).orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(within).orderBy("_ti_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut.groupBy("_ti_part", within).agg(*[F.sum(v).alias(f"_ti_{v}") for v in values])
    parts = parts.select("_ti_part", within, *[F.coalesce(F.sum(f"_ti_{v}").over(before), F.lit(0)).alias(f"_ti_{v}") for v in values])
    summed = join_keys(cut.withColumns({f"run_{v}": F.sum(v).over(upto) for v in values}), parts, ["_ti_part", within])
    return summed.withColumns({f"run_{v}": F.col(f"run_{v}") + F.col(f"_ti_{v}") for v in values}).drop("_ti_part", *[f"_ti_{v}" for v in values])


def rank_rows(
    df: DataFrame, order_by: Sequence[Column], within: Sequence[str] = (), rank_col: str = "rank"
) -> DataFrame:
    """1-based rank in ``order_by`` order within each ``within`` group (distinct ranks)."""
    out = with_positions(df, order_by, within, pos_col="_ti_pos")
    return out.withColumn(rank_col, (F.col("_ti_pos") + 1).cast("int")).drop("_ti_pos")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order_by`` order with a 1-based rank.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by a merge of
    k rows per partition, so no full sort happens; the rank is then numbered over those
    k rows only.
    """
    limited = df.orderBy(*order_by).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(*order_by)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))
