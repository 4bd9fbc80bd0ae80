"""Data-quality operators: shape, preview, null counts and repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.operators.ranking import top_k


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, name, Spark SQL type, plus the table's row and column counts.

    The schema is known on the driver; only the row count needs a (partial) aggregation,
    and the column rows are generated from that single aggregated row.
    """
    fields = df.schema.fields
    cols = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.inline(cols),
        "n_rows",
        F.lit(len(fields)).alias("n_columns"),
    ).select("table_name", "position", "column_name", "data_type", "n_rows", "n_columns")


def preview(df: DataFrame, cols: Sequence[str], n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows of the chosen columns, with their 1-based position ``rn``.

    With ``order_by`` the rows are the first in that order (a top-k, not a full sort).
    """
    if order_by:
        keys = [F.col(c).asc_nulls_first() for c in order_by] + [F.col(c).asc_nulls_first() for c in cols]
        out = top_k(df.select(*cols), keys, n, rank_col="rn")
    else:
        out = top_k(df.select(*cols).limit(n), [F.monotonically_increasing_id()], n, rank_col="rn")
    return out.select("rn", *cols)


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Null cells per column (NaN is a value), with the table's row count, in one pass.

    Each row contributes the positions of its null columns plus one marker for the row
    itself; nulls are rare, so the exploded stream is barely larger than the table, and
    the per-position counts are combined map-side before the shuffle.
    """
    cols = list(cols or df.columns)
    marks = F.array(F.lit(-1), *[F.when(F.col(c).isNull(), F.lit(i)) for i, c in enumerate(cols)])
    counts = (
        df.select(F.explode(F.array_compact(marks)).alias("pos"))
        .groupBy("pos")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name")) for i, c in enumerate(cols)])
    # Pivot the (at most width + 1) counted positions back to one row, then fan out.
    wide = counts.agg(
        F.coalesce(F.sum(F.when(F.col("pos") == -1, F.col("n"))), F.lit(0)).cast("bigint").alias("n_rows"),
        F.map_from_entries(F.collect_list(F.struct("pos", "n"))).alias("by_pos"),
    )
    return wide.select("n_rows", F.inline(names), "by_pos").select(
        "column_name",
        F.coalesce(F.col("by_pos")[F.col("pos")], F.lit(0)).cast("bigint").alias("n_null"),
        "n_rows",
    )


def columns_with_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Columns holding at least one null, with the count and the share of rows."""
    return (
        null_counts(df, cols)
        .where(F.col("n_null") > 0)
        .select("column_name", "n_null", (F.col("n_null") / F.col("n_rows")).alias("null_share"))
    )


def row_fingerprint(cols: Sequence[str]) -> Column:
    """256-bit digest of a whole row where nulls equal nulls and NaN equals NaN.

    Comparing 32-byte digests instead of 200-column rows keeps the distinct-count shuffle
    small on wide tables.
    """
    body = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.sha2(body, 256)


def duplicate_report(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Total, distinct (over all columns) and duplicate row counts, in one row."""
    cols = list(cols or df.columns)
    # Copies meet in the group of their digest; the per-digest counts are combined
    # map-side, so the shuffle carries one row per distinct row and task.
    per_row = df.select(row_fingerprint(cols).alias("_fp")).groupBy("_fp").agg(F.count(F.lit(1)).alias("_c"))
    out = per_row.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return out.select("total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def quality_report(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Long report: a 'null_count' row per column with nulls, then total, distinct and
    duplicate row counts with a null column name."""
    nulls = columns_with_nulls(df, cols).select(
        F.lit("null_count").alias("metric"), "column_name", F.col("n_null").alias("value")
    )
    dup = duplicate_report(df, cols).select(
        F.inline(
            F.array(
                F.struct(F.lit("total_rows").alias("metric"), F.col("total_rows").alias("value")),
                F.struct(F.lit("distinct_rows").alias("metric"), F.col("distinct_rows").alias("value")),
                F.struct(F.lit("duplicate_rows").alias("metric"), F.col("duplicate_rows").alias("value")),
            )
        )
    ).select("metric", F.lit(None).cast("string").alias("column_name"), "value")
    return nulls.unionByName(dup)
