"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.session import written_once


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id, component.

    ``links`` has two columns of ids.  Each turn links every id's larger neighbours, and
    then its smaller ones, to the smallest id next to it, until only stars are left.  The
    number of links never grows, and a hot id is reduced before it is shuffled.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges, before = written_once(edges, "links"), None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u")
        edges = small.where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v")).union(low.select("u", "low")).distinct()
        edges = written_once(edges, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component")).union(edges.select("v", "v").distinct())
