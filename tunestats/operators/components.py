"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestats.sources.tables import new_run_dir, stage


def _stored(links: DataFrame) -> DataFrame:
    return stage(links, new_run_dir(links.sparkSession, "components"))


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type without nulls.  Returns
    node and component.  Each pass hangs the larger neighbours of every node,
    then the smaller ones, on the smallest of them, until each component is a
    star (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014).  That takes about log(nodes) passes; the number of links never
    grows, and a node with many of them is only ever a join key.
    """
    a, b = links.columns
    edges = _stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
        .distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        larger = (
            both.where("near > node")
            .join(least, "node")
            .select(F.col("near").alias("node"), F.least("least", "node").alias("near"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("near").alias("least"))
        smaller = larger.join(least, "node").where("near != least").select(F.col("near").alias("node"), "least")
        edges = _stored(smaller.unionByName(least).select("node", F.col("least").alias("near")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("near").alias("component"))
        before = now
