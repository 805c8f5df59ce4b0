"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.sources.tables import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): ``component`` is the smallest id it is connected to.

    Each pass ties all larger neighbours of a node to its smallest one, then all smaller ones, until every
    component is a star around its smallest id. The number of passes grows with the logarithm of the size.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    edges = materialize(edges)
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select("u", "v").union(edges.select("v", "v").distinct()).toDF("id", "component")
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.least("low", "u").alias("v"))
        larger = larger.where("u <> v").distinct()
        low = _lowest(larger)
        smaller = larger.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialize(smaller.union(low).distinct())
