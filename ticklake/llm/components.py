"""Connected components of a graph given as a table of links.

Each round links every node's larger neighbours to its smallest one, then every node and its
smaller neighbours to the smallest of those. After a few rounds each component is a star around
its smallest node. Both steps are joins and map-side-combined minima, so a node with links to a
third of all others is no problem, and nothing but one digest per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for each linked node that is not
    itself the smallest of its component.

    ``links`` has two columns of comparable ids, in any direction and with repeats; links from a
    node to itself, or with a null end, are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links"
    )
    before = None
    while True:
        digest = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if digest == before or digest[0] == 0:
            return stars.withColumnRenamed("other", "component")
        before = digest
        both = stars.union(stars.select("other", "node"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "least").distinct()
        smallest = larger.groupBy("node").agg(F.min("least").alias("smallest"))
        joined = larger.join(smallest, "node")
        down = joined.where("least <> smallest").select(F.col("least").alias("node"), F.col("smallest").alias("other"))
        up = smallest.select("node", F.col("smallest").alias("other"))
        stars = materialize(up.union(down).distinct(), "links")
