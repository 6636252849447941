"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches. `links` has the columns a and b.

    Each pass takes over the smallest component of the neighbours and then
    that of the component's own root, so chains shorten by a growing factor. Every pass is
    written to the shared folder, and only the number of changes reaches the driver.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.where("a != b").distinct(), "links")
    labels = stored(
        edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("component")), "components"
    )
    while True:
        seen = edges.join(labels, edges["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(seen, labels["id"] == seen["a"]).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("root")
        )
        roots = labels.select(F.col("id").alias("root"), F.col("component").alias("root_component"))
        moved = stored(
            nearer.join(roots, "root").select("id", "old", F.least("root", "root_component").alias("component")),
            "components",
        )
        labels = moved.select("id", "component")
        if moved.where("component != old").isEmpty():
            return labels
