"""Connected components of a link table, by union-find inside tasks and star contraction between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.tables import stored


def local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over each Arrow batch: links (a, b) become links (node, smallest node of its set)."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int, parent: dict[int, int] = parent) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = up
            return x

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        found = [(x, r) for x in parent if (r := root(x)) != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x for x, _ in found], pa.int64()), pa.array([r for _, r in found], pa.int64())], ["a", "b"]
        )


def smallest_neighbour(links: DataFrame) -> DataFrame:
    """For each a, its links redirected to the smallest node among a and its neighbours."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that a link names.

    ``links`` has two long columns, a and b, in either order and with repeats;
    a link to itself or to null is ignored. Returns node, component. Each round
    points all larger neighbours of a node at its smallest neighbour, then does
    the same among smaller neighbours; links only ever move to smaller nodes,
    and the rounds end when none moves, with every node linked to its
    component's smallest one.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(f"{a} <> {b}")
    # The second union-find sees a node's links together and leaves about one of them.
    links = links.mapInArrow(local_forest, "a long, b long").repartition("a").sortWithinPartitions("a")
    links = stored(links.mapInArrow(local_forest, "a long, b long").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        large = smallest_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = smallest_neighbour(large)
        # One pass over the joined links gives both ends' new links.
        moved = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        after = stored(moved.filter("a <> b").distinct(), "links")
        same = (F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s"))
        if links.agg(*same).first() == after.agg(*same).first():
            break
        links = after
    roots = after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
