"""Connected components of a graph whose links are a table, by alternating star steps.

Each step hangs a node's neighbours on the smallest node near it. The steps
are joins and minima, so no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.work import RunFolder


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or else the smaller) neighbours of each node ``a`` on the smallest of node and neighbours."""
    near = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    joined = near.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame, run: RunFolder, name: str) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every node that isn't the smallest itself.

    ``links`` has two columns of long node ids; direction, repeats and links
    of a node with itself don't matter.
    """
    a, b = (F.col(c) for c in links.columns)
    now = run.save(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), f"{name}-0")
    state = None
    step = 0
    while True:
        total = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == state or not total[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("label"))
        state, step = total, step + 1
        now = run.save(_hang(_hang(now, larger=True), larger=False), f"{name}-{step}")
