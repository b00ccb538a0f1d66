"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_pulse.llm.storage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has two columns of ids, in any order and with repeats; links of an id with itself or with null are
    ignored. Returns ``(id, component)`` for each id that is linked and not itself the smallest of its component. An
    empty table gives an empty result.

    Every pass hangs the neighbours of each id below the smallest of them, first the larger ones, then the smaller
    ones, until the links form stars. The number of passes grows with the logarithm of the longest chain. Only counts
    and checksums reach the driver.
    """
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component"))
        .where((F.col(a) != F.col(b))).distinct()
    )
    edges = staged(edges, "links")
    before = _checksum(edges)
    while before[0]:
        edges = staged(_hang_smaller(_hang_larger(edges)), "stars")
        now = _checksum(edges)
        if now == before:
            break
        before = now
    return edges


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "component"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link each id's larger neighbours to the smallest among the id and its neighbours."""
    both = edges.select("id", F.col("component").alias("near")).union(edges.select("component", "id"))
    least = both.groupBy("id").agg(F.min("near").alias("least"))
    return (
        both.join(least, "id").where(F.col("near") > F.col("id"))
        .select(F.col("near").alias("id"), F.least("id", "least").alias("component")).distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each id, and its smaller neighbours, to the smallest of them."""
    least = edges.groupBy("id").agg(F.min("component").alias("least"))
    moved = edges.join(least, "id").where(F.col("component") != F.col("least"))
    return moved.select(F.col("component").alias("id"), F.col("least").alias("component")).union(least).distinct()
