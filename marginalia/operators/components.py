"""Connected components of book keys linked by shared names and ISBNs.

Nodes are the strings 'name:<name>' and 'isbn:<isbn>'; every mention and stored
book with an ISBN links its name node to its ISBN node. Components are found by
rewiring the links into stars, one written table per round, so the lineage stays
short and each round is a few joins and aggregates. A component is labelled by its
smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginalia.session import materialize


def name_node(name) -> F.Column:
    return F.concat(F.lit("name:"), name)


def isbn_node(isbn) -> F.Column:
    return F.concat(F.lit("isbn:"), isbn)


def book_key_links(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and undirected edges from rows with isbn and name columns ('' for none)."""
    nodes = keys.select(name_node(F.col("name")).alias("node")).unionByName(
        keys.where(F.col("isbn") != "").select(isbn_node(F.col("isbn")).alias("node"))
    ).distinct()
    edges = keys.where(F.col("isbn") != "").select(
        name_node(F.col("name")).alias("src"), isbn_node(F.col("isbn")).alias("dst")
    ).distinct()
    return nodes, edges


def _stars(links: DataFrame, rows: int) -> DataFrame:
    """One round of rewiring. ``links`` and the result have hi > lo; components stay the same.

    First every node's larger neighbours are linked to its smallest one (or to itself),
    then its smaller ones. Sizes are aggregated before they are joined back, so a node
    with very many neighbours is split like any skewed join key.
    """
    both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        links.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    large = links.withColumnRenamed("lo", "node").join(least, "node").select("hi", F.col("least").alias("lo")).distinct().transform(materialize, rows=rows)
    lowest = large.groupBy("hi").agg(F.min("lo").alias("least"))
    small = large.join(lowest, "hi").where(F.col("lo") != F.col("least")).select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return lowest.withColumnRenamed("least", "lo").unionByName(small).distinct().transform(materialize, rows=rows)


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has one centre, and no centre has one itself."""
    ends = links.select(F.col("hi").alias("node"), F.lit(2).alias("n")).unionByName(links.select(F.col("lo").alias("node"), F.lit(1).alias("n")).distinct())
    return ends.groupBy("node").agg(F.sum("n").alias("n")).where("n > 2").isEmpty()


def star_components(edges: DataFrame, rows: int | None = None) -> DataFrame:
    """node, component for every node of ``edges`` (src, dst) that is linked to another one.

    Ends when all links are stars; the number of rounds grows with the logarithm of the
    longest chain, not with its length. ``rows`` is a bound on the number of edges, if known.
    """
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
        .transform(materialize, rows=rows)
    )
    while not _are_stars(links):
        links = _stars(links, 2 * links.count())
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component: node, component."""
    return nodes.select("node").join(star_components(edges), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
