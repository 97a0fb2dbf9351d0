"""Graph analytics over the contact graph of addresses, as iterative
DataFrame jobs. Each iteration is a join plus an aggregation with map-side
combining; each round is written to the shared checkpoint folder, so a lost
executor only costs the current one, and rounds no longer read are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firewatch.plans.workspace import Rounds


def contact_edges(bronze: DataFrame, directed: bool) -> DataFrame:
    """Distinct (src, dst) address pairs of rows naming both ends."""
    pairs = bronze.filter(F.col("source_ip").isNotNull() & F.col("destination_ip").isNotNull()).select(
        F.col("source_ip").alias("src"), F.col("destination_ip").alias("dst")
    )
    if not directed:
        pairs = pairs.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return pairs.distinct()


def _vertices(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("v")).union(edges.select(F.col("dst").alias("v"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(v, component) of an undirected graph of (src, dst) edges: for each
    vertex the smallest vertex it is connected to, itself included.

    Every round joins each vertex to its least neighbour if that is smaller, and
    follows these links down to vertices that have none. Those stand for all that
    lead to them, and only edges between different ones are left for the next
    round. At least half of the vertices with edges go each time, the least of
    a component never does. A self-loop only names a vertex.
    """
    rounds = Rounds(edges.sparkSession, "components")
    edges, found = rounds.keep(edges.select("src", "dst")), None
    while found is None or not edges.isEmpty():
        both = edges.union(edges.select("dst", "src"))
        roots = _roots(rounds, both.groupBy(F.col("src").alias("v")).agg(F.least(F.col("src"), F.min("dst")).alias("label")))
        found = rounds.keep(roots if found is None else _relabelled(found, "label", roots))
        ends = _relabelled(_relabelled(edges, "src", roots), "dst", roots).filter(F.col("src") != F.col("dst"))
        edges = rounds.keep(ends.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    return found.select("v", F.col("label").alias("component"))


def _relabelled(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """``rows`` with the label of each vertex in ``column`` in its place, where it has another."""
    moved = labels.filter(F.col("label") != F.col("v")).select(F.col("v").alias(column), F.col("label").alias("_to"))
    return rows.join(moved, column, "left").withColumn(column, F.coalesce("_to", column)).select(*rows.columns)


def _roots(rounds: Rounds, labels: DataFrame) -> DataFrame:
    """Labels followed to their end; each step halves the way that is left."""
    labels = rounds.next(labels.select("v", "label", F.lit(True).alias("moved")))
    while not labels.filter("moved").isEmpty():
        ahead = labels.filter(F.col("label") != F.col("v")).select(F.col("v").alias("label"), F.col("label").alias("_to"))
        labels = rounds.next(labels.join(ahead, "label", "left").select(
            "v", F.coalesce("_to", "label").alias("label"), F.col("_to").isNotNull().alias("moved")))
    return labels.select("v", "label")


def connected_components(bronze: DataFrame) -> DataFrame:
    """Per address, ``component``: the smallest address (string order) in its
    connected component of the undirected contact graph."""
    return components(contact_edges(bronze, directed=False)).withColumnRenamed("v", "ip")


def host_rank(bronze: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """PageRank over distinct directed contacts (self-loops dropped), with the
    rank of vertices without out-edges spread evenly, so ranks sum to 1.

    Because that spread and the teleport term are both uniform, the ranks are
    proportional to the solution of x = 1 + d * P x (P the link matrix). That
    is iterated instead, then normalised: one join and one aggregation per
    round, and exact convergence after as many rounds as the longest path
    when the graph has no cycles. Ends when the largest relative change falls
    below ``tolerance``; each round shrinks it by ``damping`` at least.
    """
    rounds = Rounds(bronze.sparkSession, "host_rank")
    edges = rounds.keep(contact_edges(bronze, directed=True))
    links = edges.filter(F.col("src") != F.col("dst"))
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = rounds.keep(
        links.join(out_deg, "src").select("src", "dst", (F.lit(damping) / F.col("_deg")).alias("_w"))
    )
    x = rounds.next(_vertices(edges).select("v", F.lit(1.0).alias("x")))
    delta = 1.0
    while delta is not None and delta >= tolerance:
        pushed = (
            weighted.join(x.withColumnRenamed("v", "src"), "src")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.sum(F.col("x") * F.col("_w")).alias("_c"))
        )
        new = rounds.next(
            x.join(pushed, "v", "left")
            .select("v", (F.lit(1.0) + F.coalesce("_c", F.lit(0.0))).alias("x"), F.col("x").alias("_old"))
        )
        delta = new.agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x"))).first()[0]
        x = new.select("v", "x")
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("v").alias("ip"), (F.col("x") / F.lit(total)).alias("rank"))
