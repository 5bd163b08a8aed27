"""Connected components and PageRank as iterative joins, with each step saved to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.numbers import sum_columns, total
from editpulse.operators.joins import SkewJoiner, lookup_join
from editpulse.storage.scratch import checkpoint, materialize

# Size of a row holding a node id and one numeric value.
_NODE_BYTES = 24


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum id in its ``component``, given edges as integer pairs.

    The minimum nodes themselves are omitted. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so the number of
    iterations is logarithmic rather than linear in the path length.
    """
    # Materialize each step as a table so Spark knows its actual size. A checkpoint inherits a size
    # estimate, which every self-join squares until planning takes longer than execution.
    links = materialize(_canonicalize_links(edges))
    while True:
        node_count, unconverged_count = _get_convergence_counts(links)
        if not unconverged_count:
            return links.toDF("node", "component")
        large_star_links = materialize(_large_star(links, node_count))
        links = materialize(_small_star(large_star_links, node_count))


def _canonicalize_links(pairs: DataFrame) -> DataFrame:
    """Orient links so that ``node`` > ``other``, dropping self-loops and duplicates."""
    ordered = pairs.select(F.greatest(*pairs.columns), F.least(*pairs.columns))
    return ordered.toDF("node", "other").filter("node != other").distinct()


def _symmetrize_links(links: DataFrame) -> DataFrame:
    return links.union(links.select("other", "node"))


def _get_convergence_counts(links: DataFrame) -> tuple[int, int]:
    """Count all nodes, and those that are neither the centre nor a leaf of a star."""
    is_unconverged = F.expr("min(other) < node AND count(*) > 1 AS unsettled")
    nodes = _symmetrize_links(links).groupBy("node").agg(is_unconverged)
    return tuple(nodes.agg(F.count("*"), F.count_if("unsettled")).first())


def _with_min_neighbour(links: DataFrame, node_count: int) -> DataFrame:
    min_neighbours = links.groupBy("node").agg(
        F.least(F.min("other"), "node").alias("least")
    )
    return lookup_join(
        links,
        min_neighbours,
        ["node"],
        spread_by=["other"],
        lookup_bytes=node_count * _NODE_BYTES,
    )


def _large_star(links: DataFrame, node_count: int) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_links(links), node_count)
    return _canonicalize_links(
        neighbours.filter("other > node").select("other", "least")
    )


def _small_star(links: DataFrame, node_count: int) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = _with_min_neighbour(links, node_count)
    return _canonicalize_links(
        smaller_neighbours.select(F.explode(F.array("node", "other")), "least")
    )


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute each distinct ``node``'s ``score`` from ``source``, ``target``, ``weight`` links.

    A dangling node distributes its score uniformly to all nodes. Scores sum to 1, so the uniform
    share comes from the mass not propagated along links: one scalar per iteration, with no join.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", F.lit(None).cast("double"))

    node_bytes = node_count * _NODE_BYTES
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup_join(
        links, out_weights, ["source"], spread_by=["target"], lookup_bytes=node_bytes
    ).selectExpr("source AS node", "target", f"{damping}D * weight / outgoing AS share")
    joiner = SkewJoiner(
        checkpoint(transitions), ["node"], spread_by=["target"], reused=True
    )

    incoming_scores = nodes.selectExpr("node", "0D AS received").limit(0)
    score = F.lit(1 / node_count)
    try:
        for _ in range(iterations):
            contributions = joiner.join(incoming_scores, "left", node_bytes).select(
                F.col("target").alias("node"),
                (F.col("share") * score).alias("received"),
            )
            incoming_scores = checkpoint(
                contributions.groupBy("node").agg(*sum_columns("received"))
            )
            uniform_share = incoming_scores.agg(
                (1 - total("received")) / node_count
            ).scalar()
            score = F.zeroifnull("received") + uniform_share
    finally:
        joiner.release()
    return nodes.join(incoming_scores, "node", "left").select(
        "node", score.alias("score")
    )
