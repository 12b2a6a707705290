"""The also-bought graph: connected components and PageRank as Spark jobs.

Both are iterative: every round is a join of the edge list with the current
node values and a grouped aggregate. Each round's values are written to the
shared folder, so lineage stays short and a lost executor repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.staging import metadata_number
from ..session import stored

# The list under the key, whatever else the dictionary holds; product ids have no brackets or quotes.
ALSO_BOUGHT = r"""['"]also_bought['"]\s*:\s*\[([^\]]*)\]"""


def latest_product_records(products: DataFrame) -> DataFrame:
    """Per non-NULL asin, the record of the greatest batch, then metadataid."""
    rec = F.struct(F.col("batch_id"), metadata_number(F.col("metadataid")).alias("m"),
                   F.col("related").alias("related"))
    return (products.filter(F.col("asin").isNotNull()).groupBy("asin")
            .agg(F.max(rec).alias("_r")).select("asin", F.col("_r.related").alias("related")))


def also_bought_edges(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Directed edges asin -> listed asin (distinct, no self-edges) and all nodes."""
    latest = latest_product_records(products)
    listed = F.regexp_extract_all(F.regexp_extract("related", ALSO_BOUGHT, 1), F.lit(r"""['"]([^'"]+)['"]"""), F.lit(1))
    edges = (latest.select(F.col("asin").alias("src"),
                           F.explode(listed).alias("dst"))
             .filter(F.col("src") != F.col("dst")).distinct())
    nodes = (latest.select(F.col("asin").alias("node"))
             .union(edges.select(F.col("dst").alias("node"))).distinct())
    return edges, nodes


def component_labels(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (src, dst) with the smallest node of its component.

    Each round hooks every node to its smallest neighbour, follows those hooks
    to their roots and replaces the nodes of each edge by their roots. Edges
    inside a tree vanish, so the edge list shrinks by a constant factor a round
    and the number of rounds grows with the logarithm of the component size.
    The loop ends when no edge is left, never before. An edge to a node's own
    hook is dropped before the second join, so the leaves of a hub don't meet in
    one task. NULL ends and self-edges are ignored; a node must have an edge to
    another one to be labelled.
    """
    left = stored(edges.select("src", "dst").filter(F.col("src") != F.col("dst")), "edges")
    steps = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        hooks = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("root"))
        roots = _to_roots(stored(hooks.select("node", F.least("node", "root").alias("root")), "hooks"))
        steps.append(roots)
        near = (left.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
                .join(roots, "node").filter(F.col("root") != F.col("other"))
                .select(F.col("root").alias("src"), F.col("other").alias("node")))
        left = stored(near.join(roots, "node").select("src", F.col("root").alias("dst"))
                      .filter(F.col("src") != F.col("dst")).distinct(), "edges")
    if not steps:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    labels = steps.pop().withColumnRenamed("root", "label")
    while steps:   # a later round only knows the roots of the one before it
        later = labels.withColumnRenamed("node", "root")
        labels = (steps.pop().join(later, "root", "left")
                  .select("node", F.coalesce("label", "root").alias("label")))
    return labels


def _to_roots(hooks: DataFrame) -> DataFrame:
    """Follow (node, root) pointers until each one names a root.

    A written round takes two jumps, which makes pointers four times as long.
    """
    def jump(pointers: DataFrame) -> DataFrame:
        above = pointers.filter("node != root").select(F.col("node").alias("root"), F.col("root").alias("higher"))
        return (pointers.join(above, "root", "left")
                .select("node", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved")))

    while True:
        once = jump(hooks)
        hooks = stored(jump(once.select("node", "root")), "hooks")
        if hooks.filter("moved").isEmpty():
            return hooks.select("node", "root")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node: the smallest node of its component and the component's size."""
    labels = (nodes.select("node").join(component_labels(edges), "node", "left")
              .select(F.col("node").alias("asin"), F.coalesce("label", "node").alias("component_id")))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("asin", "component_id", "component_size")


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-5) -> DataFrame:
    """PageRank with dangling mass spread evenly; ranks sum to 1.

    Stops once no node's rank changed by more than the share ``tol`` of itself
    in a round. Changes shrink by the damping factor each round while a rank
    never falls below ``(1 - damping) / n``, so the loop ends at any size.
    """
    n = nodes.count()
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = stored(edges.join(out, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")), "links")
    ranks = stored(nodes.join(out.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
                   .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"),
                           F.lit(1.0 / max(n, 1)).alias("rank")), "ranks")
    change = 1.0
    while n and change > tol:
        loose = ranks.filter("dangling").agg(F.sum("rank")).first()[0] or 0.0
        flow = (weighted.join(ranks, weighted.src == ranks.node)
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("w")).alias("inflow")))
        base = (1.0 - damping) / n + damping * loose / n
        moved = stored(ranks.withColumnRenamed("rank", "old").join(flow, "node", "left")
                       .select("node", "dangling", "old",
                               (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank")), "ranks")
        change = moved.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))).first()[0]
        ranks = moved.drop("old")
    return ranks.select(F.col("node").alias("asin"), "rank")
