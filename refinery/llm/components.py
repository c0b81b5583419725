"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.storage import stored


def _toward_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Reconnect each node's neighbours to the smallest node among them and itself.

    With ``both_ways`` the larger neighbours move, otherwise the smaller ones
    and the node itself do. Minima are combined before the shuffle and joined
    back, so that a node with very many neighbours needs no task of its own.
    """
    around = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if both_ways:
        around = around.union(links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = around.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    moved = around.join(least, "node")
    if both_ways:
        moved = moved.where(F.col("near") > F.col("node")).select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("near").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.where(F.col("high") > F.col("low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node; the root is its component's smallest node.

    ``links`` has two columns of one orderable type, in any direction and with
    repeats; pairs with a NULL or of a node with itself link nothing. Nodes
    without a link do not appear. Each round halves the distance to the root
    or better, and its links are stored before the next.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        a.isNotNull() & b.isNotNull() & (a != b)
    )
    links = stored(links.distinct(), "links")
    while True:
        contracted = _toward_smallest(_toward_smallest(links, both_ways=True), both_ways=False)
        contracted = stored(contracted, "links")
        # Contraction ends at stars: every link then leads from a node to its root.
        if _same_links(links, contracted):
            return contracted.select(F.col("high").alias("node"), F.col("low").alias("root"))
        links = contracted


def _same_links(a: DataFrame, b: DataFrame) -> bool:
    digest = [F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))"), F.sum(F.expr("xxhash64(low, high) >> 24"))]
    return a.agg(*digest).first() == b.agg(*digest).first()
