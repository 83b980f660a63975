"""Connected components and PageRank on undirected graphs given as edge tables.

An edge table has one row per edge, in either direction, between the nodes ``source`` and ``target``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallygrid.operators.skew import join_lookup
from tallygrid.scratch import checkpoint, materialize

# Nodes with more edges than this are salted across multiple join keys.
EDGES_PER_SHARD = 10_000
_ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    forward = struct("source", "target")
    backward = struct(col("target").alias("source"), col("source").alias("target"))
    other_cols = [
        column for column in edges.columns if column not in ("source", "target")
    ]
    return edges.select(inline(array(forward, backward)), *other_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in ``edges`` with its ``component``, identified by one of its member nodes.

    Each iteration merges every node into the member of its neighbourhood with the lowest hash, then
    repeats on the contracted graph until no edges remain. Every iteration removes a constant fraction
    of the nodes, so even a long chain converges in O(log n) iterations (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    mappings: list[DataFrame] = []
    edges = edges.select("source", "target")
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_choose_representatives(edges, seed=len(mappings)), "leaders")
        )
        edges = checkpoint(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = join_lookup(
            mapping, labels.toDF("leader", "final"), ["leader"]
        ).select("node", coalesce("final", "leader").alias("leader"))
    return labels.toDF("node", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    source, target = (
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("source", "target")
    )
    return (
        symmetrize_edges(edges)
        .groupBy(col("source").alias("node"))
        .agg(F.min(least(source, target))["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for key in ("source", "target"):
        edges = (
            join_lookup(edges, mapping.toDF(key, "leader"), [key])
            .withColumn(key, col("leader"))
            .drop("leader")
        )
    return (
        edges.where(col("source") != col("target"))
        .select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return one row per ``node`` in ``edges`` with its degree (``neighbours``) and weighted PageRank ``score``.

    ``edges`` must have a positive ``weight`` column. Scores start uniform and always sum to 1. To avoid
    skew, the edges of a high-degree node are salted into shards and its score is replicated to each shard.
    """
    directed_edges = symmetrize_edges(edges)
    degrees = directed_edges.groupBy("source").agg(
        count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    nodes = materialize(degrees, "nodes")
    uniform_score = 1 / max(nodes.count(), 1)
    num_shards = ceil(col("neighbours") / links_per_shard)
    transitions = join_lookup(directed_edges, nodes, ["source"]).select(
        "source",
        pmod(xxhash64("target"), num_shards).alias("shard"),
        "target",
        (col("weight") / col("strength")).alias("share"),
    )
    transitions = materialize(transitions, "link-shares")

    scores = nodes.select("source", "neighbours", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        incoming_score = F.sum(col("score") * col("share"))
        scores = (
            scores.withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
            .join(transitions, ["source", "shard"])
            .groupBy("target")
            .agg(count("*"), (1 - damping) * uniform_score + damping * incoming_score)
            .toDF("source", "neighbours", "score")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = checkpoint(scores)
    return scores.withColumnRenamed("source", "node")
