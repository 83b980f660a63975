"""An exact n-gram Jaccard self-join using a token-group matrix.

A document's tokens are its distinct word shingles. Similar documents are partitioned into groups of
bounded size, and each group stores the union of its members' tokens as its row of the matrix (Li, Yu
and Koudas, "LES3: learning-based exact set similarity search", 2021). A query's overlap with the union
is an upper bound on its overlap with any member, so members are only checked when that bound reaches
the threshold. Only groups that share a probe (a blocking key) are compared; see
:mod:`tallygrid.llm.token_sets`. Links are merged within the task that finds them, so document pairs
are never emitted.

A very large cluster of near-duplicates would still span many groups that are all candidates for each
other. To avoid this, each member is first compared with the least edited text that shares one of its
hot probes. Members that match the same such *centre* are grouped together. They are already
connected, so their groups are only compared with groups that do not share that centre.
"""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    to_json,
    xxhash64,
)

from tallygrid.functions.numeric import zero_if_null
from tallygrid.llm.corpus import (
    Columns,
    rows_to_columns,
    map_batches,
    read_corpus_table,
    stage,
    text_key,
)
from tallygrid.llm.token_groups import GROUP_FIELDS, TokenGroup
from tallygrid.llm.token_sets import Profiler, meets_jaccard_threshold
from tallygrid.operators.graph import connected_components
from tallygrid.operators.skew import broadcast_if_small, join_lookup
from tallygrid.session import get_shuffle_partitions

_GROUP_SCHEMA = f"centre binary, group struct<{GROUP_FIELDS}>, probes array<long>"
_LINK_SCHEMA = "signature binary, leader binary, partners long"


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text with fewer words than a shingle
    counts as one shingle; a null text, or one without words, has no shingles and never matches.
    Shingles are compared by 64-bit hash. The group size limits affect task sizing but never the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    group_members: int = 1024
    group_tokens: int = 1 << 18

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def components(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) per row.

        ``component_id`` is null only if every id in the component is null. Duplicate rows link like any
        other copies. With ``count_links``, ``n_links`` is the number of other rows that each row matches.
        Counting requires comparing all candidate groups, even those already known to be connected.
        """
        classified = self._classify(docs, count_links)
        labeled = classified.withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
        count_columns = (
            [zero_if_null("n_links").alias("n_links")] if count_links else []
        )
        return labeled.select("doc_id", "n_shingles", "component_id", *count_columns)

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id (nulls last) in each component, preserving all columns.

        Ties are broken by text digest and then by row hash. Rows without words are always kept.
        """
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
        linked = self._classify(docs, count_links=False).where("component IS NOT NULL")
        linked = stage(linked.select("component", "doc_id", "key"), "linked-rows")
        representatives = linked.groupBy("component").agg(
            F.min(sort_key).alias("winner")
        )
        keep_flags = join_lookup(linked, representatives, ["component"]).groupBy(
            "doc_id", "key"
        )
        keep_flags = keep_flags.agg(
            bool_or(sort_key == col("winner")).alias("wins"), count("*").alias("n_rows")
        )
        keep_flags = stage(keep_flags, "duplicate-rulings")

        keyed_docs = docs.select(
            struct("*").alias("row"),
            col("doc_id").cast("long"),
            text_key().alias("key"),
        )
        flagged_docs = join_lookup(
            keyed_docs,
            broadcast_if_small(keep_flags, keep_flags.count()),
            ["doc_id", "key"],
            nulls_match=True,
        )
        deduplicated = flagged_docs.where("wins IS NULL OR wins AND n_rows = 1").select(
            "row"
        )
        if not keep_flags.where("wins AND n_rows > 1").isEmpty():
            tied = flagged_docs.where("wins AND n_rows > 1").groupBy("key")
            deduplicated = deduplicated.union(
                tied.agg(min_by("row", xxhash64(to_json("row"))).alias("row")).select(
                    "row"
                )
            )
        return deduplicated.select("row.*")

    def _classify(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Return every row with its text ``key`` and, for linked rows, its ``component`` and ``component_id``."""
        profiles = stage(Profiler(**asdict(self)).profiles(docs), "token-sets")
        members = profiles.where(col("signature").isNotNull())
        centres = stage(self._centres(members.where(lit(not count_links))), "centres")
        links = stage(
            self._links(stage(self._groups(members, centres), "token-groups")), "links"
        )
        edges = (
            links.drop("partners")
            .union(centres)
            .toDF("source", "target")
            .where("source != target")
        )

        cliques = profiles.where("n_shingles > 0").groupBy(
            "clique", coalesce("signature", "key").alias("signature")
        )
        cliques = cliques.agg(
            F.sum(size("doc_ids")).alias("n_rows"),
            F.min(array_min("doc_ids")).alias("first_id"),
        )
        if count_links:
            neighbor_counts = links.groupBy("signature").agg(
                F.sum("partners").alias("partners")
            )
            n_links = col("n_rows") - 1 + zero_if_null("partners")
            cliques = join_lookup(cliques, neighbor_counts, ["signature"]).withColumn(
                "n_links", n_links
            )
        linked = join_lookup(
            cliques,
            connected_components(edges).toDF("signature", "component"),
            ["signature"],
        )
        linked = linked.where("n_rows > 1 OR component IS NOT NULL")
        linked = stage(
            linked.withColumn("component", coalesce("component", "clique")),
            "components",
        )
        component_ids = linked.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )

        doc_rows = profiles.select(
            explode("doc_ids").alias("doc_id"), "n_shingles", "key", "clique"
        )
        return join_lookup(
            doc_rows, join_lookup(linked, component_ids, ["component"]), ["clique"]
        )

    def _centres(self, members: DataFrame) -> DataFrame:
        """Return ``signature`` and ``centre`` for each member that is, or matches, the centre of its hot probes."""
        hot_members = members.where(size("hot_probes") > 0).dropDuplicates(
            ["signature"]
        )
        candidates = hot_members.select(
            explode("hot_probes").alias("probe"),
            struct("n_edits", "signature").alias("bid"),
        )
        best_by_probe = candidates.groupBy("probe").agg(F.min("bid").alias("best"))
        assignments = (
            join_lookup(candidates, best_by_probe, ["probe"])
            .groupBy("bid.signature")
            .agg(F.min("best")["signature"].alias("centre"))
        )
        token_sets = hot_members.select(
            "signature", struct("n_shingles", "tokens").alias("own")
        )
        pairs = join_lookup(
            assignments.join(token_sets, "signature"),
            token_sets.toDF("centre", "other"),
            ["centre"],
        )
        return map_batches(pairs, self._try_centres, "signature binary, centre binary")

    def _groups(self, members: DataFrame, centres: DataFrame) -> DataFrame:
        """Split each family of similar texts into groups of bounded size and build their token-group matrix rows."""
        members = join_lookup(
            members, broadcast_if_small(centres, centres.count()), ["signature"]
        )
        load_factor = greatest(
            count("*") / self.group_members, F.sum("n_shingles") / self.group_tokens
        )
        group_keys = ["family", "centre"]
        token_columns = ["n_shingles", "tokens", "probes"]
        families = (
            members.select(*group_keys, "signature", "n_shingles")
            .distinct()
            .groupBy(*group_keys)
        )
        oversized = stage(
            families.agg(ceil(load_factor).alias("n_groups")).where("n_groups > 1"),
            "crowded-families",
        )

        members = members.groupBy(*group_keys, "signature").agg(
            F.sum(size("doc_ids")).alias("copies"),
            *(first(name).alias(name) for name in token_columns),
        )
        salt = pmod(xxhash64("signature"), coalesce("n_groups", lit(1)))
        grouped = join_lookup(
            members,
            broadcast_if_small(oversized, oversized.count()),
            group_keys,
            nulls_match=True,
        ).groupBy(*group_keys, salt)
        grouped = grouped.agg(
            collect_list(struct("signature", "copies", *token_columns)).alias("members")
        )
        token_groups = map_batches(
            grouped.select("centre", "members"), _build_groups, _GROUP_SCHEMA
        )
        return token_groups.withColumn("group_id", monotonically_increasing_id())

    def _links(self, groups: DataFrame) -> DataFrame:
        """Return, per group pair and linked member, a connected ``leader`` and the number of rows matched in that pair."""
        groups_by_id = groups.select("group_id", "group")
        pairs = _find_candidate_pairs(groups)
        for side in ("left", "right"):
            pairs = join_lookup(
                pairs, groups_by_id.toDF(f"{side}_id", side), [f"{side}_id"], "inner"
            )
        self_pairs = groups.where(
            "centre IS NULL AND size(group.signatures) > 1"
        ).select("group", lit(None))
        all_pairs = pairs.select("left", "right").union(
            self_pairs.repartition(get_shuffle_partitions(groups.sparkSession))
        )
        return map_batches(all_pairs, self._link_groups, _LINK_SCHEMA)

    def _try_centres(self, pairs: pa.RecordBatch) -> Columns:
        def matches_centre(
            signature: bytes, centre: bytes, own: dict, other: dict
        ) -> bool:
            tokens = (np.frombuffer(side["tokens"], np.uint64) for side in (own, other))
            n_shared = len(np.intersect1d(*tokens, assume_unique=True))
            return signature == centre or meets_jaccard_threshold(
                self.min_percent, n_shared, own["n_shingles"], other["n_shingles"]
            )

        matched = [
            (pair["signature"], pair["centre"])
            for pair in pairs.to_pylist()
            if matches_centre(**pair)
        ]
        return rows_to_columns(matched, "signature", "centre")

    def _link_groups(self, pairs: pa.RecordBatch) -> Columns:
        links = []
        for left_row, right_row in zip(pairs["left"], pairs["right"]):
            left = TokenGroup.from_row(left_row.as_py())
            right = (
                TokenGroup.from_row(right_row.as_py()) if right_row.is_valid else left
            )
            links += left.linked_members(right, self.min_percent)
        return rows_to_columns(links, "signature", "leader", "partners")


def _build_groups(batch: pa.RecordBatch) -> Columns:
    groups, group_probes = [], []
    for members in batch["members"]:
        *fields, probes = zip(*(member.values() for member in members.as_py()))
        groups.append(TokenGroup.of(*fields).to_row())
        group_probes.append(np.unique(np.frombuffer(b"".join(probes), np.int64)))
    return {"centre": batch["centre"], "group": groups, "probes": group_probes}


def _find_candidate_pairs(groups: DataFrame) -> DataFrame:
    """Return pairs of distinct groups that share a probe, without ever generating pairs that have the same centre."""
    cluster_key = coalesce("centre", col("group_id").cast("string").cast("binary"))
    probes = groups.select(
        explode("probes").alias("probe"),
        cluster_key.alias("camp"),
        col("group_id").alias("right_id"),
    )
    probe_clusters = probes.select("probe", "camp").distinct()
    cross_cluster = (
        probes.toDF("probe", "own_camp", "left_id")
        .join(probe_clusters, "probe")
        .where("own_camp < camp")
    )
    return (
        cross_cluster.join(probes, ["probe", "camp"])
        .select("left_id", "right_id")
        .distinct()
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents into connected components at 90% Jaccard similarity on three-word shingles."""
    return JaccardJoin(shingle_words=3, min_percent=90).components(
        read_corpus_table(spark, data_dir)
    )
