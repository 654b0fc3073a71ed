"""Cluster lines that share a passage and find near-duplicate edges in each cluster, using only built-in functions.

The segment join cannot prune such lines: it emits every pair, once per possible alignment. Here each pair is compared
once, in the task that joins its lines, and only matches are kept. The running time is still quadratic in the number of
unconnected lines in a cluster, but the pairs are neither materialised nor shuffled.

Cluster assignment affects only performance, since the segment join handles all cross-cluster pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.components import map_to_components
from tabwright.llm.frames import prevent_inlining
from tabwright.llm.line_candidates import to_single_byte_chars
from tabwright.llm.line_distance import within_edit_distance
from tabwright.llm.scratch import ScratchStorage
from tabwright.session import get_shuffle_partitions

_PASSAGE_WORDS = 10
_MIN_CLUSTER_SIZE = 16
_LINES_PER_TILE = 64
_N_CHAR_CLASSES = 16


def find_common_passages(scratch: ScratchStorage, lines: DataFrame) -> DataFrame:
    """Return ``node``, ``passage`` (a negative hash) and ``n_lines`` for passages shared by many lines.

    Only shingles whose first word has the minimum hash are used, so all lines sample the same few from a shared text.
    """
    word_hashes = [f"hash(words[at + {n}])" for n in range(_PASSAGE_WORDS)]
    shingles = lines.select(
        "node", prevent_inlining(F.split("normal", " ")).alias("words")
    ).filter(f"size(words) >= {_PASSAGE_WORDS}")
    shingles = shingles.selectExpr(
        "*", f"explode(sequence(0, size(words) - {_PASSAGE_WORDS})) AS at"
    )
    shingles = shingles.filter(
        " AND ".join(
            f"{word_hashes[0]} <= {word_hash}" for word_hash in word_hashes[1:]
        )
    )
    line_passages = scratch.store(
        shingles.selectExpr(
            "node", f"xxhash64({', '.join(word_hashes)}) | shiftleft(1L, 63) AS passage"
        )
    )
    frequent_passages = scratch.store(
        line_passages.groupBy("passage").count().filter(f"count >= {_MIN_CLUSTER_SIZE}")
    )
    line_passages = scratch.store(
        line_passages.join(frequent_passages, "passage", "left_semi").distinct()
    )
    line_counts = (
        line_passages.groupBy("passage")
        .agg(F.count("*").alias("n_lines"))
        .filter(f"n_lines >= {_MIN_CLUSTER_SIZE}")
    )
    return line_passages.join(scratch.store(line_counts), "passage")


def assign_candidate_clusters(
    scratch: ScratchStorage,
    passages: DataFrame,
    blocked_lines: DataFrame,
    components: DataFrame,
) -> DataFrame:
    """Return ``node``, ``group`` and ``crowd`` (the cluster ID) for every line whose group is assigned to a cluster.

    A passage maps to the cluster of the group containing the majority of its lines, or otherwise forms its own cluster.
    A blocking key (``trait``, shared by ``n_alike`` lines) may be short, so it counts only if there is a majority
    group. Each group is assigned as a whole to the cluster in which it co-occurs with the most lines.
    """
    frequent_keys = blocked_lines.filter(f"n_alike >= {_MIN_CLUSTER_SIZE}").selectExpr(
        "node", "trait", "n_alike", "false"
    )
    group_passages = passages.selectExpr(
        "node AS group", "passage", "n_lines", "true AS is_long"
    ).union(frequent_keys)
    group_passages = scratch.store(
        map_to_components(group_passages, "group", components)
        .groupBy(*group_passages.columns)
        .count()
    )
    majority_groups = group_passages.filter("2 * count > n_lines").selectExpr(
        "passage", "is_long", "group AS owner"
    )
    votes = group_passages.join(majority_groups, ["passage", "is_long"], "left").filter(
        "is_long OR owner IS NOT NULL"
    )
    votes = votes.groupBy("group", F.coalesce("owner", "passage").alias("crowd"))
    votes = votes.agg(F.expr("sum(DOUBLE(count) * n_lines) AS n_met"))
    assignments = scratch.store(
        votes.groupBy("group").agg(F.expr("max(struct(n_met, crowd)).crowd AS crowd"))
    )
    members = assignments.join(
        components.withColumnRenamed("component", "group"), "group"
    )
    singletons = assignments.withColumn("node", F.col("group")).join(
        components, "node", "left_anti"
    )
    return scratch.store(members.unionByName(singletons))


def _count_char_classes(chars: Column) -> Column:
    """Return a histogram of single-byte characters, bucketed by byte value modulo ``_N_CHAR_CLASSES``."""
    char_classes = (
        "".join(rf"\x{byte:02X}" for byte in range(n, 256, _N_CHAR_CLASSES))
        for n in range(_N_CHAR_CLASSES)
    )
    return F.array(
        *(
            F.regexp_count(chars, F.lit(f"[{char_class}]"))
            for char_class in char_classes
        )
    )


def find_edges_within_clusters(
    scratch: ScratchStorage, members: DataFrame
) -> DataFrame:
    """Return groups ``a`` and ``b`` for each pair of lines in a cluster within the longer line's ``allowed`` edits.

    A cluster's pairs are partitioned over a square grid of tiles. Lines in the group whose ID is the cluster ID are not
    compared with each other.
    """
    chars = prevent_inlining(
        F.decode(to_single_byte_chars(F.col("normal"), F.col("length")), "ISO-8859-1")
    )
    members = members.withColumn("chars", chars).withColumn(
        "counts", _count_char_classes(F.col("chars"))
    )
    fields = ["node", "group", "normal", "length", "allowed", "counts"]
    members = scratch.store(members.select("crowd", *fields))
    slice_counts = members.groupBy("crowd").agg(
        F.expr(f"ceil(sqrt(count(*) / {_LINES_PER_TILE})) AS n_slices")
    )
    members = members.join(scratch.store(slice_counts), "crowd")
    tile_keys = ["crowd", "slice_a", "slice_b"]

    def replicate_to_tiles(lines: DataFrame, side: str, other_side: str) -> DataFrame:
        slices = (
            f"pmod(xxhash64(node), n_slices) slice_{side}",
            f"explode(sequence(0, n_slices - 1)) slice_{other_side}",
        )
        lines = lines.selectExpr(
            "crowd", *slices, *(f"{name} AS {name}_{side}" for name in fields)
        )
        return lines.repartition(get_shuffle_partitions(scratch.spark), *tile_keys)

    pairs = replicate_to_tiles(members.filter("group != crowd"), "a", "b").join(
        replicate_to_tiles(members, "b", "a").hint("merge"), tile_keys
    )
    max_edits = F.greatest("allowed_a", "allowed_b")
    length_diff = F.abs(F.col("length_a") - F.col("length_b"))
    is_candidate = F.expr(
        "group_a != group_b AND (node_a < node_b OR group_b = crowd)"
    ) & (length_diff <= max_edits)
    # An edit changes either two counts, or one count and the length, by one each.
    n_changes = length_diff + F.expr(
        " + ".join(
            f"abs(counts_a[{n}] - counts_b[{n}])" for n in range(_N_CHAR_CLASSES)
        )
    )
    is_match = F.when(
        is_candidate & (n_changes <= 2 * max_edits),
        within_edit_distance(F.col("normal_a"), F.col("normal_b"), max_edits),
    )
    return pairs.filter(is_match).selectExpr("group_a AS a", "group_b AS b")
