"""Remove lines that are near-duplicates of an earlier line anywhere in the corpus, using only built-in functions.

Lines are matched solely on the edit distance of their normalised text. ``line_crowds`` compares lines clustered by a
common passage, and ``line_candidates`` generates all other candidate pairs with no false negatives. The resulting
components are therefore identical to those of an all-pairs comparison.

A line may have thousands of variants, and lines in the same component need not be compared. Likely matches are
therefore verified first: each line against a representative of the lines sharing its prefix, suffix or a passage. Next
come the pairs within clusters, then each line's best candidate, and finally the pairs still in different components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.components import (
    connected_components,
    map_to_components,
    add_component_min,
    merge_components,
)
from tabwright.llm.frames import (
    DOCUMENT_KEY,
    column,
    digest,
    build_document_key,
    select_keyed_texts,
    prevent_inlining,
    bind_once,
    left_join_results,
)
from tabwright.llm.line_candidates import candidate_pairs
from tabwright.llm.line_crowds import (
    find_common_passages,
    assign_candidate_clusters,
    find_edges_within_clusters,
)
from tabwright.llm.line_distance import within_edit_distance
from tabwright.llm.scratch import ScratchStorage
from tabwright.sources.workspace import checkpoint

_END_CHARS = 24
# The distinct lines stay on disk during the whole search, and the default codec compresses text poorly.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def extract_normalised_words(line: Column) -> Column:
    """Split a line into lower-cased alphanumeric tokens. Joining them with single spaces gives the normalised line."""
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{M}\p{N}]+"), "")


def extract_normalised_lines(texts: DataFrame) -> DataFrame:
    """Return the location (``place``) and normalised text (``normal``) of each line that contains a word."""
    lines = texts.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "raw")
    )
    normalised = prevent_inlining(
        F.array_join(extract_normalised_words(F.col("raw")), " ")
    ).alias("normal")
    return lines.select(
        F.struct("doc_id", "line_no", "version").alias("place"), normalised
    ).filter("normal != ''")


class _LineMatcher:
    """Groups near-duplicate lines. A ``node`` is a distinct normalised line, and ``place`` is its first occurrence."""

    def __init__(self, scratch: ScratchStorage, lines: DataFrame):
        self.scratch, self.lines = scratch, lines

    def components(self) -> DataFrame:
        passages = find_common_passages(self.scratch, self.lines)
        blocked_lines = self._alike(passages)
        groups = components = connected_components(
            self.scratch, self._verified(self._paired_with_typical(blocked_lines))
        )
        if not passages.isEmpty():
            members = assign_candidate_clusters(
                self.scratch, passages, blocked_lines, components
            )
            edges = find_edges_within_clusters(
                self.scratch, self.lines.join(members, "node")
            )
            components = merge_components(self.scratch, components, edges)
            groups = members.select("node", F.col("crowd").alias("component"))
            groups = groups.union(components.join(members, "node", "left_anti"))
        grouped_lines = map_to_components(
            self.lines.withColumn("group", F.col("node")), "group", groups
        )
        candidates = candidate_pairs(
            self.scratch,
            grouped_lines.select("node", "group", "normal", "length", "allowed"),
        )
        endpoints = candidates.selectExpr(
            "explode(array(a, b)) AS node", "struct(n_hits, a, b) AS pair"
        )
        best_pairs = self.scratch.store(
            endpoints.groupBy("node")
            .agg(F.max("pair").alias("pair"))
            .select("pair.a", "pair.b")
        )
        components = self._extended(components, best_pairs)
        return self._extended(
            components, candidates.join(best_pairs, ["a", "b"], "left_anti")
        )

    def _alike(self, passages: DataFrame) -> DataFrame:
        """Return the lines that share each blocking key (``trait``), with their count as ``n_alike``.

        A line's blocking keys are its prefix, its suffix, and its most and least common passages.
        """
        affix_keys = (
            F.xxhash64(F.substring("normal", start, _END_CHARS))
            for start in (1, -_END_CHARS)
        )
        passage_keys = (
            agg_fn(F.struct("n_lines", "passage"))["passage"]
            for agg_fn in (F.min, F.max)
        )
        blocking_keys = self.lines.select("node", F.array(*affix_keys).alias("traits"))
        blocking_keys = blocking_keys.union(
            passages.groupBy("node").agg(F.array(*passage_keys))
        )
        blocking_keys = self.scratch.store(
            blocking_keys.selectExpr("node", "explode(array_distinct(traits)) AS trait")
        )
        shared_keys = self.scratch.store(
            blocking_keys.groupBy("trait")
            .agg(F.count("*").alias("n_alike"))
            .filter("n_alike > 1")
        )
        blocked_lines = blocking_keys.join(shared_keys, "trait").join(
            self.lines.select("node", "normal"), "node"
        )
        # In a block of two, both lines are equally representative, so their text is not needed.
        return self.scratch.store(
            blocked_lines.withColumn("normal", F.expr("if(n_alike > 2, normal, '')"))
        )

    def _paired_with_typical(self, blocked_lines: DataFrame) -> DataFrame:
        """Pair each line with its block's representative: the line closest to the block's majority word set.

        Two variants of a line differ by the edits of both, so an arbitrary representative would match far fewer lines.
        """
        words = F.array_distinct(F.split("normal", " "))
        word_groups = blocked_lines.select(
            "trait", "n_alike", F.explode(words).alias("word")
        ).groupBy("trait", "n_alike", "word")
        majority_words = (
            word_groups.count()
            .filter("2 * count > n_alike")
            .groupBy("trait")
            .agg(F.collect_list("word").alias("usual"))
        )
        word_distance = (
            F.size(words)
            + F.size("usual")
            - 2 * F.size(F.array_intersect(words, "usual"))
        )
        ranked = blocked_lines.join(
            self.scratch.store(majority_words), "trait", "left"
        ).withColumn("rank", F.struct(word_distance, "node"))
        representatives = self.scratch.store(
            ranked.groupBy("trait").agg(F.min("rank")["node"].alias("a"))
        )
        return (
            blocked_lines.join(representatives, "trait")
            .selectExpr("a", "node AS b")
            .filter("a != b")
        )

    def _extended(self, components: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify the ``pairs`` that span two components and merge the components of those that match."""
        for side in "ab":
            pairs = map_to_components(
                pairs.withColumn(f"group_{side}", F.col(side)),
                f"group_{side}",
                components,
            )
        edges = self._verified(pairs.filter("group_a != group_b")).selectExpr(
            "group_a AS a", "group_b AS b"
        )
        return merge_components(self.scratch, components, edges)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        pairs = self.scratch.store(pairs.distinct())
        paired_nodes = pairs.selectExpr("explode(array(a, b)) AS node").distinct()
        node_texts = self.scratch.store(
            self.lines.select("node", "normal", "allowed").join(
                paired_nodes, "node", "left_semi"
            )
        )
        text_pairs = pairs
        for side in "ab":
            text_pairs = text_pairs.join(
                node_texts.toDF(side, f"normal_{side}", f"allowed_{side}"), side
            )
        max_edits = F.greatest("allowed_a", "allowed_b")
        return text_pairs.filter(
            within_edit_distance(F.col("normal_a"), F.col("normal_b"), max_edits)
        ).select(*pairs.columns)


def _find_duplicate_lines(
    scratch: ScratchStorage, texts: DataFrame, similarity: float
) -> DataFrame:
    """Return each document's duplicate line numbers, excluding the first occurrence in each component."""
    occurrences = extract_normalised_lines(texts)
    length = F.length("normal")
    lines = occurrences.groupBy("normal").agg(
        F.min("place").alias("place"), F.count("*").alias("n")
    )
    max_edits = F.least(F.floor(length * (1 - similarity) + 1e-9), length - 1).cast(
        "int"
    )
    lines = scratch.store_numbered(
        lines.withColumns(
            {"line": digest("normal"), "length": length, "allowed": max_edits}
        )
    )
    components = _LineMatcher(scratch, lines).components()
    repeated_lines = add_component_min(scratch, lines, components, "place").filter(
        "n > 1 OR place != smallest"
    )
    occurrences = occurrences.select("place", digest("normal").alias("line"))
    duplicates = occurrences.join(
        scratch.store(repeated_lines.select("line", "smallest")), "line"
    ).filter("place != smallest")
    return (
        duplicates.select("place.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("line_no")).alias("lines"))
    )


def remove_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    min_similarity: float = 0.9,
) -> DataFrame:
    """Add ``removed_lines`` (zero-based duplicate line numbers) and ``kept_text`` (the remaining lines, unchanged).

    Two lines match if their normalised texts have an edit similarity (1 - distance / greater length) of at least
    ``min_similarity``. Each connected component keeps the line with the smallest document ID and then the smallest
    line number. Duplicates within a document are removed too.

    Lines without letters or digits are always kept. A null text stays null, and a text with every line removed becomes
    empty. Duplicate rows are treated as one document and get the same result; null IDs sort last. Texts and lines are
    never truncated, empty input gives empty output, and existing columns with the output names are replaced.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    with ScratchStorage(docs.sparkSession, _COMPRESSION_CONF) as scratch:
        texts = select_keyed_texts(docs, id_col, text_col)
        duplicates = checkpoint(_find_duplicate_lines(scratch, texts, min_similarity))

    def build_output_columns(result: Column) -> dict[str, Column]:
        def build_kept_text(lines: Column) -> Column:
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), result["lines"]
            )
            return F.array_join(
                F.transform(kept_indices, lambda index: lines[index]), "\n"
            )

        text = column(text_col).cast("string")
        return {
            "removed_lines": F.coalesce(result["lines"], F.array()),
            "kept_text": F.when(result.isNull(), text).otherwise(
                bind_once(F.split(text, "\n"), build_kept_text)
            ),
        }

    return left_join_results(
        docs, build_document_key(id_col, text_col), duplicates, build_output_columns
    )
