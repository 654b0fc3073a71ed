"""Exact Jaccard similarity join on word shingles, returning near-duplicate clusters instead of all matching pairs.

``jaccard_signatures`` determines which posting lists each text is indexed in and which it probes. Lists with the
same smallest probing node form a neighbourhood (``hood``), so every candidate pair shares one. Candidates are then
verified against their actual words, in bounded-size tiles that return only spanning edges:

1. Each neighbourhood is verified as one tile or, if large, in slices that all include its smallest probing node.
2. In a sliced neighbourhood, blocks of probing texts are compared with blocks of indexed texts, unless both are
   already in the same component. The cost of a large near-duplicate cluster is therefore linear in its size.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.arrays import (
    changes,
    union_components,
    lengths_to_offsets,
    offsets_to_run_ids,
    find_run_offsets,
    split_words,
)
from tabwright.llm.census import (
    BatchPartitioner,
    HashAggregator,
    get_batch_bytes,
    count_batches,
    checkpoint_partitioned,
)
from tabwright.llm.components import (
    connected_components,
    map_to_components,
    add_component_min,
    merge_components,
)
from tabwright.llm.frames import (
    NULL_ID_SENTINEL,
    WHITE_SPACE,
    column,
    digest,
    build_document_key,
    make_temp_column_name,
    select_keyed_texts,
    text_or_empty,
    left_join_results,
)
from tabwright.llm.jaccard_signatures import (
    CandidateFilter,
    SignatureAggregator,
    count_shingles,
    iter_shingle_words,
)
from tabwright.llm.scratch import ScratchStorage
from tabwright.operators.tasks import to_numpy
from tabwright.sources.workspace import checkpoint

_KEY_COLUMNS = ("doc_id", "digest")
_TEXTS_PER_BLOCK = 512
_DENSE_FRACTION = 1 / 32
_DENSE_COLUMNS = 1024


def _build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle id, text index) pairs. Shingles are dictionary-encoded, not hashed."""
    words = split_words(pc.ascii_lower(texts))
    row_ids = offsets_to_run_ids(
        lengths_to_offsets(count_shingles(words.bounds, width))
    )
    shingles = np.zeros(len(row_ids), np.int64)
    for next_words in iter_shingle_words(words.codes + 1, words.bounds, width):
        shingles, _ = pd.factorize(shingles * (len(words.vocabulary) + 1) + next_words)
    pairs = np.sort(shingles * len(texts) + row_ids)
    return np.divmod(pairs[changes(pairs)], len(texts))


def _count_intersections(
    shingles: np.ndarray, row_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the number of shingles shared by each pair of texts, as a strictly upper triangular matrix.

    Frequent shingles are counted by dense matrix multiplication, and rare ones by enumerating pairs.
    """
    intersections = np.zeros((n_texts, n_texts), np.int32)
    doc_freqs = np.diff(find_run_offsets(changes(shingles)))
    is_frequent = doc_freqs > max(n_texts * _DENSE_FRACTION, 2)
    columns = offsets_to_run_ids(lengths_to_offsets(doc_freqs[is_frequent]))
    frequent_rows = row_ids[is_frequent[shingles]]
    for start in range(0, is_frequent.sum(), _DENSE_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _DENSE_COLUMNS]))
        matrix = np.zeros((n_texts, _DENSE_COLUMNS), np.float32)
        matrix[frequent_rows[chunk], columns[chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int32)
    is_rare = ~is_frequent & (doc_freqs > 1)
    shingles, row_ids = shingles[is_rare[shingles]], row_ids[is_rare[shingles]]
    for lag in range(1, doc_freqs[is_rare].max(initial=0)):
        flat_indices = (row_ids[:-lag] * n_texts + row_ids[lag:])[
            shingles[:-lag] == shingles[lag:]
        ]
        np.add.at(intersections.ravel(), flat_indices, np.int32(1))
    return np.triu(intersections, 1)


def _find_spanning_edges(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return edges linking each text's ``name`` to the smallest one in its connected component within the tile."""
    tile = tile.sort_by("name")
    node_ids, (shingles, row_ids) = to_numpy(tile["name"]), _build_shingle_sets(
        tile["text"], width
    )
    sizes = np.bincount(row_ids, minlength=len(tile))
    intersections = _count_intersections(shingles, row_ids, len(tile))
    numerator, denominator = threshold.as_integer_ratio()
    labels = np.arange(len(tile))
    union_components(
        labels,
        *np.nonzero(
            intersections * np.int64(denominator + numerator)
            >= numerator * (sizes[:, None] + sizes)
        ),
    )
    is_non_root = node_ids != node_ids[labels]
    return pa.table({"a": node_ids[labels][is_non_root], "b": node_ids[is_non_root]})


class _JaccardJoin:
    """The stages of a single join. A ``node`` is a distinct text, and its ``load`` is the fraction of a block it uses.

    Distinct texts that cannot match any other are stored in ``loners`` instead. All texts are shuffled once into
    batches, and are shuffled again only for verification.
    """

    def __init__(
        self, scratch: ScratchStorage, texts: DataFrame, width: int, threshold: Fraction
    ):
        self.scratch = scratch
        self.width = width
        self.threshold = threshold
        self.batches = BatchPartitioner(scratch, texts, *_KEY_COLUMNS)
        self.texts = checkpoint_partitioned(
            self.batches.deal(texts).dropDuplicates(["batch", *_KEY_COLUMNS])
        )
        distinct_keys = scratch.store(
            self.texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        candidate_filter = CandidateFilter(width, threshold)
        flagged = self._take(
            candidate_filter, distinct_keys, candidate_filter.n_ranges(self.batches.n)
        )
        self.loners = flagged.where("NOT may_match")
        candidates = flagged.where("may_match")
        signatures = self._take(
            SignatureAggregator(width, threshold),
            candidates,
            count_batches(scratch, candidates, "n_bytes + 64L"),
        )
        self.nodes = scratch.store_numbered(signatures)
        self.members = self._neighbourhoods()

    def components(self) -> DataFrame:
        assigned_slice = F.array(F.pmod(F.xxhash64("node", "hood"), "n_slices"))
        slices = F.when(
            F.col("node") == F.col("hood"), F.expr("sequence(0, n_slices - 1)")
        ).otherwise(assigned_slice)
        tiles = self.members.select(
            "node", F.col("node").alias("name"), "hood", F.explode(slices).alias("tile")
        )
        components = connected_components(self.scratch, self._verify(tiles))
        sliced = self.members.where("n_slices > 1").withColumn("name", F.col("node"))
        if sliced.isEmpty():
            return components
        edges = self._verify(
            self._tiles_across(
                self.scratch.store(map_to_components(sliced, "name", components))
            )
        )
        return merge_components(self.scratch, components, edges)

    def _with_texts(self, df: DataFrame) -> DataFrame:
        return self.texts.join(self.batches.deal(df), ["batch", *_KEY_COLUMNS])

    def _take(
        self, aggregator: HashAggregator, keys: DataFrame, n_ranges: int
    ) -> DataFrame:
        texts = self._with_texts(keys.select(*_KEY_COLUMNS))
        return aggregator.run(
            self.scratch, texts, *_KEY_COLUMNS, settled=self.batches, n_ranges=n_ranges
        )

    def _neighbourhoods(self) -> DataFrame:
        store = self.scratch.store
        load = F.greatest(
            2 * F.col("n_bytes") / get_batch_bytes(self.scratch),
            F.lit(1 / _TEXTS_PER_BLOCK),
        )
        nodes = self.nodes.withColumn("load", F.least(load, F.lit(0.5)))
        probes, postings = (
            nodes.select(
                "node",
                "load",
                F.explode(role).alias("list"),
                F.lit(role == "probes").alias("probing"),
            )
            for role in ("probes", "posted")
        )
        posting_lists = store(probes.groupBy("list").agg(F.min("node").alias("hood")))
        role_aggs = F.max("probing").alias("is_prober"), (~F.min("probing")).alias(
            "is_posted"
        )
        members = store(
            probes.union(postings)
            .join(posting_lists, "list")
            .groupBy("hood", "node", "load")
            .agg(*role_aggs)
        )
        neighbourhoods = members.groupBy("hood").agg(
            F.ceil(F.sum("load")).alias("n_slices"), F.count("*").alias("size")
        )
        return store(
            members.join(store(neighbourhoods.where("size > 1").drop("size")), "hood")
        )

    def _tiles_across(self, members: DataFrame) -> DataFrame:
        """Pair blocks into tiles. A component that fills a block gets its own ``side``; smaller ones share side -1."""
        store = self.scratch.store
        loads = [
            F.sum(F.col("load") * F.col(f"is_{role}").cast("int")).alias(role)
            for role in ("prober", "posted")
        ]
        component_loads = members.groupBy("hood", "name").agg(*loads)
        component_loads = store(
            component_loads.withColumn(
                "side", F.expr("IF(greatest(prober, posted) >= 1, name, -1)")
            )
        )
        block_counts = [
            F.ceil(F.sum(role)).alias(role) for role in ("prober", "posted")
        ]
        sides = store(component_loads.groupBy("hood", "side").agg(*block_counts))
        members = members.join(
            component_loads.select("hood", "name", "side"), ["hood", "name"]
        ).join(sides, ["hood", "side"])

        def build_block_key(role: str, number: Column) -> Column:
            return F.struct(F.lit(role).alias("role"), "side", number.alias("number"))

        def enumerate_blocks(role: str) -> DataFrame:
            numbered = sides.where(f"{role} > 0").withColumn(
                "number", F.expr(f"explode(sequence(0, {role} - 1))")
            )
            return numbered.select(
                "hood", build_block_key(role, F.col("number")).alias(role)
            )

        def assign_block(role: str) -> Column:
            return F.when(
                F.col(f"is_{role}"),
                build_block_key(role, F.pmod(F.xxhash64("node"), role)),
            )

        pairs = (
            enumerate_blocks("prober")
            .join(enumerate_blocks("posted"), "hood")
            .where("prober.side != posted.side OR prober.side < 0")
        )
        block_pair = F.array("prober", "posted")
        tiles = store(
            pairs.select(
                "hood",
                F.xxhash64(block_pair).alias("tile"),
                F.explode(block_pair).alias("block"),
            )
        )
        assigned = members.withColumn(
            "block", F.explode(F.array(assign_block("prober"), assign_block("posted")))
        )
        return (
            assigned.join(tiles, ["hood", "block"])
            .select("node", "name", "hood", "tile")
            .distinct()
        )

    def _verify(self, tiles: DataFrame) -> DataFrame:
        width, threshold = self.width, self.threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            return _find_spanning_edges(tile, width, threshold)

        keyed_tiles = tiles.join(self.nodes.select("node", *_KEY_COLUMNS), "node")
        with_texts = self._with_texts(keyed_tiles).select(
            "hood", "tile", "name", "text"
        )
        return with_texts.groupBy("hood", "tile").applyInArrow(
            verify_tile, "a long, b long"
        )


def _groups(
    docs: DataFrame, id_col: str, text_col: str, width: int, threshold: float
) -> DataFrame:
    """Return each distinct text's ``n_shingles`` and the id and digest of the ``first`` document in its cluster."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = select_keyed_texts(docs, id_col, text_col).select(
        "doc_id", digest("text").alias("digest"), "text"
    )
    with ScratchStorage(docs.sparkSession) as scratch:
        join = _JaccardJoin(
            scratch, texts, width, Fraction(threshold).limit_denominator(10**6)
        )
        singleton_cols = (
            "digest",
            "n_shingles",
            F.struct("doc_id", "digest").alias("first"),
        )
        clusters = add_component_min(
            scratch,
            join.nodes.select("node", *singleton_cols),
            join.components(),
            "first",
        )
        clusters = clusters.select(
            "digest", "n_shingles", F.col("smallest").alias("first")
        )
        return checkpoint(clusters.union(join.loners.select(*singleton_cols)))


def cluster_by_jaccard(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in each connected component of similar documents.

    Each document is represented as a set of shingles of ``shingle_width`` words, after splitting on ASCII whitespace
    and lowercasing A to Z. A shorter text forms a single shingle. Two documents are similar if their Jaccard
    similarity is at least ``threshold``, compared using integer arithmetic so that exact ties match.

    A null or blank text has no shingles and is its own component. Repeated rows are duplicates of each other. A null
    id sorts last, and a component with only null ids has a null ``component_id``. Texts are never truncated, empty
    input produces empty output, and existing columns with the same names as the added ones are replaced.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        min_id = F.nullif(result["first"]["doc_id"], F.lit(NULL_ID_SENTINEL))
        row_id = column(id_col).cast("long")
        component_id = F.when(result["n_shingles"] > 0, min_id).otherwise(row_id)
        return {"n_shingles": result["n_shingles"], "component_id": component_id}

    clusters = _groups(docs, id_col, text_col, shingle_width, threshold)
    return left_join_results(
        docs, {"digest": digest(text_or_empty(text_col))}, clusters, build_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Keep one row with the smallest id per ``cluster_by_jaccard`` cluster, plus all rows with null or blank text."""
    clusters = _groups(docs, id_col, text_col, shingle_width, threshold)
    key_col = make_temp_column_name()
    representatives = clusters.where("n_shingles > 0 AND first.digest = digest").select(
        F.col("first").alias(key_col)
    )
    row_key = F.struct(
        build_document_key(id_col, text_col)["doc_id"].alias("doc_id"),
        digest(text_or_empty(text_col)).alias("digest"),
    )
    deduplicated = (
        docs.withColumn(key_col, row_key)
        .join(representatives, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return deduplicated.union(
        docs.where(~text_or_empty(text_col).rlike(f"[^{WHITE_SPACE}]"))
    )
