"""Candidate generation for an edit-distance join of lines, using built-in functions and with no false negatives.

A line that allows k edits is split into k + 1 segments. Treated as a ring, it has an unedited segment such that the
next j segments contain at most j edits, for every j (Qin and Xiao, "Pigeonring", 2018). The longer line's segments are
therefore looked up at every position of the shorter line reachable within k edits, and a hit is kept if the following
text is also similar. If the preceding segment matches too, it is a hit itself, so only the first segment of a shared
passage is counted.

Segments and positions are never shuffled. Line excerpts are partitioned into tiles by line length and by offset from
the line's midpoint, and are exploded only after the shuffle. Spurious hits grow quadratically with the number of lines
of a given length, so characters are packed into longs, where a few bitwise operations can filter those hits out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.llm.frames import prevent_inlining
from tabwright.llm.scratch import ScratchStorage
from tabwright.operators.reshape import aggregate
from tabwright.session import get_max_group_rows, setting, get_shuffle_partitions
from tabwright.sources.workspace import create_local_dataframe

_LENGTH_BAND_EXPR = "INT(log(1.1, length))"
_MAX_SEGMENT_WIDTH = 16
_MIN_BLOCK_WIDTH = 32
_N_NEXT_SEGMENTS = 4
_PREVIOUS_CHUNK_COLUMNS = ["previous_0", "previous_1"]
_NEXT_CHUNK_COLUMNS = [f"following_{n}" for n in range(_N_NEXT_SEGMENTS)]
# A chunk is the part of a segment that fits into a long.
_CHUNK_WIDTH_EXPR = "least(width, 8)"
# Tile capacity, as multiples of the maximum rows per group. The segment limit bounds memory use, and the line limit
# bounds the hits for a frequent segment.
_SEGMENTS_PER_ROW = 24
_LINES_PER_ROW = 2
# Excerpts are several times larger than their lines, so each pass shuffles only this fraction of the text, subject to
# a minimum pass size.
_PASS_SHARE = 0.1
_LEAST_PASS_PIECES = 3_000_000


@contextmanager
def _copartitioned_join_conf(spark: SparkSession) -> Iterator[None]:
    """Let a join reuse a partitioning on a subset of its join keys instead of reshuffling on all of them.

    Also disables overflow checks, which would run a dozen times per hit on values that are only offsets within a line.
    """
    with (
        setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"),
        setting(spark, "spark.sql.ansi.enabled", "false"),
    ):
        yield


def to_single_byte_chars(text: Column, length: Column) -> Column:
    """Encode each character as its last UTF-8 byte, so that taking a substring needs no scan from the start.

    Characters with the same last byte compare equal. This can add false positives but never false negatives.
    """
    utf8 = text.cast("binary")
    last_bytes = F.regexp_replace(
        F.decode(utf8, "ISO-8859-1"), r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])", ""
    )
    return F.when(F.octet_length(text) == length, utf8).otherwise(
        F.encode(last_bytes, "ISO-8859-1")
    )


def _plan_length_bands(
    lines: DataFrame, max_tile_segments: int, max_tile_lines: int
) -> DataFrame:
    """Compute the segment ``width``, block ``span`` and number of tiles per block for each length band."""
    aggregations = {
        "shortest": "min(length - allowed)",
        "longest": "max(length)",
        "width": f"INT(least(min(length DIV (allowed + 1)), {_MAX_SEGMENT_WIDTH}))",
        "span": f"greatest(2 * max(allowed), {_MIN_BLOCK_WIDTH})",
        # Relative to the line's midpoint, an edit shifts a segment by half a character.
        "reach": "INT(max(allowed) DIV 2 + 1)",
        "n_pieces": "sum(allowed + 1)",
        "n_lines": "count(*)",
    }
    bands = aggregate(
        lines.filter("allowed > 0").withColumn("band", F.expr(_LENGTH_BAND_EXPR)),
        ["band"],
        aggregations,
    )
    tiles_needed = f"greatest(n_pieces * least((span + 2 * reach) / longest, 1) / {max_tile_segments}, n_lines / {max_tile_lines})"
    return bands.withColumn("n_slices", F.expr(f"least(ceil({tiles_needed}), n_lines)"))


def _add_ring_buffer(lines: DataFrame) -> DataFrame:
    """Add ``ring``: padding, the line and a repeat of its prefix, packed big-endian at eight characters per long."""
    n_wraparound = 8 * _N_NEXT_SEGMENTS
    parts = (
        F.lit(bytes(_MAX_SEGMENT_WIDTH)),
        "chars",
        F.substring("chars", 1, n_wraparound),
        F.lit(bytes(n_wraparound + 8)),
    )
    starts = f"sequence(1, {_MAX_SEGMENT_WIDTH} + length + {n_wraparound} + 1, 8)"
    ring = f"transform({starts}, start -> coalesce(BIGINT(conv(hex(substring(ring, start, 8)), 16, -10)), 0))"
    return lines.withColumn("ring", prevent_inlining(F.concat(*parts))).withColumn(
        "ring", F.expr(ring)
    )


def _extract_excerpts(lines: DataFrame, margin: str, n_tasks: int) -> DataFrame:
    """Return a row per block of each line, with its ``tile``, positions ``first`` to ``last`` and surrounding text."""
    midpoint = "length DIV 2"
    blocks = f"sequence(floor((-({midpoint}) - {margin}) / span), floor((length - width - {midpoint} + {margin}) / span))"
    lines = lines.filter("length >= width").withColumn(
        "block", F.explode(F.expr(blocks))
    )
    block_cols = {
        "tile": F.expr("tiles[slice - slices[0]][pmod(block, size(tiles[0]))]"),
        "first": F.expr(f"INT(greatest({midpoint} + block * span - {margin}, 0))"),
        "last": F.expr(
            f"INT(least({midpoint} + (block + 1) * span - 1 + {margin}, length - width))"
        ),
    }
    start = f"shiftright({_MAX_SEGMENT_WIDTH} + first - width, 3)"
    end = f"shiftright({_MAX_SEGMENT_WIDTH} + last + width, 3) + {_N_NEXT_SEGMENTS}"
    excerpt = f"slice(ring, {start} + 1, {end} - {start} + 1) AS excerpt"
    excerpts = lines.withColumns(block_cols).selectExpr(
        "node", "group", "length", "allowed", "width", *block_cols, excerpt
    )
    return excerpts.repartition(n_tasks, "tile")


def _build_chunk_expr(offset: str) -> str:
    """Build the SQL expression for the chunk starting at character ``offset`` of the excerpt."""
    index = f"shiftright({offset}, 3)"
    n_bits = f"8 * (({offset}) & 7)"
    # Shifting a long by 64 bits is a no-op, so the second long is shifted in two steps.
    low_bits = f"shiftrightunsigned(shiftrightunsigned(excerpt[{index} + 1], 1), 63 - {n_bits})"
    return f"coalesce(shiftrightunsigned(shiftleft(excerpt[{index}], {n_bits}) | {low_bits}, 64 - 8 * {_CHUNK_WIDTH_EXPR}), 0)"


def _add_segment_context(excerpts: DataFrame, position_expr: str) -> DataFrame:
    """Add the position ``at``, the join ``key`` of the segment there, the previous segment and the following chunks.

    The join copies its rows, so they must stay narrow. Tile and key are 32 bits each, so Spark joins on a single long.
    """
    start = (
        f"at - first + width + (({_MAX_SEGMENT_WIDTH} + first - width) & 7) AS start"
    )
    key = f"hash({_build_chunk_expr('start')}, {_build_chunk_expr(f'start + width - {_CHUNK_WIDTH_EXPR}')}) AS key"
    offsets = [
        "- width",
        f"- {_CHUNK_WIDTH_EXPR}",
        *(f"+ width + {n} * {_CHUNK_WIDTH_EXPR}" for n in range(_N_NEXT_SEGMENTS)),
    ]
    context_exprs = [
        f"{_build_chunk_expr(f'start {offset}')} AS {name}"
        for offset, name in zip(offsets, _PREVIOUS_CHUNK_COLUMNS + _NEXT_CHUNK_COLUMNS)
    ]
    return (
        excerpts.selectExpr("*", f"{position_expr} AS at")
        .selectExpr("*", start)
        .selectExpr("*", key, *context_exprs)
        .drop("excerpt")
    )


def _within_one_edit(a: str, b: str) -> str:
    """Build a SQL predicate that is true for chunks of texts that are at most one edit apart.

    Such chunks match before the edit, and after it they match either in place or with one shifted by a character.
    """
    prefix_a, prefix_b = (f"shiftrightunsigned({chunk}, 8)" for chunk in (a, b))
    differences = [
        f"(({x} ^ {y}) | {1 << 56})" for x, y in [(a, b), (a, prefix_b), (prefix_a, b)]
    ]
    lowest_bits = " | ".join(f"({bits} & -{bits})" for bits in differences)
    return f"({prefix_a} ^ {prefix_b}) < ({lowest_bits})"


def _decode_chunks(chunks: Sequence[str], n_chunks: str) -> str:
    """Build the SQL expression that decodes the first ``n_chunks`` chunks to text."""
    hex_digits = " || ".join(
        f"lpad(hex({chunk}), 2 * {_CHUNK_WIDTH_EXPR}, '0')" for chunk in chunks
    )
    return f"decode(substring(unhex({hex_digits}), 1, {n_chunks} * {_CHUNK_WIDTH_EXPR}), 'ISO-8859-1')"


def _hits(lines: DataFrame, bands: DataFrame, n_tasks: int) -> DataFrame:
    """Return a row (``a``, ``b``) for each run of segments shared by two lines.

    Line ``a`` belongs to one of the slices in ``bands``, and line ``b`` is no longer than ``a``.
    """
    bands = F.broadcast(bands)
    context_cols = _PREVIOUS_CHUNK_COLUMNS + _NEXT_CHUNK_COLUMNS

    build_lines = (
        lines.filter("allowed > 0")
        .withColumn("band", F.expr(_LENGTH_BAND_EXPR))
        .join(bands, "band")
    )
    build_lines = build_lines.withColumn(
        "slice", F.pmod(F.xxhash64("node"), "n_slices")
    )
    # There are far fewer segments than positions, so segments are the side replicated to neighbouring tiles.
    segments = _extract_excerpts(
        _add_ring_buffer(build_lines.filter("array_contains(slices, slice)")),
        "reach",
        n_tasks,
    )
    # Segments are indexed from the end of the line, and the remainder belongs to the line's first segment.
    min_index = "(length - last - 1) DIV width"
    max_index = "least((length - first) DIV width - 1, allowed)"
    segments = segments.filter(f"{min_index} <= {max_index}").selectExpr(
        "*", f"explode(sequence({min_index}, {max_index})) AS n_later"
    )
    segments = _add_segment_context(
        segments, "INT(length - (n_later + 1) * width)"
    ).selectExpr(
        *("tile", "key", "width", "allowed AS edits", "node AS a"),
        *(f"{name} AS {name}_a" for name in ("length", "at", "group", *context_cols)),
    )
    # Sort so that segments with the same key are contiguous in the join's memory. The optimizer would remove a sort
    # placed directly below a join.
    segments = segments.sortWithinPartitions("key").withColumn(
        "edits", prevent_inlining(F.col("edits"))
    )

    probe_lines = _add_ring_buffer(lines).join(
        bands, F.expr("length BETWEEN shortest AND longest")
    )
    positions = _extract_excerpts(
        probe_lines.withColumn("slice", F.expr("explode(slices)")), "0", n_tasks
    )
    positions = _add_segment_context(positions, "explode(sequence(first, last))")
    positions = positions.select(
        "tile", "key", "node", "length", "at", "group", *context_cols
    )

    prefilter = (
        f"group != group_a AND {_within_one_edit('following_0_a', 'following_0')}"
    )
    shift_from_end = "abs(at - at_a + length_a - length)"
    suffix_length = "length_a - at_a - width"
    is_valid_alignment = (
        f"abs(at - at_a) + {shift_from_end} <= edits AND (length < length_a OR length = length_a AND node < a)"
        f" AND {shift_from_end} * width <= {suffix_length}"
    )
    is_run_start = " OR ".join(
        [
            f"{suffix_length} = edits * width",
            "at < width",
            *(f"{name}_a != {name}" for name in _PREVIOUS_CHUNK_COLUMNS),
        ]
    )
    n_following = f"least(edits, {_N_NEXT_SEGMENTS})"
    following_texts = ", ".join(
        _decode_chunks([f"{name}{side}" for name in _NEXT_CHUNK_COLUMNS], n_following)
        for side in ("_a", "")
    )
    # Truncating both texts to the same length can count each edit twice.
    is_following_similar = f"levenshtein({following_texts}, 2 * {n_following}) >= 0"
    is_hit = f"CASE WHEN {prefilter} THEN {is_valid_alignment} AND ({is_run_start}) AND {is_following_similar} END"
    return (
        positions.join(segments.hint("shuffle_hash"), ["tile", "key"])
        .filter(is_hit)
        .selectExpr("a", "node AS b")
    )


def _passes(bands: Sequence[Row]) -> list[dict[Row, list[int]]]:
    """Split the join into passes, each mapping adjacent bands to a contiguous range of their slices.

    Every slice is probed by all lines within its band's length range.
    """
    segments_per_pass = max(
        _PASS_SHARE * sum(band.n_pieces for band in bands), _LEAST_PASS_PIECES
    )
    passes, n_assigned = {}, 0
    for band in bands:
        for slice_id in range(band.n_slices):
            passes.setdefault(n_assigned // segments_per_pass, {}).setdefault(
                band, []
            ).append(slice_id)
            n_assigned += band.n_pieces / band.n_slices
    return list(passes.values())


def _assign_balanced_tile_ids(
    spark: SparkSession, n_tiles: int, n_tasks: int
) -> list[int]:
    """Return distinct tile IDs that hash to partitions round-robin, to avoid skew from large tiles colliding."""
    tile_ids = spark.range(0, 16 * max(n_tiles, n_tasks), 1, 1).selectExpr(
        "INT(id) AS name"
    )
    tile_ids = tile_ids.withColumn("task", F.pmod(F.hash("name"), n_tasks))
    tile_ids = tile_ids.withColumn(
        "turn", F.expr("row_number() OVER (PARTITION BY task ORDER BY name)")
    )
    return [row.name for row in tile_ids.orderBy("turn", "task").take(n_tiles)]


def candidate_pairs(scratch: ScratchStorage, lines: DataFrame) -> DataFrame:
    """Return candidate node pairs as ``a``, ``b`` and ``n_hits``.

    The result includes every pair from different groups that is within the longer line's ``allowed`` edits.
    ``lines`` has ``node``, ``group``, a distinct text ``normal``, its ``length`` and ``allowed``, which is less than
    the length. Large inputs are joined in several passes, so that only some of the excerpts are on disk at a time.
    """
    spark = scratch.spark
    max_tile_segments = _SEGMENTS_PER_ROW * get_max_group_rows(spark)
    min_tasks = get_shuffle_partitions(spark)
    # Sort by length so that each pass can skip the data pages outside its length range.
    lines = lines.withColumn(
        "chars", to_single_byte_chars(F.col("normal"), F.col("length"))
    ).drop("normal")
    lines = scratch.store(lines.sortWithinPartitions("length"))
    band_plan = _plan_length_bands(
        lines, max_tile_segments, _LINES_PER_ROW * get_max_group_rows(spark)
    )
    schema = StructType(
        [
            *band_plan.schema,
            *StructType.fromDDL("slices array<long>, tiles array<array<int>>"),
        ]
    )
    results = [create_local_dataframe(spark, [], "a long, b long, n_hits long")]
    with _copartitioned_join_conf(spark):
        for band_slices in _passes(sorted(band_plan.collect())):
            n_blocks = {band: band.longest // band.span + 3 for band in band_slices}
            n_tiles = sum(
                len(slices) * n_blocks[band] for band, slices in band_slices.items()
            )
            n_segments = sum(
                len(slices) * band.n_pieces // band.n_slices
                for band, slices in band_slices.items()
            )
            # Tile sizes vary, so tasks are sized at a quarter of capacity. Half of the segments go to two tiles.
            n_tasks = max(min(6 * n_segments // max_tile_segments, n_tiles), min_tasks)
            tile_ids = iter(_assign_balanced_tile_ids(spark, n_tiles, n_tasks))
            rows = [
                (
                    *band,
                    slices,
                    [list(islice(tile_ids, n_blocks[band])) for _ in slices],
                )
                for band, slices in band_slices.items()
            ]
            bands = create_local_dataframe(spark, rows, schema)
            length_range = min(band.shortest for band in band_slices), max(
                band.longest for band in band_slices
            )
            hits = _hits(
                lines.filter(F.col("length").between(*length_range)), bands, n_tasks
            )
            results.append(
                scratch.store(hits.groupBy("a", "b").agg(F.count("*").alias("n_hits")))
            )
    return reduce(DataFrame.union, results)
