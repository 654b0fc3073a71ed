"""Edit-distance threshold check for two lines, built as a single expression that can be used as a join condition."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.llm.frames import bind_once

_TRIM_STEP_SIZES = [1 << n for n in range(20, 2, -1)]
_SEGMENT_CHARS = 32
_ANCHOR_CHARS = 10


def _trim_common_affixes(a: Column, b: Column) -> Column:
    """Strip most of the common prefix and suffix from both lines, which leaves their edit distance unchanged."""

    def find_affix_length(
        max_length: Column, affix_matches: Callable[[Column], Column]
    ) -> Column:
        def try_extend(n: Column, step: Column) -> Column:
            return F.when(
                (n + step <= max_length) & affix_matches(n + step), n + step
            ).otherwise(n)

        return F.when(
            affix_matches(F.lit(_TRIM_STEP_SIZES[-1])),
            F.aggregate(F.lit(_TRIM_STEP_SIZES), F.lit(0), try_extend),
        ).otherwise(0)

    def trim_lines(prefix_length: Column) -> Column:
        suffix_length = find_affix_length(
            shorter_length - prefix_length, lambda n: a.endswith(b.substr(-n, n))
        )
        return bind_once(
            suffix_length,
            lambda n: F.array(
                *(
                    line.substr(prefix_length + 1, F.length(line) - prefix_length - n)
                    for line in (a, b)
                )
            ),
        )

    shorter_length = F.least(F.length(a), F.length(b))
    return bind_once(
        find_affix_length(shorter_length, lambda n: a.startswith(F.left(b, n))),
        trim_lines,
    )


def _bounded_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Return the edit distance, or -1 if it exceeds ``max_edits``."""
    return F.when(a == b, 0).otherwise(F.call_function("levenshtein", a, b, max_edits))


def _within_segmented_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether the edit distances of aligned segments sum to at most ``max_edits``.

    Both lines are split at anchors: short substrings of ``a`` that also occur nearby in ``b``. For any split, the sum
    is an upper bound on the true edit distance.
    """

    def build_state(pos_a: Column, pos_b: Column, remaining_edits: Column) -> Column:
        return F.struct(
            pos_a.alias("a"), pos_b.alias("b"), remaining_edits.alias("spare")
        )

    def get_remaining_edits(state: Column, pos_a: Column, pos_b: Column) -> Column:
        edits = _bounded_edit_distance(
            a.substr(state["a"], pos_a - state["a"]),
            b.substr(state["b"], pos_b - state["b"]),
            state["spare"],
        )
        return bind_once(
            edits, lambda n: F.when(n >= 0, state["spare"] - n).otherwise(-1)
        )

    def advance(state: Column, pos_a: Column) -> Column:
        start = state["b"] + pos_a - state["a"] - _SEGMENT_CHARS
        search_window = b.substr(start, F.lit(2 * _SEGMENT_CHARS + _ANCHOR_CHARS))

        def update_state(pos_b: Column) -> Column:
            return F.when(
                pos_b >= start,
                build_state(pos_a, pos_b, get_remaining_edits(state, pos_a, pos_b)),
            ).otherwise(state)

        match_pos = (
            start - 1 + F.position(a.substr(pos_a, F.lit(_ANCHOR_CHARS)), search_window)
        )
        return F.when(
            state["spare"] >= 0, bind_once(match_pos, update_state)
        ).otherwise(state)

    def is_within_budget(state: Column) -> Column:
        return (
            (state["a"] > 1)
            & (state["spare"] >= 0)
            & (get_remaining_edits(state, F.length(a) + 1, F.length(b) + 1) >= 0)
        )

    # A sequence with an explicit step can throw, so Spark would not push it down into a join condition.
    segment_indices = F.sequence(
        F.lit(1), ((F.length(a) - 1) / _SEGMENT_CHARS).cast("int")
    )
    anchor_positions = F.transform(
        segment_indices, lambda index: index * _SEGMENT_CHARS + 1
    )
    is_match = F.aggregate(
        anchor_positions,
        build_state(F.lit(1), F.lit(1), max_edits),
        advance,
        is_within_budget,
    )
    return F.when(F.length(a) > 2 * _SEGMENT_CHARS, is_match).otherwise(False)


def within_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether the edit distance is at most ``max_edits``.

    The segmented upper bound accepts most similar lines. All other pairs fall back to the exact computation, which is
    quadratic but exits early on dissimilar lines.
    """

    def check_distance(trimmed: Column) -> Column:
        args = trimmed[0], trimmed[1], max_edits
        return F.when(_within_segmented_distance(*args), True).otherwise(
            _bounded_edit_distance(*args) >= 0
        )

    return bind_once(_trim_common_affixes(a, b), check_distance)
