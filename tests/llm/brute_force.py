"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def folded(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def windows(tokens: Sequence, width: int) -> list[Sequence]:
    return [tokens[start : start + width] for start in range(len(tokens) - width + 1)]


def marks_to_spans(mask: Sequence[bool]) -> tuple[tuple[int, int], ...]:
    runs = (
        list(run)
        for is_marked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_marked
    )
    return tuple((run[0], run[-1] + 1) for run in runs)


def mark_repeated_units(
    docs: Sequence[tuple[int | None, Sequence]], width: int
) -> list[list[bool]]:
    """Return a mask per document, flagging tokens in any window that also occurs in a document with a smaller id."""
    min_rank_by_window = {}
    for doc_id, tokens in sorted(docs, key=lambda doc: rank(doc[0])):
        for window in windows(tokens, width):
            min_rank_by_window.setdefault(window, rank(doc_id))
    masks = [[False] * len(tokens) for _, tokens in docs]
    for mask, (doc_id, tokens) in zip(masks, docs):
        for start, window in enumerate(windows(tokens, width)):
            if min_rank_by_window[window] < rank(doc_id):
                mask[start : start + width] = [True] * width
    return masks


def components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[frozenset[int]]:
    """Return each item's connected component as a set of item indices."""
    component_by_index = [frozenset([i]) for i in range(len(items))]
    for i, j in combinations(range(len(items)), 2):
        if j not in component_by_index[i] and has_edge(items[i], items[j]):
            merged = component_by_index[i] | component_by_index[j]
            for member in merged:
                component_by_index[member] = merged
    return component_by_index


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a):
        diagonal, costs[0] = costs[0], i + 1
        for j, y in enumerate(b):
            diagonal, costs[j + 1] = costs[j + 1], min(
                costs[j] + 1, costs[j + 1] + 1, diagonal + (x != y)
            )
    return costs[-1]


def digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def strict_spans(text):
    matches = [
        (pii_type, match)
        for pii_type, (pattern, _) in PII_RULES.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        (
            (pii_type, *match.span())
            for pii_type, match in matches
            if PII_RULES[pii_type][1](match[0])
        ),
        key=lambda span: span[1],
    )
