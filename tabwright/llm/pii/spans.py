"""PII span matching: strict patterns whose matches are always included, and loose patterns that generate candidates.

All searches run in time linear in the text length, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone")

# RE2 prefilter. Any strict or loose match requires a digit, a plain or obfuscated at sign, or two nearby colons.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[({]at[\])}]| dot |:[a-f]{0,4}:"

# Strict patterns. Email addresses are matched outwards from the at sign.
_LOCAL_PART_RE = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IPV4_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_DIGIT_RUN_RE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose patterns, including common email obfuscations used against scrapers.
_LOOSE_DOT_PATTERN = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_LOOSE_AT_RE = re.compile(r"@|[\[({][aA][tT][\])}]| (?:at|AT)(?= )")
_LOOSE_LOCAL_PART_RE = regex.compile(r"(?r)\w[\w.%+'-]{0,63} ?")
_LOOSE_DOMAIN_RE = re.compile(
    rf" ?[\w-]{{1,63}}(?:{_LOOSE_DOT_PATTERN}[\w-]{{1,63}}){{1,5}}", re.IGNORECASE
)
_IPV6_TAIL_RE = re.compile(r":[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4})+")
_IPV6_HEAD_RE = regex.compile(r"(?r)[0-9A-Fa-f]{0,4}")
_NUMBER_RE = re.compile(r"[0-9]+(?:[ ()./-]{1,3}[0-9]+)*")
_DIGIT_GROUP_RE = re.compile(r"\(?\+?([0-9]+)")
_MAX_DIGIT_GROUPS = 7


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code points, tagged with a PII kind."""

    kind: str
    start: int
    end: int


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_dotted_quad(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return bool(_IPV4_RE.fullmatch(value)) and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _find_strict_emails(text: str) -> Iterator[Span]:
    last_end = 0
    for domain in _DOMAIN_RE.finditer(text):
        if local_part := _LOCAL_PART_RE.match(text, last_end, domain.start()):
            last_end = domain.end()
            yield Span("email", local_part.start(), last_end)


def strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind's strict pattern, dropping any that fail validation."""
    rules = (
        ("ip", _IPV4_RE, is_dotted_quad),
        (
            "card",
            _DIGIT_RUN_RE,
            lambda value: 12 <= len(digits := extract_digits(value)) <= 19
            and passes_luhn(digits),
        ),
        (
            "phone",
            _INTERNATIONAL_PHONE_RE,
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    )
    numeric_spans = (
        Span(kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in pattern.finditer(text)
        if is_valid(m[0])
    )
    return in_order([*_find_strict_emails(text), *numeric_spans])


def _find_loose_emails(text: str) -> Iterator[Span]:
    for at_sign in _LOOSE_AT_RE.finditer(text):
        domain = _LOOSE_DOMAIN_RE.match(text, at_sign.end())
        # Treat the bare word "at" as an at sign only if the domain also contains the bare word "dot".
        if domain and (not at_sign[0].startswith(" ") or " dot " in domain[0].lower()):
            if local_part := _LOOSE_LOCAL_PART_RE.match(text, 0, at_sign.start()):
                yield Span("email", local_part.start(), domain.end())


def _find_ipv6_candidates(text: str) -> Iterator[Span]:
    for tail in _IPV6_TAIL_RE.finditer(text):
        yield Span("ip", _IPV6_HEAD_RE.match(text, 0, tail.start()).start(), tail.end())


def _find_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield each short sequence of consecutive digit groups once per PII kind that its length allows."""
    for number in _NUMBER_RE.finditer(text):
        prefixed_groups = _DIGIT_GROUP_RE.finditer(
            text, max(number.start() - len("(+"), 0), number.end()
        )
        groups = [group for group in prefixed_groups if group.end() > number.start()]
        for i, first in enumerate(groups):
            n_digits = 0
            for last in groups[i : i + _MAX_DIGIT_GROUPS]:
                n_digits += len(last[1])
                if 7 <= n_digits <= 15:
                    yield Span("phone", first.start(), last.end())
                if 12 <= n_digits <= 19:
                    yield Span("card", first.start(1), last.end())
                if n_digits <= 12 and _IPV4_RE.fullmatch(
                    text, first.start(1), last.end()
                ):
                    yield Span("ip", first.start(1), last.end())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans, which may overlap. Most are false positives for the classifier to filter out."""
    yield from _find_loose_emails(text)
    yield from _find_ipv6_candidates(text)
    yield from _find_numeric_candidates(text)
