"""Format and context features for classifying candidate PII spans."""

from __future__ import annotations

import ipaddress
import re

from tabwright.llm.pii.spans import PII_KINDS, Span, is_dotted_quad, passes_luhn

# Keywords that often precede each PII kind, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": (
        "email",
        "mail",
        "contact",
        "write",
        "reply",
        "kontakt",
        "courriel",
        "correo",
    ),
    "ip": (
        "ip",
        "host",
        "server",
        "client",
        "address",
        "gateway",
        "adresse",
        "servidor",
    ),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "payment",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
# Keywords that often precede non-PII numbers.
NEGATIVE_KEYWORDS = (
    "version",
    "release",
    "section",
    "order",
    "invoice",
    "isbn",
    "serial",
    "total",
    "date",
    "doi",
    "ref",
)

_CONTEXT_CHARS = 32
_CONTEXT_WORDS = 3
_SEPARATORS = " -./(+:"
_DIGITS_RE = re.compile("[0-9]+")
_WORD_RE = re.compile(r"[^\W\d_]+")
_DATE_RE = re.compile(
    r"(?:19|20)\d\d[-./][01]?\d[-./][0-3]?\d\b|[0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d\b"
)
_YEAR_RE = re.compile(r"(?:1[5-9]|20)\d\d")


def _is_ip_address(value: str) -> bool:
    if ":" not in value:
        return is_dotted_quad(value)
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _score_adjacency(chars: str) -> int:
    """Score from 0 to 4 how likely a span is part of a longer token, given two chars on one side, nearest first."""
    first_char, second_char = chars.ljust(2)
    if first_char.isalnum() or first_char in "+_":
        return 4
    if second_char.isdigit() or second_char in "()":
        return 3 if first_char in "-./():" else 2 if first_char == " " else 1
    return int(first_char in "-/()")


def extract_span_features(text: str, span: Span) -> list[int]:
    """Return a span's feature vector of small non-negative counts and flags."""
    value = text[span.start : span.end]
    groups = _DIGITS_RE.findall(value)
    digits = "".join(groups)
    group_lengths = [len(group) for group in groups] or [0]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    # A keyword applies only to the first number that follows it.
    context_words = _WORD_RE.findall(_DIGITS_RE.split(left_context)[-1].lower())[
        -_CONTEXT_WORDS:
    ]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        len(value),
        len(digits),
        len(groups),
        *(group_lengths[0], group_lengths[-1], min(group_lengths), max(group_lengths)),
        *(value.count(separator) for separator in _SEPARATORS),
        sum(separator in value for separator in _SEPARATORS),
        value.count("(") == value.count(")"),
        int(digits[:1] or 0),
        span.kind == "card" and passes_luhn(digits),
        span.kind == "ip" and _is_ip_address(value),
        _DATE_RE.search(value) is not None,
        sum(_YEAR_RE.fullmatch(group) is not None for group in groups),
        value[-2:].isalpha(),
        _score_adjacency(left_context[:-3:-1]),
        _score_adjacency(text[span.end : span.end + 2]),
        any(word in CONTEXT_KEYWORDS[span.kind] for word in context_words),
        any(word in NEGATIVE_KEYWORDS for word in context_words),
    ]
