"""Synthetic training sentences for use when no annotated data is available.

All values are randomly generated from templates; none comes from a real person. PII values and hard negatives
appear both alone and together, with and without a preceding context keyword.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

from tabwright.llm.pii.features import NEGATIVE_KEYWORDS, CONTEXT_KEYWORDS
from tabwright.llm.pii.spans import PII_KINDS, Span, extract_digits, passes_luhn

Example = tuple[str, list[Span]]

# Template placeholders: # is a digit, N a digit from 2 to 9, B a number up to 255, H a group of hex digits, W a word,
# Y a year, M a month and D a day.
_PII_TEMPLATES = {
    "email": (
        *(
            "W@W.com",
            "W.W##@W.W.org",
            "Wé@W.fr",
            "W'W@W.ie",
            "W @ W.net",
            "W [at] W [dot] com",
            "W(at)W.de",
        ),
        *("W.W{at}W{dot}edu", "W at W dot com", "W[at]W.W.es"),
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "2001:H:H:H:H:H:H:H",
        "2a02:H:H::H",
        "fe80::H:H:H:H",
        "2001:H::#",
    ),
    "card": (
        *(
            "4###############",
            "N###############",
            "4### #### #### ####",
            "5###-####-####-####",
        ),
        *(
            "37## ###### #####",
            "34#############",
            "4###.####.####.####",
            "6011 #### #### ####",
        ),
    ),
    "phone": (
        *(
            "+1 (N##) N##-####",
            "+N# ## #### ####",
            "+N# N ## ## ## ##",
            "+N##########",
            "(+N#) N## ### ###",
        ),
        *("(N##) N##-####", "N##-N##-####", "N##.N##.####", "1-N##-N##-####"),
        *("0N ## ## ## ##", "0N# #### ####", "0N##/#######", "0N## ######"),
    ),
}
# Formats that count as phone numbers only when preceded by a phone keyword.
_AMBIGUOUS_TEMPLATES = (
    "N#########",
    "N##-####",
    "N## ### ###",
    "N## N## ####",
    "N#######",
)
_NON_PII_TEMPLATES = (
    *(
        "Y-M-D",
        "D.M.Y",
        "M/D/Y",
        "Y-M-D M:D:D",
        "D:M:D",
        "Y-Y",
        "(Y-Y)",
        "Y Y Y",
        "YMD",
        "YMDMDD",
    ),
    *(
        "N ### ###",
        "N# ### ### ###",
        "N.###.###",
        "N###.####",
        "0.#########",
        "N#.######",
        "N######",
        "1#########",
    ),
    *(
        "## ## ## ## ## ##",
        "B B B B B",
        "# # # # # # # #",
        "#.## #.## #.## #.##",
        "N#-N#-N#-N#",
        "N### - N###",
    ),
    *(
        "978-#-###-#####-#",
        "978##########",
        "10.####/#######",
        "N#.#.N###.##",
        "#.#.#.#.#.#",
        "v#.#.#.#",
    ),
    *(
        "N###############",
        "N### #### #### ####",
        "N###########",
        "N#####################",
        "W#########W",
        "HHHHHHHH",
    ),
    *("W@#.#.#", "W@##.#", "W::W", "##:##:##:##:##:##"),
    *_AMBIGUOUS_TEMPLATES,
)


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.randint(0, 9),
        "N": lambda: rng.randint(2, 9),
        "B": lambda: rng.randint(0, 255),
        "H": lambda: f"{rng.getrandbits(16):x}",
        "W": lambda: _generate_word(rng),
        "Y": lambda: rng.randint(1900, 2040),
        "M": lambda: f"{rng.randint(1, 12):02}",
        "D": lambda: f"{rng.randint(1, 28):02}",
    }
    return "".join(
        str(generators[char]()) if char in generators else char for char in template
    )


def _generate_mention(rng: Random) -> tuple[str | None, str, str | None]:
    """Return an optional context keyword, a random value and its PII kind (``None`` for non-PII)."""
    draw = rng.random()
    if draw < 0.5:
        keyword = rng.choice(NEGATIVE_KEYWORDS) if rng.random() < 0.3 else None
        return keyword, _fill_template(rng.choice(_NON_PII_TEMPLATES), rng), None
    if draw < 0.55:
        return (
            rng.choice(CONTEXT_KEYWORDS["phone"]),
            _fill_template(rng.choice(_AMBIGUOUS_TEMPLATES), rng),
            "phone",
        )
    kind = rng.choices(PII_KINDS, [len(_PII_TEMPLATES[kind]) for kind in PII_KINDS])[0]
    value = _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
    if kind == "card":
        value = next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    return (
        rng.choice(CONTEXT_KEYWORDS[kind]) if rng.random() < 0.3 else None,
        value,
        kind,
    )


def generate_examples(count: int = 3000, seed: int = 0) -> Iterator[Example]:
    rng = Random(seed)
    for _ in range(count):
        text = rng.choice(
            [
                "",
                f"{_generate_word(rng)} ",
                f"{_generate_word(rng)} {_generate_word(rng)}, ",
            ]
        )
        spans = []
        for _ in range(rng.choice([1, 1, 2])):
            keyword, value, kind = _generate_mention(rng)
            if keyword:
                text += rng.choice(
                    [
                        f"{keyword} ",
                        f"{keyword.title()}: ",
                        f"{keyword} {_generate_word(rng)} ",
                    ]
                )
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + rng.choice([" ", " ", ", ", ". ", "\n"])
        yield text + _generate_word(rng), spans
