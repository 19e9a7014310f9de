"""Regex patterns and validators for high-precision PII detection."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from shelftick.llm.texts import TextBatch


class Span(NamedTuple):
    """A labelled range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class Pattern(NamedTuple):
    """A detection rule: the first capture group of `expression` is a span if it passes `check`.

    `hint` is a cheap prefilter regex. It must match every text that contains a span, as all other
    texts are skipped.
    """

    kind: str
    hint: str
    expression: str
    check: Callable[[str], bool] = bool


def digit_count(text: str) -> int:
    """Count the ASCII digits in `text`."""
    return len(_digits(text))


def passes_luhn(text: str) -> bool:
    """Return whether the digits in `text` pass the Luhn checksum used by payment cards."""
    digits = _digits(text)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def is_address(text: str) -> bool:
    """Return whether `text` is a dotted-decimal IPv4 address, allowing leading zeros."""
    octets = [re.fullmatch("0*([0-9]{1,3})", octet) for octet in text.split(".")]
    return len(octets) == 4 and all(octet and int(octet[1]) <= 255 for octet in octets)


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


# If a long run cannot start a match, neither can any suffix of it. The alternatives after `|`
# consume such runs, which would otherwise be rescanned from every character.
EMAIL = Pattern(
    "email",
    "@",
    r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+",
)
IP = Pattern(
    "ip", r"[0-9]\.[0-9]+\.[0-9]", r"([0-9]++(?:\.[0-9]++){3})|[0-9]+", is_address
)
CARD = Pattern(
    "card",
    "[0-9]([ -]?[0-9]){15}",
    r"([0-9](?:[ -]?[0-9])++)",
    lambda text: 16 <= digit_count(text) <= 19 and passes_luhn(text),
)
PHONE = Pattern(
    "phone",
    r"\+[0-9]",
    r"(\+[0-9][ ().0-9-]+[0-9])",
    lambda text: 8 <= digit_count(text) <= 15,
)
HIGH_PRECISION_PATTERNS = (EMAIL, IP, CARD, PHONE)

SECRET = Pattern(
    "secret",
    "[=:]",
    r"""(?i:token|secret|password|api_?key) ?[=:] ?["']([A-Za-z0-9_/+-]{8,})["']""",
)

# The tagger learns a number's format, not its checksum, so training labels skip the Luhn check.
CARD_LIKE = CARD._replace(check=lambda text: 16 <= digit_count(text) <= 19)
TRAINING_PATTERNS = (EMAIL, IP, CARD_LIKE, PHONE, SECRET)

# Validators for spans found only by the tagger, which mistakes some long numbers for secrets.
SPAN_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda text: bool(re.fullmatch(r"[^\s@]+ ?@ ?[^\s@]+", text)),
    "ip": is_address,
    "card": lambda text: 13 <= digit_count(text) <= 19 and passes_luhn(text),
    "phone": lambda text: 8 <= digit_count(text) <= 15,
    "secret": lambda text: bool(re.fullmatch(r"(?=.*[A-Za-z])[\w/+-]{8,}", text)),
}


def pattern_spans(texts: TextBatch, patterns: Sequence[Pattern]) -> list[list[Span]]:
    """Return the matching spans for each text, ordered by pattern and then start offset.

    Matches are leftmost and non-overlapping within a kind. A match that fails validation is
    dropped, and its substrings are not retried.
    """
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    prefilter_regex = "|".join(pattern.hint for pattern in patterns)
    candidate_idx = np.flatnonzero(
        pc.match_substring_regex(texts.strings, prefilter_regex)
    )
    candidates = texts.strings.take(candidate_idx)
    for kind, hint, regex, is_valid in patterns:
        for row_idx in np.flatnonzero(pc.match_substring_regex(candidates, hint)):
            spans[candidate_idx[row_idx]] += [
                Span(kind, *match.span(1))
                for match in re.finditer(regex, candidates[row_idx].as_py())
                if match[1] and is_valid(match[1])
            ]
    return spans
