"""Pattern-based detection of email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched independently, left to right and without overlaps. A match that fails
validation is dropped without trying a shorter one. All searches run in linear time on any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from formsift.llm.texts import Texts

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_NUMBER_OR_IP = re.compile(r"[0-9][0-9]*+(?:(?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS = re.compile(r"[^0-9]+")
_MIN_DIGITS = 4


class Span(NamedTuple):
    """A half-open text range [start, end), measured in code points."""

    kind: str
    start: int
    end: int


def find_candidate_texts(texts: Texts) -> np.ndarray:
    """Return the indices of texts with an @ or enough digits to contain an identifier."""

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    n_digits = count_per_text(texts.data - ord("0") < 10)
    n_at_signs = count_per_text(texts.data == ord("@"))
    return np.flatnonzero((n_digits >= _MIN_DIGITS) | (n_at_signs > 0))


def find_identifiers(text: str) -> list[Span]:
    """Return all identifier spans, ordered by kind (as in IDENTIFIER_KINDS), then start offset."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _NUMBER_OR_IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def entity(text: str, span: Span) -> str:
    """Return a normalized `kind:value` key for an identifier, independent of its formatting."""
    value = text[span.start : span.end].lower()
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value}"


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by extending each @domain left, no further than the previous match or @."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        at_sign_pos = domain.start()
        start = min_start + len(
            text[min_start:at_sign_pos].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = at_sign_pos + 1
        if start < at_sign_pos < domain.end() - 1:
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _extract_digits(value: str) -> str:
    return _NON_DIGITS.sub("", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    if not 13 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
