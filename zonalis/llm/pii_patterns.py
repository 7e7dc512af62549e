"""Detect PII with regex patterns and validation rules: e-mails, IPs, cards and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "address", "birthdate", "ssn", "iban", "secret")

# Lookbehinds skip positions that cannot start a leftmost match, so long runs scan in linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_FROM_RUN_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by kind and start."""
    matches_by_kind = {
        "email": _find_emails(text) if "@" in text else (),
        "ip": (m for m in _IP.finditer(text) if is_ip(m[0])),
        "card": (
            m
            for m in _CARD.finditer(text)
            if is_valid_card_number(extract_digits(m[0]))
        ),
        "phone": (
            m for m in _PHONE.finditer(text) if 9 <= len(extract_digits(m[0])) <= 15
        ),
    }
    return [
        Span(kind, *m.span())
        for kind, matches in matches_by_kind.items()
        for m in matches
    ]


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return re.sub("[^0-9]+", "", text)


def is_ip(text: str) -> bool:
    """Return whether the text contains exactly four numbers, each at most 255."""
    octets = [octet.lstrip("0").zfill(3) for octet in re.findall("[0-9]+", text)]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def is_valid_card_number(digits: str) -> bool:
    """Return whether the number has 13 to 19 digits and a valid Luhn checksum."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_FROM_RUN_START.search(text, end):
        yield match
        end = match.end()
