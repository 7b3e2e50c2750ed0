"""Detect PII with regex patterns and checksums, independently of the trained tagger.

Matches of one kind are leftmost and non-overlapping. A match that fails validation is dropped, and
its substrings are not retried. Every search runs in linear time, even on adversarial input.
"""

import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]
"""A ``(kind, start, end)`` tuple. Offsets are in code points and ``end`` is exclusive."""

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Luhn checksum lookup table: the digit sum of 2 * d for each digit d.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_pattern_spans(text: str) -> list[Span]:
    """Return validated matches, sorted by kind in :data:`PATTERN_KINDS` order and then by start."""
    rules = ("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)
    return [
        *_find_emails(text),
        *(
            (kind, *match.span())
            for kind, pattern, is_valid in rules
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ),
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Match the domain, then scan backwards for the local part, to avoid trying every position."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    checksum = sum(digits[::2]) + sum(_LUHN_DOUBLED[digit] for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15
