"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re

KINDS = "email", "ip", "card", "phone"

Span = tuple[int, int, int]
"""The start, the index in ``KINDS`` and the exclusive end, in code points; spans sort by these."""

# In _EMAIL and _IP, the trailing group is optional, but a match counts only if it is present.
# This consumes the leading characters once instead of retrying the match from each of them.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def find_pattern_spans(text: str, *, checksum: bool = True) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding invalid ones.

    IP addresses need octets up to 255, card numbers 12 to 19 digits that pass the Luhn check (if
    ``checksum`` is set), and phone numbers 9 to 15 digits. Spans of different kinds may overlap.
    """
    matches = (
        [(0, match) for match in _EMAIL.finditer(text) if match[1]]
        if "@" in text
        else []
    )
    if any(digit in text for digit in "0123456789"):
        matches += [
            (1, match) for match in _IP.finditer(text) if match[1] and _is_ip(match[0])
        ]
        matches += [
            (2, match) for match in _CARD.finditer(text) if _is_card(match[0], checksum)
        ]
        matches += [
            (3, match) for match in _PHONE.finditer(text) if _is_phone(match[0])
        ]
    return sorted((match.start(), kind, match.end()) for kind, match in matches)


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in _DIGIT.findall(text)]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_card(text: str, checksum: bool) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and (luhn_sum % 10 == 0 or not checksum)
