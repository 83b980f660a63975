"""Detect direct identifiers (PII) in text: email addresses, IPv4 addresses, card numbers and phone numbers.

Each kind is scanned independently in linear time, using leftmost, non-overlapping matches. A match
that fails validation is discarded, and its substrings are not retried.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
# Every identifier contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"@|[0-9][ .-]?[0-9]|\+[0-9]"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SEPARATORS = str.maketrans("", "", " ().+-")


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return all identifier spans, ordered by kind (as in ``KINDS``) and then start. Different kinds may overlap."""
    numeric_rules = (
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    return [
        *_find_emails(text),
        *(
            Span(kind, *match.span())
            for kind, pattern, is_valid in numeric_rules
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ),
    ]


def canonical_form(text: str, span: Span) -> str:
    """Normalize an identifier so that differently formatted occurrences compare equal."""
    value = text[span.start : span.end].lower()
    return f"{span.kind}:{value.translate(_SEPARATORS) if span.kind in ('card', 'phone') else value}"


def _find_emails(text: str) -> Iterator[Span]:
    """Find each domain and extend the match to the left; matching the local part first would be quadratic."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = value.translate(_SEPARATORS)
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(value.translate(_SEPARATORS)) <= 15
