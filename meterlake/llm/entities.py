"""Detect personally identifiable information (PII) in a text.

Each mention has an *identity*, the canonical form shared by all variants of the same entity:
``+1 (202) 555-0142`` and ``202.555.0142`` both normalize to ``2025550142``.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from meterlake.llm.person_names import GIVEN_NAMES, SURNAME, TITLES

# Cheap bulk prefilters: a text must match the relevant pattern to contain an identifier or a name.
IDENTIFIER_HINT = r"@|[0-9][0-9:]|[0-9]\.[0-9]+\.[0-9]|:[0-9A-Fa-f:]|\+[0-9]"
NAME_HINT = rf"\p{{Lu}}\p{{Ll}}+ \p{{Lu}}|(?:{'|'.join(TITLES)})\.? \p{{Lu}}"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)*\b"
_TITLED_NAME_PATTERN = regex.compile(
    rf"\b({'|'.join(TITLES)})\.? (?:(?:Dr|Prof)\.? )*({_NAME})(?: ({_NAME}))?"
)
_FULL_NAME_PATTERN = regex.compile(rf"\b(\p{{Lu}}\p{{Ll}}+) (?=({_NAME}))")
_CAPITALISED_WORD_PATTERN = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}{{2,}}\b)")


class Mention(NamedTuple):
    """An entity occurrence, with its span given as code point offsets."""

    start: int
    end: int
    kind: str
    identity: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _extract_digits(text: str) -> str:
    return regex.sub(r"[^0-9]", "", text)


def _normalize_card(text: str) -> str | None:
    """Return the card's digits if there are 16 or they pass the Luhn check, otherwise None.

    16-digit numbers skip the check because a mistyped number still exposes most of the card.
    """
    digits = _extract_digits(text)
    return digits if len(digits) == 16 or not luhn_remainder(digits) else None


def _normalize_iban(text: str) -> str | None:
    iban = text.replace(" ", "")
    return iban if iban_remainder(iban) == 1 else None


def _normalize_ipv6(text: str) -> str | None:
    try:
        return ipaddress.IPv6Address(text).compressed if _extract_digits(text) else None
    except ValueError:
        return None


def _normalize_phone(text: str) -> str:
    return _extract_digits(
        regex.sub(r"^\+(?:[17]|[0-9]{2,3}(?![0-9])|[0-9]{2})", "", text)
    )


# Maps each identifier kind to a regex and a normalizer that returns the canonical form, or None if invalid.
_IDENTIFIERS: dict[str, tuple[str, Callable[[str], str | None]]] = {
    "email": (r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}", str.lower),
    "ipv4": (rf"(?<!\w|[0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.[0-9])", str),
    "ipv6": (
        r"(?<![\w:])[0-9A-Fa-f]{3,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        _normalize_ipv6,
    ),
    "card": (
        r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
        _normalize_card,
    ),
    "iban": (
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        _normalize_iban,
    ),
    "ssn": (r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", _extract_digits),
    "phone": (
        r"(?<![\w+])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[0-9](?:[ .()-]{0,2}[0-9]){7,14})(?![0-9])",
        _normalize_phone,
    ),
}


def identifiers(text: str) -> Iterator[Mention]:
    """Yield mentions of email addresses, IP addresses, card numbers, IBANs, SSNs and phone numbers."""
    for kind, (pattern, normalize) in _IDENTIFIERS.items():
        for match in regex.finditer(pattern, text):
            if identity := normalize(match[0]):
                yield Mention(*match.span(), kind, identity)


def names(text: str) -> Iterator[Mention]:
    """Find names that follow a title or start with a known given name, and yield every mention of their parts."""
    name_kinds = {}
    for title, first, second in _TITLED_NAME_PATTERN.findall(text):
        if second:
            name_kinds.setdefault(
                first.lower(), GIVEN_NAMES.get(first.lower(), TITLES[title])
            )
        name_kinds.setdefault((second or first).lower(), SURNAME)
    for first, second in _FULL_NAME_PATTERN.findall(text):
        if first.lower() in GIVEN_NAMES and first != second:
            for part in (first.lower(), second.lower()):
                name_kinds.setdefault(part, GIVEN_NAMES.get(part, SURNAME))
    for match in _CAPITALISED_WORD_PATTERN.finditer(text) if name_kinds else ():
        if kind := name_kinds.get(match[0].lower()):
            yield Mention(*match.span(), kind, match[0].lower())


def remove_overlaps(mentions: list[Mention]) -> list[Mention]:
    """Return non-overlapping mentions in text order, preferring the earliest start, then the longest span."""
    non_overlapping: list[Mention] = []
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.end)):
        if not non_overlapping or mention.start >= non_overlapping[-1].end:
            non_overlapping.append(mention)
    return non_overlapping
