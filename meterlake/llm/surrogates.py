"""Generate surrogate entities from a secret key, preserving the original's kind, gender, script and format."""

from __future__ import annotations

import hmac
import ipaddress
import string
from collections.abc import Sequence
from itertools import count

from meterlake.llm.entities import iban_remainder, luhn_remainder
from meterlake.llm.person_names import FEMALE, MALE, NAME_KINDS, SURNAME, detect_script

# Collision counts after which names are synthesized instead of drawn from a list, and octets may change length.
_LISTED_ATTEMPTS = 2
_SAME_LENGTH_ATTEMPTS = 4


class _KeyedRandom:
    """HMAC-based random generator: deterministic for a given key and context, unpredictable without the key."""

    def __init__(self, key: bytes, *context: object) -> None:
        self._secret = hmac.digest(key, repr(context).encode(), "sha256")
        self._throws = count()

    def pick(self, options: Sequence):
        """Return a pseudorandom element of ``options``."""
        digest = hmac.digest(self._secret, b"%d" % next(self._throws), "sha256")
        return options[int.from_bytes(digest) % len(options)]

    def alike(self, text: str) -> str:
        """Replace each digit, vowel and consonant with a random one of its class, preserving letter script and case."""
        return "".join(
            self.pick(_get_replacement_alphabet(character)) for character in text
        )


def _get_replacement_alphabet(character: str) -> str:
    if not character.isalpha():
        return string.digits if character.isdigit() else character
    script = detect_script(character)
    letters = script.vowels if character.lower() in script.vowels else script.consonants
    return letters.upper() if character.isupper() else letters


def generate_surrogate(key: bytes, kind: str, identity: str, attempt: int) -> str:
    """Generate a normalized surrogate. Each attempt resamples, and later attempts use a larger value space."""
    rng = _KeyedRandom(key, kind, identity, attempt)
    match kind:
        case "email":
            user, _, domain = identity.rpartition("@")
            host, _, tld = domain.rpartition(".")
            # Addresses with the same domain share a surrogate domain, unless short names keep colliding.
            host_rng = (
                _KeyedRandom(key, "host", domain)
                if attempt < _SAME_LENGTH_ATTEMPTS
                else rng
            )
            return (
                f"{rng.alike(user)}@{host_rng.alike(host + 'x' * (attempt // 8))}.{tld}"
            )
        case "ipv4":
            lengths = [
                len(octet) if attempt < _SAME_LENGTH_ATTEMPTS else 0
                for octet in identity.split(".")
            ]
            ranges_by_length = (
                range(1, 255),
                range(1, 10),
                range(10, 100),
                range(100, 255),
            )
            return ".".join(
                str(rng.pick(ranges_by_length[length])) for length in lengths
            )
        case "ipv6":
            digits = (
                rng.pick("123456789abcdef") if digit != ":" else digit
                for digit in identity
            )
            return ipaddress.IPv6Address("".join(digits)).compressed
        case "card":
            body = identity[0] + rng.alike(identity[1:-1])
            return f"{body}{-luhn_remainder(body + '0') % 10}"
        case "iban":
            country = identity[:2]
            body = rng.alike(identity[4:])
            return f"{country}{98 - iban_remainder(f'{country}00{body}'):02d}{body}"
        case "phone" | "ssn":
            return rng.pick("2345678") + rng.alike(identity[1:])
    return _name(rng, kind, identity, attempt)


def _name(rng: _KeyedRandom, kind: str, identity: str, attempt: int) -> str:
    script = detect_script(identity[0])
    if kind == SURNAME:
        gender = 0 if identity.endswith(script.female_finals) else 1
        candidates = script.surnames[gender]
        suffix = script.surname_endings[gender]
    else:
        gender = {FEMALE: 0, MALE: 1}.get(kind, rng.pick((0, 1)))
        candidates = script.given_names[gender]
        suffix = script.given_endings[gender]
    if attempt < _LISTED_ATTEMPTS:
        return rng.pick(candidates.split())
    return (
        "".join(
            rng.pick(script.consonants) + rng.pick(script.vowels)
            for _ in range(attempt)
        )
        + suffix
    )


def format_surrogate(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate with the case, separators and country code of the original mention."""
    if kind in NAME_KINDS:
        return surrogate.upper() if original.isupper() else surrogate.capitalize()
    if kind in ("email", "ipv4", "ipv6"):
        uppercase_mask = (
            character.isupper() for character in original.ljust(len(surrogate))
        )
        return "".join(
            new.upper() if is_upper else new
            for new, is_upper in zip(surrogate, uppercase_mask)
        )
    remaining = list(surrogate)
    reversed_chars = [
        remaining.pop() if old.isalnum() and remaining else old
        for old in reversed(original)
    ]
    return "".join(reversed(reversed_chars))
