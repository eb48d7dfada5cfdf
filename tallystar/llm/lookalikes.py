"""Generate keyed surrogate values that preserve an entity's type, gender, script and format."""

from __future__ import annotations

import hmac
import re
import string
import unicodedata
from collections.abc import Sequence
from itertools import count

from tallystar.llm.entities import GROUPED_KINDS, NAME_KINDS, STREET_WORDS

# After this many collisions a format is considered exhausted, and each further attempt adds one character.
FORMAT_PRESERVING_ATTEMPTS = 8

# Consonants and vowels used to generate words, by Unicode script.
_LETTERS = {
    "LATIN": ("bcdfghjklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстфш", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφχ", "αεηιο"),
}
# Typical endings of given names, by script and gender.
_GIVEN_ENDINGS = {
    "LATIN": {
        "female_name": ("lia", "na", "tte"),
        "male_name": ("rd", "rt", "s", "to"),
        "given_name": ("n", "y"),
    },
    "CYRILLIC": {
        "female_name": ("лия", "на", "ра"),
        "male_name": ("мир", "н", "слав"),
        "given_name": ("ша", "ня"),
    },
    "GREEK": {
        "female_name": ("νη", "ρα"),
        "male_name": ("νος", "ρης"),
        "given_name": ("ν", "ρ"),
    },
}
# Surname endings that are preserved because they indicate gender.
_SURNAME_ENDINGS = (
    "ская",
    "ский",
    "ова",
    "ева",
    "ина",
    "ов",
    "ев",
    "ин",
    "ος",
    "ης",
    "ας",
    "ου",
    "η",
)
# Matches an address token: a street type (preserved), a house number, or a name with an optional street type suffix.
_ADDRESS_PART = re.compile(
    rf"\b(?:{STREET_WORDS}|(?P<house>\d\w*)|(?P<name>\w{{3,}}?)(?P<ending>{STREET_WORDS}|))\b"
)


class _KeyedRandom:
    """An HMAC-based pseudorandom generator whose output can only be reproduced with the key."""

    def __init__(self, key: bytes, seed: str) -> None:
        self._rolls = (
            hmac.digest(key, f"{counter}:{seed}".encode(), "sha256")
            for counter in count()
        )

    def choose(self, options: Sequence):
        return options[int.from_bytes(next(self._rolls)) % len(options)]


def generate_surrogate(key: bytes, kind: str, identity: str, attempt: int) -> str:
    """Generate a surrogate for ``identity``. Each ``attempt`` produces an independent value."""
    rng = _KeyedRandom(key, f"{kind}:{attempt}:{identity}")
    extra_length = max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)
    if kind in NAME_KINDS:
        return _generate_name(rng, kind, identity, attempt)
    if kind == "email":
        local, _, domain = identity.rpartition("@")
        host, _, tld = domain.rpartition(".")
        # Email addresses with the same host get the same surrogate host.
        return f"{_randomize_characters(rng, local + '0' * extra_length)}@{_randomize_characters(_KeyedRandom(key, f'host:{host}'), host)}.{tld}"
    if kind == "address":
        return _ADDRESS_PART.sub(
            lambda match: _generate_address_part(rng, match, extra_length), identity
        )
    if kind == "ipv4":
        ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
        octet_ranges = [
            range(1, 256) if extra_length else ranges_by_length[len(octet)]
            for octet in identity.split(".")
        ]
        return ".".join(str(rng.choose(octet_range)) for octet_range in octet_ranges)
    if kind == "ipv6":
        return "".join(
            char if char == ":" else rng.choose("0123456789abcdef") for char in identity
        )
    if kind == "card":
        return _with_luhn_digit(
            identity[0]
            + _randomize_characters(rng, identity[1:-1] + identity[-1] * extra_length)
        )
    if kind == "iban":
        return _with_iban_check(
            identity[:2], _randomize_characters(rng, identity[4:] + "0" * extra_length)
        )
    return _randomize_characters(rng, identity + identity[-1] * extra_length)


def match_format(original: str, kind: str, identity: str) -> str:
    """Format the surrogate ``identity`` with the separators or letter case of the ``original`` mention."""
    if kind in GROUPED_KINDS:
        surrogate_chars = iter(identity)
        return "".join(
            [next(surrogate_chars) if char.isalnum() else char for char in original]
        ) + "".join(surrogate_chars)
    if kind == "secret":
        return identity
    if original.isupper():
        return identity.upper()
    if kind in NAME_KINDS:
        return identity.title()
    return " ".join(map(_match_case, original.split(" "), identity.split(" ")))


def _match_case(original: str, identity: str) -> str:
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(original.ljust(len(identity)), identity)
    )


def _generate_name(rng: _KeyedRandom, kind: str, identity: str, attempt: int) -> str:
    script = _unicode_script(identity[0])
    if script not in _LETTERS:
        return _randomize_characters(rng, identity + identity[-1] * attempt)
    consonants, vowels = _LETTERS[script]
    if kind == "surname":
        ending = rng.choose(consonants) + next(
            (suffix for suffix in _SURNAME_ENDINGS if identity.endswith(suffix)), ""
        )
    else:
        ending = rng.choose(_GIVEN_ENDINGS[script][kind])
    num_syllables = max(2, (len(identity) - len(ending)) // 2) + attempt // 2
    return (
        "".join(
            rng.choose(consonants) + rng.choose(vowels) for _ in range(num_syllables)
        )
        + ending
    )


def _generate_address_part(
    rng: _KeyedRandom, match: re.Match, extra_length: int
) -> str:
    if match["house"]:
        return rng.choose("123456789") + _randomize_characters(rng, match["house"][1:])
    if match["name"]:
        letters = [
            rng.choose(_LETTERS["LATIN"][i % 2])
            for i in range(len(match["name"]) + extra_length)
        ]
        return "".join(letters) + match["ending"]
    return match[0]


def _randomize_characters(rng: _KeyedRandom, text: str) -> str:
    """Replace each digit and letter with a random one of the same script and case, preserving other characters."""
    return "".join(rng.choose(_same_class_characters(char)) for char in text)


def _same_class_characters(char: str) -> Sequence[str]:
    if char.isdecimal():
        return [chr(ord(char) - int(char) + digit) for digit in range(10)]
    if not char.isalpha():
        return char
    script = _unicode_script(char)
    if script in _LETTERS:
        letters = (
            string.ascii_lowercase if script == "LATIN" else "".join(_LETTERS[script])
        )
        return letters.upper() if char.isupper() else letters
    nearby_chars = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    category = unicodedata.category(char)
    return [
        candidate
        for candidate in nearby_chars
        if _unicode_script(candidate) == script
        and unicodedata.category(candidate) == category
    ]


def _unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def _with_luhn_digit(digits: str) -> str:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[::-2])
    return (
        digits
        + _same_class_characters(digits[0])[
            -(doubled_sum + sum(map(int, digits[-2::-2]))) % 10
        ]
    )


def _with_iban_check(country: str, account: str) -> str:
    numeric_iban = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{country}{98 - numeric_iban % 97:02}{account}"
