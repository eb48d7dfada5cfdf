"""Detect PII and credentials in text, and resolve which mentions refer to the same entity."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tallystar.llm.arrays import counts_to_offsets

# Entity kinds identified by their alphanumeric characters alone, ignoring separators.
GROUPED_KINDS = ("phone", "card", "social_security", "iban")
NAME_KINDS = ("female_name", "male_name", "given_name", "surname")

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9a-fA-F]{1,4}"
_SECRET_LABEL = r"(?i:password|passwd|secret|token|api[_-]?key)"

# Street types in English, German, French and Spanish, and the particles that can follow them.
_ENGLISH_STREET = "Street|Avenue|Road|Lane|Boulevard"
_GERMAN_STREET = "straße|strasse|allee|gasse|platz|weg"
_FRENCH_STREET = "rue|avenue|boulevard|impasse|chemin"
_SPANISH_STREET = "Calle|Avenida|Paseo|Plaza"
_PARTICLE = "de|del|des|du|la|las|los"
STREET_WORDS = "|".join(
    [_ENGLISH_STREET, _GERMAN_STREET, _FRENCH_STREET, _SPANISH_STREET, _PARTICLE]
).lower()
_PLACE = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{2,30}"
_HOUSE_NUMBER = "[1-9][0-9]{0,4}[A-Za-z]?"
# Require a house number, because a street name alone does not identify a person.
_ADDRESSES = [
    rf"{_HOUSE_NUMBER}(?: {_PLACE}){{1,3}} (?:{_ENGLISH_STREET})",
    rf"{_PLACE}(?:{_GERMAN_STREET}) [1-9][0-9]{{0,2}}[a-z]?",
    rf"{_HOUSE_NUMBER},? (?:{_FRENCH_STREET})(?: (?:{_PARTICLE})){{0,2}}(?: {_PLACE}){{1,2}}",
    rf"(?:{_SPANISH_STREET})(?: (?:{_PARTICLE})){{0,2}}(?: {_PLACE}){{1,2}},? {_HOUSE_NUMBER}",
]
_ADDRESS_CUE = rf" (?:{_ENGLISH_STREET})|(?:{_GERMAN_STREET}) [1-9]| (?:{_FRENCH_STREET}) |(?:{_SPANISH_STREET}) "

# Entries are (kind, cue, pattern), where the cue is a prefilter regex found in every match. Only the capture group is
# replaced, so labels, country codes and key prefixes are preserved. For identical spans, the earlier pattern wins.
_FORMATS = [
    ("email", "@", r"(?<![\w.%+-])([\w.%+-]++@[\w-]++(?:\.[\w-]++)++)"),
    (
        "secret",
        rf"""{_SECRET_LABEL}["']? ?[=:]""",
        rf"""{_SECRET_LABEL}["']? ?(?:=|:(?= ?\S{{0,64}}\d)) ?["']?([^\s"']{{5,}}[^\W_])""",
    ),
    (
        "secret",
        "AKIA|ghp_|sk_live_",
        r"\b(?:AKIA(?=[0-9A-Z]{16})|ghp_|sk_live_)([0-9A-Za-z]{16,})",
    ),
    (
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){1,2}(?: ?[0-9]{4}){2,5}(?: ?[0-9]{1,3})?)\b",
    ),
    (
        "ipv4",
        r"\pN\.\pN+\.\pN",
        rf"(?<!\d)(?<!\d\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\.?\d)",
    ),
    (
        "ipv6",
        f":{_HEXTET}:",
        rf"(?<![\w:])((?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}})\b",
    ),
    ("social_security", r"\pN-\pN\pN-\pN", r"(?<![\w-])(\d{3}-\d{2}-\d{4})(?!-?\d)"),
    (
        "phone",
        r"\pN[ .-]\pN{4}",
        r"(?:\+\d{1,3}[ .-]?|(?<!\w))((?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4})(?!\d)",
    ),
    (
        "phone",
        r"\+\pN",
        r"\+(?:\d{1,3}[ .-]|[17]|\d\d)(\(?\d(?:\)?[ .-]?\d){6,11})(?!\.?\d)",
    ),
    (
        "card",
        r"\pN{4}[ -]?\pN{4}",
        r"(?<!\w)(?<!\d\.)(\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    ),
    ("address", _ADDRESS_CUE, rf"\b({'|'.join(_ADDRESSES)})\b"),
]
_PATTERNS = [(kind, cue, re.compile(pattern)) for kind, cue, pattern in _FORMATS]

# Common given names in Latin, Cyrillic and Greek script.
_FEMALE_NAMES = """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane
Jennifer Jessica Julia Katharina Laura Linda Lucía Maria María Marie Mary Olivia Patricia Priya Sarah Sofia Sophie Susan
Ursula Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна Αικατερίνη Ελένη Μαρία Σοφία""".split()
_MALE_NAMES = """Ahmed Andreas Antonio Carlos Charles Daniel David François Hans Jacques James Javier John José Joseph
Juan Jürgen Klaus Luis Manuel Michael Miguel Mohammed Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang
Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей Γεώργιος Δημήτρης Ιωάννης Νίκος""".split()
_GIVEN_NAMES = dict.fromkeys(_FEMALE_NAMES, "female_name") | dict.fromkeys(
    _MALE_NAMES, "male_name"
)

# Honorifics and self-introduction phrases, mapped to the kind of given name that follows each.
_INTRODUCTIONS = (
    "my name is",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "меня зовут",
    "με λένε",
)
_TITLES = {
    **dict.fromkeys(
        ["Frau", "Madame", "Miss", "Mme", "Mrs", "Ms", "Señora", "госпожа", "κυρία"],
        "female_name",
    ),
    **dict.fromkeys(
        ["Herr", "Monsieur", "Mr", "Señor", "господин", "κύριος"], "male_name"
    ),
    **dict.fromkeys(["Dr", "Prof"], "given_name"),
    **dict.fromkeys(
        [*_INTRODUCTIONS, *map(str.capitalize, _INTRODUCTIONS)], "given_name"
    ),
}

_CAPITALISED = r"(?:Ma?c|O')?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?\b"
_PERSON = regex.compile(
    rf"\b(?:(?P<title>{'|'.join(_TITLES)})\.? )+(?:(?P<given>{_CAPITALISED}) )?(?P<surname>{_CAPITALISED})"
    rf"|\b(?P<given>{'|'.join(_GIVEN_NAMES)}) (?!(?P=given)\b)(?P<surname>{_CAPITALISED})"
)
_NAME_LIKE = regex.compile(r"\b(?:O')?\p{Lu}\p{L}*+\b")
_PERSON_CUE = rf"(?:{'|'.join([*_TITLES, *_GIVEN_NAMES])})\.? \p{{Lu}}"


class Mention(NamedTuple):
    """A character span from ``start`` to ``end``. Mentions with the same ``kind`` and ``identity`` are one entity."""

    start: int
    end: int
    kind: str
    identity: str


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the row index, text and sorted, non-overlapping mentions of each text that has any."""
    candidates_by_row = defaultdict(list)
    for row, mention in _find_pattern_mentions(texts):
        candidates_by_row[row].append(mention)
    for row in _find_rows_with_cue(texts, _PERSON_CUE).tolist():
        candidates_by_row[row] += _find_name_mentions(texts[row].as_py())
    for row, candidates in candidates_by_row.items():
        mentions: list[Mention] = []
        for mention in sorted(
            candidates, key=lambda mention: (mention.start, -mention.end)
        ):
            if not mentions or mention.start >= mentions[-1].end:
                mentions.append(mention)
        if mentions:
            yield row, texts[row].as_py(), mentions


def _find_pattern_mentions(texts: pa.Array) -> Iterator[tuple[int, Mention]]:
    """Yield the row index and mention for each pattern match.

    Lines are prefiltered by cue in Arrow, which is 100x faster than matching the full patterns in Python.
    """
    any_cue = "|".join(cue for _, cue, _ in _PATTERNS)
    rows = _find_rows_with_cue(texts, any_cue)
    lines_by_text = pc.split_pattern(texts.take(rows), "\n")
    lines = lines_by_text.flatten()
    text_ids = lines_by_text.value_parent_indices().to_numpy()
    starts = counts_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets = starts[:-1] - starts[lines_by_text.offsets.to_numpy()[text_ids]]
    for kind, cue, pattern in _PATTERNS:
        for line in _find_rows_with_cue(lines, cue):
            for match in pattern.finditer(lines[line].as_py()):
                identity = (
                    "".join(filter(str.isalnum, match[1]))
                    if kind in GROUPED_KINDS
                    else match[1]
                )
                identity = (
                    identity.lower()
                    if kind in ("address", "email", "ipv6")
                    else identity
                )
                yield int(rows[text_ids[line]]), Mention(
                    *(offsets[line] + match.span(1)).tolist(), kind, identity
                )


def _find_rows_with_cue(texts: pa.Array, cue: str) -> np.ndarray:
    return np.flatnonzero(pc.match_substring_regex(texts, cue).fill_null(False))


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect people by full name or title, then yield every capitalised occurrence of each part of their names."""
    kinds = {}
    for person in _PERSON.finditer(text):
        for part in person["given"].split("-") if person["given"] else ():
            kinds.setdefault(
                part.lower(),
                _GIVEN_NAMES.get(part) or _TITLES[person.captures("title")[0]],
            )
        for part in person["surname"].split("-"):
            kinds.setdefault(part.lower(), _GIVEN_NAMES.get(part, "surname"))
    for word in _NAME_LIKE.finditer(text) if kinds else ():
        if kind := kinds.get(word[0].lower()):
            yield Mention(*word.span(), kind, word[0].lower())
