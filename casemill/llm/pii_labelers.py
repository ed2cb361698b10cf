"""PII candidate detectors and the weak labelers that vote on each candidate.

A vote is 1 for PII, -1 for not PII, and 0 to abstain. Every kind has three labelers: form validates
the value with a regular expression or checksum, gazetteer looks up its parts in lists of known
values, and context checks the surrounding words.
"""

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex

from casemill.llm.spans import Detector, Match

LABELERS = ("form", "gazetteer", "context")
FEATURE_BUCKETS = 1 << 18
CANDIDATE_FIELDS = {
    "rank": pa.int32(),
    "start": pa.int32(),
    "end": pa.int32(),
    "kind": pa.string(),
    "is_base": pa.bool_(),
    "votes": pa.list_(pa.int32()),
    "features": pa.list_(pa.int32()),
}

# (*SKIP) skips an entire run of characters that cannot match, which keeps the search linear.
BASE_DETECTORS = (
    Detector(
        "email", "@", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    Detector("ip", r"\.[0-9]+\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    Detector("card", r"[0-9]([\x20-]?[0-9]){12}", r"[0-9](?:[\x20-]?[0-9]){12,}+"),
    Detector("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
)
_NAME = r"\p{Lu}\p{Ll}{1,30}"
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "email",
        r"[\[(]at[\])]",
        r"(?a)[\w.+-]++(*SKIP) ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+",
    ),
    Detector(
        "phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?a)(?<![\w.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]|\.\d)",
    ),
    Detector("ssn", "-[0-9]{2}-[0-9]{4}", r"(?a)(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    Detector(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"(?a)\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?\b",
    ),
    Detector(
        "address", r"[0-9] \p{Lu}", rf"(?<![\w.-])[0-9]{{1,5}}(?: {_NAME}){{2,3}}\b"
    ),
    Detector(
        "name", r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}", rf"\b(?=(?P<value>{_NAME} {_NAME})\b)"
    ),
)

# Gazetteers: small lists of common public values.
_EMAIL_TLDS = frozenset(
    "au br ca ch cn com de edu es eu fr gov in io it jp net nl org uk".split()
)
_ROLE_MAILBOXES = frozenset(
    "admin info noreply postmaster sales support webmaster".split()
)
_LOCAL_NETWORKS = r"(?:0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|255)\."
_CARD_ISSUERS = "2[2-7]|3[04-8]|4|5[1-5]|6[0245]"
_TOLL_FREE = r"1?8(00|33|44|55|66|77|88)[0-9]{7}$"
_INVALID_SSNS = "000|666|9|078051120|123456789"
_IBAN_COUNTRIES = frozenset(
    "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
)
_STREET_TYPES = frozenset(
    "allee ave avenida avenue boulevard calle court drive lane place platz rd road rue square "
    "strasse straße street way weg".split()
)
_GIVEN_NAMES = frozenset(
    "ahmed ali alice ana andreas anna anne antonio barbara carlos carmen charles claire daniel "
    "david elena elizabeth emily emma fatima hans james jane jean jennifer john jose josé juan "
    "julia laura linda lucas luis manuel maria marie mary maría michael mohammed olivia patricia "
    "paul peter pierre priya richard robert sarah sophie stefan susan thomas wei william".split()
)
_FAMILY_NAMES = frozenset(
    "bernard brown chen davis doe dubois fernández fischer garcia garcía gonzález johnson jones "
    "khan kim lee lopez lópez martin martinez meyer miller müller nguyen patel rodriguez rossi "
    "schmidt schneider silva singh smith taylor wang weber williams wilson".split()
)
# Context words suggesting that a nearby number or pair of capitalised words is not PII.
_NON_PII_CUES = frozenset(
    "build chapter invoice isbn licence license licensed model order part release section serial "
    "sku ticket tracking version".split()
)
_CONTEXT_CHARS = 48


def _digits(value: str) -> str:
    return regex.sub("[^0-9]", "", value)


def _words(text: str) -> list[str]:
    return regex.findall(r"\p{L}+", text.lower())


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_digits(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    pattern = "[0-9]{9,15}" if value.startswith("+") else "[2-9][0-9]{2}[2-9][0-9]{6}"
    return bool(regex.fullmatch(pattern, _digits(value)))


def _is_iban(value: str) -> bool:
    rotated = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1


def _binary_labeler(predicate: Callable[[str], object]) -> Callable[[str], int]:
    return lambda value: 1 if predicate(value) else -1


def _negative_labeler(predicate: Callable[[str], object]) -> Callable[[str], int]:
    return lambda value: -1 if predicate(value) else 0


def _email_gazetteer(value: str) -> int:
    words = _words(value) or [""]
    return -1 if words[0] in _ROLE_MAILBOXES else int(words[-1] in _EMAIL_TLDS)


def _name_form(value: str) -> int:
    given, family = _words(value)[:2]
    return -1 if given == family or {given, family} & KINDS["name"].cues else 0


def _name_gazetteer(value: str) -> int:
    given, family = _words(value)[:2]
    return (
        1
        if given in _GIVEN_NAMES or family in _FAMILY_NAMES
        else -(family in _GIVEN_NAMES)
    )


class PiiKind(NamedTuple):
    """Labelers for one PII kind, and the prior probability that a candidate is PII."""

    form: Callable[[str], int]
    gazetteer: Callable[[str], int]
    cues: set[str]
    prior: float = 0.5


KINDS = {
    "email": PiiKind(
        _binary_labeler(lambda value: regex.search("[A-Za-z]{2}$", value)),
        _email_gazetteer,
        {"contact", "correo", "courriel", "email", "mail", "reach", "write"},
    ),
    "ip": PiiKind(
        _binary_labeler(_is_ip),
        _negative_labeler(lambda value: regex.match(_LOCAL_NETWORKS, value)),
        {"address", "client", "host", "ip", "login", "visitor"},
    ),
    "card": PiiKind(
        _binary_labeler(_is_card),
        _negative_labeler(lambda value: not regex.match(_CARD_ISSUERS, value)),
        {
            "amex",
            "card",
            "carte",
            "credit",
            "debit",
            "karte",
            "mastercard",
            "tarjeta",
            "visa",
        },
    ),
    "phone": PiiKind(
        _binary_labeler(_is_phone),
        _negative_labeler(lambda value: regex.match(_TOLL_FREE, _digits(value))),
        {
            "call",
            "cell",
            "fax",
            "mobile",
            "phone",
            "tel",
            "telefon",
            "teléfono",
            "téléphone",
        },
    ),
    "ssn": PiiKind(
        _binary_labeler(lambda value: not regex.search("-00-|-0000", value)),
        _negative_labeler(lambda value: regex.match(_INVALID_SSNS, _digits(value))),
        {"security", "social", "ssn", "taxpayer"},
    ),
    "iban": PiiKind(
        _binary_labeler(_is_iban),
        _negative_labeler(lambda value: value[:2] not in _IBAN_COUNTRIES),
        {"account", "bank", "compte", "cuenta", "iban", "konto", "transfer"},
    ),
    "address": PiiKind(
        _negative_labeler(lambda value: regex.match("0|(19|20)[0-9]{2} ", value)),
        _binary_labeler(lambda value: _STREET_TYPES.intersection(_words(value))),
        {
            "address",
            "adresse",
            "deliver",
            "dirección",
            "lives",
            "resides",
            "ship",
            "wohnt",
        },
        prior=0.3,
    ),
    "name": PiiKind(
        _name_form,
        _name_gazetteer,
        {
            "dear",
            "dr",
            "frau",
            "herr",
            "madame",
            "monsieur",
            "mr",
            "mrs",
            "ms",
            "señor",
            "señora",
        },
        prior=0.25,
    ),
}


def label_candidates(text: str, matches: list[Match]) -> Iterator[dict]:
    """Yield base spans, then the matches that overlap no base span, with votes and features.

    A base span is an email address containing "@", or a well-formed match of another base detector.
    """
    base_mask = bytearray(len(text))
    other_matches = []
    for match in matches:
        kind = match.detector.kind
        is_well_formed = kind == "email" or KINDS[kind].form(match.value) > 0
        if is_well_formed and match.detector in BASE_DETECTORS:
            base_mask[match.start : match.end] = b"\1" * len(match.value)
            yield _build_candidate(text, match, is_base=True)
        else:
            other_matches.append(match)
    for match in other_matches:
        if base_mask.find(1, match.start, match.end) < 0:
            yield _build_candidate(text, match, is_base=False)


def vote_features(kind: str, votes: list[int]) -> list[int]:
    """Return the hashed features that depend only on a candidate's kind and votes."""
    return _hash_features(kind, {"bias": "", **dict(zip(LABELERS, votes, strict=True))})


def _hash_features(kind: str, features: dict[str, object]) -> list[int]:
    keys = (f"{kind} {name} {value}" for name, value in features.items())
    return [zlib.crc32(key.encode()) % FEATURE_BUCKETS for key in keys]


def _build_candidate(text: str, match: Match, is_base: bool) -> dict:
    kind_name = match.detector.kind
    value = match.value
    kind = KINDS[kind_name]
    before = _words(text[max(0, match.start - _CONTEXT_CHARS) : match.start])[-3:]
    after = _words(text[match.end : match.end + _CONTEXT_CHARS])[:1]
    has_cue = bool(
        kind.cues.intersection(before[-1:] if kind_name == "name" else before)
    )
    context_vote = has_cue - bool(_NON_PII_CUES.intersection(before + after))
    votes = [kind.form(value), kind.gazetteer(value), context_vote]
    shape = regex.sub("[0-9]", "9", regex.sub(r"\p{L}+", "a", value))
    features = {
        "shape": shape,
        "before": before[-1:],
        "earlier": before[-2:-1],
        "after": after,
    }
    return {
        "rank": list(KINDS).index(kind_name),
        "start": match.start,
        "end": match.end,
        "kind": kind_name,
        "is_base": is_base,
        "votes": votes,
        "features": vote_features(kind_name, votes)
        + _hash_features(kind_name, features),
    }
