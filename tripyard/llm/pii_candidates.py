"""Strict PII matching, candidate span generation and feature extraction.

Strict-format matches that pass their checksum or range check are treated as certain. Candidate
generators optimise for recall only: they match loose patterns, and their spans may overlap. All
patterns run in linear time.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A half-open range `[start, end)` of code points in a text."""

    kind: str
    start: int
    end: int


STRICT_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (
    *STRICT_PII_KINDS,
    "national_id",
    "iban",
    "secret",
    "birth_date",
    "address",
)

_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"@| ?[\[(](?i:at)[\])] ?| at "
_DOT = r"\.| ?[\[(](?i:dot)[\])] ?| dot "
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_STREET = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Way"
_KEY_PREFIX = "AKIA|ASIA|AIza|gh[pousr]_|sk_live_|xox[abp]-|eyJ"
_SECRET_NAME = "(?i:password|passwd|pwd|secret|token|api[_-]?key)"


class CandidateGenerator(NamedTuple):
    """Generates a candidate from each match of `pattern`, or from its capture group.

    `gate` is an RE2 prefilter that selects the texts to search.
    """

    kind: str
    gate: str
    pattern: re.Pattern


CANDIDATE_GENERATORS = tuple(
    CandidateGenerator(kind, prefilter, re.compile(pattern))
    for kind, prefilter, pattern in [
        (
            "email",
            r"@|[\[(](?i:at|dot)[\])]| dot ",
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:{_AT})"
            rf"[\w-]{{1,63}}(?:(?:{_DOT})[\w-]{{1,63}}){{1,8}}",
        ),
        (
            "ip",
            r"\d\.\d+\.\d",
            r"(?<![0-9])(?=([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9]))",
        ),
        (
            "ip",
            r":[0-9A-Fa-f]{0,4}:",
            r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}\b",
        ),
        (
            "card",
            r"\d([ .-]?\d){11}",
            r"[0-9](?<![0-9]{2})(?:[ .-]?[0-9]){11,18}(?![0-9])",
        ),
        ("card", r"\d{13}", r"[0-9](?<![0-9]{2})[0-9]{12,18}(?![0-9])"),
        (
            "phone",
            r"\d[\d ()./-]{5,}\d",
            r"(?<![\w+(])[+(]?[0-9][0-9 ()./-]{5,18}[0-9](?![0-9])",
        ),
        (
            "phone",
            r"\d{3}[ .-]\d{4}",
            r"(?:\+[0-9]{1,3} )?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b",
        ),
        (
            "national_id",
            r"\d{3}[ -]?\d\d[ -]?\d{4}",
            r"\b[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b",
        ),
        (
            "iban",
            r"[A-Z]{2}\d\d",
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        ),
        (
            "secret",
            rf"\d[\w+/-]{{8}}|[\w+/-]{{8}}\d|{_KEY_PREFIX}",
            rf"(?a)(?<![\w+/-])(?=[\w+/-]{{16}})(?=[\w+/-]*?[0-9]|{_KEY_PREFIX})[\w+/-]+=?=?",
        ),
        (
            "secret",
            rf"{_SECRET_NAME}\W{{0,3}}[:=]",
            rf"""{_SECRET_NAME}["']? ?[:=] ?["']?([^\s"']{{4,}})""",
        ),
        (
            "birth_date",
            r"(19|20)\d\d",
            rf"\b(?:\d\d?[./-]\d\d?[./-]|\d\d? {_MONTH} |{_MONTH} \d\d?, )\d{{4}}\b"
            r"|\b\d{4}-\d\d-\d\d\b",
        ),
        (
            "address",
            rf"\d ([A-Z][a-z]+ )+({_STREET})",
            rf"\b\d{{1,5}} (?:[A-Z][a-z]+ ){{1,3}}(?:{_STREET})\b",
        ),
    ]
)

# Context keywords that indicate each PII kind, followed by those for non-PII numbers and codes.
_CUES = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip\b|host|client|login|logged|connect",
    "card": "card|visa|amex|payment|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobile|cell|fax|whatsapp|contact|reach",
    "national_id": r"\bssn|social security|taxpayer|tax id|passport|national id",
    "iban": "iban|account|bank|transfer|konto",
    "secret": "token|secret|passw|pwd|key|bearer|auth",
    "birth_date": r"born|birth|\bdob\b|geboren|née? le|nacid",
    "address": "address|lives|ship|deliver|resid",
}
_PERSONAL_CUES = {kind: re.compile(cues) for kind, cues in _CUES.items()}
_IMPERSONAL_CUES = re.compile(
    "order|invoice|isbn|serial|version|release|build|commit|sha|md5|checksum|sku|part|total|price"
    "|tracking|ticket|section|published|updated|timestamp|population|pages|uuid|file|model"
)
_UNIT = re.compile(
    r" ?(?:%(?!%)|[kmg]?b\b|bytes|km|ms|usd|eur|units|items|people|views)"
)
_KNOWN_KEY = re.compile(_KEY_PREFIX)
_HEX = re.compile("[0-9a-fA-F]+")
_DIGITS = re.compile("[0-9]+")
_CONTEXT_CHARS = 32


def find_strict_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each strict format, ordered by kind."""
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    return [
        *_find_emails(text),
        *(
            Span(kind, *match.span())
            for kind, pattern, is_valid in rules
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ),
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans.

    The domain is matched first because searching for the local part is quadratic on long words.
    """
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, domain.end())


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_ip(value: str) -> bool:
    return all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in _DIGITS.findall(value)
    )


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def generate_candidates(
    text: str, generators: Iterable[CandidateGenerator] = CANDIDATE_GENERATORS
) -> list[Span]:
    """Return the sorted, deduplicated candidate spans from `generators`."""
    return sorted(
        {
            Span(generator.kind, *match.span(match.lastindex or 0))
            for generator in generators
            for match in generator.pattern.finditer(text)
        }
    )


def features(text: str, span: Span) -> list[float]:
    """Return a feature vector encoding the candidate's kind, format and context."""
    one_hot = [span.kind == kind for kind in PII_KINDS]
    return [
        *one_hot,
        *_extract_format_features(text[span.start : span.end], span.kind),
        *_extract_context_features(text, span),
    ]


def _extract_format_features(value: str, kind: str) -> list[float]:
    digit_counts = [len(group) for group in _DIGITS.findall(value)] or [0]
    length = len(value)
    return [
        length,
        sum(digit_counts),
        sum(digit_counts) / length,
        len(digit_counts),
        min(digit_counts),
        max(digit_counts),
        digit_counts[0],
        digit_counts[-1],
        sum(map(str.isupper, value)) / length,
        sum(map(str.islower, value)) / length,
        *map(value.count, " .-/:(@_"),
        value.startswith("+"),
        value.startswith("0"),
        value[-1].isalpha(),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        bool(_HEX.fullmatch(value)),
        bool(_KNOWN_KEY.match(value)),
        _is_card(value),
        _is_ip(value),
        kind == "iban" and iban_remainder(value) == 1,
    ]


def _extract_context_features(text: str, span: Span) -> list[float]:
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    after = text[span.end : span.end + _CONTEXT_CHARS].lower()

    def get_cue_distance(cues: re.Pattern) -> int:
        return min(
            (len(before) - cue.end() for cue in cues.finditer(before)),
            default=_CONTEXT_CHARS,
        )

    return [
        get_cue_distance(_PERSONAL_CUES[span.kind]),
        get_cue_distance(_IMPERSONAL_CUES),
        "=" in before[-8:],
        before.endswith(('"', "'")),
        before.endswith(("$", "€", "#", "v", "/")),
        before[-2:-1].isdigit() and before.endswith((".", "-")),
        after[1:2].isdigit() and after.startswith((".", "-")),
        bool(_UNIT.match(after)),
    ]
