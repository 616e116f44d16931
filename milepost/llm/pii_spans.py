"""PII span detection: high-precision rules, high-recall candidate generation and feature extraction.

All patterns run in time linear in the length of the text.
"""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")

# Cue words that typically precede each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": ("email", "mail", "contact", "write", "kontakt", "courriel", "correo"),
    "ip": ("ip", "host", "client", "address", "adresse", "dirección"),
    "card": ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "taxpayer"),
    "secret": (
        "token",
        "secret",
        "key",
        "password",
        "bearer",
        "passwort",
        "contraseña",
    ),
}
# Cue words that typically precede a non-PII number or code.
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "part",
    "total",
    "commit",
    "checksum",
    "tracking",
)

# A text that does not match this pattern has no rule matches or candidates. The pattern is in RE2 syntax.
PREFILTER_PATTERN = r"[0-9@]|[\[(](?i:at|dot)[\])]| (?i:dot) "

_CONTEXT_CHARS = 40
_MAX_GROUPS = 8


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""
    chars = re.sub("[^0-9A-Za-z]", "", value)
    return int("0" + "".join(str(int(char, 36)) for char in chars[4:] + chars[:4])) % 97


def _digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _is_ipv4(value: str) -> bool:
    octets = value.split(".")
    return len(octets) == 4 and all(
        octet.isdecimal() and int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets
    )


def _is_ipv6(value: str) -> bool:
    try:
        return ":" in value and bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    return 13 <= len(_digits(value)) <= 19 and passes_luhn(_digits(value))


# The lookbehinds are only an optimisation: they skip match attempts inside a run that already failed at its start.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ipv4),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
}

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_NAME = r"(?<![\w.%+-])[\w.%+-]{1,64}+"
_LABEL = r"[\w-]{1,63}+"
_AT_SIGN_DOMAIN = rf"{_AT}{_LABEL}(?:(?:\.|{_DOT}){_LABEL}){{1,8}}"
_SPELT_OUT_DOMAIN = rf" at {_LABEL}(?:{_DOT}{_LABEL}){{1,8}}"
_CANDIDATE_PATTERNS = [
    ("email", regex.compile(rf"(?i){_NAME}(?:{_AT_SIGN_DOMAIN}|{_SPELT_OUT_DOMAIN})")),
    (
        "ip",
        regex.compile(
            r"(?i)(?<![\w:])(?=[a-f:]{0,39}[0-9])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?!\w)"
        ),
    ),
    (
        "iban",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
    ),
    (
        "secret",
        regex.compile(
            r"(?<![\w+/-])(?=[A-Za-z_+/-]{0,255}+[0-9])[A-Za-z0-9_+/-]{20,256}+(?![\w+/-])"
        ),
    ),
]
_DIGIT_GROUP = regex.compile(r"\([0-9]++\)|\+?[0-9]++")
# Minimum and maximum digit counts for each kind that is written as groups of digits.
_DIGIT_COUNTS = {"ip": (4, 12), "card": (13, 19), "phone": (7, 15), "ssn": (9, 9)}


def find_rule_spans(text: str) -> list[Span]:
    """Return high-confidence spans: the leftmost non-overlapping matches of each kind that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. They may overlap, since any short run of adjacent digit groups can be a number."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))

    open_runs: list[tuple[int, int]] = []
    previous_end = 0
    for group in _DIGIT_GROUP.finditer(text):
        if (
            group.start() - previous_end > 1
            or text[previous_end : group.start()] not in " ./-"
        ):
            open_runs = []
        previous_end, size = group.end(), len(group[0].strip("(+)"))
        open_runs = [
            (start, num_digits + size)
            for start, num_digits in open_runs[1 - _MAX_GROUPS :]
        ] + [(group.start(), size)]
        for start, num_digits in open_runs:
            for kind, (min_digits, max_digits) in _DIGIT_COUNTS.items():
                if min_digits <= num_digits <= max_digits and (
                    kind != "ip" or text.count(".", start, group.end()) == 3
                ):
                    yield Span(kind, start, group.end())


def span_features(text: str, span: Span) -> list[float]:
    """Return a feature vector encoding the kind, format and context of a candidate span."""
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    kind_one_hot = [span.kind == kind for kind in KINDS]
    value = text[span.start : span.end]
    edge_features = _edge_features(before[::-1], value) + _edge_features(after, value)
    return [
        *kind_one_hot,
        *_format_features(value),
        *edge_features,
        *_cue_features(before.lower(), span.kind),
    ]


def _format_features(value: str) -> list[float]:
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    return [
        len(value),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(_digits(value)[:1] or 0),
        sum(map(str.islower, value)) / len(value),
        sum(map(str.isupper, value)) / len(value),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        *(value.count(char) for char in " .-/:(+@"),
        _is_card(value),
        _is_ipv4(value) or _is_ipv6(value),
        iban_remainder(value) == 1,
        value[-1].isalpha(),
    ]


def _edge_features(context: str, value: str) -> list[float]:
    """Flag whether the value appears to continue past the span boundary. ``context`` is ordered outward from the span."""
    has_adjacent_group = (
        context[:1] in " .-/:" and context[1:].lstrip("()")[:1].isdigit()
    )
    return [
        context[:1].isalnum(),
        has_adjacent_group and context[0] != " ",
        has_adjacent_group and context[0] in value,
    ]


def _cue_features(before: str, kind: str) -> list[float]:
    """Return the distances in words to the nearest preceding cue for ``kind`` and the nearest preceding non-PII cue."""
    words = re.findall(r"[^\W\d_]+|\d+", before)[::-1]
    return [
        next(
            (distance for distance, word in enumerate(words) if word in cues),
            _CONTEXT_CHARS,
        )
        for cues in (CUES[kind], NON_PII_CUES)
    ]
