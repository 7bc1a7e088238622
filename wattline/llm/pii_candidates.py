"""Strict pattern matching, candidate generation and feature extraction for PII detection.

Every pattern runs in linear time, even on adversarial input.
"""

import ipaddress
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

from wattline.llm.pii_secrets import (
    SECRET_CUES,
    randomness_features,
    find_secret_ranges,
)

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "secret")

# Context keywords for each PII kind, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": (
        "email",
        "e-mail",
        "mail",
        "write to",
        "contact",
        "kontakt",
        "courriel",
        "correo",
    ),
    "ip": (
        "ip",
        "ipv6",
        "address",
        "host",
        "server",
        "client",
        "login from",
        "adresse",
    ),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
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
    "secret": SECRET_CUES,
}
# Keywords indicating that the number that follows is not PII.
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "build",
        "serial",
        "tracking",
        "total",
        "price",
    ),
    *("section", "date", "id", "rechnung", "commande", "facture", "pedido", "factura"),
    *("commit", "checksum", "sha256", "file"),
)
# Common top-level domains in email addresses.
COMMON_TLDS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "mx")

# _EMAIL and _IP also consume incomplete matches, to avoid rescanning the same characters.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# An explicit first digit lets the regex engine skip ahead to it, which is twice as fast as `+`.
_DIGIT_GROUP = re.compile(r"[0-9][0-9]*")
_DIGIT_GROUP_SEPARATOR = re.compile(r"[ \u00a0]?[-./()\u2013]?[ \u00a0]?|\[\.\]")
_DOT = r"(?:\.| ?[\[({](?:dot|DOT|\.)[\])}] ?| dot | DOT )"
_EMAIL_DOMAIN = re.compile(
    rf"(?:@|\[at\]|\(at\)|\{{at\}}|\[AT\]|\(AT\)| at | AT ) ?[\w-]{{1,63}}+"
    rf"(?:{_DOT}[\w-]{{1,63}}+){{1,126}}"
)
_LOCAL_PART_PATTERNS = (
    re.compile(r"(?<![\w.%+-])[\w.%+-]++ ?\Z"),
    re.compile(rf"(?<![\w.%+-])(?:[\w.%+-]++{_DOT})+[\w.%+-]++ ?\Z"),
)
_IPV6_CANDIDATE = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}")
_DATE = re.compile(
    r"(19|20)\d\d[-./]\d\d?[-./]\d\d?\b|\d\d?[-./]\d\d?[-./](19|20)\d\d\b"
)
_CUE_PATTERNS = {
    kind: re.compile(rf"\b(?:{'|'.join(keywords)})\b")
    for kind, keywords in (CONTEXT_KEYWORDS | {None: NON_PII_KEYWORDS}).items()
}
_CONTEXT_CHARS = 32
_MAX_DIGITS = 19
_MAX_LOCAL_PART_LENGTH = 64


class Span(NamedTuple):
    """A code point range [`start`, `end`). `probability` is None for strict matches."""

    kind: str
    start: int
    end: int
    probability: float | None = None


def find_strict_spans(text: str) -> list[Span]:
    """Find well-formed emails, IPv4 addresses, card numbers and international phone numbers.

    Each kind is matched left to right without overlaps. Matches that fail validation are dropped.
    """
    matches = []
    if "@" in text:
        matches += [("email", match) for match in _EMAIL.finditer(text) if match[1]]
    if _has_digit(text):
        matches += [
            ("ip", m)
            for m in _IP.finditer(text)
            if m[1] and _are_octets(m[0].split("."))
        ]
        matches += [
            ("card", m) for m in _CARD.finditer(text) if _is_card(_extract_digits(m[0]))
        ]
        matches += [
            ("phone", m)
            for m in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(m[0])) <= 15
        ]
    return [Span(kind, *match.span()) for kind, match in matches]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield possibly overlapping PII candidates in national, spaced or obfuscated formats.

    Only the limits set by the standards apply: 19 digits per number regardless of grouping,
    64 characters per email local part, and 127 labels of 63 characters per domain. Credentials
    (kind `secret`) have no strict pattern and only appear as candidates.
    """
    if _has_digit(text):
        yield from _find_numeric_candidates(text)
    for domain in _EMAIL_DOMAIN.finditer(text):
        at_index = domain.start()
        for pattern in _LOCAL_PART_PATTERNS:
            if local_part := pattern.search(
                text, max(at_index - _MAX_LOCAL_PART_LENGTH - 1, 0), at_index
            ):
                yield Span("email", local_part.start(), domain.end())
    if ":" in text:
        yield from (
            Span("ip", *match.span()) for match in _IPV6_CANDIDATE.finditer(text)
        )
    yield from (Span("secret", *bounds) for bounds in find_secret_ranges(text))


def extract_span_features(text: str, span: Span) -> list[int]:
    """Build a candidate's feature vector from its kind, format and context."""
    span_text = text[span.start : span.end]
    left_context = (
        text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower().replace("_", " ")
    )
    right_context = text[span.end : span.end + _CONTEXT_CHARS].lower()
    return [
        *(span.kind == kind for kind in KINDS),
        *_format_features(span_text.lower()),
        *_context_features(span.kind, left_context, right_context),
        *randomness_features(span_text if span.kind == "secret" else ""),
    ]


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def _find_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield each sequence of adjacent digit groups whose length fits a phone, card or IP value."""
    groups = deque(maxlen=_MAX_DIGITS)
    for match in _DIGIT_GROUP.finditer(text):
        if groups and not _DIGIT_GROUP_SEPARATOR.fullmatch(
            text, groups[-1][1], match.start()
        ):
            groups.clear()
        groups.append(match.span())
        n_digits, end = 0, match.end()
        for n_groups, (start, group_end) in enumerate(reversed(groups), 1):
            n_digits += group_end - start
            if n_digits > _MAX_DIGITS:
                break
            if 7 <= n_digits <= 15:
                yield Span("phone", start - text.endswith(("+", "("), 0, start), end)
            if n_digits >= 12:
                yield Span("card", start, end)
            if n_groups == 4 and n_digits <= 12 and text.count(".", start, end) == 3:
                yield Span("ip", start, end)


def _format_features(span_text: str) -> list[int]:
    groups = _DIGIT_GROUP.findall(span_text) or ["0"]
    sizes = [len(group) for group in groups]
    digits = "".join(groups)
    last_word = re.split(r"\W", span_text)[-1]
    return [
        *(
            len(span_text),
            len(digits),
            len(sizes),
            sizes[0],
            sizes[-1],
            min(sizes),
            max(sizes),
        ),
        *(
            span_text.count(separator)
            for separator in (" ", "-", ".", "/", ":", "@", "(", "[", " at ", "dot")
        ),
        len(set(_DIGIT_GROUP.split(span_text)[1:-1])),
        span_text.count("(") == span_text.count(")"),
        span_text.startswith("+"),
        int(digits[0]),
        luhn_checksum(digits) % 10 == 0,
        (
            _is_ipv6(span_text)
            if ":" in span_text
            else len(groups) == 4 and _are_octets(groups)
        ),
        bool(_DATE.search(span_text)),
        last_word.isalpha(),
        last_word in COMMON_TLDS,
    ]


def _context_features(kind: str, left_context: str, right_context: str) -> list[int]:
    def get_keyword_distance(pattern: re.Pattern) -> int:
        return min(
            (
                len(left_context) - match.end()
                for match in pattern.finditer(left_context)
            ),
            default=_CONTEXT_CHARS,
        )

    return [
        get_keyword_distance(_CUE_PATTERNS[kind]),
        get_keyword_distance(_CUE_PATTERNS[None]),
        bool(_CUE_PATTERNS[kind].search(right_context)),
        *(
            _has_digit(left_context[-2:]),
            left_context[-1:].isalnum(),
            left_context[-1:] in (".", "-", "/", "]"),
        ),
        *(
            _has_digit(right_context[:2]),
            right_context[:1].isalnum(),
            right_context[:1] in (":", "-", "/", "["),
        ),
        left_context.rstrip(" ])}").endswith((" dot", "[dot", "(dot", "{dot")),
        len(_extract_digits(left_context)),
        len(_extract_digits(right_context)),
    ]


def _has_digit(text: str) -> bool:
    return any(digit in text for digit in "0123456789")


def _extract_digits(text: str) -> str:
    return "".join(_DIGIT_GROUP.findall(text))


def _are_octets(parts: list[str]) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in parts)


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and luhn_checksum(digits) % 10 == 0


def _is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_unspecified
    except ValueError:
        return False
