"""Candidate PII span detection and the weak supervision labelers that vote on each span.

Each PII kind has three labelers: *pattern* validates the format, *gazetteer* checks lists of known values,
and *context* checks the preceding words. Each votes for (1), against (-1) or abstains (0).
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

FOR, ABSTAIN, AGAINST = 1, 0, -1
LABELERS = ("pattern", "gazetteer", "context")

Span = tuple[int, int]

# Gazetteers: common top-level domains, file extensions that resemble them, and common given names.
TOP_LEVEL_DOMAINS = frozenset(
    "au br ca ch cn co com de edu es eu fr gov in info io it jp net nl org ru uk us".split()
)
FILE_EXTENSIONS = frozenset("css gif jpeg jpg js png svg webp".split())
GIVEN_NAMES = frozenset(
    "ahmed alice andrea anna antonio barbara carlos carmen daniel david elena elizabeth emma fatima hans james "
    "jean jennifer john jose juan julia laura linda maria marie mary michael mohammed patricia paul peter pierre "
    "richard robert sarah sophie susan thomas william".split()
)

# Known prefixes: card issuers, IBAN country codes, access keys, and non-public IPs, which don't identify a person.
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
IBAN_COUNTRIES = tuple(
    "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
)
KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")
NON_PUBLIC_IP_PREFIXES = ("0.", "10.", "127.", "192.168.", "255.", "fe80:")
CALLING_CODES = tuple(
    f"+{code}" for code in (1, 7, 31, 33, 34, 39, 41, 44, 49, 52, 55, 61, 81, 86, 91)
)

# A number or code that follows one of these keywords is rarely PII.
NON_PII_KEYWORDS = frozenset(
    "build checksum commit doi hash invoice isbn md5 order serial sha1 sha256 version".split()
)
CONTEXT_WORDS, CONTEXT_CHARACTERS = 3, 48

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_HOST_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGIT_PATTERN = re.compile("[0-9]")
WORD_PATTERN = re.compile(r"[^\W_]+")


def _make_regex_matcher(
    pattern: str, prefilter: tuple[str, ...] = tuple(string.digits)
) -> Callable[[str], Iterator[Span]]:
    """Build a matcher that yields the span of each match, or of its capture group if it has one.

    Texts that contain none of the ``prefilter`` substrings are skipped.
    """
    regex = re.compile(pattern)

    def find_spans(text: str) -> Iterator[Span]:
        if any(substring in text for substring in prefilter):
            yield from (match.span(regex.groups) for match in regex.finditer(text))

    return find_spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield leftmost email spans. Scanning backwards from each host keeps the search linear on long letter runs."""
    search_start = 0
    for host in EMAIL_HOST_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : host.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        search_start = host.start()
        if start < host.start():
            search_start = host.end()
            yield start, search_start


def _vote(is_positive: bool, is_negative: bool = False) -> int:
    return FOR if is_positive else AGAINST if is_negative else ABSTAIN


def _make_validation_labeler(is_valid: Callable[[str], bool]) -> Callable[[str], int]:
    return lambda span: FOR if is_valid(span) else AGAINST


def _make_prefix_labeler(prefixes: tuple[str, ...]) -> Callable[[str], int]:
    return lambda span: _vote(span.startswith(prefixes))


def _vote_on_domain(span: str) -> int:
    suffix = WORD_PATTERN.findall(f"none {span[-CONTEXT_CHARACTERS:]}".lower())[-1]
    return _vote(suffix in TOP_LEVEL_DOMAINS, suffix in FILE_EXTENSIONS)


def _is_ip_address(span: str) -> bool:
    return ":" in span or all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in span.split(".")
    )


def _is_card(span: str) -> bool:
    digits = [int(digit) for digit in reversed(DIGIT_PATTERN.findall(span))]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(span: str) -> bool:
    return (
        int("".join(str(int(char, 36)) for char in span[4:] + span[:4] if char != " "))
        % 97
        == 1
    )


def _is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _vote_on_randomness(span: str) -> int:
    """Vote on whether a span looks random. Keys have far more letter-digit transitions than names or words."""
    transitions = len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", span))
    return _vote(transitions >= 4 and len(set(span)) >= 10, transitions <= 1)


class PiiKind(NamedTuple):
    """Matchers and labelers for one PII kind. A ``strict`` match that passes ``pattern`` is marked ``certain``."""

    name: str
    strict: Callable[[str], Iterator[Span]] | None
    loose: Callable[[str], Iterator[Span]]
    pattern: Callable[[str], int]
    gazetteer: Callable[[str], int]
    cues: str


PII_KINDS = (
    PiiKind(
        "email",
        strict=_find_emails,
        loose=_make_regex_matcher(
            r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
            ("[at]", "(at)"),
        ),
        pattern=lambda span: FOR,
        gazetteer=_vote_on_domain,
        cues="contact correo courriel email mail mailto write",
    ),
    PiiKind(
        "ip",
        strict=_make_regex_matcher(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        loose=_make_regex_matcher(
            r"(?<![\w:])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![\w:])", (":",)
        ),
        pattern=_make_validation_labeler(_is_ip_address),
        gazetteer=lambda span: _vote(False, span.startswith(NON_PUBLIC_IP_PREFIXES)),
        cues="address client host ip ipv4 ipv6 login server",
    ),
    PiiKind(
        "card",
        strict=_make_regex_matcher(r"[0-9](?:[ -]?[0-9]){12,}+"),
        loose=_make_regex_matcher(r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3})\b"),
        pattern=_make_validation_labeler(_is_card),
        gazetteer=_make_prefix_labeler(CARD_PREFIXES),
        cues="amex card carte credit debit karte mastercard tarjeta visa",
    ),
    PiiKind(
        "phone",
        strict=_make_regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        loose=_make_regex_matcher(
            r"(?<![\w+.-])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[/-])[0-9]{3,4}[ -][0-9]{3,4}(?![\w-])"
        ),
        pattern=_make_validation_labeler(
            lambda span: 9 <= len(DIGIT_PATTERN.findall(span)) <= 15
        ),
        gazetteer=_make_prefix_labeler(CALLING_CODES),
        cues="call cell fax mobile phone tel telefon telephone teléfono téléphone",
    ),
    PiiKind(
        "iban",
        strict=None,
        loose=_make_regex_matcher(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
        ),
        pattern=_make_validation_labeler(_is_iban),
        gazetteer=_make_prefix_labeler(IBAN_COUNTRIES),
        cues="account bank compte cuenta iban konto transfer",
    ),
    PiiKind(
        "ssn",
        strict=None,
        loose=_make_regex_matcher(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        pattern=_make_validation_labeler(_is_social_security_number),
        gazetteer=lambda span: ABSTAIN,
        cues="security social ssn taxpayer",
    ),
    PiiKind(
        "secret",
        strict=None,
        loose=_make_regex_matcher(
            r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+"
        ),
        pattern=_vote_on_randomness,
        gazetteer=_make_prefix_labeler(KEY_PREFIXES),
        cues="apikey auth bearer key passwd password secret token",
    ),
    PiiKind(
        "name",
        strict=None,
        loose=_make_regex_matcher(
            r"\b(?=([A-Z][a-zß-öø-ÿ]++ [A-Z][a-zß-öø-ÿ]++)\b)", (" ",)
        ),
        pattern=lambda span: _vote(False, len(set(span.split())) == 1),
        gazetteer=lambda span: _vote(span.split()[0].lower() in GIVEN_NAMES),
        cues="dear dr frau herr madame monsieur mr mrs ms name prof señor señora",
    ),
)


class Candidate(NamedTuple):
    """A candidate span with its code point offsets, index into ``PII_KINDS`` and labeler votes."""

    kind: int
    start: int
    end: int
    certain: bool
    votes: tuple[int, int, int]


def _label_span(text: str, kind_index: int, span: Span, is_strict: bool) -> Candidate:
    kind, (start, end) = PII_KINDS[kind_index], span
    context_words = set(
        WORD_PATTERN.findall(text[max(start - CONTEXT_CHARACTERS, 0) : start].lower())[
            -CONTEXT_WORDS:
        ]
    )
    context_vote = _vote(
        not context_words.isdisjoint(kind.cues.split()),
        not context_words.isdisjoint(NON_PII_KEYWORDS),
    )
    votes = kind.pattern(text[start:end]), kind.gazetteer(text[start:end]), context_vote
    return Candidate(kind_index, start, end, is_strict and votes[0] == FOR, votes)


def find_candidates(text: str) -> list[Candidate]:
    """Return the candidate PII spans in ``text``, ordered by kind and start offset.

    Includes every ``certain`` span, plus any other span that received a vote and overlaps no ``certain`` span.
    """
    candidates = []
    for kind_index, kind in enumerate(PII_KINDS):
        strict_spans = set(kind.strict(text)) if kind.strict else set()
        candidates += [
            _label_span(text, kind_index, span, span in strict_spans)
            for span in sorted(strict_spans.union(kind.loose(text)))
        ]
    certain_mask = bytearray(len(text))
    for span in candidates:
        if span.certain:
            certain_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return [
        span
        for span in candidates
        if span.certain
        or (any(span.votes) and certain_mask.find(1, span.start, span.end) < 0)
    ]
