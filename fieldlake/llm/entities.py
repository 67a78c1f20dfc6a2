"""Detect PII and credentials in text, and resolve each mention to a canonical entity."""

from __future__ import annotations

import ipaddress
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from fieldlake.llm.arrays import lengths_to_offsets, find_segment_indices
from fieldlake.llm.names import PERSON_PREFILTER, find_names

# These scripts may not put spaces around an email address, so a script change marks its boundary.
_UNSPACED_SCRIPT_CLASS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Hangul}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_MAILBOX = rf"[[\w.%+\-]--{_UNSPACED_SCRIPT_CLASS}]"
_LABEL = rf"[[\w\-]--{_UNSPACED_SCRIPT_CLASS}]"

# Only the named group is replaced. Surrounding labels, key prefixes and country codes are kept.
_IDENTIFIER_PATTERN = regex.compile(
    rf"""
    (?P<email> (?: (?<!{_MAILBOX}) {_MAILBOX}++ | (?<!{_UNSPACED_SCRIPT_CLASS}) {_UNSPACED_SCRIPT_CLASS}++ )
      @ (?: (?:{_LABEL}++\.)+ [\p{{L}}--{_UNSPACED_SCRIPT_CLASS}]{{2,}} | (?:{_UNSPACED_SCRIPT_CLASS}++\.)+ \p{{L}}{{2,}} ) )
    """
    r"""
    | (?i: password | passwd | secret | token | (?:api|access|secret)[_\-]?key ) ["']?
      (?: = | [ ]?[=:][ ]?["'] | [ ]?[=:][ ]?(?=[^\s\d=:]*\d) )
      (?! [A-Za-z_]\w*+ (?: \.[A-Za-z_]+\b(?![\d\-]) | [(\[] ) ) (?P<secret> [^\s"',;&]{5,}[\w=] )
    | \bBearer[ ] (?=[A-Za-z._\-]*+[0-9] | \S{24})
      (?P<secret> [0-9A-Za-z._~+/\-]{11,}[0-9A-Za-z_\-] )
    | (?<![0-9A-Za-z_]) (?:
        (?:AKIA|ASIA) (?P<secret> [0-9A-Z]{16} )
        | (?:gh[pousr]_ | sk[\-_] | xox[abp]- | AIza) (?P<secret> [0-9A-Za-z_\-]{20,} )
        | eyJ (?P<secret> [0-9A-Za-z_\-]{8,}+ (?:\.[0-9A-Za-z_\-]{8,}+){2} )
        | (?P<iban> [A-Z]{2}[0-9]{2} (?:[ ]?[0-9A-Z]{4}){3,7} (?:[ ]?[0-9A-Z]{1,3})? )
        | (?<![0-9]\.) (?P<ipv4> (?:[0-9]{1,3}\.){3} [0-9]{1,3} ) (?!\.[0-9])
        | (?<!:) (?P<ipv6> [0-9A-Fa-f]{4} (?: ::? [0-9A-Fa-f]{1,4} ){2,7} )
        | (?<!\d\.?) (?P<card> \d{13,19} | \d{4} (?:[ \-]\d{4}){3} | \d{4}[ \-]\d{6}[ \-]\d{5} )
        | (?P<national_id> \d{3}-\d\d-\d{4} )
        | (?:\+\d{1,3}[ .\-]?)? (?P<phone> (?:\(\d{3}\)[ ]? | \d{3}[.\-]) \d{3}[.\-]\d{4} )
        | \+ (?: \d{1,3}[ .\-] | [17] | \d\d )
          (?P<phone> \(?\d{1,4}\)? (?:[ .\-]?\d{2}){2} (?:[ .\-]?\d{1,4}){1,3} )
        | (?<!\d[ .,]) (?P<phone> (?:\(\d{3}\) | \d{3}) [ ]\d{3}[ ]\d{4}
            | 0\d{1,4}[ ]\d{3,4}[ ]?\d{3,4} | 0\d (?:[ .]\d\d){4} ) (?![ .,]\d)
    ) (?![\dA-Za-z])
    """,
    regex.VERBOSE | regex.V1,
)
_PRIVATE_KEY_PATTERN = regex.compile(
    r"""-----BEGIN[ A-Z]*PRIVATE[ ]KEY[ A-Z]*----- (?:\s|\\n)* (?:[\w-]+:[ ].*\s+)*
    (?P<secret> [0-9A-Za-z+/]+=* (?: (?:\s|\\n)+ [0-9A-Za-z+/=]+ (?=\s*$ | \\n | \s*-----) )* )""",
    regex.VERBOSE | regex.MULTILINE,
)
# Issuer prefixes and card number lengths for Visa, Mastercard, American Express, Diners Club, JCB
# and Discover/UnionPay.
_CARD_ISSUER_PATTERN = regex.compile(
    r"4\d{12}(\d{3}){0,2}|(5[1-5]|2[2-7])\d{14}|3[47]\d{13}|3[068]\d{12}|35\d{14}|6[0245]\d{14,17}"
)
# A line can only match the patterns above if it matches this one, which Arrow checks much faster.
_IDENTIFIER_PREFILTER = r"\p{Nd}|[@=:]|AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox|eyJ|Bearer"


class Mention(NamedTuple):
    """An entity mention at characters ``[start, end)``, with its kind and canonical value."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return the sorted, non-overlapping mentions in each text. Null texts have no mentions."""
    mentions: list[list[Mention]] = [[] for _ in range(len(texts))]
    # Identifiers never span lines, so only search the lines that pass the prefilter.
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    first_lines = lines_by_text.offsets.to_numpy()
    line_offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    candidate_lines = _find_candidate_indices(lines, _IDENTIFIER_PREFILTER)
    for line_idx, text_idx in zip(
        candidate_lines, find_segment_indices(first_lines, candidate_lines)
    ):
        offset = int(line_offsets[line_idx] - line_offsets[first_lines[text_idx]])
        mentions[text_idx] += _find_identifiers(lines[line_idx].as_py(), offset)
    for text_idx in _find_candidate_indices(texts, "PRIVATE KEY"):
        mentions[text_idx] = _merge_mentions(
            list(_find_private_keys(texts[text_idx].as_py())), mentions[text_idx]
        )
    for text_idx in _find_candidate_indices(texts, PERSON_PREFILTER):
        mentions[text_idx] = _merge_mentions(
            mentions[text_idx], _find_name_mentions(texts[text_idx].as_py())
        )
    return mentions


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 check remainder, which is 1 for a valid account number."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def _find_candidate_indices(texts: pa.Array, prefilter: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, prefilter)).to_pylist()


def _find_identifiers(line: str, offset: int) -> Iterator[Mention]:
    for match in _IDENTIFIER_PATTERN.finditer(line):
        kind = match.lastgroup
        if value := _canonicalize(kind, match[kind]):
            yield Mention(
                offset + match.start(kind), offset + match.end(kind), kind, value
            )


def _find_private_keys(text: str) -> Iterator[Mention]:
    """Yield one mention per line of a private key, so that replacement preserves the layout."""
    for block in _PRIVATE_KEY_PATTERN.finditer(text):
        body = block["secret"].replace("\\n", "  ")
        for line in regex.finditer(r"[0-9A-Za-z][0-9A-Za-z+/]*", body):
            start = block.start("secret") + line.start()
            yield Mention(start, start + len(line[0]), "secret", line[0])


def _find_name_mentions(text: str) -> list[Mention]:
    spans = find_names(text)
    return [
        Mention(start, end, kind, text[start:end].lower()) for start, end, kind in spans
    ]


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of a matched value, or None if it fails validation."""
    if kind in ("phone", "card", "national_id"):
        digits = "".join(str(int(char)) for char in raw_value if char.isdecimal())
        is_valid_card = _CARD_ISSUER_PATTERN.fullmatch(digits) and not luhn_remainder(
            digits
        )
        return digits if kind != "card" or is_valid_card else None
    if kind == "iban":
        compact = raw_value.replace(" ", "")
        return (
            compact if iban_remainder(compact) == 1 or compact[2:].isdigit() else None
        )
    if kind == "ipv4":
        octets = [int(octet) for octet in raw_value.split(".")]
        return ".".join(map(str, octets)) if max(octets) < 256 else None
    if kind == "ipv6":
        try:
            return str(ipaddress.IPv6Address(raw_value))
        except ValueError:
            return None
    return raw_value.lower() if kind == "email" else raw_value


def _merge_mentions(
    existing: list[Mention], candidates: list[Mention]
) -> list[Mention]:
    """Merge the sorted ``existing`` mentions with the candidates that do not overlap them."""

    def has_no_overlap(mention: Mention) -> bool:
        insert_idx = bisect_left(existing, (mention.end,))
        return not insert_idx or existing[insert_idx - 1].end <= mention.start

    return sorted([*existing, *filter(has_no_overlap, candidates)])
