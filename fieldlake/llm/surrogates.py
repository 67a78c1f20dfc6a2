"""Generates format-preserving surrogate values for entities from a secret key."""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import math
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import count
from typing import NamedTuple

from fieldlake.llm.entities import iban_remainder, luhn_remainder
from fieldlake.llm.names import (
    FEMALE,
    GIVEN_NAMES,
    HAN_SURNAMES,
    MALE,
    NAME_KINDS,
    SURNAME,
)

# Number of attempts that use real names before falling back to synthetic ones.
_REAL_NAME_ATTEMPTS = 8

# Per script: consonants, vowels, and the suffixes of female and male given names.
_NAME_SOUNDS = {
    "LATIN": ("bdfgklmnprstv", "aeiou", "a", "o"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", "ина", "ий"),
    "GREEK": ("βγδθκλμνπρτφ", "αειο", "ία", "ος"),
    "ARABIC": ("بتجدرسفكلمن", "اوي", "ة", "ان"),
}
# Common characters in female and male Chinese given names.
_HAN_GIVEN = {
    FEMALE: "芳娜敏静丽艳娟霞秀玲婷雪慧莉兰萍红梅琳颖倩洁璐瑶婉妍茜薇蕾媛",
    MALE: "伟强磊军勇杰涛明超刚平辉鹏斌峰健波宇浩凯俊龙飞彬栋毅亮诚锋坤",
}
# Gendered Russian and Greek surname suffixes.
_SURNAME_ENDINGS = (
    "ова",
    "ева",
    "ина",
    "ская",
    "ов",
    "ев",
    "ин",
    "ский",
    "ος",
    "ης",
    "ας",
    "ου",
)


class Format(NamedTuple):
    """A surrogate domain: each value takes one option per slot, assembled by ``finish``."""

    slots: Sequence[Sequence]
    finish: Callable[[list], str] = "".join

    @property
    def size(self) -> int:
        """The number of possible values."""
        return math.prod(map(len, self.slots))

    @property
    def name(self) -> str:
        """A hash that uniquely identifies the format."""
        return hashlib.sha256(
            repr((self.slots, self.finish.__name__)).encode()
        ).hexdigest()

    def member(self, index: int) -> str:
        """Return the value at the given zero-based index."""
        parts = []
        for options in self.slots:
            index, option_idx = divmod(index, len(options))
            parts.append(options[option_idx])
        return self.finish(parts)


def format_of(kind: str, value: str, widening: int = 0) -> Format:
    """Return the format describing the possible surrogates for ``value``.

    Each ``widening`` step gives a larger format of the same type, usually by adding a character.
    IP addresses have a fixed size, so widening instead allows any address of the same version.
    """
    extra_slots = [string.digits] * widening
    if kind in NAME_KINDS:
        return _synthetic_name_format(kind, value, widening)
    if kind == "email":
        local_part, _, domain = value.rpartition("@")
        host, _, tld = domain.rpartition(".")
        return Format(
            [
                *_slot_alphabets(local_part),
                *extra_slots,
                "@",
                *_slot_alphabets(host),
                [f".{tld}"],
            ]
        )
    if kind == "ipv4":
        ranges_by_length = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
        octets = [
            range(256) if widening else ranges_by_length[len(octet)]
            for octet in value.split(".")
        ]
        return Format(octets, _ipv4)
    if kind == "ipv6":
        groups = ["ffff"] * 8 if widening else value.split(":")
        return Format(
            [range(16 ** len(group) // 16, 16 ** len(group)) for group in groups], _ipv6
        )
    if kind == "card":
        return Format([[value[:2]], *_slot_alphabets(value[2:-1]), *extra_slots], _card)
    if kind == "iban":
        return Format([[value[:2]], *_slot_alphabets(value[4:]), *extra_slots], _iban)
    return Format([*_slot_alphabets(value), *extra_slots])


def propose_surrogate(
    key: bytes, kind: str, value: str, attempt: int, widening: int = 0
) -> str:
    """Return the candidate surrogate for the given attempt, in the canonical form of ``value``."""
    fmt = format_of(kind, value, widening)
    if kind in NAME_KINDS and attempt < _REAL_NAME_ATTEMPTS and not widening:
        fmt = _real_name_format(kind, value) or fmt
    random_ints = generate_keyed_numbers(key, f"{kind}\0{attempt}\0{value}")
    return fmt.finish(
        [options[next(random_ints) % len(options)] for options in fmt.slots]
    )


def generate_keyed_numbers(key: bytes, label: str) -> Iterator[int]:
    """Yield 56-bit pseudorandom integers derived by HMAC from key and label, revealing neither."""
    seed = hmac.digest(key, label.encode(), "sha256")
    for counter in count():
        block = hmac.digest(seed, counter.to_bytes(8), "sha512")
        yield from (
            int.from_bytes(block[offset : offset + 7])
            for offset in range(0, len(block) - 7, 7)
        )


def render_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Format a surrogate to match the case, separators and digit system of ``mention``."""
    if kind in NAME_KINDS:
        return surrogate.upper() if mention.isupper() else surrogate.capitalize()
    if kind in ("email", "ipv6"):
        if mention.isupper():
            return surrogate.upper()
        cased_chars = (
            new.upper() if old.isupper() else new
            for old, new in zip(mention, surrogate)
        )
        return "".join(cased_chars) + surrogate[len(mention) :]
    if kind in ("secret", "ipv4"):
        return surrogate
    symbols = iter(surrogate)
    formatted = "".join(
        _match_digit_system(old, next(symbols)) if old.isalnum() else old
        for old in mention
    )
    return formatted + "".join(symbols)


def _real_name_format(kind: str, value: str) -> Format | None:
    script = _get_script(value[0])
    if script == "CJK":
        return Format([_HAN_GIVEN.get(kind, HAN_SURNAMES)] * len(value))
    names = [
        name.lower()
        for name in GIVEN_NAMES.get(kind, ())
        if _get_script(name[0]) == script
    ]
    return Format([names]) if names else None


def _synthetic_name_format(kind: str, value: str, widening: int) -> Format:
    script = _get_script(value[0])
    length = len(value) + widening
    if script == "CJK":
        last_slot = _HAN_GIVEN.get(kind) if length > 1 else None
        return Format(
            [
                *[_common_han_characters()] * (length - 1),
                last_slot or _common_han_characters(),
            ]
        )
    if script not in _NAME_SOUNDS:
        return Format(_slot_alphabets(value.ljust(length, value[0])))
    consonants, vowels, *suffixes = _NAME_SOUNDS[script]
    suffix = dict(zip((FEMALE, MALE), suffixes)).get(kind, "")
    if kind == SURNAME:
        suffix = next(filter(value.endswith, _SURNAME_ENDINGS), "")
    num_syllables = max(2, (len(value) - len(suffix)) // 2) + widening
    return Format([*[consonants, vowels] * num_syllables, consonants, [suffix]])


def _ipv4(octets: list[int]) -> str:
    return ".".join(map(str, octets))


def _ipv6(groups: list[int]) -> str:
    return str(
        ipaddress.IPv6Address(
            ":".join(f"{group:x}" if group else "" for group in groups)
        )
    )


def _card(digits: list[str]) -> str:
    payload = "".join(digits)
    return f"{payload}{-luhn_remainder(f'{payload}0') % 10}"


def _iban(symbols: list[str]) -> str:
    country = symbols[0]
    account = "".join(symbols[1:])
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"


def _slot_alphabets(value: str) -> list[str]:
    """Return the replacement alphabet for each character. Long hex strings remain hexadecimal."""
    max_letters = 6 if len(value) >= 8 and set(value) <= set(string.hexdigits) else None
    return [
        _get_alphabet(char)[: max_letters if char.isalpha() else None] for char in value
    ]


@cache
def _common_han_characters() -> str:
    """Return the 3,755 level 1 characters of GB 2312."""
    codes = (
        bytes([row, cell]) for row in range(0xB0, 0xD8) for cell in range(0xA1, 0xFF)
    )
    return "".join(code.decode("gb2312", "ignore") for code in codes)


@lru_cache(maxsize=4096)
def _get_alphabet(symbol: str) -> str:
    """Return letters or digits of the same script and case in the same 128-code-point block."""
    if not symbol.isalnum():
        return symbol
    block_start = ord(symbol) // 128 * 128
    block = map(chr, range(block_start, block_start + 128))
    same_category = (
        char
        for char in block
        if unicodedata.category(char) == unicodedata.category(symbol)
    )
    return "".join(
        char for char in same_category if _get_script(char) == _get_script(symbol)
    )


def _get_script(symbol: str) -> str:
    return unicodedata.name(symbol, "UNNAMED").split()[0]


def _match_digit_system(old: str, new: str) -> str:
    """Convert the digit ``new`` to the digit system of ``old``."""
    return (
        chr(ord(old) - int(old) + int(new))
        if old.isdecimal() and new.isdecimal()
        else new
    )
