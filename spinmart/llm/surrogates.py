"""Generate surrogate values that preserve an entity's type, gender, script and format."""

import hmac
import re
import string
import unicodedata
from itertools import zip_longest
from random import Random

from spinmart.llm.entities import (
    GROUPED_KINDS,
    SPELLED_AT,
    SPELLED_DOT,
    STREET_SUFFIXES,
    STREET_PARTICLES,
    STREET_WORDS,
    iban_remainder,
    luhn_remainder,
    deobfuscate_email,
)
from spinmart.llm.person_names import ALPHABETS, GENDERED_ENDINGS, GIVEN_NAMES

# After this many attempts in the original format, each retry adds one character.
EXACT_FORMAT_ATTEMPTS = 4

_OCTETS_BY_DIGITS = {1: range(1, 10), 2: range(10, 100), 3: range(128, 224)}
_EMAIL_SEPARATOR = re.compile(rf"{SPELLED_AT}|{SPELLED_DOT}|[.@]")
_STREET_PART = re.compile(
    rf"\b(?:{STREET_WORDS}|{STREET_PARTICLES})\b|(?P<number>[0-9]+)"
    rf"|(?P<name>[^\W\d]+?)(?P<ending>{STREET_SUFFIXES}|\b)"
)


class SurrogateGenerator:
    """Generates surrogates deterministically from the key, the entity and the attempt number."""

    def __init__(self, key: str):
        if not key:
            raise ValueError("surrogates need a key")
        self._key = key.encode()
        # Use a keyed cyclic permutation of each given-name list, so no two names share a surrogate.
        self._given_names = {}
        for names in GIVEN_NAMES.values():
            cycle = sorted(names, key=lambda name: self._random(name).random())
            self._given_names |= zip(cycle, cycle[1:] + cycle[:1])

    def _random(self, *context: object) -> Random:
        return Random(
            hmac.digest(self._key, "\0".join(map(str, context)).encode(), "sha256")
        )

    def draw(self, entity: str, attempt: int = 0) -> str:
        """Return a surrogate for a `kind:value` entity, in the same format."""
        kind, _, value = entity.partition(":")
        rng = self._random(entity, attempt)
        padding = max(attempt + 1 - EXACT_FORMAT_ATTEMPTS, 0)
        match kind:
            case "given_name" | "name":
                surrogate = self._name(value, attempt, padding)
            case "email":
                surrogate = self._email(value, attempt, padding, rng)
            case "ipv4":
                ranges = (_OCTETS_BY_DIGITS[len(octet)] for octet in value.split("."))
                surrogate = ".".join(
                    str(rng.choice(range(1, 255) if padding else r)) for r in ranges
                )
            case "card":
                body = value[0] + _randomize_characters(value[2:] + "0" * padding, rng)
                surrogate = body + str(
                    (luhn_remainder(value) - luhn_remainder(body + "0")) % 10
                )
            case "iban":
                body = _randomize_characters(value[4:] + "0" * padding, rng)
                surrogate = (
                    f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{body}'):02}{body}"
                )
            case "phone":
                first_digit = "0" if value[0] == "0" else rng.choice("23456789")
                surrogate = first_digit + _randomize_characters(
                    value[1:] + "0" * padding, rng
                )
            case "street":
                surrogate = _generate_street_address(value, padding, rng)
            case "ipv6" if padding:
                surrogate = rng.randbytes(16).hex(":", 2)
            case "secret" | "mac" | "ipv6":
                surrogate = _randomize_code(value + "0" * padding, rng)
            case _:
                surrogate = rng.choice("12345678") + _randomize_characters(
                    "0" * padding + value[1:], rng
                )
        return f"{kind}:{surrogate}"

    def _name(self, name: str, attempt: int = 0, padding: int = 0) -> str:
        if name in self._given_names:
            return self._given_names[name]
        suffix = next((e for e in GENDERED_ENDINGS if name[3:].endswith(e)), "")
        stem = name.removesuffix(suffix)
        return (
            _randomize_characters(
                (stem * padding)[:padding] + stem, self._random(name, attempt)
            )
            + suffix
        )

    def _email(self, address: str, attempt: int, padding: int, rng: Random) -> str:
        """Generate an email surrogate, mapping words like names and each domain consistently."""

        def replace_local_word(word: re.Match) -> str:
            is_name = not attempt and len(word[0]) > 2 and word[0].isalpha()
            return (
                self._name(word[0]) if is_name else _randomize_characters(word[0], rng)
            )

        local_part, _, domain = address.rpartition("@")
        *labels, tld = domain.split(".")
        local_part = re.sub(
            r"\d+|[^\W\d_]+", replace_local_word, local_part + "0" * padding
        )
        return f"{local_part}@{'.'.join([*map(self._name, labels), tld])}"


def format_surrogate(mention: str, surrogate: str) -> str:
    """Format a `kind:value` surrogate with the separators and casing of the original mention."""
    kind, _, value = surrogate.partition(":")
    if kind == "secret":
        return value
    if kind == "email" and (deobfuscated := deobfuscate_email(mention)) != mention:
        separators = iter(_EMAIL_SEPARATOR.findall(mention))
        return re.sub(
            "[.@]",
            lambda m: next(separators, m[0]),
            format_surrogate(deobfuscated, surrogate),
        )
    if kind in GROUPED_KINDS:
        chars = iter(value)
        value = "".join(
            [next(chars) if c.isalnum() else c for c in mention] + list(chars)
        )
    if mention.isupper():
        return value.upper()
    pairs = zip_longest(value, mention, fillvalue="")
    return "".join(new.upper() if old.isupper() else new for new, old in pairs)


def _generate_street_address(address: str, padding: int, rng: Random) -> str:
    """Randomize the street name and house number, preserving street types and particles."""

    def replace_part(part: re.Match) -> str:
        if part["number"]:
            return rng.choice("123456789") + _randomize_characters(
                part[0][1:] + "0" * padding, rng
            )
        return (
            _randomize_characters(part["name"], rng) + part["ending"]
            if part["name"]
            else part[0]
        )

    return _STREET_PART.sub(replace_part, address)


def _replacement_characters(character: str) -> str:
    """Return a character's valid replacements: digits, or the vowels or consonants of its script."""
    if character in string.digits:
        return string.digits
    if not character.isalnum():
        return character
    script = unicodedata.name(character, "").partition(" ")[0]
    if script in ALPHABETS:
        vowels, consonants = ALPHABETS[script]
        return (
            vowels
            if unicodedata.normalize("NFD", character)[0] in vowels
            else consonants
        )
    block_start = ord(character) // 64 * 64
    category = unicodedata.category(character)
    candidates = map(chr, range(block_start, block_start + 64))
    return "".join(c for c in candidates if unicodedata.category(c) == category)


def _randomize_characters(text: str, rng: Random) -> str:
    return "".join(rng.choice(_replacement_characters(character)) for character in text)


def _randomize_code(code: str, rng: Random) -> str:
    """Randomize a code, preserving character class and case. Hexadecimal stays hexadecimal."""
    is_hex = set(code) <= set(string.hexdigits + ":-")
    lowercase = "abcdef" if is_hex else string.ascii_lowercase
    alphabets = {
        c: alphabet
        for alphabet in (string.digits, lowercase, lowercase.upper())
        for c in alphabet
    }
    return "".join(
        rng.choice(alphabets.get(c) or _replacement_characters(c)) for c in code
    )
