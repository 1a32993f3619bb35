"""Detect PII and secrets in text using regex patterns, checksums and name lists."""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from spinmart.llm.person_names import (
    GIVEN_NAMES,
    INTRODUCTIONS,
    LONG_TITLES,
    SHORT_TITLES,
)

# Entity kinds whose separators vary, so their values are normalized to letters and digits.
GROUPED_KINDS = frozenset({"card", "iban", "mac", "phone", "ssn"})

# Obfuscated forms of "@" and ".", used to hide email addresses from scrapers.
SPELLED_AT, SPELLED_DOT = (rf" ?[\[(](?i:{word})[\])] ?" for word in ("at", "dot"))

# Street types: suffixes in German, and words preceding the street name in French and Spanish.
STREET_SUFFIXES = "straße|strasse|str\\.|gasse|allee"
STREET_WORDS = "rue|avenue|boulevard|impasse|calle|avenida|paseo"
STREET_PARTICLES = "de|del|des|du|la|las|los"

_GIVEN_NAME_SET = frozenset(name for names in GIVEN_NAMES.values() for name in names)


class Mention(NamedTuple):
    """The span of a detected entity. Mentions of the same entity share a `kind` and `value`."""

    start: int
    end: int
    kind: str
    value: str

    @property
    def entity(self) -> str:
        """The entity key, formatted as `kind:value`."""
        return f"{self.kind}:{self.value}"


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_card(digits: str) -> bool:
    # Sixteen digits are treated as a card even if mistyped; other lengths must pass validation.
    is_valid = (
        13 <= len(digits) <= 19 and digits[0] in "23456" and luhn_remainder(digits) == 0
    )
    return len(digits) == 16 or is_valid


def _is_ip_address(text: str) -> bool:
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return False
    return not (
        address.is_loopback or address.is_unspecified or text.startswith("255.255.255.")
    )


class _Detector(NamedTuple):
    """An entity pattern and validator. With `may_overrun`, extra trailing words are trimmed."""

    kind: str
    pattern: str
    accepts: Callable[[str], bool] = bool
    may_overrun: bool = False


# Detectors are listed in order of precedence. The capture group is the span to replace.
_NOT_AFTER = r"(?<![\w+]|[0-9][.-])"
_NOT_BEFORE = r"(?!\w|[.-][0-9])"
_HEX = "[0-9a-fA-F]"
_NO_GROUP_BEFORE = rf"(?<!\w|::|\b{_HEX}{{1,4}}:)"
_NO_GROUP_AFTER = r"(?!\w|:[\w:])"
_STREET = rf"(?i:{STREET_WORDS})(?: (?:{STREET_PARTICLES})){{0,2}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}}"
_DETECTORS = (
    _Detector(
        "secret",
        r"://[\w.%-]++:([^\s/@${}<>]++)@",
        lambda value: sum(map(str.isalnum, value)) >= 4,
    ),
    # A domain name has at most 127 labels.
    _Detector(
        "email",
        r"(?<![\w.+%-])([\w.+%-]++(?:['’](?<=\b[Oo].)[\w.+%-]++)?"
        rf"(?:@|(?:{SPELLED_DOT}[\w+%-]++){{0,3}}{SPELLED_AT})"
        rf"(?:[\w-]++(?:\.|{SPELLED_DOT})){{1,126}}\p{{L}}{{2,}}+)",
    ),
    _Detector("secret", r"(?<![\w-])eyJ[\w-]{8,}+\.([\w-]{8,}+\.[\w-]{8,}+)"),
    _Detector(
        "secret",
        r"\b(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|xox[abprs]-|[sr]k_(?:live|test)_|sk-|Bearer )"
        r"((?=[\w-]{0,40}[0-9A-Z])[\w-]{16,}+(?:\.[\w-]++)*+)",
    ),
    _Detector(
        "secret",
        r"""(?i:token|secret|passw(?:or)?d|(?:api|access|private|secret)[_ -]?key)["']? ?[:=] ?"""
        r"""(?|["']([^\s"']{6,}+)["']|((?=[\w+/-]{0,40}[0-9])[\w+/-]{8,}+))""",
        lambda value: sum(map(str.isalnum, value)) >= 4,
    ),
    _Detector("secret", r"""["']([0-9a-fA-F]{32,}+)["']"""),
    _Detector(
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        lambda value: len(value) >= 15 and iban_remainder(value) == 1,
        may_overrun=True,
    ),
    _Detector(
        "mac", rf"{_NO_GROUP_BEFORE}((?:{_HEX}{{2}}:){{5}}{_HEX}{{2}}){_NO_GROUP_AFTER}"
    ),
    _Detector(
        "mac",
        rf"(?<![\w-])((?:{_HEX}{{2}}-){{5}}{_HEX}{{2}})(?![\w-])",
        lambda value: not value.isdigit(),
    ),
    _Detector(
        "ipv6",
        rf"{_NO_GROUP_BEFORE}({_HEX}{{4}}(?:::?{_HEX}{{1,4}}){{1,7}}(?:::)?){_NO_GROUP_AFTER}",
        _is_ip_address,
    ),
    _Detector(
        "ipv4",
        r"(?<!\w|[0-9]\.)((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\w|\.[0-9])",
        _is_ip_address,
    ),
    _Detector(
        "card",
        r"(?<!\w|[0-9]\.)([0-9]{13,19}|[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}))"
        r"(?!\w|\.[0-9])",
        _is_card,
    ),
    _Detector("ssn", rf"{_NOT_AFTER}([0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}){_NOT_BEFORE}"),
    _Detector(
        "ssn",
        r"\b(?:SSN|(?i:social security (?:number|no\.)))(?: is|:)? ?"
        rf"([0-9]{{3}} ?[0-9]{{2}} ?[0-9]{{4}}){_NOT_BEFORE}",
    ),
    _Detector(
        "phone",
        rf"(?:\+1[ .-]?|{_NOT_AFTER}(?:1-)?)"
        rf"((?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}){_NOT_BEFORE}",
    ),
    _Detector(
        "phone",
        r"(?<!\w)\+(?:[17]|[0-9]{2,3}(?=[ .(-])|[0-9]{2})[ .-]?"
        rf"(\(?[0-9](?:(?:\) ?|[ .-])?[0-9]){{6,11}}){_NOT_BEFORE}",
    ),
    # These formats are loose enough to match part of a comma-formatted amount.
    _Detector(
        "phone",
        rf"{_NOT_AFTER}(?<![0-9],)(0[1-9](?:[ .][0-9]{{2}}){{4}}"
        r"|0[1-9][0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4}"
        rf"|[2-9][0-9]{{2}}-[0-9]{{4}}(?<!00))(?!,[0-9]){_NOT_BEFORE}",
    ),
    _Detector(
        "phone",
        r"\b(?i:t[eé]l(?:[eé](?:phone|fono?))?|phone|mobile|fax)(?:\.? ?:|\.) ?"
        rf"([0-9](?:[ /-]?[0-9]){{6,13}}){_NOT_BEFORE}",
    ),
    _Detector(
        "street",
        rf"\b([0-9]{{1,4}},? {_STREET}"
        rf"|(?:{_STREET},?|\p{{Lu}}\p{{Ll}}{{2,30}}(?:{STREET_SUFFIXES})) [0-9]{{1,3}}[a-z]?)"
        rf"{_NOT_BEFORE}",
    ),
    _Detector(
        "street",
        r"\b([0-9]{1,5}(?: \p{Lu}\p{Ll}++){1,3}) "
        r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd|Drive)\b",
    ),
)
_PATTERNS = [(detector, regex.compile(detector.pattern)) for detector in _DETECTORS]
# Every pattern above requires one of these substrings, and none matches across lines.
_PREFILTER = r"""[0-9@=:"'_-]|AKIA|ASIA|AIza|Bearer|eyJ|[\[(][aA][tT]"""
_PREFILTER_PATTERN = regex.compile(_PREFILTER)
_PRIVATE_KEY = regex.compile(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----\s++(?:[\w-]++: .{0,200}+\s++){0,4}"
    r"([A-Za-z0-9+/=]{16,}+(?:\s++(?:[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?=\s++[-=])))*+)"
)

_NAME = r"(?:Ma?c|[OD]['’])?\p{Lu}[\p{Ll}\p{M}]++(?:-\p{Lu}[\p{Ll}\p{M}]++)?"
_TITLE = rf"(?:{'|'.join(SHORT_TITLES)})\.?|{'|'.join(LONG_TITLES)}"
_GIVEN_NAME = "|".join(sorted(map(str.capitalize, _GIVEN_NAME_SET)))
_NAME_SEPARATOR = r" (?:\p{Lu}\. |(?:van|von|van der) )?"
_INTRODUCTION = "|".join(f"(?i:{phrase[0]}){phrase[1:]}" for phrase in INTRODUCTIONS)
_MAILBOX = r" <[^\s<>@]+@"
_PERSON = regex.compile(
    rf"\b(?:(?:{_TITLE}|{_INTRODUCTION})(?: (?:{_TITLE}))?|(?P<part>{_GIVEN_NAME}))"
    rf"(?:{_NAME_SEPARATOR}(?P<part>{_NAME})\b){{1,2}}"
    rf"|\b(?P<part>{_NAME}){_NAME_SEPARATOR}(?P<part>{_NAME})(?={_MAILBOX})"
)
_CAPITALIZED = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}{{3,}}+)\b")
_PERSON_PREFILTER = (
    rf"(?:{_TITLE}|{_INTRODUCTION}|{_GIVEN_NAME}){_NAME_SEPARATOR}\p{{Lu}}|{_MAILBOX}"
)


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return sorted, non-overlapping mentions per text. Arrow prefilters skip most texts."""
    masks = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in (_PREFILTER, _PERSON_PREFILTER)
    )
    return [
        (
            _find_text_mentions(text.as_py(), has_names)
            if has_patterns or has_names
            else []
        )
        for text, has_patterns, has_names in zip(texts, *masks)
    ]


def _find_text_mentions(text: str, has_names: bool) -> list[Mention]:
    covered, mentions = bytearray(len(text)), []
    name_mentions = _find_person_names(text) if has_names else ()
    for mention in (
        *_find_private_keys(text),
        *_find_pattern_mentions(text),
        *name_mentions,
    ):
        if 1 not in covered[mention.start : mention.end]:
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions)


def deobfuscate_email(email: str) -> str:
    """Replace `[at]` and `[dot]` placeholders in an email address with `@` and `.`."""
    return regex.sub(SPELLED_AT, "@", regex.sub(SPELLED_DOT, ".", email))


def _find_private_keys(text: str) -> Iterator[Mention]:
    return (
        Mention(*match.span(1), "secret", match[1])
        for match in _PRIVATE_KEY.finditer(text)
    )


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    end = 0
    while candidate := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, candidate.start()) + 1
        end = text.find("\n", candidate.end()) % (len(text) + 1)
        for detector, pattern in _PATTERNS:
            for match in pattern.finditer(
                text, start, end, overlapped=detector.may_overrun
            ):
                if mention := _validate_match(detector, match[1], match.start(1)):
                    yield mention


def _validate_match(
    detector: _Detector, matched_text: str, start: int
) -> Mention | None:
    value = matched_text if detector.kind == "secret" else matched_text.lower()
    if detector.kind in GROUPED_KINDS:
        value = "".join(filter(str.isalnum, value))
    elif detector.kind == "email":
        value = deobfuscate_email(value)
    if detector.accepts(value):
        return Mention(start, start + len(matched_text), detector.kind, value)
    if detector.may_overrun and " " in matched_text:
        return _validate_match(detector, matched_text.rpartition(" ")[0], start)
    return None


def _find_person_names(text: str) -> Iterator[Mention]:
    """Yield a mention for each part of a recognized name, including standalone occurrences."""
    name_parts = {
        part.lower()
        for match in _PERSON.finditer(text)
        for part in match.captures("part")
    }
    for word in _CAPITALIZED.finditer(text):
        if (value := word[0].lower()) in name_parts:
            yield Mention(
                *word.span(),
                "given_name" if value in _GIVEN_NAME_SET else "name",
                value,
            )
