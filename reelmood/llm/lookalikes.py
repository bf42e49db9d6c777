"""Keyed stand-ins that keep an entity's type, script and format, as built-in expressions."""

import hashlib
import hmac
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmood.llm.entities import GIVEN_NAMES, HAN_FAMILY_NAMES
from reelmood.llm.frames import let

# Kinds that are the same entity however they are spaced and punctuated.
_NUMERIC_KINDS = ("card", "iban", "phone", "ssn")
_VERBATIM_KINDS = ("given", "ipv4", "secret")

# A short format can run out of values. From this attempt on, stand-ins may be longer.
WIDEN_FROM_ATTEMPT = 8


def _char_range(first: str, last: str, step: int = 1) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1, step)))


# A character of each class is replaced by one of the letters beside it. Keeping vowels apart from
# consonants leaves names pronounceable.
_ALPHABETS = [
    ("[0-9]", string.digits),
    ("[A-Z]", string.ascii_uppercase),
    ("[aeiouà-åè-ïò-öù-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[αεηιουωάέήίόύώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsHan}", HAN_FAMILY_NAMES),
    (r"\p{IsArabic}", _char_range("ت", "غ")),
    (r"\p{IsHebrew}", _char_range("א", "י")),
    (r"\p{IsDevanagari}", _char_range("क", "न")),
    (r"\p{IsHangul}", _char_range("가", "하", 588)),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
]


def canonicalize(kind: Column, surface: Column) -> Column:
    """The form in which all spellings of one entity agree."""
    plain = F.when(
        kind.isin(*_NUMERIC_KINDS), F.regexp_replace(surface, "[^0-9A-Z]", "")
    )
    return plain.when(kind.isin(*_VERBATIM_KINDS), surface).otherwise(F.lower(surface))


def hmac_sha256(key: bytes, message: Column) -> Column:
    """HMAC-SHA256 of a string, in hexadecimal."""
    block = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    first = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, first), 256)


def generate_surrogate(key: bytes, kind: Column, value: Column, attempt: int) -> Column:
    """A canonical value of the same kind that depends only on the key, entity and attempt."""
    message = F.concat_ws("\0", kind, value, F.lit(str(attempt)))
    extra = max(0, attempt - WIDEN_FROM_ATTEMPT + 1)
    last = F.regexp_extract(value, r"([\p{L}\d])[^\p{L}\d]*$", 1)
    template = F.concat(F.repeat(last, extra), value) if extra else value

    def of_kind(digest: Column, drawn: Column) -> Column:
        return (
            F.when(kind == "given", _surrogate_given_name(key, value))
            .when(kind == "ipv4", _surrogate_ipv4(value, digest, keep_widths=not extra))
            .when(kind == "card", _surrogate_card(value, drawn))
            .when(kind == "iban", _surrogate_iban(value, drawn))
            .otherwise(drawn)
        )

    return let(
        hmac_sha256(key, message),
        lambda digest: let(
            _scramble_characters(kind, template, digest), lambda s: of_kind(digest, s)
        ),
    )


def restore_formatting(kind: Column, surface: Column, surrogate: Column) -> Column:
    """A canonical surrogate with the punctuation and capitals of the spelling that it replaces."""

    def digits_in(count: Column) -> Column:
        return F.length(F.regexp_replace(F.left(surface, count), "[^0-9A-Z]", ""))

    def punctuated(char: Column, place: Column) -> Column:
        drawn = F.substring(surrogate, digits_in(place + 1), 1)
        return F.when(char.rlike("[0-9A-Z]"), drawn).otherwise(char)

    def cased(char: Column, place: Column) -> Column:
        was_capital = F.substring(surface, place + 1, 1).rlike(r"\p{Lu}")
        return F.when(was_capital, F.upper(char)).otherwise(char)

    overflow = F.substr(surrogate, digits_in(F.length(surface)) + 1)
    number = F.concat(
        F.array_join(F.transform(_characters(surface), punctuated), ""), overflow
    )
    word = F.array_join(F.transform(_characters(surrogate), cased), "")
    respelt = F.when(kind.isin(*_VERBATIM_KINDS), surrogate).when(
        kind.isin(*_NUMERIC_KINDS), number
    )
    return respelt.otherwise(word)


def _characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), 0)


def _pseudorandom_index(digest: Column, place: Column, choices: Column) -> Column:
    return F.pmod(F.xxhash64(digest, place), choices).cast("int")


def _scramble_characters(kind: Column, template: Column, digest: Column) -> Column:
    """Each letter or digit replaced by one of its class; hexadecimal stays hexadecimal."""

    def with_hex(is_hex: Column) -> Column:
        def replace(char: Column, place: Column) -> Column:
            alphabet = F.when(is_hex & char.rlike("[a-f]"), "abcdef")
            alphabet = alphabet.when(is_hex & char.rlike("[A-F]"), "ABCDEF")
            for pattern, letters in _ALPHABETS:
                alphabet = alphabet.when(char.rlike(pattern), letters)
            return let(
                alphabet.otherwise(char),
                lambda own: F.substring(
                    own, _pseudorandom_index(digest, place, F.length(own)) + 1, 1
                ),
            )

        return F.array_join(F.transform(_characters(template), replace), "")

    return let(
        kind.isin("secret", "ipv6") & template.rlike(r"^[\p{XDigit}:-]+$"), with_hex
    )


def _surrogate_given_name(key: bytes, name: Column) -> Column:
    """The next name of the same script and gender, in a keyed cycle: never itself, never shared."""
    names, successors = [], []
    for pool in GIVEN_NAMES.values():
        cycle = sorted(
            pool.split(), key=lambda one: hmac.digest(key, one.encode(), "sha256")
        )
        names += cycle
        successors += cycle[1:] + cycle[:1]
    return F.str_to_map(F.lit(",".join(map(":".join, zip(names, successors)))))[name]


def _surrogate_ipv4(value: Column, digest: Column, keep_widths: bool) -> Column:
    def octet(original: Column, place: Column) -> Column:
        if not keep_widths:
            return _pseudorandom_index(digest, place, F.lit(256)).cast("string")
        bounds = F.array(*map(F.lit, (0, 10, 100, 256)))
        low = bounds[F.length(original) - 1]
        high = bounds[F.length(original)]
        return (low + _pseudorandom_index(digest, place, high - low)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), octet), ".")


def _surrogate_card(value: Column, drawn: Column) -> Column:
    """The original's first digit, which names the network, and a valid Luhn check digit."""

    def weighted(char: Column, place: Column) -> Column:
        doubled = char.cast("int") * (2 - place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    body = F.concat(
        F.substring(value, 1, 1), F.substring(drawn, 2, F.length(drawn) - 2)
    )
    terms = F.transform(_characters(F.reverse(body)), weighted)
    total = F.aggregate(terms, F.lit(0), lambda so_far, term: so_far + term)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _surrogate_iban(value: Column, drawn: Column) -> Column:
    """The original's country, and check digits that are valid modulo 97."""

    def step(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    country = F.substring(value, 1, 2)
    account = F.substr(drawn, F.lit(5))
    remainder = F.aggregate(
        _characters(F.concat(account, country, F.lit("00"))), F.lit(0), step
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
