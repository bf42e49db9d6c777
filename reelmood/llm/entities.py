"""PII detection using regular expressions evaluated in the JVM.

A mention is a sequence of parts. Some are entities to replace, such as a family name. The rest only
convey format or gender and are preserved, such as a title, a country code or ``password=``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmood.llm.frames import let

# Common given names by script and gender. A name's surrogate is another from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma "
    "Hannah Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria "
    "Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sofia Sophie Susan Ursula",
    (
        "latin",
        "male",
    ): "Alejandro Andreas Andrew Antonio Bob Carlos Charles Daniel David François "
    "George Hans Jacques James Javier John José Joseph Juan Klaus Louis Lukas Manuel Matthew "
    "Michael Miguel Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Thomas William",
    ("cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана",
    ("cyrillic", "male"): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}

# Titles that precede a name, and Chinese titles that follow it.
_TITLES = (
    "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
)
_HAN_TITLES = "先生 女士 小姐"

# The most common Chinese family names.
HAN_FAMILY_NAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐许韩冯邓曹彭"

# Surname suffixes that indicate gender or origin.
_SURNAME_SUFFIXES = "ова ева ина ская ов ев ин ский ος ου ης ova ová ov ska ski"

# Keywords that precede a credential in code and configuration files.
_CREDENTIAL_KEYWORDS = "password passwd pwd secret token api[_-]?key access[_-]?key"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_TITLE = rf"{_any_of(_TITLES)}\.? "
_GIVEN_NAME = _any_of(" ".join(GIVEN_NAMES.values()))
_SURNAME_STEM = r"(?:\p{Lu}\p{Ll}{0,30}['’-]?)?\p{Lu}\p{Ll}{1,30}?"
_SURNAME_FORMAT = [
    ("family", _SURNAME_STEM),
    (None, f"{_any_of(_SURNAME_SUFFIXES)}?{_END}"),
]
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = "[0-9A-Fa-f]{1,4}"
_IPV6_COMPRESSED = f"(?:{_IPV6_GROUP}:){{0,4}}:(?:{_IPV6_GROUP}:){{0,4}}"
_SECRET_CHAR = r"""[^\s"',;]"""

# Colons are common in prose, so a value after a colon must be quoted or contain a digit.
_ASSIGNMENT = rf"""(?:= ?|: ?(?=["']|{_SECRET_CHAR}{{0,64}}\d))"""

# One (entity kind, pattern) pair per part of a mention. The kind is None for preserved parts.
EntityFormat = list[tuple[str | None, str]]

_IDENTIFIER_FORMATS: list[EntityFormat] = [
    [
        (
            "email",
            r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}",
        ),
        (None, r"\p{L}{2,24}"),
    ],
    [
        (None, rf"""(?i:{_any_of(_CREDENTIAL_KEYWORDS)})["']? ?{_ASSIGNMENT}["']?+"""),
        ("secret", rf"(?={_SECRET_CHAR}{{0,8}}[\p{{L}}\d]){_SECRET_CHAR}{{6,}}"),
    ],
    [(None, "(?:AKIA|ASIA)"), ("secret", f"[A-Z0-9]{{16}}{_END}")],
    [
        (None, "(?:gh[opsu]_|sk-|xox[abp]-)"),
        ("secret", "[A-Za-z0-9][A-Za-z0-9_-]{19,}"),
    ],
    [("iban", rf"[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?\d{{1,3}})?{_END}")],
    [
        (
            "ipv6",
            f"(?:{_IPV6_GROUP}+:){{2}}(?:(?:{_IPV6_GROUP}:){{5}}|{_IPV6_COMPRESSED}){_IPV6_GROUP}",
        )
    ],
]

_NUMBER_FORMATS: list[EntityFormat] = [
    [
        (
            "card",
            rf"(?:\d{{14,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}){_END}",
        )
    ],
    [("ssn", rf"\d{{3}}-\d\d-\d{{4}}{_END}")],
    [("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)")],
    [
        (None, r"(?:\+\d{1,3}[ .-]?)?"),
        ("phone", rf"(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}{_END}"),
    ],
    [
        (None, r"\+(?:[17]|\d\d)[ .-]?"),
        ("phone", rf"\(?\d(?:\)?[ .-]?\d){{6,11}}{_END}"),
    ],
]

_PERSON_FORMATS: list[EntityFormat] = [
    [
        (None, f"(?:{_TITLE})?"),
        ("given", _GIVEN_NAME),
        (None, " "),
        ("given", rf"(?:{_GIVEN_NAME}(?= \p{{Lu}}))?"),
        (None, " ?"),
        *_SURNAME_FORMAT,
    ],
    [(None, _TITLE), ("given", _GIVEN_NAME + _END)],
    [(None, _TITLE), *_SURNAME_FORMAT, (None, " "), *_SURNAME_FORMAT],
    [(None, _TITLE), *_SURNAME_FORMAT],
]

_HAN_PERSON_FORMAT: EntityFormat = [
    ("family", rf"[{HAN_FAMILY_NAMES}]\p{{IsHan}}{{0,2}}?"),
    (None, _any_of(_HAN_TITLES)),
]

# Standalone names only match if they also appear in a full mention in the same text.
_STANDALONE_NAME_FORMATS: list[EntityFormat] = [
    [("given", _GIVEN_NAME)],
    _SURNAME_FORMAT,
]


def _build_pattern(formats: list[EntityFormat]) -> str:
    return "|".join("".join(f"(?:{pattern})" for _, pattern in fmt) for fmt in formats)


# The lookaheads reject most positions before any alternative is tried.
_MENTION = (
    rf"{_START}(?:{_build_pattern(_IDENTIFIER_FORMATS)}|(?=[\d+(])(?:{_build_pattern(_NUMBER_FORMATS)})"
    rf"|(?=\p{{Lu}})(?:{_build_pattern(_PERSON_FORMATS)}))|(?=[一-鿿]){_build_pattern([_HAN_PERSON_FORMAT])}"
)


def find_mentions(text: Column) -> Column:
    """Return the PII mentions in a text, in order of appearance."""
    return _search(
        text,
        lambda mentions: mentions,
        lambda pattern: F.regexp_extract_all(text, pattern, 0),
    )


def split_on_mentions(text: Column) -> Column:
    """Return the segments before, between and after the mentions from :func:`find_mentions`."""
    return _search(
        text, lambda _: F.split(text, _MENTION), lambda pattern: F.split(text, pattern)
    )


def _search(
    text: Column,
    from_mentions: Callable[[Column], Column],
    from_pattern: Callable[[Column], Column],
) -> Column:
    """Search for mentions. If any are persons, search again to include their standalone names."""

    def include_standalone_names(mentions: Column) -> Column:
        persons = F.filter(
            mentions,
            lambda mention: mention.rlike(f"^(?:{_build_pattern(_PERSON_FORMATS)})$"),
        )
        name_tokens = F.transform(
            persons, lambda m: F.split(F.regexp_replace(m, f"^{_TITLE}", ""), " ")
        )
        names_pattern = F.array_join(
            F.sort_array(F.array_distinct(F.flatten(name_tokens)), asc=False), "|"
        )
        extended_pattern = F.concat(
            F.lit(f"{_MENTION}|{_START}(?:"), names_pattern, F.lit(f"){_END}")
        )
        return F.when(F.size(persons) > 0, from_pattern(extended_pattern)).otherwise(
            from_mentions(mentions)
        )

    return let(F.regexp_extract_all(text, F.lit(_MENTION), 0), include_standalone_names)


def parse_mention(mention: Column) -> Column:
    """Parse a mention into an array of ``(kind, surface)`` structs.

    Concatenating the surface forms reproduces the mention.
    """

    def build_part(kind: str | None, surface: Column) -> Column:
        return F.struct(
            F.lit(kind).cast("string").alias("kind"), surface.alias("surface")
        )

    parts = F.array(build_part(None, mention))
    for fmt in reversed(
        [
            *_IDENTIFIER_FORMATS,
            *_NUMBER_FORMATS,
            *_PERSON_FORMATS,
            _HAN_PERSON_FORMAT,
            *_STANDALONE_NAME_FORMATS,
        ]
    ):
        anchored_pattern = "^" + "".join(f"({pattern})" for _, pattern in fmt) + r"\z"
        groups = enumerate((kind for kind, _ in fmt), start=1)
        matched_parts = F.array(
            *(
                build_part(kind, F.regexp_extract(mention, anchored_pattern, n))
                for n, kind in groups
            )
        )
        parts = F.when(mention.rlike(anchored_pattern), matched_parts).otherwise(parts)
    return parts
