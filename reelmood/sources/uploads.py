"""Strict parsing of uploaded JSON lines, with a rejection reason for each invalid line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.sources.reviews import SPLITS

# Schema of an uploaded review: field name, type, allowed values (None for any) and rejection
# reason. Fields are validated in this order.
UPLOAD_FIELDS = (
    ("review_id", "BIGINT", None, "bad_id"),
    ("text", "STRING", None, "bad_text"),
    ("split", "STRING", SPLITS, "bad_split"),
    ("label", "BIGINT", (-1, 0, 1), "bad_label"),
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# By default, the JSON reader rejects long strings, long numbers and deep nesting.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

# Any JSON value other than a string or null can be parsed as one of these types.
_NON_STRING_TYPES = ("array<string>", "struct<any: string>", "double", "boolean")

_HIGH = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE_PATTERN = f"{_HIGH}(?!{_LOW})|(?<!{_HIGH}){_LOW}"


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Add the parsed review fields and a rejection ``reason`` (null if valid) to each line.

    Spark's JSON reader coerces types, so fields are parsed as variants and their actual types are
    checked against the schema. Variants cannot represent every valid value, so the few lines that
    fail variant parsing are reparsed field by field with the parser limits disabled.

    Unpaired surrogate escapes cannot be encoded as UTF-8 and are replaced with U+FFFD.
    """
    variant_schema = ", ".join(f"{name}: variant" for name, *_ in UPLOAD_FIELDS)
    typed_fields = ", ".join(
        f"IF(schema_of_variant(item.{name}) = '{dtype}', try_cast(item.{name} AS {dtype}), NULL) "
        f"AS {name}"
        for name, dtype, *_ in UPLOAD_FIELDS
    )
    fallback = F.struct(
        *(
            _extract_typed_field(name, dtype).alias(name)
            for name, dtype, *_ in UPLOAD_FIELDS
        )
    )
    review = F.when(F.col("item").isNotNull(), F.expr(f"struct({typed_fields})")).when(
        _parse_single_object(
            "split: string", _STRICT_JSON | UNLIMITED_JSON_OPTIONS
        ).isNotNull(),
        fallback,
    )
    checks = " ".join(
        f"WHEN {name} IS NULL {f'OR {name} NOT IN {allowed}' if allowed else ''} THEN '{reason}'"
        for name, _, allowed, reason in UPLOAD_FIELDS
    )
    # Explode a single-element array so downstream filters do not reparse the JSON for each field.
    return (
        lines.withColumn("json", _replace_lone_surrogates(F.col("line_text")))
        .withColumn("item", _parse_single_object(variant_schema, _STRICT_JSON))
        .withColumn("review", F.explode(F.array(review)))
        .select("*", "review.*")
        .selectExpr(
            "* EXCEPT (json, item, review)",
            f"CASE WHEN review IS NULL THEN 'malformed' {checks} END AS reason",
        )
    )


def _replace_lone_surrogates(line: Column) -> Column:
    # Rewrite escaped backslashes as Unicode escapes so that every backslash starts an escape.
    normalized = F.replace(line, F.lit(r"\\"), F.lit(r"\u005c"))
    sanitized = F.regexp_replace(normalized, _LONE_SURROGATE_PATTERN, r"\\ufffd")
    return F.when(line.rlike(r"\\u[dD]"), sanitized).otherwise(line)


def _parse_single_object(fields: str, options: dict[str, str]) -> Column:
    """Parse ``fields`` from the ``json`` column, returning null unless it is exactly one object.

    Spark's reader ignores content after the first value. To detect it, the line is parsed as the
    middle element of an array, between two sentinels. These hold the line's own hash, so the line
    cannot forge them.
    """
    line_hash = F.xxhash64("json").cast("string")
    template = '{"items": [{"line_seal": "%s"}, %s, {"line_seal": "%s"}]}'
    envelope_schema = (
        f"items array<struct<{fields}, line_seal: string>>, corrupt string"
    )
    parsed = F.from_json(
        F.format_string(template, line_hash, "json", line_hash),
        envelope_schema,
        options,
    )

    def extract_payload(envelope: Column) -> Column:
        first, item, last = (F.get(envelope["items"], index) for index in range(3))
        sentinels_match = (first["line_seal"] == line_hash) & (
            last["line_seal"] == line_hash
        )
        return F.when(
            envelope["corrupt"].isNull()
            & (F.size(envelope["items"]) == 3)
            & sentinels_match,
            item,
        )

    return F.transform(F.array(parsed), extract_payload)[0]


def _extract_typed_field(name: str, dtype: str) -> Column:
    """Extract a field from the valid object in the ``json`` column, or null on a type mismatch."""

    def parse_as(target_type: str) -> Column:
        return F.from_json(
            "json", f"{name} {target_type}", _STRICT_JSON | UNLIMITED_JSON_OPTIONS
        )[name]

    value = parse_as(dtype)
    for other_type in _NON_STRING_TYPES if dtype == "STRING" else ():
        value = F.when(parse_as(other_type).isNull(), value)
    return value
