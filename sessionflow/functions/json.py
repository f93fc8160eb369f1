"""Column expressions that read and write the page-view JSON.

Producers send a lenient dialect: unquoted field names and trailing commas are accepted.
The text is first rewritten into strict JSON and then parsed once into a VARIANT, which
keeps each field's JSON type. The coercions below read typed values from that VARIANT, so
decoding stays inside the JVM and never needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One JSON string literal, quotes included, written with possessive quantifiers so that
# long titles full of escapes do not make the regex engine recurse.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# A comma right before a closing brace or bracket, outside string literals.
_TRAILING_COMMA = f"({_STRING})|,(\\s*[}}\\]])"
# An unquoted field name after an opening brace or a comma, outside string literals.
_BARE_NAME = f"({_STRING})|([{{,]\\s*)([A-Za-z_$][A-Za-z0-9_$]*)(\\s*:)"
# Placeholder for a quote added around a bare name. Strict JSON cannot hold a raw NUL, so
# texts that already contain one are treated as undecodable.
_MARK = "\u0000"

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def strict_json_text(text: Column) -> Column:
    """Rewrites lenient JSON text into strict JSON; string contents are left untouched."""
    no_trailing = F.regexp_replace(text, _TRAILING_COMMA, "$1$2")
    marked = F.regexp_replace(no_trailing, _BARE_NAME, f"$1$2{_MARK}$3{_MARK}$4")
    quoted = F.regexp_replace(F.regexp_replace(marked, _MARK * 2, ""), _MARK, '"')
    return F.when(~F.contains(text, F.lit(_MARK)), quoted)


def unescaped(text: Column) -> Column:
    """The text with each JSON escape as the character it stands for, even if it is not valid JSON.

    Raw control characters become spaces in texts that have escapes. Escapes keep a mark for
    their backslash while every other quote and backslash gets one, so that the text reads as
    one JSON string.
    """
    escapes = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit(" ")), r'\\(["\\/bfnrt]|u[0-9A-Fa-f]{4})', f"{_MARK}$1")
    marked = F.regexp_replace(escapes, f'(?<!{_MARK})(["\\\\])', f"{_MARK}$1")
    literal = F.replace(F.regexp_replace(marked, "[\u0001-\u001f]", " "), F.lit(_MARK), F.lit("\\"))
    parsed = F.from_json(F.concat(F.lit('["'), literal, F.lit('"]')), "array<string>")
    return F.when(F.contains(text, F.lit("\\")), F.coalesce(F.get(parsed, F.lit(0)), text)).otherwise(text)


def parse_document(text: Column) -> Column:
    """Parses lenient JSON text into a VARIANT; null when the text is not valid JSON.

    A repeated field name at any depth also gives null, because the session disallows
    duplicate keys in VARIANT values. Most texts are already strict JSON and parse on the
    first try; only the others pay for the rewrite, which cannot change strict JSON.
    """
    return F.coalesce(F.try_parse_json(text), F.try_parse_json(strict_json_text(text)))


def is_object_text(text: Column) -> Column:
    """True when the text starts with an opening brace and ends with a closing one."""
    return F.regexp_like(text, F.lit(r"^\s*\{")) & F.regexp_like(text, F.lit(r"\}\s*$"))


def field(doc: Column, path: str) -> Column:
    """The VARIANT at a JSON path, or SQL null when the field is absent."""
    return F.variant_get(doc, path, "variant")


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT value.

    One of 'object', 'array', 'string', 'boolean', 'integer', 'number' (with a fraction or
    an exponent) or 'null'; SQL null when the field is absent.
    """
    return type_of_schema(F.schema_of_variant(value))


def type_of_schema(schema: Column) -> Column:
    """The JSON type named by a ``schema_of_variant`` result (see :func:`json_type`)."""
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.isin(*_INTEGER_TYPES) | schema.rlike(r"^DECIMAL\(\d+,0\)$"), "integer")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def as_text(value: Column) -> Column:
    """A text field: strings as they are, any other value as its JSON text, null as null."""
    return F.variant_get(value, "$", "string")


def as_strict_long(value: Column, kind: Column) -> Column:
    """A number truncated toward zero, or a string of digits with an optional sign.

    Any other non-null value gives null; pair with :func:`is_bad_strict_long`.
    """
    text = F.variant_get(value, "$", "string")
    return (
        F.when(kind.isin("integer", "number"), F.try_variant_get(value, "$", "bigint"))
        .when((kind == "string") & text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
    )


def is_bad_strict_long(value: Column, kind: Column, parsed: Column) -> Column:
    """True when a present, non-null value could not be read as epoch milliseconds."""
    present = kind.isNotNull() & (kind != "null")
    out_of_range = (parsed < F.lit(MIN_EPOCH_MS)) | (parsed > F.lit(MAX_EPOCH_MS))
    return present & (parsed.isNull() | out_of_range)


def as_lenient_long(value: Column, kind: Column) -> Column:
    """Numbers and numeric strings truncated toward zero; any other non-null value gives 0."""
    text = F.variant_get(value, "$", "string")
    from_text = text.try_cast("decimal(38,18)").try_cast("bigint")
    parsed = (
        F.when(kind.isin("integer", "number"), F.try_variant_get(value, "$", "bigint"))
        .when(kind == "string", from_text)
    )
    return F.when(kind.isNotNull() & (kind != "null"), F.coalesce(parsed, F.lit(0).cast("bigint")))


def as_lenient_boolean(value: Column, kind: Column) -> Column:
    """true, or the string 'true' in any case, is true; any other non-null value is false."""
    text = F.variant_get(value, "$", "string")
    return (
        F.when(kind.isNull() | (kind == "null"), F.lit(None).cast("boolean"))
        .when(kind == "boolean", F.variant_get(value, "$", "boolean"))
        .when(kind == "string", F.lower(text) == "true")
        .otherwise(F.lit(False))
    )
