"""Typed accessors for the feed's JSON payloads. Malformed input yields nulls and never fails a job."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.clock import MINUTE, to_micros

# Generated randomly at import time, so input cannot be crafted to contain it.
_SENTINEL = uuid.uuid4().hex
# These match a number that may lose precision as a double, and the next number along with the text preceding it.
_PRECISION_SENSITIVE_NUMBER_PATTERN = r"[0-9](?:[eE][+-]?[0-9]|[0-9.]{15})"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?\z"
)
_FIRST_INSTANT, _LAST_INSTANT = (
    to_micros(limit.replace(tzinfo=UTC) - datetime.fromtimestamp(0, UTC))
    for limit in (datetime.min, datetime.max)
)


def parse_document(text: Column | str) -> Column:
    """Parse JSON text for use with ``JsonValue``. Return null unless the entire text is one valid JSON value.

    Spark's parser ignores trailing content, so the text is parsed as the first element of an array whose second
    element must be a sentinel. The result is a generator column, which prevents the optimizer from inlining the parse
    into every filter that depends on it.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]')))
    validated = F.filter(
        F.array(parsed),
        lambda value: F.try_variant_get(value, "$[1]", "string") == _SENTINEL,
    )
    return F.explode_outer(validated)


def extract_member_json(text: Column, name: str) -> Column:
    """Extract a member of a valid JSON object as JSON text, preserving its value. For duplicate keys, use the last.

    This is the same member that ``parse_document`` resolves, but extracting it from the text is much faster than
    serializing the parsed value. Extraction would round numbers to doubles, so when precision is at risk they are
    temporarily encoded as sentinel-prefixed strings.
    """

    def extract_member(document: Column) -> Column:
        return F.from_json(document, f"{name} string")[name]

    encoded = extract_member(
        F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')
    )
    decoded = F.regexp_replace(encoded, f'"{_SENTINEL}([^"]*)"', "$1")
    return F.when(text.rlike(_PRECISION_SENSITIVE_NUMBER_PATTERN), decoded).otherwise(
        extract_member(text)
    )


@dataclass(frozen=True)
class JsonValue:
    """Accessor for a JSON path in a ``parse_document`` column. Member names are case-sensitive."""

    column: str
    path: str = "$[0]"

    def __getitem__(self, member: str) -> "JsonValue":
        return JsonValue(self.column, f"{self.path}.{member}")

    def _as(self, sql_type: str) -> Column:
        return F.try_variant_get(self.column, self.path, sql_type)

    def _type_name(self) -> Column:
        return F.schema_of_variant(self._as("variant"))

    def is_present(self) -> Column:
        """Return whether the member exists, even if it is JSON null."""
        return self._as("variant").isNotNull()

    def is_object(self) -> Column:
        return self._as("struct<_:boolean>").isNotNull()

    def members(self, names: Sequence[str], sql_type: str) -> Column:
        """Return the named members as a struct, with null for any that are missing or cannot be cast to ``sql_type``."""
        return self._as(f"struct<{', '.join(f'{name}: {sql_type}' for name in names)}>")

    def text(self) -> Column:
        """Return a string's content or any other value's JSON text, or null if missing or JSON null."""
        return self._as("string")

    def string(self) -> Column:
        """Return the value if it is a JSON string, otherwise null."""
        return F.when(self._type_name() == "STRING", self.text())

    def number(self) -> Column:
        """Return the value if it is a JSON number, otherwise null."""
        return F.when(
            self._type_name().rlike("^(BIGINT|DECIMAL|DOUBLE)"), self._as("double")
        )


def parse_aqi(value: JsonValue) -> Column:
    """Parse a number (truncated toward zero) or integer string as a 32-bit int. 12.7 is valid, but "12.7" is not."""
    text = value.text()
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int")).otherwise(
        value.number().try_cast("int")
    )


def parse_concentration(text: Column) -> Column:
    """Parse a pollutant concentration, returning null for unusable values such as negative or infinite numbers."""
    value = text.try_cast("double")
    return F.when((value >= 0) & (value < float("inf")), value)


def is_invalid_concentration(text: Column) -> Column:
    """Return whether a pollutant value is non-null but is neither a decimal number nor "NaN"."""
    return text.isNotNull() & (text != "NaN") & ~text.rlike(_DECIMAL_PATTERN)


def parse_epoch_micros(text: Column) -> Column:
    """Parse a date with optional time, fraction and offset (default UTC) to epoch microseconds, or null if invalid.

    Spark's built-in cast is too lenient (it accepts a bare year) and would use the session time zone.
    """
    suffix = F.right(text, F.lit(6))
    has_offset = suffix.rlike(r"[+-]\d\d:\d\d")
    minutes = suffix.substr(2, 2).try_cast("long") * 60 + suffix.substr(5, 2).try_cast(
        "long"
    )
    offset = (
        F.when(~has_offset, 0).when(suffix.startswith("-"), -minutes).otherwise(minutes)
    )
    text_as_utc = (
        F.when(has_offset, F.concat(F.left(text, F.length(text) - 6), F.lit("Z")))
        .when(text.endswith("Z"), text)
        .when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00Z")))
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.unix_micros(text_as_utc.try_cast("timestamp")) - offset * to_micros(MINUTE),
    )


def epoch_micros_to_timestamp(micros: Column) -> Column:
    """Convert the output of ``parse_epoch_micros`` to a timestamp, or null outside the years 1 to 9999."""
    return F.when(
        micros.between(_FIRST_INSTANT, _LAST_INSTANT), F.timestamp_micros(micros)
    )
