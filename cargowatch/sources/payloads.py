"""Typed access to JSON request bodies.

Bodies are parsed once into Spark's ``VARIANT`` type (``try_parse_json``:
malformed text gives NULL instead of failing the job), and fields are read
with their JSON type known, so a number can be told from a string that spells
one and an explicit ``null`` from an absent key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A string that spells a decimal number, optionally with an exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# ISO-8601 calendar date, optionally with a time and a zone.
ISO_8601 = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

BODY = "_body"


def with_body(requests: DataFrame, column: str = "body") -> DataFrame:
    """Add the parsed body as a variant column (NULL for NULL or malformed text), unless it is there already."""
    if BODY in requests.columns:
        return requests
    return requests.withColumn(BODY, F.try_parse_json(F.col(column)))


def body() -> Column:
    return F.col(BODY)


def is_object(v: Column | None = None) -> Column:
    """True when the value is a JSON object (never NULL)."""
    v = body() if v is None else v
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(name: str, v: Column | None = None) -> Column:
    """The raw variant of a top-level key (SQL NULL when the key is absent)."""
    v = body() if v is None else v
    return F.variant_get(v, f"$.{name}", "variant")


def json_type(f: Column) -> Column:
    return F.schema_of_variant(f)


def is_present(f: Column) -> Column:
    """The key exists, whatever its value (JSON null included)."""
    return f.isNotNull()


def is_json_null(f: Column) -> Column:
    return F.coalesce(F.is_variant_null(f), F.lit(False))


def is_json_number(f: Column) -> Column:
    return F.coalesce(json_type(f).rlike(_NUMERIC_TYPES), F.lit(False))


def is_json_string(f: Column) -> Column:
    return F.coalesce(json_type(f) == "STRING", F.lit(False))


def is_json_array(f: Column) -> Column:
    return F.coalesce(json_type(f).startswith("ARRAY"), F.lit(False))


def as_string(f: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_json_string(f), F.variant_get(f, "$", "string"))


def as_number(f: Column) -> Column:
    """The value as a double when it is a JSON number or a string spelling one, else NULL."""
    text = F.variant_get(f, "$", "string")
    return (
        F.when(is_json_number(f), F.try_variant_get(f, "$", "double"))
        .when(is_json_string(f) & text.rlike(NUMBER_TEXT), text.try_cast("double"))
    )


def is_number(f: Column) -> Column:
    return as_number(f).isNotNull()


def as_decimal(f: Column, type_name: str) -> Column:
    """The number as a decimal of ``type_name`` (rounded half up), else NULL."""
    text = F.variant_get(f, "$", "string")
    return (
        F.when(is_json_number(f), F.try_variant_get(f, "$", "decimal(38,10)"))
        .when(is_json_string(f) & text.rlike(NUMBER_TEXT), text.try_cast("decimal(38,10)"))
        .try_cast(type_name)
    )


def iso_instant(text: Column) -> Column:
    """The instant an ISO-8601 string names (UTC when it carries no zone), else NULL."""
    return F.when(text.rlike(ISO_8601), text.try_cast("timestamp"))


def is_uuid(text: Column) -> Column:
    from cargowatch.sources.requests import UUID_PATTERN

    return F.coalesce(text.rlike(UUID_PATTERN), F.lit(False))
