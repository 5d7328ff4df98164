"""Strict JSON parsing for response bodies."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursegauge.functions.expressions import ColumnOrName, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

# Use a random field name so that a response body cannot close or spoof its envelope.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


def parse_json(body: ColumnOrName, schema: str) -> Column:
    """Parse the body as the struct type ``schema``, returning null unless the entire body is valid JSON.

    On its own, ``from_json`` returns partial results for a truncated body and ignores trailing text.
    To detect both, the body is wrapped in an array followed by a sentinel, which is the second and last
    element only if the body is exactly one value. Valid JSON with a type mismatch falls back to slower
    variant parsing, which casts or nulls the mismatched value and preserves the rest.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        body,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    fields = f"{_SENTINEL_FIELD}: array<struct<{_SENTINEL_FIELD}: boolean, {schema.removeprefix('struct<')}>"

    def unwrap_envelope(parsed: Column) -> Column:
        values = parsed[_SENTINEL_FIELD]
        return F.when(
            (F.size(values) == 2) & F.get(values, 1)[_SENTINEL_FIELD],
            F.get(values, 0).dropFields(_SENTINEL_FIELD),
        )

    strict_result = F.from_json(
        envelope, f"struct<{fields}, rejected: string>", _STRICT_JSON_OPTIONS
    )
    variant_result = F.try_variant_get(
        F.try_parse_json(envelope), "$", f"struct<{fields}>"
    )
    return let(
        strict_result,
        lambda parsed: F.when(
            parsed["rejected"].isNull(), unwrap_envelope(parsed)
        ).otherwise(let(variant_result, unwrap_envelope)),
    )


def get_json_string(body: ColumnOrName, field: str) -> Column:
    """Return a top-level string field, or null if the body is invalid JSON or the field is not a string."""
    value = parse_json(body, f"struct<`{field}`: variant>")[field]
    return let(
        value,
        lambda variant: F.when(
            F.schema_of_variant(variant) == "STRING", variant.cast("string")
        ),
    )
