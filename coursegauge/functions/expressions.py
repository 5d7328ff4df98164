"""Low-level helpers for building column expressions."""

import json
import re
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def select_and_filter(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Select ``value`` and drop the rows where it fails ``condition``.

    With a regular filter on a computed column, predicate pushdown makes Spark evaluate
    the expression twice. This generator expression evaluates it once.
    """
    return F.explode(F.filter(F.array(value), lambda x: condition(x)))


def empty_string_array() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")


def find_all_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract all matches of a regex, or of one capture group, in order of occurrence."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def sql_literal(text: str | None) -> str:
    """Format a string or None as a Spark SQL literal.

    Sending many constants to the JVM in one SQL string is much faster than one Py4J call per value.
    """
    if text is None:
        return "NULL"
    return "'" + re.sub(r"[\x00-\x1f'\\$]", lambda m: f"\\u{ord(m[0]):04x}", text) + "'"


def build_hash_buckets(entries: Mapping[str, object]) -> tuple[str, int]:
    """Serialize a mapping as a JSON array of hash buckets and return it with the bucket count.

    A key's bucket index is ``crc32(key) % num_buckets``. Spark looks up keys in a map literal by linear scan;
    once ``from_json`` is constant-folded, these buckets give constant-time lookups instead.
    """
    buckets = [{} for _ in range(len(entries) // 2 + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    return json.dumps(buckets, ensure_ascii=False, separators=(",", ":")), len(buckets)
