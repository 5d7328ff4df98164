"""Dictionary lookups for the elements of a token array column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge import settings
from coursegauge.functions.expressions import build_hash_buckets, sql_literal
from coursegauge.operators.balance import join_skewed


class TermTable:
    """A lookup table of distinct ``term``s with an optional ``value``, usable inside SQL lambdas.

    Token order and reviews without a match must both be preserved, so an explode and join would
    shuffle every token. Instead, a table within the size limit is inlined into the query plan as a
    hash table. A larger one is joined, and each row gets a map of only the entries it needs.
    Callers write the same expression in both cases::

        table.attach(df, "tokens").selectExpr(f"filter(tokens, t -> {table.has('t')})")
    """

    def __init__(self, terms: DataFrame, name: str):
        self.terms = terms.select(
            "term", "value" if "value" in terms.columns else F.lit(True).alias("value")
        )
        self.column = f"_{name}_entries"
        limit = settings.inline_terms(terms.sparkSession)
        rows = self.terms.take(limit + 1)
        self._entries = dict(sorted(map(tuple, rows))) if len(rows) <= limit else None

    @property
    def inlined(self) -> bool:
        """Whether the table is inlined into the query plan, so lookups need no join and work on streams."""
        return self._entries is not None

    def lengths(self) -> list[int]:
        """Return the distinct term lengths in descending order."""
        if self._entries is not None:
            return sorted({len(term) for term in self._entries}, reverse=True)
        return sorted(
            (
                row[0]
                for row in self.terms.select(F.length("term")).distinct().collect()
            ),
            reverse=True,
        )

    def attach(self, df: DataFrame, keys_sql: str) -> DataFrame:
        """Prepare ``df`` for lookups of the strings in the SQL array expression ``keys_sql``.

        This may add the helper column :attr:`column`, which the caller must drop afterwards.
        """
        if self._entries is not None:
            return df
        keyed = df.withColumn("_asked", F.array_distinct(F.expr(keys_sql)))
        keyed = keyed.withColumn("_digest", F.unhex(F.sha2(F.to_json("_asked"), 256)))
        matches = join_skewed(
            keyed.select("_digest", F.explode_outer("_asked").alias("term")),
            self.terms,
            "term",
        )
        entries = F.map_from_entries(F.collect_set(F.struct("term", "value")))
        entries_by_digest = matches.groupBy("_digest").agg(entries.alias("_entries"))
        joined = join_skewed(keyed.drop("_asked"), entries_by_digest, "_digest", "left")
        return joined.select(*df.columns, F.col("_entries").alias(self.column))

    def has(self, key: str, length: int | None = None) -> str:
        """Return a SQL predicate for membership of ``key``. If ``length`` is set, other lengths may not match."""
        if self._entries is None:
            return f"coalesce(map_contains_key({self.column}, {key}), FALSE)"
        return _in_predicate(
            key, [term for term in self._entries if length in (None, len(term))]
        )

    def get(self, key: str, default: str = "NULL") -> str:
        """Return a SQL expression for the value of ``key``, or the SQL expression ``default`` if it is missing."""
        if self._entries is None:
            return f"if({self.has(key)}, {self.column}[{key}], {default})"
        buckets, num_buckets = build_hash_buckets(self._entries)
        schema = (
            f"array<map<string, {self.terms.schema['value'].dataType.simpleString()}>>"
        )
        value_sql = f"from_json({sql_literal(buckets)}, '{schema}')[int(crc32({key}) % {num_buckets})][{key}]"
        return (
            value_sql
            if default == "NULL"
            else f"if({self.has(key)}, {value_sql}, {default})"
        )


def _in_predicate(key: str, terms: list[str]) -> str:
    return f"({key} IN ({', '.join(map(sql_literal, terms))}))" if terms else "FALSE"
