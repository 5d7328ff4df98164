"""Deduplicate lines across a corpus, matching them exactly or within one word edit.

Near duplicates are found by a positional deletion-neighbourhood join (Bocek et al., 2007). A line of
n words has up to 2n + 1 variants, each tagged with a position: one per deleted minor word, and one per
word boundary with nothing deleted. Two lines share a variant if and only if replacing, inserting or
deleting a minor word turns one into the other. All lines with the same variant are therefore near
duplicates, and comparing each with the earliest finds every duplicate without an all-pairs comparison.

A single edit leaves either the first or the second half of a line unchanged, so the halves serve as
blocking keys. Lines that share neither half with another line are pruned before variants are shuffled.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursegauge.functions.expressions import let
from coursegauge.llm.corpus import (
    document_key,
    join_group_aggregates,
    pack_row,
    stage,
    unpack_row,
)
from coursegauge.operators.balance import join_skewed

_IRREGULAR_WHITESPACE = ("  ", "\t", "\x0b", "\x0c", "\r")


def drop_repeated_lines(
    documents: DataFrame,
    max_edits: int = 1,
    minor_percent: int = 33,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the lines found by :func:`find_repeated_lines` from each text and count them in ``n_dropped_lines``.

    All rows are returned, with their remaining lines unchanged and in order. A null text stays null, and a
    text that loses all its lines becomes empty. An existing ``n_dropped_lines`` column is overwritten.
    """
    duplicates = find_repeated_lines(
        documents, max_edits, minor_percent, id_col, text_col
    )
    duplicates_by_doc = duplicates.groupBy("document").agg(
        F.collect_list("line").alias("dropped")
    )
    rows = pack_row(documents, document=document_key(id_col, text_col)).join(
        duplicates_by_doc, "document", "left"
    )
    text = F.col("row")[text_col]
    dropped = F.col("dropped")

    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")

    deduplicated_text = F.when(dropped.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )
    dropped_count = F.coalesce(F.array_size(dropped), F.lit(0)).cast("bigint")
    return unpack_row(
        rows, {text_col: deduplicated_text, "n_dropped_lines": dropped_count}
    )


def find_repeated_lines(
    documents: DataFrame,
    max_edits: int = 1,
    minor_percent: int = 33,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(document, line)`` for each line within ``max_edits`` word edits of an earlier line.

    ``document`` is the row's :func:`document_key`. Lines are split on LF, numbered from 0 and compared as
    word sequences. The earlier line may itself be a duplicate, and may be in the same document.

    A deleted or inserted word must be minor, meaning at most ``minor_percent`` percent of the characters in
    its line's words. For example, "Page 2 of 9" matches "Page 1 of 9", but "No" does not match "Yes". The
    same rule applies to lines of any length, and blank lines never match. Duplicate rows count as one
    document and do not match each other. ``max_edits`` must be 0 or 1, because the number of variants grows
    as the line length to the power of ``max_edits``.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    texts = documents.select(
        document_key(id_col, text_col).alias("document"), F.col(text_col).alias("text")
    )
    lines = stage(_line_keys(texts))
    distinct_lines = stage(
        lines.groupBy("digest").agg(
            F.min("place").alias("earliest"),
            F.count("*").alias("members"),
            F.first("halves").alias("halves"),
        )
    )
    exact_groups = distinct_lines.filter("members > 1").drop("halves")
    duplicates = (
        join_group_aggregates(lines.drop("halves"), exact_groups, "digest")
        .filter("place != earliest")
        .select("place")
    )
    if max_edits:
        candidates = stage(
            _load_line_words(_find_candidate_lines(distinct_lines), texts)
        )
        duplicates = duplicates.union(
            _find_near_duplicate_lines(candidates, minor_percent)
        )
    return stage(duplicates.select("place.*").distinct())


def _normalize_whitespace(line: Column) -> Column:
    """Collapse and trim whitespace. Most lines are already single-spaced and skip the slower regex."""
    needs_regex = reduce(
        or_, (line.contains(whitespace) for whitespace in _IRREGULAR_WHITESPACE)
    )
    return F.trim(
        F.when(needs_regex, F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")).otherwise(
            line
        )
    )


def _line_keys(texts: DataFrame) -> DataFrame:
    """Return ``(place, digest, halves)`` per non-blank line: its position, 128-bit hash and blocking keys."""
    words, word_count = F.col("words"), F.col("count")
    lines = (
        texts.select(
            "document",
            F.posexplode(F.transform(F.split("text", "\n"), _normalize_whitespace)),
        )
        .toDF("document", "line", "words")
        .filter(words != "")
        .withColumn(
            "count",
            F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "))) + 1,
        )
    )

    def hash_affixes(size: Column) -> list[Column]:
        affixes = (
            F.call_function("substring_index", words, F.lit(" "), side * size)
            for side in (1, -1)
        )
        return [F.xxhash64(F.lit(side), affix) for side, affix in enumerate(affixes)]

    def get_half_size(length: Column) -> Column:
        return F.when(length < 8, F.greatest(F.floor(length / 2), F.lit(1))).otherwise(
            F.floor(length / 8) * 4
        )

    # The half size is based on the shorter line of a pair. For eight or more words it is rounded down to a
    # multiple of four, so that few line lengths need extra keys to match lines that are one word shorter.
    size, shorter_size = (
        get_half_size(length).cast("int") for length in (word_count, word_count - 1)
    )
    halves = F.when(size == shorter_size, F.array(*hash_affixes(size))).otherwise(
        F.array(*hash_affixes(size), *hash_affixes(shorter_size))
    )
    digest = F.struct(
        F.xxhash64(words).alias("high"), F.xxhash64(word_count, words).alias("low")
    )
    return lines.select(
        F.struct("document", "line").alias("place"),
        digest.alias("digest"),
        halves.alias("halves"),
    )


def _find_candidate_lines(distinct_lines: DataFrame) -> DataFrame:
    """Return ``(document, lines)`` for the first occurrences of lines that share a blocking key with another line."""
    halves = distinct_lines.select("earliest.*", F.explode("halves").alias("half"))
    shared_keys = stage(
        halves.groupBy("half").agg(F.count("*").alias("members")).filter("members > 1")
    )
    return (
        join_group_aggregates(halves, shared_keys, "half")
        .groupBy("document")
        .agg(F.collect_set("line").alias("lines"))
    )


def _load_line_words(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the candidate lines in their documents and return ``(place, words)``."""

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "lines",
            lambda line: F.struct(line.alias("line"), lines[line].alias("words")),
        )

    selected = texts.join(candidates, "document").select(
        "document", F.inline(let(F.split("text", "\n"), select_lines))
    )
    return selected.dropDuplicates(["document", "line"]).select(
        F.struct("document", "line").alias("place"),
        _normalize_whitespace(F.col("words")).alias("words"),
    )


def _deletion_variants(lines: DataFrame, minor_percent: int) -> DataFrame:
    """Return each line's hashed deletion neighbourhood as ``(place, variant)``, in time linear in its length.

    A variant's key is the XOR of one hash per word. Words before the deletion are hashed with their offset
    from the start of the line, and words after it with their offset from the end. Moving the deletion by one
    word changes only one term, so a cumulative XOR yields all keys.
    """
    tokenized = lines.repartition("place").selectExpr(
        "place", "length(words) AS length", "split(words, ' ') AS words"
    )
    words = tokenized.withColumn("count", F.size("words")).select(
        "place", "count", "length", F.posexplode("words")
    )
    prefix_hash = F.xxhash64("col", "pos")
    suffix_hash = F.xxhash64("col", F.col("pos") - F.col("count"))
    window = Window.partitionBy("place").orderBy("pos")
    first_gap = F.bit_xor(suffix_hash).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_xor = F.bit_xor(prefix_hash.bitwiseXOR(suffix_hash)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_gap_keys = words.withColumns(
        {"first_gap": first_gap, "next_gap": first_gap.bitwiseXOR(running_xor)}
    )
    is_minor = F.expr(f"100L * length(col) <= {minor_percent}L * (length - count + 1)")
    deletion_key = F.when(is_minor, F.col("next_gap").bitwiseXOR(prefix_hash))
    keys = F.array(
        "next_gap", deletion_key, F.when(F.col("pos") == 0, F.col("first_gap"))
    )
    return with_gap_keys.select("place", F.explode(keys).alias("variant")).dropna(
        subset="variant"
    )


def _find_near_duplicate_lines(lines: DataFrame, minor_percent: int) -> DataFrame:
    """Return the ``place`` of each line that is one edit away from an earlier line.

    The input lines must be distinct. The result may contain the same ``place`` more than once.
    """
    variants = stage(_deletion_variants(lines, minor_percent))
    shared_keys = stage(
        variants.groupBy("variant")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    matches = stage(join_group_aggregates(variants, shared_keys, "variant"))
    earliest = stage(
        matches.groupBy("variant").agg(
            F.min("place").alias("earlier"), F.count("*").alias("members")
        )
    )
    pairs = (
        join_group_aggregates(matches, earliest, "variant")
        .filter("place != earlier")
        .select("place", "earlier")
        .distinct()
    )
    pairs_with_words = join_skewed(
        pairs, lines.toDF("earlier", "earlier_words"), "earlier"
    ).join(lines, "place")
    return pairs_with_words.filter(
        _is_one_edit_apart(F.col("words"), F.col("earlier_words"))
    ).select("place")


def _is_one_edit_apart(line: Column, other: Column) -> Column:
    """Check whether the common prefix and suffix of two distinct lines cover all but one word of the longer line."""

    def common_prefix_length(left: Column, right: Column) -> Column:
        return (
            F.array_position(
                F.zip_with(left, right, lambda x, y: x.eqNullSafe(y)), False
            )
            - 1
        )

    left = F.split(line, " ")
    right = F.split(other, " ")
    matching_words = common_prefix_length(left, right) + common_prefix_length(
        F.reverse(left), F.reverse(right)
    )
    return (
        F.least(matching_words, F.size(left), F.size(right))
        >= F.greatest(F.size(left), F.size(right)) - 1
    )
