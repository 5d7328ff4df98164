"""Quality filtering: reject documents that do not resemble prose in their language.

Two base rules reject texts that are too short or too repetitive. The rest are compared with their language's
reference profile by the Jensen-Shannon distance of two histograms: character classes, which detects markup,
symbol noise and excessive capitals, and the language's common words, which detects keyword lists and
other languages. The reference profiles are built from all documents that pass the base rules.
"""

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from coursegauge.llm.corpus import pack_row, stage, unpack_row, sanitize_text
from coursegauge.llm.words import Words, blocks, ngram_hashes, map_blocks, splitmix64
from coursegauge.operators.balance import join_skewed

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

CHARACTER_CLASSES = (
    "space",
    "letter",
    "capital",
    "digit",
    "punctuation",
    "emphasis",
    "symbol",
    "other",
)
_SPACE, _LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _EMPHASIS, _SYMBOL, _OTHER = range(
    len(CHARACTER_CLASSES)
)
_NAMED_CLASSES = {" \t\n\x0b\x0c\r": _SPACE, "#*$%&|<>": _SYMBOL, "!?": _EMPHASIS}

# Minimum share of a language's words for a word to be common, and of all documents for a language to be major.
# This allows at most 200 common words per language and 1,000 major languages, which bounds the broadcast size.
COMMON_WORD_SHARE = 0.005
MAJOR_LANGUAGE_SHARE = 0.001

# Weight of the prior, in documents, when smoothing a language's character shares towards those of the whole corpus.
POOLED_DOCUMENTS = 4

_SHARE_RESOLUTION = 1000
# Sampling noise alone makes n samples diverge from their distribution over k bins by about 0.18 (k - 1) / n bits.
_SAMPLING_NOISE_ALLOWANCE = 0.4

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_SCHEMA = ", ".join(
    [f"{name} bigint" for name in _COUNT_COLUMNS]
    + [
        "base_failed boolean",
        "kept boolean",
        "character_distance double",
        "word_distance double",
    ]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum distances for a long text, and the minimum lengths at which the distances are measured.

    Shorter texts get an extra allowance for sampling noise.
    """

    character_distance: float = 0.19
    word_distance: float = 0.28
    min_characters: int = 200
    min_words: int = 50


def evaluate_quality(
    documents: DataFrame,
    references: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
    language_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Return every row with its counts, its two distances and its pass/fail flags.

    * ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``, the characters in ``#*$%&|<>``;
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line of the text;
    * ``n_repeat_words``: the number of words inside any 8-word window that occurs more than once in the text;
    * ``base_failed``: fewer than 20 words, or more than 30% of them repeated; true for null and empty texts;
    * ``character_distance`` and ``word_distance``: from 0 to 1, or null if not measured;
    * ``kept``: the base rules pass and neither distance exceeds its threshold.

    ``references`` defaults to :func:`build_reference_profiles` of the documents; for languages missing from a
    supplied table, only the base rules apply. A text with a null or empty language is compared with the major
    language that has the smallest word distance, with ties broken by name, or with the other unlabeled texts if
    there is none. Duplicate rows get identical results, and input columns named like a result column are replaced.
    Texts are not shuffled unless the minor-language profiles are too large to broadcast.
    """
    if references is None:
        references = build_reference_profiles(
            documents, language_col=language_col, text_col=text_col
        )
    major_profiles = {
        row["language"]: _reference_to_arrays(row)
        for row in references.where("major").orderBy("language").collect()
    }
    labeled_profiles = {
        language: profile for language, profile in major_profiles.items() if language
    }
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(
        labeled_profiles or major_profiles
    )

    @F.arrow_udf(_RESULT_SCHEMA)
    def evaluate_batch(
        texts: pa.Array, languages: pa.Array, minor_profiles: pa.Array
    ) -> pa.Array:
        return map_blocks(
            lambda *block: _evaluate_block(
                *block, broadcast_profiles.value, thresholds
            ),
            texts,
            languages,
            minor_profiles,
        )

    rows = pack_row(documents, language=_language_key(language_col))
    minor_references = references.where("NOT major AND language != ''")
    minor_references = minor_references.select(
        "language", F.struct("characters", "words", "shares").alias("reference")
    )
    results = evaluate_batch(
        sanitize_text(F.col("row")[text_col]), "language", "reference"
    )
    evaluated = join_skewed(rows, minor_references, "language", "left").withColumn(
        "results", results
    )
    return unpack_row(
        evaluated,
        {
            name: F.col("results")[name]
            for name in evaluated.schema["results"].dataType.names
        },
    )


def drop_low_quality(
    documents: DataFrame, language_col: str = "lang", text_col: str = "text", **options
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` keeps with these options, unchanged."""
    packed = pack_row(documents, lang=F.col(language_col), text=F.col(text_col))
    return unpack_row(evaluate_quality(packed, **options).where("kept"))


def build_reference_profiles(
    documents: DataFrame, language_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """Materialize a profile for every language, however many, that has a document passing the base rules.

    ``characters`` holds the median per-document shares of :data:`CHARACTER_CLASSES`, smoothed towards those of the
    whole corpus. ``words`` holds the sorted common words and ``shares`` their relative frequencies. A null language
    is treated as the empty string.

    Counts are exact, but the full vocabulary of a ``major`` language is never shuffled. A common word gets at least
    half of ``COMMON_WORD_SHARE`` from text blocks in which its local share is at least half of that threshold. So a
    first pass over per-block frequent words finds every candidate, and a second pass counts the candidates across
    the corpus. For minor languages, all words are counted.
    """
    texts = documents.select(_language_key(language_col), sanitize_text(text_col)).toDF(
        "language", "text"
    )
    first_pass_counts = stage(
        _aggregate_counts(texts, _count_shares_and_frequent_words)
    )
    total_aggs = [
        F.sum(F.when(F.col("key") == key, F.col("count"))).alias(key)
        for key in ("documents", "size")
    ]
    language_totals = (
        first_pass_counts.where("kind = 'total'").groupBy("language").agg(*total_aggs)
    )
    is_major = (
        F.col("documents")
        >= MAJOR_LANGUAGE_SHARE * language_totals.select(F.sum("documents")).scalar()
    )
    language_totals = stage(language_totals.withColumn("major", is_major))

    # Also collect each language's total, so that a language with no candidates is still recognized as major.
    candidates = defaultdict(list)
    candidate_filter = f"key = 'size' AND kind = 'total' OR kind = 'word' AND count >= {COMMON_WORD_SHARE / 2} * size"
    for row in (
        first_pass_counts.join(F.broadcast(language_totals.where("major")), "language")
        .where(candidate_filter)
        .collect()
    ):
        candidates[row["language"]] += [row["key"]] if row["kind"] == "word" else []
    broadcast_candidates = texts.sparkSession.sparkContext.broadcast(dict(candidates))

    def count_candidates(
        language: str, block: pa.Array
    ) -> Iterator[tuple[str, str, int]]:
        if (candidate_words := broadcast_candidates.value.get(language)) is None:
            return _count_frequent_words(Words.bare(block), 0)
        counts = np.bincount(
            _word_bin_indices(Words.bare(block).hashes(), _hashes(candidate_words)),
            minlength=len(candidate_words),
        )
        return (
            ("word", word, count)
            for word, count in zip(candidate_words, counts.tolist(), strict=False)
        )

    word_counts = join_skewed(
        _aggregate_counts(texts, count_candidates), language_totals, "language"
    )
    sorted_words = F.sort_array(
        F.collect_list(F.struct("key", F.expr("count / size AS share")))
    ).alias("common")
    common_words = (
        word_counts.where(F.col("count") >= COMMON_WORD_SHARE * F.col("size"))
        .groupBy("language")
        .agg(sorted_words)
    )
    references = _with_character_shares(language_totals, first_pass_counts).join(
        common_words, "language", "left"
    )
    words, shares = (
        F.coalesce(f"common.{field}", F.array()) for field in ("key", "share")
    )
    return stage(
        references.select(
            "language",
            "major",
            "characters",
            words.alias("words"),
            shares.alias("shares"),
        )
    )


def _language_key(language_col: str) -> Column:
    return sanitize_text(F.col(language_col).cast("string"))


def _aggregate_counts(
    texts: DataFrame,
    count_fn: Callable[[str, pa.Array], Iterator[tuple[str, str, int]]],
) -> DataFrame:
    """Sum the output of ``count_fn`` over texts that pass the base rules, as ``(language, kind, key, count)``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = Counter()
            for language in pc.unique(batch["language"]).to_pylist():
                language_texts = batch["text"].filter(
                    pc.equal(batch["language"], language)
                )
                for block in blocks(language_texts):
                    words = Words(language_texts[block])
                    valid_texts = language_texts[block].filter(
                        ~_fails_base_rules(words.counts, _count_repeated_words(words))
                    )
                    totals.update(
                        {
                            (language, kind, key): count
                            for kind, key, count in count_fn(language, valid_texts)
                        }
                    )
            if totals:
                columns = [*map(list, zip(*totals, strict=True)), list(totals.values())]
                yield pa.record_batch(
                    columns, names=["language", "kind", "key", "count"]
                )

    partial_counts = texts.mapInArrow(
        count_batches, "language string, kind string, key string, count bigint"
    )
    return partial_counts.groupBy("language", "kind", "key").agg(
        F.sum("count").alias("count")
    )


def _count_frequent_words(
    words: Words, min_share: float
) -> Iterator[tuple[str, str, int]]:
    encoded = pa.array(words.hashes()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    position_by_code = np.empty(len(encoded.dictionary), np.int64)
    position_by_code[codes], counts = np.arange(len(codes)), np.bincount(codes)
    for code in np.flatnonzero(counts >= min_share * len(codes)):
        yield "word", words.spelling(position_by_code[code]), int(counts[code])


def _count_shares_and_frequent_words(
    _: str, texts: pa.Array
) -> Iterator[tuple[str, str, int]]:
    words = Words.bare(texts)
    if len(texts):
        yield "total", "documents", len(texts)
        yield "total", "size", len(words.starts)
    yield from _count_frequent_words(words, COMMON_WORD_SHARE / 2)
    class_counts = _count_character_classes(texts)
    quantized_shares = np.rint(
        _SHARE_RESOLUTION * class_counts / class_counts.sum(axis=1, keepdims=True)
    ).astype(int)
    for class_name, shares in zip(CHARACTER_CLASSES, quantized_shares.T, strict=True):
        yield from (
            (class_name, str(share), n_documents)
            for share, n_documents in Counter(shares.tolist()).items()
        )


def _with_character_shares(
    language_totals: DataFrame, first_pass_counts: DataFrame
) -> DataFrame:
    """Add each language's ``characters``, using the median because it is robust to a minority of low-quality texts."""
    histograms = first_pass_counts.where(
        F.col("kind").isin(*CHARACTER_CLASSES)
    ).withColumn("step", F.col("key").try_cast("int"))

    def compute_medians(*group_cols: str) -> DataFrame:
        window = Window.partitionBy(*group_cols, "kind")
        reaches_median = 2 * F.sum("count").over(window.orderBy("step")) >= F.sum(
            "count"
        ).over(window)
        counts = histograms.groupBy(*group_cols, "kind", "step").agg(
            F.sum("count").alias("count")
        )
        medians = [
            F.min(F.when(F.col("kind") == class_name, F.col("step")))
            / _SHARE_RESOLUTION
            for class_name in CHARACTER_CLASSES
        ]
        upper_half = counts.withColumn("reached", reaches_median).where("reached")
        return upper_half.groupBy(*group_cols).agg(F.array(*medians).alias("own"))

    def smooth_share(language_share: Column, corpus_share: Column) -> Column:
        return (
            F.col("documents") * language_share + POOLED_DOCUMENTS * corpus_share
        ) / (F.col("documents") + POOLED_DOCUMENTS)

    characters = F.zip_with(
        "own",
        F.lit(compute_medians().first()["own"]).cast("array<double>"),
        smooth_share,
    )
    return language_totals.join(compute_medians("language"), "language").withColumn(
        "characters", characters
    )


def _classify_character(character: str) -> int:
    for members, class_id in _NAMED_CLASSES.items():
        if character in members:
            return class_id
    category = unicodedata.category(character)
    if category == "Lu":
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT, "P": _PUNCTUATION}.get(
        category[0], _OTHER
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count the code points per text and character class."""
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.int32)
    code_point_counts = np.bincount(code_points)
    class_lookup = np.zeros(len(code_point_counts), np.uint8)
    class_lookup[code_point_counts > 0] = [
        _classify_character(chr(code_point))
        for code_point in np.flatnonzero(code_point_counts)
    ]
    n_classes = len(CHARACTER_CLASSES)
    flat_indices = np.repeat(
        np.arange(len(strings)) * n_classes, [len(text) for text in strings]
    ) + class_lookup.take(code_points)
    return np.bincount(flat_indices, minlength=len(strings) * n_classes).reshape(
        -1, n_classes
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count, per text, the words covered by an n-gram that occurs more than once in that text."""
    text_indices = words.owners()
    ngrams = ngram_hashes(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(ngrams)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    keys = (
        ngrams[starts] + splitmix64(np.arange(len(words.counts)))[text_indices[starts]]
    )
    order = keys.argsort()
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_positions, duplicate_positions + 1])]
    ]
    covered = np.zeros(len(text_indices), bool)
    covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(text_indices[covered], minlength=len(words.counts))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _fails_base_rules(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _hashes(words: list[str]) -> np.ndarray:
    return Words(pa.array(words, pa.string())).hashes()


def _reference_to_arrays(
    reference: Row | dict,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a profile to arrays of class shares, word hashes, and word shares with a final bin for all other words."""
    shares = reference["shares"]
    return (
        np.array(reference["characters"]),
        _hashes(reference["words"]),
        np.array([*shares, max(1 - sum(shares), 0)]),
    )


def _group_by_profile(
    languages: pa.Array, minor_profiles: pa.Array, major_profiles: dict
) -> Iterator[tuple[np.ndarray, tuple]]:
    """Yield ``(text mask, profile)`` for each profile a block needs. Minor-language profiles are supplied per row."""
    names = languages.to_numpy(zero_copy_only=False)
    for language in (
        major_profiles if "" in names else major_profiles.keys() & set(names)
    ):
        yield (names == language) | (names == ""), major_profiles[language]
    for language, index in {
        names[index]: index for index in np.flatnonzero(minor_profiles.is_valid())
    }.items():
        yield names == language, _reference_to_arrays(minor_profiles[index].as_py())


def _word_bin_indices(hashes: np.ndarray, common_hashes: np.ndarray) -> np.ndarray:
    """Return each word's index in ``common_hashes``, or ``len(common_hashes)`` for any other word."""
    return (
        pc.index_in(pa.array(hashes), pa.array(common_hashes))
        .fill_null(len(common_hashes))
        .to_numpy()
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance, from 0 to 1, between each row's histogram and the reference histogram."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected = reference / reference.sum()

    def entropy(shares: np.ndarray) -> np.ndarray:
        return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2,
            0,
            1,
        )
    )


def _exceeds_distance_limit(
    distance: np.ndarray, limit: float, n_bins: np.ndarray | int, n_samples: np.ndarray
) -> np.ndarray:
    return distance**2 > limit**2 + _SAMPLING_NOISE_ALLOWANCE * (
        n_bins - 1
    ) / np.maximum(n_samples, 1)


def _evaluate_block(
    texts: pa.Array,
    languages: pa.Array,
    minor_profiles: pa.Array,
    major_profiles: dict,
    thresholds: QualityThresholds,
) -> pa.Array:
    words = Words(texts)
    bare_words = Words.bare(texts)
    class_counts = _count_character_classes(texts)
    hashes = bare_words.hashes()
    text_indices = bare_words.owners()
    text_lengths = class_counts.sum(axis=1)
    character_distance, word_distance, word_bins = np.full((3, len(texts)), np.nan)
    for text_mask, (class_shares, common_hashes, word_shares) in _group_by_profile(
        languages, minor_profiles, major_profiles
    ):
        word_mask = text_mask[text_indices]
        n_bins = len(word_shares)
        bin_counts = np.bincount(
            text_indices[word_mask] * n_bins
            + _word_bin_indices(hashes[word_mask], common_hashes),
            minlength=len(texts) * n_bins,
        )
        distance = jensen_shannon_distance(bin_counts.reshape(-1, n_bins), word_shares)
        is_closer = text_mask & ~(distance >= word_distance)
        word_distance[is_closer], word_bins[is_closer] = distance[is_closer], n_bins
        character_distance[is_closer] = jensen_shannon_distance(
            class_counts[is_closer], class_shares
        )
    character_distance[text_lengths < thresholds.min_characters] = np.nan
    word_distance[bare_words.counts < thresholds.min_words] = np.nan

    n_repeat_words = _count_repeated_words(words)
    base_failed = _fails_base_rules(words.counts, n_repeat_words)
    characters_failed = _exceeds_distance_limit(
        character_distance,
        thresholds.character_distance,
        len(CHARACTER_CLASSES),
        text_lengths,
    )
    words_failed = _exceeds_distance_limit(
        word_distance, thresholds.word_distance, word_bins, bare_words.counts
    )
    n_dup_lines = np.array(
        [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        np.int64,
    )
    counts = (
        words.counts,
        text_lengths - class_counts[:, _SPACE],
        class_counts[:, _SYMBOL],
        n_dup_lines,
        n_repeat_words,
    )
    results = dict(zip(_COUNT_COLUMNS, counts, strict=True)) | {
        "base_failed": base_failed,
        "kept": ~(base_failed | characters_failed | words_failed),
        "character_distance": pa.array(character_distance, from_pandas=True),
        "word_distance": pa.array(word_distance, from_pandas=True),
    }
    return pa.record_batch(results).to_struct_array()
