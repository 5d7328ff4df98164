"""Korean morphological segmentation: splits compounds, endings and particles, including after unknown stems.

Morphemes and their costs are learned from raw text and a stem dictionary, without labelled data. Candidate
endings and additional stems are generated by joins over the distinct words. Viterbi training (Creutz and Lagus,
2007) then alternates between segmenting every word with :mod:`coursegauge.operators.lattice` and re-estimating
the costs. Costs are negative log-probabilities stored as integer thousandths, so sums and ties are exact.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegauge import settings
from coursegauge.functions.association import damped
from coursegauge.functions.text import HANGUL
from coursegauge.operators.balance import join_skewed
from coursegauge.operators.lattice import (
    EDGE,
    ENDING,
    ENDING_TAG,
    GUESS,
    STEM,
    UNLISTED_TAG,
    analyse,
    build_trie,
)
from coursegauge.operators.stems import (
    MAX_SYLLABLES,
    count_runs,
    filter_by_endings,
    explode_stem_splits,
)
from coursegauge.operators.term_table import TermTable
from coursegauge.operators.tokens import CONTENT_TAGS
from coursegauge.sources.storage import stage

# Allowed transitions between morpheme kinds, with their prior counts.
_PRIOR_TRANSITION_COUNTS = {
    EDGE: {STEM: 10, GUESS: 2},
    STEM: {STEM: 2, GUESS: 1, ENDING: 10, EDGE: 10},
    GUESS: {STEM: 1, GUESS: 10, ENDING: 10, EDGE: 10},
    ENDING: {STEM: 1, GUESS: 0.1, ENDING: 2, EDGE: 10},
}
_PIECE_PSEUDOCOUNT = 0.5
_NUM_HANGUL_SYLLABLES = 11_172
_COST_SCALE = 1000

# A suffix counts as an ending if it follows at least two dictionary stems, or one stem at least this many times.
_MIN_ENDING_OCCURRENCES = 5

# Approximate memory footprint of one trie entry, measured in matrix cells.
_CELLS_PER_PIECE = 16

_ANALYSIS_TYPE = pa.list_(pa.list_(pa.string()))


class CostModel(NamedTuple):
    """Morpheme costs ``(piece, tag, cost)`` and transition costs ``(before, after, cost)`` between morpheme kinds."""

    pieces: DataFrame
    connections: DataFrame


class Segmenter:
    """Segments text using a trained :class:`CostModel`.

    A vocabulary within the size limit is broadcast, which avoids shuffling the text. A larger one is joined to
    the substrings of each distinct word. Both strategies give the same result.
    """

    def __init__(self, model: CostModel):
        spark = model.pieces.sparkSession
        self._pieces = model.pieces.select("piece", "tag", "cost")
        transitions = model.connections.select("before", "after", "cost").collect()
        self._connections = {
            (before, after): cost for before, after, cost in transitions
        }
        limit = settings.model_cells(spark) // _CELLS_PER_PIECE
        piece_rows = self._pieces.take(limit + 1)
        self._trie = (
            spark.sparkContext.broadcast(build_trie(piece_rows))
            if len(piece_rows) <= limit
            else None
        )

    def with_analysis(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ordered ``morphemes``, ``tags`` and ``content_morphemes`` arrays for a text column.

        Any character other than a Hangul syllable or ASCII letter is a word separator. Null text gives empty arrays.
        """
        words_sql = f"regexp_extract_all(coalesce({text_col}, ''), '[A-Za-z]+[{HANGUL}]*|[{HANGUL}]+', 0)"
        content_pieces = F.filter("_cut", lambda piece: piece[2].isin(*CONTENT_TAGS))
        output_cols = {
            "morphemes": F.transform("_cut", lambda piece: piece[0]),
            "tags": F.transform("_cut", lambda piece: piece[2]),
            "content_morphemes": F.transform(content_pieces, lambda piece: piece[0]),
        }
        return self.with_cut(df, words_sql).withColumns(output_cols).drop("_cut")

    def with_cut(self, df: DataFrame, words_sql: str) -> DataFrame:
        """Segment an SQL array of words and add ``_cut``, with one ``[piece, kind, tag]`` entry per morpheme."""
        if self._trie is not None:
            return df.withColumn(
                "_cut", F.flatten(self._by_broadcast(F.expr(words_sql)))
            )
        distinct_words = stage(
            df.selectExpr(f"explode({words_sql}) AS term").distinct()
        )
        lookup = TermTable(stage(self._by_join(distinct_words)), "analysis")
        segments = F.expr(
            f"flatten(transform({words_sql}, word -> {lookup.get('word')}))"
        )
        return (
            lookup.attach(df, words_sql)
            .withColumn("_cut", segments)
            .drop(lookup.column)
        )

    def _by_broadcast(self, words: Column) -> Column:
        broadcast_trie = self._trie
        connections = self._connections

        @F.arrow_udf("array<array<array<string>>>")
        def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            analyse_cached = lru_cache(1 << 17)(
                lambda word: analyse(word, broadcast_trie.value, connections)
            )
            for batch in batches:
                encoded = pc.list_flatten(batch).dictionary_encode()
                analyses = pa.array(
                    map(analyse_cached, encoded.dictionary.to_pylist()), _ANALYSIS_TYPE
                )
                offsets = pc.subtract(batch.offsets, batch.offsets[0])
                yield pa.ListArray.from_arrays(offsets, analyses.take(encoded.indices))

        return segment(words)

    def _by_join(self, words: DataFrame) -> DataFrame:
        """Return ``(term, value)``: each word and its segmentation, using a trie of only its matching morphemes."""
        connections = self._connections

        @F.arrow_udf("array<array<string>>")
        def segment(terms: pa.Array, candidates: pa.Array) -> pa.Array:
            tries = (
                build_trie(entry.values() for entry in pieces or ())
                for pieces in candidates.to_pylist()
            )
            pairs = zip(terms.to_pylist(), tries, strict=True)
            return pa.array(
                (analyse(word, trie, connections) for word, trie in pairs),
                _ANALYSIS_TYPE,
            )

        (max_len,) = self._pieces.agg(F.max(F.length("piece"))).first()
        windows = words.selectExpr(
            "term",
            f"explode(regexp_extract_all(term, '(?=(.{{1,{max_len}}}))')) AS ahead",
        )
        ngrams = windows.selectExpr(
            "term",
            "explode(transform(sequence(1, length(ahead)), n -> left(ahead, n))) piece",
        )
        entries = F.collect_set(F.struct("piece", "tag", "cost")).alias("found")
        lattices = (
            join_skewed(ngrams, self._pieces, "piece").groupBy("term").agg(entries)
        )
        return words.join(lattices, "term", "left").select(
            "term", segment("term", "found").alias("value")
        )


def learn_costs(
    df: DataFrame, text_col: str, stems: DataFrame, iterations: int = 2
) -> CostModel:
    """Train a cost model from a text column and a dictionary of ``(term, pos)`` stems.

    The text is scanned once, and training runs on its distinct words. Stems with a null ``pos`` are treated as nouns.
    """
    runs = count_runs(df, text_col, f"(?<![A-Za-z{HANGUL}])[{HANGUL}]+")
    known_stems = stems.filter("term != ''").select(
        F.col("term").alias("stem"), F.coalesce("pos", F.lit(UNLISTED_TAG))
    )
    pieces = stage(_generate_candidate_pieces(runs, known_stems.toDF("stem", "tag")))
    empty_df = df.sparkSession.createDataFrame(
        [], "before string, piece string, kind string, tag string, uses double"
    )
    model = _estimate_costs(pieces, empty_df.limit(0))
    for _ in range(iterations):
        model = _estimate_costs(
            pieces, stage(_steps(Segmenter(model).with_cut(runs, "array(run)")))
        )
    return model


def _generate_candidate_pieces(runs: DataFrame, known_stems: DataFrame) -> DataFrame:
    """Return ``(piece, tag)`` for dictionary stems, their endings, and new stems that take those endings."""
    splits = explode_stem_splits(runs)
    shortest_suffix = F.min_by("rest", F.length("rest")).alias("rest")
    matched = stage(
        join_skewed(splits, known_stems, "stem")
        .groupBy("run", "occurrences")
        .agg(shortest_suffix)
    )
    endings = stage(_endings(matched, splits, known_stems))
    new_stems = (
        filter_by_endings(
            explode_stem_splits(runs.join(matched, "run", "left_anti")), endings
        )
        .groupBy("stem")
        .count()
    )
    return (
        known_stems.selectExpr("stem AS piece", "tag")
        .union(
            new_stems.filter("count > 1 AND length(stem) > 1").select(
                "stem", F.lit(UNLISTED_TAG)
            )
        )
        .union(_drop_compound_endings(endings).select("rest", F.lit(ENDING_TAG)))
    )


def _endings(
    matched_runs: DataFrame, splits: DataFrame, known_stems: DataFrame
) -> DataFrame:
    """Return ``(rest, stems)`` for suffixes of dictionary stems, excluding the second parts of compound words.

    A suffix is treated as part of a compound if it has at least two syllables and either starts with a
    dictionary stem or occurs more often at the start of a word than at the end.
    """
    by_suffix = matched_runs.filter(F.length("rest").between(1, MAX_SYLLABLES)).groupBy(
        F.col("rest").alias("ending")
    )
    suffix_counts = by_suffix.agg(
        F.count("*").alias("stems"), F.sum("occurrences").alias("closing")
    )
    frequent = stage(
        suffix_counts.filter(f"stems > 1 OR closing >= {_MIN_ENDING_OCCURRENCES}")
    )
    with_stem = join_skewed(
        explode_stem_splits(frequent, "ending").filter("length(stem) > 1"),
        known_stems,
        "stem",
        "left_semi",
    )
    by_prefix = splits.filter("length(stem) > 1").groupBy(F.col("stem").alias("ending"))
    words = frequent.join(
        by_prefix.agg(F.sum("occurrences").alias("opening")), "ending"
    ).filter("opening > closing")
    compounds = with_stem.select("ending").union(words.select("ending"))
    return frequent.join(compounds, "ending", "left_anti").selectExpr(
        "ending AS rest", "stems"
    )


def _drop_compound_endings(endings: DataFrame) -> DataFrame:
    """Drop endings that are a concatenation of two other endings, each following at least as many stems."""
    splits = explode_stem_splits(endings.toDF("ending", "stems"), "ending")
    splits = join_skewed(splits, endings.toDF("stem", "first_stems"), "stem")
    splits = join_skewed(splits, endings.toDF("rest", "second_stems"), "rest")
    compounds = splits.filter("least(first_stems, second_stems) >= stems").selectExpr(
        "ending AS rest"
    )
    return endings.join(compounds, "rest", "left_anti")


def _steps(segmented: DataFrame) -> DataFrame:
    """Count transitions in segmented runs as ``(before, piece, kind, tag, uses)``, including the end-of-word one."""
    terminated = segmented.withColumn(
        "_cut", F.array_append("_cut", F.lit(["", EDGE, ""]))
    )
    exploded = terminated.select("occurrences", "_cut", F.posexplode("_cut"))
    prev_kind = F.coalesce(F.get("_cut", F.col("pos") - 1)[1], F.lit(EDGE)).alias(
        "before"
    )
    piece_cols = [
        F.col("col")[i].alias(name) for i, name in enumerate(("piece", "kind", "tag"))
    ]
    return exploded.groupBy(prev_kind, *piece_cols).agg(
        F.round(F.sum(damped(F.col("occurrences"))), 6).alias("uses")
    )


def _estimate_costs(pieces: DataFrame, transitions: DataFrame) -> CostModel:
    """Compute smoothed maximum-likelihood costs from the transition counts."""
    usage = (
        transitions.filter(F.col("kind").isin(STEM, ENDING))
        .groupBy("piece", "tag")
        .agg(F.sum("uses").alias("uses"))
    )
    smoothed = pieces.join(usage, ["piece", "tag"], "left").withColumn(
        "uses", F.zeroifnull("uses") + _PIECE_PSEUDOCOUNT
    )
    is_ending = F.col("tag") == ENDING_TAG
    totals = dict(smoothed.groupBy(is_ending).agg(F.sum("uses")).collect())
    total = F.when(is_ending, totals.get(True, 1.0)).otherwise(totals.get(False, 1.0))
    cost = (
        F.rint(_COST_SCALE * F.log(total / F.col("uses"))).cast("bigint").alias("cost")
    )

    counts = {
        before: Counter(next_counts)
        for before, next_counts in _PRIOR_TRANSITION_COUNTS.items()
    }
    extra_syllables = F.sum(F.col("uses") * (F.length("piece") - 1))
    for before, kind, uses, extra in (
        transitions.groupBy("before", "kind")
        .agg(F.sum("uses"), extra_syllables)
        .collect()
    ):
        counts[before][kind] += uses
        counts[GUESS][GUESS] += extra if kind == GUESS else 0
    connections = [
        {
            "before": before,
            "after": after,
            "cost": _connection_cost(uses / next_counts.total(), after),
        }
        for before, next_counts in counts.items()
        for after, uses in next_counts.items()
    ]
    connections_df = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(connections)
    )
    return CostModel(stage(smoothed.select("piece", "tag", cost)), connections_df)


def _connection_cost(probability: float, next_kind: str) -> int:
    """Convert a transition probability to a cost. ``GUESS`` adds the cost of one uniformly distributed syllable."""
    return round(
        -_COST_SCALE
        * math.log(probability / (_NUM_HANGUL_SYLLABLES if next_kind == GUESS else 1))
    )
