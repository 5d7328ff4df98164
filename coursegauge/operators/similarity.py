"""Exact top-k cosine similarity search over sparse unit vectors, without a cross join.

With a vector's terms ordered from rare to common, its *suffix norm* at a term (the ``reach`` column)
is the L2 norm of the entries from that term onward. If t is the rarest term two vectors share, the
product of their suffix norms at t is an upper bound on their similarity (Bayardo et al., 2007;
Anastasiu and Karypis, 2014). This allows three kinds of pruning:

- a vector is added to a term's block only if its suffix norm meets the threshold, which excludes it
  from the blocks of its most common terms (prefix filtering);
- block members are scanned by descending suffix norm, and a probe stops as soon as the upper bound
  cannot beat its current top matches;
- a block that is too large for one task is split into tiers by suffix norm. All probes search the first
  tier, and are then routed only to the tiers that could still improve their top matches.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursegauge import settings
from coursegauge.functions.numbers import round_for_ranking
from coursegauge.operators.balance import (
    find_hot_keys,
    join_skewed,
    repartition_small_scan,
)
from coursegauge.operators.keyed import union_by_name, top_per_key
from coursegauge.operators.ordering import with_rank
from coursegauge.operators.tiles import search_blocks
from coursegauge.sources.storage import stage

# Blocks of rare terms are small, so they are packed together to amortise the per-call overhead.
_RARE_TERM_MAX_DOCUMENTS = 64
_DOCUMENTS_PER_PACK = 128

_PROBE_SLAB = 1024
_MEMBER_SLAB = 256
_TERM_SLAB = 2048
_FLOAT_TOLERANCE = 1e-12


def find_most_similar(vectors: DataFrame, count: int, threshold: float) -> DataFrame:
    """Return ``(id, rank, similar_id, similarity)`` for each document's top matches at or above ``threshold``.

    ``vectors`` has ``(id, term, df, score)`` rows, L2-normalised per id. Similarities are
    compared to nine decimal places, and ties are broken by the lower id.
    """
    if threshold <= 0:
        raise ValueError(
            "The threshold must be positive, or documents without a shared term would match"
        )
    shared = stage(
        vectors.filter(F.col("df") > 1).select(
            "id", F.xxhash64("term").alias("term"), "df", "score"
        )
    )
    long_ids = find_hot_keys(
        shared, ["id"], limit=settings.tile_rows(vectors.sparkSession) // 8
    )
    if long_ids is None:
        matches = _match_by_blocks(shared, count, threshold)
    else:
        short_vectors, long_vectors = (
            shared.join(F.broadcast(long_ids), "id", how)
            for how in ("left_anti", "left_semi")
        )
        matches = union_by_name(
            _match_by_blocks(short_vectors, count, threshold),
            _match_by_join(long_vectors, shared, threshold),
        )
    return _rank_matches(matches, count).select(
        "id", "rank", "similar_id", "similarity"
    )


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    pairs = matches.groupBy("id", "similar_id").agg(
        F.max("similarity").alias("similarity")
    )
    return top_per_key(
        pairs, ["id"], [round_for_ranking("similarity").desc(), "similar_id"], count
    )


def _match_by_join(
    long_vectors: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return all matches, in both directions, for the few vectors too long to shuffle as a single row."""
    others = long_vectors.selectExpr("id AS other", "term", "score AS other_score")
    return (
        join_skewed(vectors, others, "term")
        .filter(F.col("id") != F.col("other"))
        .groupBy("id", "other")
        .agg(F.expr("sum(score * other_score) AS similarity"))
        .filter(round_for_ranking("similarity") >= threshold)
        .selectExpr("stack(2, id, other, other, id) AS (id, similar_id)", "similarity")
    )


def _match_by_blocks(vectors: DataFrame, count: int, threshold: float) -> DataFrame:
    """Return each document's top matches within the block of each of its prefix terms."""
    documents = stage(_build_document_rows(vectors, threshold))
    num_packs = documents.count() // _DOCUMENTS_PER_PACK + 1

    # Among documents with identical vectors, only the lowest count + 1 ids can appear in any top-k result.
    candidates = stage(
        top_per_key(documents, ["terms", "scores"], ["id"], count + 1).select(
            "id", "rank"
        )
    )
    entries = (
        repartition_small_scan(documents)
        .join(candidates, "id", "left")
        .selectExpr(
            "id", "terms", "scores", "rank IS NOT NULL AS member", "inline(leading)"
        )
        .selectExpr(
            "id",
            "terms",
            "scores",
            "member",
            "reach",
            f"if(rare, pmod(term, {num_packs}), term) AS block",
        )
    )
    max_block_size = settings.tile_rows(vectors.sparkSession)
    if find_hot_keys(entries.filter("member"), ["block"], limit=max_block_size) is None:
        return _run_block_search(
            entries.withColumn("probing", F.lit(True)), count, threshold
        )
    return _match_by_tiers(stage(entries), max_block_size, count, threshold)


def _run_block_search(entries: DataFrame, count: int, threshold: float) -> DataFrame:
    schema = "id bigint, similar_id bigint, similarity double"
    return search_blocks(
        entries,
        "id",
        lambda probes, members: _search(probes, members, count, threshold),
        schema,
    )


def _match_by_tiers(
    entries: DataFrame, tier_size: int, count: int, threshold: float
) -> DataFrame:
    """Search blocks in tiers, using first-tier results to prune later tiers. Equivalent to a single-pass search."""
    ranked = with_rank(
        entries.filter("member"),
        [round_for_ranking("reach").desc(), "id"],
        within=["block"],
    )
    members = stage(
        ranked.selectExpr(
            "* EXCEPT (rank)", f"(rank - 1) DIV {tier_size} AS tier", "FALSE AS probing"
        )
    )
    probes = entries.selectExpr(
        "* EXCEPT (member)", "FALSE AS member", "TRUE AS probing"
    )
    first_pass = stage(
        _rank_matches(
            _run_block_search(
                union_by_name(probes, members.filter("tier = 0").drop("tier")),
                count,
                threshold,
            ),
            count,
        )
    )

    remaining = members.filter("tier > 0")
    tier_bounds = remaining.groupBy("block", "tier").agg(
        F.max("reach").alias("top"), F.min("id").alias("first_id")
    )
    block_tiers = tier_bounds.groupBy("block").agg(
        F.collect_list(F.struct("tier", "top", "first_id")).alias("tiers")
    )
    cutoffs = first_pass.filter(F.col("rank") == count).select(
        "id", round_for_ranking("similarity").alias("bar"), "similar_id"
    )

    def could_improve(tier: Column) -> Column:
        bound = round_for_ranking(F.col("reach") * tier["top"] + _FLOAT_TOLERANCE)
        improves = (bound > F.col("bar")) | (
            (bound == F.col("bar")) & (tier["first_id"] < F.col("similar_id"))
        )
        return F.coalesce(improves, bound >= threshold)

    with_bounds = join_skewed(probes, stage(block_tiers), "block").join(
        cutoffs, "id", "left"
    )
    routed = with_bounds.select(
        *probes.columns,
        F.explode(F.filter("tiers", could_improve)["tier"]).alias("tier"),
    )
    tiered = stage(
        union_by_name(routed, remaining)
        .withColumn("block", F.xxhash64("block", "tier"))
        .drop("tier")
    )
    return union_by_name(
        first_pass.drop("rank"), _run_block_search(tiered, count, threshold)
    )


def _build_document_rows(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return one row per document with ``terms``, ``scores`` and ``leading`` (prefix terms and their suffix norms)."""
    suffix_window = Window.partitionBy("id").orderBy(F.desc("df"), "term")
    with_norms = vectors.withColumn(
        "reach", F.sqrt(F.sum(F.col("score") ** 2).over(suffix_window))
    )
    prefix_entry = F.struct(
        "term", "reach", (F.col("df") <= _RARE_TERM_MAX_DOCUMENTS).alias("rare")
    )
    grouped = with_norms.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("term", "score"))).alias("vector"),
        F.collect_list(F.when(F.col("reach") >= threshold - 1e-9, prefix_entry)).alias(
            "leading"
        ),
    )
    return grouped.selectExpr(
        "id", "vector.term AS terms", "vector.score AS scores", "leading"
    )


class _Slab(NamedTuple):
    """A batch of documents in sparse COO format: ``score[i]`` is the weight of ``term[i]`` in document ``row[i]``."""

    size: int
    row: np.ndarray
    term: np.ndarray
    score: np.ndarray

    @classmethod
    def of(cls, documents: pa.Table) -> "_Slab":
        rows = np.repeat(
            np.arange(documents.num_rows),
            pc.list_value_length(documents["terms"]).to_numpy(),
        )
        terms, scores = (
            pc.list_flatten(documents[name]).to_numpy() for name in ("terms", "scores")
        )
        return cls(documents.num_rows, rows, terms, scores)

    def dense(self, terms: np.ndarray) -> np.ndarray:
        """Return a dense document-term matrix over ``terms``, which must be sorted."""
        col_idx = np.searchsorted(terms, self.term).clip(max=len(terms) - 1)
        mask = terms[col_idx] == self.term
        matrix = np.zeros((self.size, len(terms)))
        matrix[self.row[mask], col_idx[mask]] = self.score[mask]
        return matrix


def _dot_products(left: _Slab, right: _Slab) -> np.ndarray:
    shared_terms = np.intersect1d(left.term, right.term)
    products = np.zeros((left.size, right.size))
    for start in range(0, len(shared_terms), _TERM_SLAB):
        terms = shared_terms[start : start + _TERM_SLAB]
        products += left.dense(terms) @ right.dense(terms).T
    return products


def _deduplicate_and_sort_by_reach(documents: pa.Table) -> pa.Table:
    """Keep the row with the highest suffix norm for each document, sorted by descending suffix norm."""
    ordered = documents.sort_by([("reach", "descending"), ("id", "ascending")])
    return ordered.take(
        np.sort(np.unique(ordered["id"].to_numpy(), return_index=True)[1])
    )


def _encode_sort_key(similarity: np.ndarray, id_rank: np.ndarray | int) -> np.ndarray:
    """Pack similarity (to nine decimal places) and id rank into one integer key. Lower ids win ties."""
    return (np.rint(similarity * 1e9).astype(np.int64) << 32) - id_rank


def _search(
    probes: pa.Table, members: pa.Table, count: int, threshold: float
) -> pa.Table:
    probes = _deduplicate_and_sort_by_reach(probes)
    members = _deduplicate_and_sort_by_reach(members)
    probe_ids = probes["id"].to_numpy()
    probe_norms = probes["reach"].to_numpy()
    member_ids = members["id"].to_numpy()
    member_norms = members["reach"].to_numpy()
    sorted_ids, id_rank = np.unique(member_ids, return_inverse=True)
    threshold_key = _encode_sort_key(np.float64(threshold), len(member_ids))
    top_keys = np.full((len(probe_ids), count), threshold_key)
    similarities = np.zeros(top_keys.shape)

    for start in range(0, len(member_ids), _MEMBER_SLAB):
        batch_slice = slice(start, start + _MEMBER_SLAB)
        upper_bounds = _encode_sort_key(
            probe_norms * member_norms[start] + _FLOAT_TOLERANCE, id_rank[start:].min()
        )
        active_probes = np.flatnonzero(upper_bounds > top_keys.min(axis=1))
        if not len(active_probes):
            break
        member_batch = _Slab.of(members[batch_slice])
        for rows in np.array_split(
            active_probes, len(active_probes) // _PROBE_SLAB + 1
        ):
            products = _dot_products(_Slab.of(probes.take(rows)), member_batch)
            products[probe_ids[rows, None] == member_ids[batch_slice]] = 0
            candidate_keys = np.hstack(
                [top_keys[rows], _encode_sort_key(products, id_rank[batch_slice])]
            )
            top_idx = np.argpartition(candidate_keys, -count, axis=1)[:, -count:]
            top_keys[rows] = np.take_along_axis(candidate_keys, top_idx, axis=1)
            similarities[rows] = np.take_along_axis(
                np.hstack([similarities[rows], products]), top_idx, axis=1
            )

    row, col = np.nonzero(top_keys > threshold_key)
    similar_ids = sorted_ids[-top_keys[row, col] & 0xFFFFFFFF]
    return pa.table(
        {
            "id": probe_ids[row],
            "similar_id": similar_ids,
            "similarity": similarities[row, col],
        }
    )
