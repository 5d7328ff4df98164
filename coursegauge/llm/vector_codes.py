"""Compress vectors into short codes with product quantisation (Jegou et al., 2011), using integer arithmetic.

Each vector is split into subvectors, and each subvector is replaced by the index of its nearest codebook entry.
The nearest-neighbour search uses LAESA (Mico, Oncina and Vidal, 1994). Each subvector's distances to a few fixed
pivots are precomputed. By the triangle inequality, ``|d(subvector, pivot) - d(entry, pivot)|`` is a lower bound on
its distance to an entry, so entries are evaluated in order of that bound until the rest can be pruned.

Each training iteration scans the staged subvectors once. Only per-task partial sums are shuffled, and only the
codebooks (``entries`` times the vector dimension in size) are collected to the driver.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegauge.llm.corpus import pack_row, stage, unpack_row
from coursegauge.llm.words import expand_runs

_CELLS_PER_BATCH = 1 << 20

# Maximum component magnitude, and the maximum for which squares and sums cannot overflow int64.
_MAX_MAGNITUDE = 1 << 53
_MAX_INT64_SAFE_MAGNITUDE = 1 << 22


@dataclass(frozen=True)
class QuantiserConfig:
    """Product quantisation settings. A component x becomes ``floor(scale * x)``; ``pivots`` affects only search cost."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096
    pivots: int = 6

    def __post_init__(self):
        if (
            min(self.parts, self.entries, self.scale, self.pivots) < 1
            or self.entries > 256
            or self.rounds < 0
        ):
            raise ValueError(
                "Needs at least one part and one pivot, a positive scale and 1 to 256 entries"
            )


class CompressedVectors(NamedTuple):
    """The encoded rows and their codebooks, which have shape (subspace, entry, component) and units of ``1 / scale``."""

    rows: DataFrame
    codebooks: np.ndarray
    scale: int

    def fingerprint(self) -> str:
        """Return the SHA-256 of the comma-joined codebook components. Codes are comparable only if fingerprints match."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector from a code."""
        codebooks = F.from_json(
            F.lit(str((self.codebooks / self.scale).tolist())),
            "array<array<array<double>>>",
        )

        def lookup_entry(codebook: Column, subspace: Column) -> Column:
            return codebook[
                F.conv(F.hex(F.substr(code, subspace + 1, F.lit(1))), 16, 10).cast(
                    "int"
                )
            ]

        return F.flatten(F.transform(codebooks, lookup_entry))


def compress_vectors(
    vectors: DataFrame,
    config: QuantiserConfig = QuantiserConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> CompressedVectors:
    """Train codebooks on all vectors, and replace the vector column with ``code``, ``error`` and ``evaluations``.

    ``code`` has one byte per subvector, ``error`` is the squared reconstruction error in scaled integer units, and
    ``evaluations`` is the number of exact distances computed during encoding. The codebooks are initialised from
    the vectors with the lowest ids (nulls last, ties ordered by vector), so they never have more entries than there
    are rows. Each k-means iteration moves every used entry to the floored mean of its assigned subvectors.
    Distance ties go to the lower entry index.

    Rows whose vector is null, or has a null or non-finite component, are dropped. Vectors are zero-padded to the
    maximum length, rounded up to a multiple of ``parts``. All arithmetic is exact, falling back to slower Python
    integers for large components. Scaled components are clipped to a magnitude of 2 ** 53, and an error that
    overflows int64 is null. Duplicate rows all count towards training and get identical codes. Other columns pass
    through unless they share a name with an output column. Empty input gives no rows and empty codebooks.
    """
    vector = F.col(vector_col)
    valid_vectors = vectors.filter(
        F.forall(vector, lambda component: F.abs(component) < math.inf)
    )
    (max_dim,) = valid_vectors.agg(F.max(F.size(vector))).first()
    shape = (config.parts, math.ceil((max_dim or 1) / config.parts))
    initial_vectors = (
        valid_vectors.orderBy(F.col(id_col).asc_nulls_last(), vector)
        .limit(config.entries)
        .select(vector)
        .toArrow()
    )
    codebooks = _to_integer_subvectors(
        initial_vectors[0].combine_chunks(), shape, config.scale
    ).swapaxes(0, 1)
    pivots = np.stack(
        [select_farthest_points(codebook, config.pivots) for codebook in codebooks]
    )

    @F.arrow_udf("parts array<bigint>, to_pivots array<bigint>")
    def prepare_subvectors(batch: pa.Array) -> pa.Array:
        subvectors = _to_integer_subvectors(batch, shape, config.scale)
        pivot_dists = np.stack(
            [
                pivot_distances(subvectors[:, subspace], subspace_pivots)
                for subspace, subspace_pivots in enumerate(pivots)
            ],
            axis=1,
        )
        return pa.StructArray.from_arrays(
            [_to_list_array(subvectors), _to_list_array(pivot_dists)],
            ["parts", "to_pivots"],
        )

    packed = pack_row(valid_vectors, measured=prepare_subvectors(vector))
    subvectors_df = stage(
        packed.select(
            F.col("row").dropFields(f"`{vector_col}`").alias("row"), "measured.*"
        )
    )
    for _ in range(config.rounds):
        codebooks = _update_codebooks(subvectors_df.drop("row"), codebooks, pivots)
    return CompressedVectors(
        _encode_vectors(subvectors_df, codebooks, pivots), codebooks, config.scale
    )


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot, rounded down."""
    points, pivots = _widen_if_needed(points, pivots)
    squared_dists = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    if squared_dists.dtype == object:
        return np.frompyfunc(math.isqrt, 1, 1)(squared_dists).astype(np.int64)
    roots = np.rint(np.sqrt(squared_dists)).astype(np.int64)
    return roots - (roots * roots > squared_dists)


def select_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` points by farthest-first traversal, since well-separated points make the best pivots."""
    pairwise_dists = pivot_distances(points, points)
    selected_indices = []
    candidate_dists = pairwise_dists.max(axis=1, initial=0)
    for _ in range(min(count, len(points))):
        selected_indices.append(candidate_dists.argmax())
        candidate_dists = pairwise_dists[selected_indices].min(axis=0)
    return points[selected_indices]


def find_nearest_entries(
    points: np.ndarray,
    point_pivot_dists: np.ndarray,
    entries: np.ndarray,
    entry_pivot_dists: np.ndarray,
) -> np.ndarray:
    """Return three rows: each point's nearest entry index, its squared distance, and the number of entries evaluated.

    Both pivot distances are rounded down, so their difference minus one is a valid lower bound. An entry whose
    bound equals the best distance is still evaluated, because ties go to the lower index.
    """
    max_diffs = np.ones((len(points), len(entries)), np.int64)
    for point_dists, entry_dists in zip(
        point_pivot_dists.T, entry_pivot_dists.T, strict=True
    ):
        np.maximum(max_diffs, np.abs(point_dists[:, None] - entry_dists), out=max_diffs)
    points, entries, max_diffs = _widen_if_needed(points, entries, max_diffs)
    lower_bounds = (max_diffs - 1) ** 2
    order = max_diffs.argsort(axis=1, kind="stable")
    nearest = order[:, 0].copy()
    evaluations = np.ones(len(points), np.int64)
    active = np.arange(len(points))
    min_squared_dists = ((points - entries[nearest]) ** 2).sum(axis=1)
    for next_candidates in order.T[1:]:
        active = active[
            lower_bounds[active, next_candidates[active]] <= min_squared_dists[active]
        ]
        candidates = next_candidates[active]
        squared_dists = ((points[active] - entries[candidates]) ** 2).sum(axis=1)
        is_better = (squared_dists < min_squared_dists[active]) | (
            (squared_dists == min_squared_dists[active])
            & (candidates < nearest[active])
        )
        nearest[active[is_better]], min_squared_dists[active[is_better]] = (
            candidates[is_better],
            squared_dists[is_better],
        )
        evaluations[active] += 1
    return np.stack([nearest, min_squared_dists, evaluations])


def _widen_if_needed(*arrays: np.ndarray) -> list[np.ndarray]:
    """Cast all arrays to Python integers if any value risks int64 overflow; otherwise return them unchanged."""
    is_int64_safe = all(
        np.abs(values).max(initial=0) <= _MAX_INT64_SAFE_MAGNITUDE for values in arrays
    )
    return [values if is_int64_safe else values.astype(object) for values in arrays]


def _to_integer_subvectors(
    vectors: pa.Array, shape: tuple[int, int], scale: int
) -> np.ndarray:
    """Scale the vectors to integers and reshape them to (row, subspace, component)."""
    scaled = np.zeros((len(vectors), math.prod(shape)), np.int64)
    components = (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float64)
        .clip(-_MAX_MAGNITUDE / scale, _MAX_MAGNITUDE / scale)
    )
    scaled[expand_runs(pc.list_value_length(vectors).to_numpy())] = np.floor(
        components * scale
    )
    return scaled.reshape(len(vectors), *shape)


def _to_list_array(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * math.prod(rows.shape[1:])
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def _search(
    subvectors: pa.Array,
    pivot_dists: pa.Array,
    codebooks: np.ndarray,
    pivots: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of subvectors with their :func:`find_nearest_entries` results, shaped (3, row, subspace)."""
    num_subspaces, num_entries, subvector_dim = codebooks.shape
    search_indexes = [
        (codebook, pivot_distances(codebook, subspace_pivots))
        for codebook, subspace_pivots in zip(codebooks, pivots, strict=True)
    ]
    chunk_size = _CELLS_PER_BATCH // max(num_entries, num_subspaces * subvector_dim) + 1
    for start in range(0, len(subvectors), chunk_size):
        points, point_pivot_dists = (
            pc.list_flatten(rows)
            .to_numpy()
            .reshape(len(rows), num_subspaces, -1)
            .astype(np.int64)
            for rows in (
                subvectors.slice(start, chunk_size),
                pivot_dists.slice(start, chunk_size),
            )
        )
        results = [
            find_nearest_entries(
                points[:, subspace], point_pivot_dists[:, subspace], *search_index
            )
            for subspace, search_index in enumerate(search_indexes)
        ]
        yield points, np.stack(results, axis=2)


def _update_codebooks(
    subvectors_df: DataFrame, codebooks: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration. ``cell`` is a flat index into each entry's component sums followed by its count."""
    num_subspaces, num_entries, subvector_dim = codebooks.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_subspaces, num_entries, subvector_dim + 1), object)
        for batch in batches:
            for points, (nearest, _, _) in _search(
                batch["parts"], batch["to_pivots"], codebooks, pivots
            ):
                (points_with_count,) = _widen_if_needed(
                    np.pad(points, [(0, 0), (0, 0), (0, 1)], constant_values=1)
                )
                chunk_sums = np.zeros(sums.shape, points_with_count.dtype)
                np.add.at(
                    chunk_sums,
                    (np.arange(num_subspaces), nearest.astype(np.int64)),
                    points_with_count,
                )
                sums += chunk_sums
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(sums),
                "amount": pa.array(sums[sums != 0], pa.decimal128(38)),
            }
        )

    partial_sums = subvectors_df.mapInArrow(
        sum_partition, "cell bigint, amount decimal(38, 0)"
    )
    totals = np.zeros((num_subspaces, num_entries, subvector_dim + 1), object)
    for cell, total in partial_sums.groupBy("cell").agg(F.sum("amount")).collect():
        totals.flat[cell] = int(total)
    sums = totals[..., :subvector_dim]
    counts = totals[..., subvector_dim:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
        np.int64
    )


def _encode_vectors(
    subvectors_df: DataFrame, codebooks: np.ndarray, pivots: np.ndarray
) -> DataFrame:
    output_names = ["code", "error", "evaluations"]

    @F.arrow_udf("code binary, error bigint, evaluations bigint")
    def encode(subvectors: pa.Array, pivot_dists: pa.Array) -> pa.Array:
        nearest, errors, evaluations = np.hstack(
            [
                results
                for _, results in _search(subvectors, pivot_dists, codebooks, pivots)
            ]
        )
        codes = pa.array(map(bytes, nearest.astype(np.uint8)), pa.binary())
        total_errors = pa.array(
            (
                error if error < 1 << 63 else None
                for error in errors.sum(axis=1).tolist()
            ),
            pa.int64(),
        )
        return pa.StructArray.from_arrays(
            [codes, total_errors, evaluations.sum(axis=1).astype(np.int64)],
            output_names,
        )

    encoded = subvectors_df.select("row", encode("parts", "to_pivots").alias("coded"))
    return unpack_row(encoded, {name: F.col("coded")[name] for name in output_names})
