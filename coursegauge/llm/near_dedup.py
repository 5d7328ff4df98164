"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and full shingle sets verify them.

LSH buckets are never capped or expanded into all of their pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Every node is compared with the hub (the lowest node id) of each band bucket it shares. This takes
   linear time and connects almost all of a near-duplicate group, however large.
3. Nodes that share a hub but are still in different components are compared in tiles of bounded size,
   by sketch first. Texts are joined only to nodes whose sketch is close to one in another component,
   and each tile returns only the edges that merge components.
4. If a hub has more than one tile of such nodes, as with pages generated from one template, they are first
   rebucketed by their rarest shingles. This prefix filter is exact (Xiao et al., 2008).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursegauge import settings
from coursegauge.llm.corpus import (
    document_key,
    join_group_aggregates,
    pack_row,
    stage,
    unpack_row,
    sanitize_text,
)
from coursegauge.llm.minhash import SKETCH_BITS, SKETCH_SCHEMA, SimilarityConfig
from coursegauge.llm.words import map_blocks, expand_runs
from coursegauge.operators.balance import (
    find_hot_keys,
    join_salted,
    join_skewed,
    split_by_bloom_filter,
)
from coursegauge.operators.graphs import connected_components
from coursegauge.operators.keyed import union_by_name

# Approximate number of shingles per side of a tile pair. Each document counts as at least _SHINGLES_PER_NODE.
TILE_SHINGLES = 1 << 20
_SHINGLES_PER_NODE = 1 << 10

# Comparison group (the ``party`` column) for nodes that need not be compared with each other, even across components.
_BYSTANDER_GROUP = -1

_TILE_KEYS = ["hub", "low_tile", "high_tile"]


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents share an edge if the Jaccard similarity of their shingle sets, with A-Z lowercased, is at
    least the threshold. ``component_id`` is the id of the earliest document in the connected component, and
    only that document is ``kept``. Every edge is verified on the full shingle sets. The false negative rate
    is about 1 in 50,000 for pairs right at the threshold, and far lower for more similar pairs.

    Null texts and texts without words have no shingles and match nothing. Duplicate rows get identical
    results. ``tile_shingles`` bounds the memory per task and does not affect the result. Other columns are
    not read.
    """
    texts = _select_keyed_texts(documents, id_col, text_col)
    sketches = _compute_sketches(texts, similarity).withColumn(
        "owner", F.col("document")
    )
    return _with_earliest_owner(sketches, texts, similarity, tile_shingles).select(
        F.col("owner.id").alias(id_col),
        "n_shingles",
        F.col("earliest.id").alias("component_id"),
        (F.col("owner") == F.col("earliest")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    originals: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, unchanged, with one arbitrary row per id and text.

    Removing lines upstream can strip exactly the content that near-duplicates shared. In that case, pass the unmodified
    documents as ``originals``: a row is then also dropped if its original is a near-duplicate of an earlier row or of
    that row's original. An original is ignored unless it is the only text with the row's id and has all the row's lines.
    """
    texts = _select_keyed_texts(documents, id_col, text_col).withColumn(
        "owner", F.col("document")
    )
    if originals is None:
        sketches = _compute_sketches(texts, similarity)
    else:
        owners = stage(
            _map_originals_to_documents(originals, documents, id_col, text_col)
        )
        texts = union_by_name(
            texts,
            split_by_bloom_filter(
                _select_keyed_texts(originals, id_col, text_col), owners, "document"
            )[0],
        )
        all_sketches = _compute_sketches(texts, similarity)
        original_sketches = (
            all_sketches.filter("owner IS NULL").drop("owner").join(owners, "document")
        )
        sketches = all_sketches.filter("owner IS NOT NULL").unionByName(
            original_sketches
        )
    grouped = _with_earliest_owner(
        sketches, texts.drop("owner"), similarity, TILE_SHINGLES
    )
    duplicates = stage(
        grouped.filter("owner != earliest").selectExpr("owner AS document")
    )
    rows = pack_row(documents, document=document_key(id_col, text_col)).dropDuplicates(
        ["document"]
    )
    return unpack_row(rows.join(duplicates, "document", "left_anti"))


def _select_keyed_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(
        document_key(id_col, text_col).alias("document"),
        sanitize_text(text_col).alias("text"),
    )


def _map_originals_to_documents(
    originals: DataFrame, documents: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Map each original (``document``) to the document derived from it (``owner``). Only line hashes are shuffled."""

    def hash_lines(rows: DataFrame) -> DataFrame:
        line_hashes = F.transform(
            F.split(text_col, "\n"), lambda line: F.xxhash64(line)
        )
        return (
            rows.select(id_col, document_key(id_col, text_col), line_hashes)
            .toDF("id", "document", "lines")
            .dropna()
        )

    unique_original = F.expr(
        "if(min(document) = max(document), first((document, lines)), NULL) AS only"
    )
    unambiguous = (
        hash_lines(originals).groupBy("id").agg(unique_original).select("id", "only.*")
    )
    pairs = join_skewed(
        stage(hash_lines(documents)).toDF("id", "owner", "kept"), unambiguous, "id"
    )
    derived_pairs = pairs.filter(
        "document != owner AND size(array_except(kept, lines)) = 0"
    )
    return derived_pairs.select("document", "owner").distinct()


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace the text column with its sketch fields and materialize the result."""

    @F.arrow_udf(SKETCH_SCHEMA)
    def compute_sketch(batch: pa.Array) -> pa.Array:
        return map_blocks(similarity.sketch, batch)

    return stage(
        texts.withColumn("sketch", compute_sketch("text")).select(
            *texts.drop("text").columns, "sketch.*"
        )
    )


def _with_earliest_owner(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Return ``(owner, n_shingles, earliest)`` per sketch, where ``earliest`` is the earliest owner in its component."""
    non_empty = sketches.filter("n_shingles > 0")
    min_aggs = [F.min(name).alias(name) for name in ("document", "owner")]
    first_aggs = [F.first(name).alias(name) for name in ("n_shingles", "bands", "odd")]
    distinct_sets = non_empty.groupBy("digest").agg(
        *min_aggs, F.count("*").alias("members"), *first_aggs
    )
    nodes = stage(distinct_sets.withColumn("node", F.monotonically_increasing_id()))

    roots = _find_component_roots(
        _find_candidates(nodes, texts), similarity, tile_shingles
    )
    nodes_with_roots = stage(
        _with_roots(nodes.select("node", "digest", "owner", "members"), roots)
    )
    earliest_by_root = nodes_with_roots.groupBy("root").agg(
        F.min("owner").alias("earliest")
    )
    earliest_by_digest = stage(
        join_skewed(nodes_with_roots, earliest_by_root, "root").select(
            "digest", "earliest", "members"
        )
    )
    labeled = join_group_aggregates(non_empty, earliest_by_digest, "digest").select(
        "owner", "n_shingles", "earliest"
    )
    return labeled.union(
        sketches.filter("n_shingles = 0").select("owner", "n_shingles", "owner")
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return nodes that share a hub with another owner's node, with those ``hubs``. Few other texts are shuffled."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("members")
    )
    node_hubs = (
        join_group_aggregates(
            node_buckets, stage(buckets.filter("members > 1")), "bucket"
        )
        .select("node", "hub")
        .distinct()
    )
    spokes = stage(
        node_hubs.join(
            nodes.select("node", "document", "owner", "n_shingles", "odd"), "node"
        )
    )
    hub_stats = spokes.groupBy("hub").agg(
        F.count("*").alias("members"), F.expr("min(owner) != max(owner) AS mixed")
    )
    by_node = join_group_aggregates(
        spokes, stage(hub_stats.filter("mixed")), "hub"
    ).groupBy("node", "document", "n_shingles", "odd")
    candidates = stage(by_node.agg(F.collect_set("hub").alias("hubs")))
    candidate_texts, _ = split_by_bloom_filter(texts, candidates, "document")
    return stage(
        candidate_texts.dropDuplicates(["document"])
        .join(candidates, "document")
        .drop("document")
    )


def _find_component_roots(
    candidates: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return ``(node, root)`` for every connected node except the root of its component."""
    spokes = (
        candidates.withColumn("hub", F.explode("hubs"))
        .filter("hub != node")
        .drop("hubs")
    )
    hot_keys = find_hot_keys(spokes, ["hub"])
    hub_components = connected_components(
        _verify_hub_edges(spokes, candidates, hot_keys, similarity)
    )
    members = stage(_with_roots(spokes.drop("text"), hub_components)).withColumn(
        "party", F.col("root")
    )
    node_texts = candidates.select("node", "text")
    grids = _plan_tile_grids(members, tile_shingles)
    tiles = _assign_tile_pairs(members, grids.filter("other_tiles = 1"), hot_keys)
    if not (oversized_grids := grids.filter("other_tiles > 1")).isEmpty():
        oversized_members = join_salted(
            members, oversized_grids, ["hub"], hot_keys, "left_semi"
        ).drop("hub", "party")
        rebucketed = _rebucket_by_rare_shingles(
            stage(oversized_members.distinct()), node_texts, similarity
        )
        tiles = tiles.union(
            _assign_tile_pairs(
                rebucketed,
                _plan_tile_grids(rebucketed, tile_shingles),
                find_hot_keys(rebucketed, ["hub"]),
            )
        )
    tile_edges = _tile_links(tiles, node_texts, similarity)
    return connected_components(
        hub_components.select("root", "node")
        .toDF("low", "high")
        .union(tile_edges.distinct())
    )


def _hamming_distance(sketch: Column, other: Column) -> Column:
    return sum(
        F.bit_count(sketch[word].bitwiseXOR(other[word]))
        for word in range(SKETCH_BITS // 64)
    )


def _verify_hub_edges(
    spokes: DataFrame,
    candidates: DataFrame,
    hot_keys: DataFrame | None,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the verified ``(low, high)`` edges between hubs and their spoke nodes."""

    @F.arrow_udf("boolean")
    def is_similar(texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        return map_blocks(similarity.confirm, texts, hub_texts)

    hubs = candidates.filter("array_contains(hubs, node)").select("node", "odd", "text")
    pairs = join_salted(
        spokes.drop("text"), hubs.toDF("hub", "hub_odd", "hub_text"), ["hub"], hot_keys
    )
    close_pairs = pairs.filter(
        _hamming_distance(F.col("odd"), F.col("hub_odd"))
        <= similarity.most_differing_bits()
    )
    with_texts = close_pairs.join(candidates.select("node", "text"), "node")
    return (
        with_texts.filter(is_similar("text", "hub_text"))
        .select("hub", "node")
        .toDF("low", "high")
    )


def _rebucket_by_rare_shingles(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign nodes to new hubs with negative ids, so that any two similar nodes share a hub but not a comparison group.

    This is prefix filtering. With each set sorted from rare to common, two similar sets share a shingle that is in
    the prefix of the larger set and in a shorter prefix of the smaller one. So a shingle forms a bucket only if it
    is in some node's short prefix, and nodes that have it only in their long prefix go to ``_BYSTANDER_GROUP``.
    Buckets with the same lowest short-prefix node are merged.
    """

    @F.arrow_udf("array<bigint>")
    def extract_shingles(batch: pa.Array) -> pa.Array:
        return map_blocks(similarity.shingle_lists, batch)

    node_texts = texts.join(nodes.drop("odd"), "node")
    node_shingles = stage(
        node_texts.withColumn("shingle", F.explode(extract_shingles("text"))).drop(
            "text"
        )
    )
    counts = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("members"), F.expr("min(root) < max(root) AS linking")
    )
    shared_shingles = stage(
        counts.filter("linking").selectExpr(
            "shingle", "members", "members AS frequency"
        )
    )

    # Shingles found in only one component count as the rarest, so suffix lengths are counted from the most frequent end.
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), "shingle"
    )
    ranked = join_group_aggregates(
        node_shingles, shared_shingles, "shingle"
    ).withColumn("left", F.row_number().over(frequency_window).cast("bigint"))
    suffix_length = F.col("left")
    size = F.col("n_shingles")
    prefixes = ranked.filter(
        similarity.reached(suffix_length, size + suffix_length)
    ).withColumn("leads", similarity.reached(suffix_length, 2 * size))
    prefixes = stage(prefixes.select("node", "root", "shingle", "leads"))
    buckets = prefixes.groupBy("shingle").agg(
        F.expr("-1 - min(node) FILTER (WHERE leads) AS hub"),
        F.count("*").alias("members"),
        F.expr("min(root) < max(root) AS linking"),
    )
    joined = join_group_aggregates(
        prefixes, stage(buckets.filter("linking AND hub IS NOT NULL")), "shingle"
    )
    members = (
        joined.groupBy("hub", "node")
        .agg(F.bool_or("leads").alias("leads"))
        .join(nodes, "node")
    )
    return stage(
        members.withColumn(
            "party", F.when(F.col("leads"), F.col("root")).otherwise(_BYSTANDER_GROUP)
        )
    )


def _plan_tile_grids(members: DataFrame, tile_shingles: int) -> DataFrame:
    """For each hub with several comparison groups, return the ``largest`` and the tile counts for it and for the rest."""
    weight = F.sum(F.greatest("n_shingles", F.lit(_SHINGLES_PER_NODE))).alias("weight")
    group_weights = members.groupBy("hub", "party").agg(weight)
    grids = group_weights.groupBy("hub").agg(
        F.max_by("party", F.struct("weight", "party")).alias("largest"),
        F.ceil(F.max("weight") / tile_shingles).alias("largest_tiles"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias(
            "other_tiles"
        ),
    )
    return stage(grids.filter("other_tiles > 0"))


def _assign_tile_pairs(
    members: DataFrame, grids: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    """Replicate the nodes of each hub in ``grids`` so that any two from different comparison groups share a tile pair.

    The largest group gets its own tiles, which need not be paired with each other.
    """
    with_grids = join_salted(members, grids, ["hub"], hot_keys)
    in_largest = F.col("party") == F.col("largest")
    other_tiles = F.col("other_tiles")
    node_hash = F.xxhash64("node")
    tile = F.when(
        in_largest, other_tiles + F.pmod(node_hash, "largest_tiles")
    ).otherwise(F.pmod(node_hash, other_tiles))
    partner_tiles = F.sequence(
        F.lit(0),
        F.when(in_largest, other_tiles).otherwise(other_tiles + F.col("largest_tiles"))
        - 1,
    )
    paired = with_grids.withColumn("tile", tile).withColumn(
        "partner", F.explode(partner_tiles)
    )
    low = F.least("tile", "partner").alias("low_tile")
    high = F.greatest("tile", "partner").alias("high_tile")
    return paired.select("hub", low, high, "tile", "node", "root", "odd")


def _tile_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified ``(low, high)`` edges between the roots of components that share a tile pair."""
    max_distance = similarity.most_differing_bits()
    num_partitions = settings.shuffle_partitions(tiles.sparkSession)

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for row, neighbors in _find_candidate_pairs(
            tile, tile["root"].to_numpy(), max_distance
        ):
            is_candidate[row] = is_candidate[neighbors] = True
        return tile.filter(is_candidate)

    def find_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(_find_merging_edges(tile, similarity, max_distance)), np.int64
        ).reshape(-1, 2)
        return pa.table({"low": edges.min(axis=1), "high": edges.max(axis=1)})

    candidates = (
        tiles.repartition(num_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(filter_candidates, tiles.schema)
    )
    with_texts = candidates.join(texts, "node").repartition(num_partitions, *_TILE_KEYS)
    return with_texts.groupBy(*_TILE_KEYS).applyInArrow(
        find_edges, "low bigint, high bigint"
    )


def _find_candidate_pairs(
    tile: pa.Table, roots: np.ndarray, max_distance: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each low-tile row with the high-tile rows that have a different root and a sketch within ``max_distance`` bits."""
    sketches = (
        pc.list_flatten(tile["odd"]).to_numpy().view(np.uint64).reshape(len(tile), -1)
    )
    low_rows, high_rows = (
        np.flatnonzero(tile["tile"].to_numpy() == tile[side][0].as_py())
        for side in _TILE_KEYS[1:]
    )
    for position, row in enumerate(low_rows):
        other_rows = (
            high_rows[position + 1 :] if len(high_rows) == len(tile) else high_rows
        )
        other_rows = other_rows[roots[other_rows] != roots[row]]
        neighbors = other_rows[
            np.bitwise_count(sketches[other_rows] ^ sketches[row]).sum(axis=1)
            <= max_distance
        ]
        if len(neighbors):
            yield row, neighbors


def _find_merging_edges(
    tile: pa.Table, similarity: SimilarityConfig, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield root pairs verified on the full shingle sets. Components are merged immediately and not compared again."""
    shingle_sets = similarity.shingle_sets(tile["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = np.cumsum(sizes) - sizes
    codes = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    row_by_code = np.full(len(codes), -1)
    roots = tile["root"].to_numpy().copy()
    for row, neighbors in _find_candidate_pairs(tile, roots, max_distance):
        row_by_code[codes[offsets[row] : offsets[row] + sizes[row]]] = row
        neighbor_idx, position = expand_runs(sizes[neighbors])
        overlaps = np.bincount(
            neighbor_idx[
                row_by_code[codes[offsets[neighbors][neighbor_idx] + position]] == row
            ],
            minlength=len(neighbors),
        )
        matched_roots = np.unique(
            roots[
                neighbors[similarity.reached(overlaps, sizes[neighbors] + sizes[row])]
            ]
        )
        yield from ((roots[row], root) for root in matched_roots)
        roots[np.isin(roots, matched_roots)] = roots[row]
