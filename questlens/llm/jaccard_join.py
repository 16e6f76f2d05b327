"""Exact Jaccard similarity join and clustering over word shingles, with no false negatives.

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Shuffle the representatives' PartEnum signatures once and drop those that occur only once. Most
   sets are then left with too few signatures to match any other set.
3. Prefix-filter the remaining sets: skip as many frequent signatures as the recall guarantee
   allows, so that boilerplate generates no candidates. The remaining signatures are the *probes*.
4. Compare each set with one *anchor*, the most central set it shares signatures with. Any number
   of sets that match the same anchor are connected without pairwise comparison.
5. Compare sets that share a probe but aren't connected by an anchor in tiles of bounded size.

Shingles are compared by 64-bit hash.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    mode,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from questlens.llm.batches import (
    to_list_array,
    limit_batch_bytes,
    flatten,
    hash_ngrams,
    hash_words,
    lengths_to_offsets,
    positions_within_runs,
    run_offsets,
)
from questlens.llm.corpus import (
    eager_shuffle_cleanup,
    get_shuffle_partitions,
    select_texts,
    keep_by_ids,
    drop_by_ids,
)
from questlens.llm.partenum import PartEnum
from questlens.operators.components import connected_components
from questlens.operators.skew import find_hot_keys, lookup_join
from questlens.workspace import materialize

_BATCH_BYTES = 3 << 20
_SHINGLES_PER_BUCKET = 1_000_000
_SETS_PER_BLOCK = 768
_SHINGLES_PER_BLOCK = 400_000
_MATRIX_CELLS = 4_000_000


class SimilarPairs(NamedTuple):
    """Pairs of similar representatives (`links`) and each document's representative (`members`)."""

    links: DataFrame
    members: DataFrame


class _Candidates(NamedTuple):
    rows: DataFrame
    members: DataFrame
    probes: DataFrame
    sets: DataFrame


def find_similar(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `representative_id` for each row.

    A document's shingle set holds its distinct `width`-word n-grams, or a single shingle of all
    its words if it is shorter. Words are split on ASCII whitespace, with A-Z lowercased. Two
    documents match if their Jaccard similarity is at least `threshold`. `component_id` is the
    smallest `doc_id` in the connected component, and `representative_id` is the smallest with an
    identical set.

    Null or blank text has an empty set and never matches. Rows with a null id and ids that map to
    conflicting sets never match either. Duplicate rows each get the same result. Long texts are
    not truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    scheme = PartEnum(threshold)
    with eager_shuffle_cleanup(documents.sparkSession):
        summaries, members, probes, sets = _generate_candidates(
            select_texts(documents), width, scheme
        )
        families = materialize(_match_anchors(sets, scheme), "families")
        anchor_edges = families.filter("family.matched").select(
            "doc_id", "family.anchor"
        )
        tile_edges = _compare_tiles(
            _build_tiles(families, probes, sets), scheme, _spanning_forest
        )
        edges = anchor_edges.union(tile_edges.drop("similarity"))
        components = materialize(connected_components(edges), "components")

    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    labels = lookup_join(components, materialize(min_ids, "component-ids"), "component")
    labels = labels.select(col("node").alias("representative_id"), "component_id")
    assignments = lookup_join(members, labels, "representative_id", "left")
    return summaries.join(assignments, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "representative_id", "doc_id").alias("component_id"),
        coalesce("representative_id", "doc_id").alias("representative_id"),
    )


def similar_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Return all matching pairs of distinct sets as `doc_id` < `other_id`, with `similarity`.

    Matches are defined as in `find_similar`. Identical sets aren't paired; `members` maps each
    `doc_id` to its `representative_id`. The number of pairs is quadratic in the size of a
    near-duplicate cluster, a cost that `find_similar` avoids.
    """
    scheme = PartEnum(threshold)
    with eager_shuffle_cleanup(documents.sparkSession):
        _, members, probes, sets = _generate_candidates(
            select_texts(documents), width, scheme
        )
        unmatched = struct("anchor", lit(False).alias("matched")).alias("family")
        families = sets.select("doc_id", F.size("shingles").alias("size"), unmatched)
        tiles = _build_tiles(families, probes, sets)
    edges = _compare_tiles(
        tiles, scheme, lambda linked: np.argwhere(np.triu(linked, 1))
    )
    return SimilarPairs(edges.distinct(), members.select("doc_id", "representative_id"))


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated to one.
    """
    groups = (
        find_similar(documents, width, threshold)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    duplicates = materialize(
        groups.filter(~is_canonical | (col("count") > 1)), "duplicates"
    )
    unique_docs = drop_by_ids(documents, duplicates)
    repeated_ids = duplicates.filter(is_canonical)
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        keep_by_ids(documents, repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def _generate_candidates(texts: DataFrame, width: int, scheme: PartEnum) -> _Candidates:
    summaries = materialize(
        _summarize_shingle_sets(texts, width, scheme), "shingle-summaries"
    )
    members = materialize(_assign_representatives(summaries), "shingle-classes")
    duplicates = members.filter(col("doc_id") != col("representative_id"))
    distinct_texts = drop_by_ids(texts.dropna(subset="doc_id"), duplicates)
    n_shingles = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    shared_signatures = _find_shared_signatures(
        distinct_texts, width, scheme, n_shingles
    )
    probes = materialize(_choose_probes(shared_signatures, members), "probes")
    return _Candidates(
        summaries,
        members,
        probes,
        materialize(_build_candidate_sets(texts, probes, width), "sets"),
    )


def _compute_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted distinct shingle hashes, and the count per text."""
    word_hashes, n_words = hash_words(texts)
    lengths = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    ends = np.repeat(np.cumsum(n_words) - lengths, lengths) + positions_within_runs(
        lengths
    )
    widths = np.repeat(np.minimum(n_words, width), lengths)
    shingles = np.empty(len(ends), np.uint64)
    for size, ngrams in enumerate(hash_ngrams(word_hashes, width), 1):
        shingles[widths == size] = ngrams[ends[widths == size]]

    offsets = lengths_to_offsets(lengths)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[run_offsets(shingles)] = is_first[offsets] = True
    return shingles[is_first[:-1]], np.diff(lengths_to_offsets(is_first)[offsets])


def _summarize_shingle_sets(
    texts: DataFrame, width: int, scheme: PartEnum
) -> DataFrame:
    """Compute each set's size, digest, and minimum agreement in its own and the lower size band."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, _BATCH_BYTES):
            shingles, sizes = _compute_shingle_hashes(batch["text"], width)
            sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_hexdigest(hashes.tobytes()) for hashes in sets
                    ],
                    "needed_at_home": scheme.least_agreement(sizes, visiting=False),
                    "needed_visiting": scheme.least_agreement(sizes, visiting=True),
                }
            )

    return texts.mapInArrow(
        summarize_batches,
        "doc_id long, n_shingles long, digest string, needed_at_home long, needed_visiting long",
    )


def _assign_representatives(rows: DataFrame) -> DataFrame:
    """Return one row per id that is eligible for matching, with its `representative_id`."""
    summary_cols = ("digest", "needed_at_home", "needed_visiting")
    is_eligible = (F.min("digest") == F.max("digest")) & (F.min("n_shingles") > 0)
    eligible_docs = (
        rows.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(
            is_eligible.alias("linkable"),
            *(F.min(name).alias(name) for name in summary_cols),
        )
        .filter("linkable")
    )
    min_id = when(count("*") > 1, F.min("doc_id")).alias("smallest")
    representatives = materialize(
        eligible_docs.groupBy("digest").agg(min_id).dropna(), "equal-sets"
    )
    return lookup_join(
        eligible_docs, representatives, "digest", "left", find_hot_keys(rows, "digest")
    ).select(
        "doc_id",
        coalesce("smallest", "doc_id").alias("representative_id"),
        *summary_cols[1:],
    )


def _find_shared_signatures(
    texts: DataFrame, width: int, scheme: PartEnum, n_shingles: int
) -> DataFrame:
    """Return `doc_id`, `signature` and `group` for every occurrence of a non-unique signature.

    Lower-band group ids are negative. Signatures are shuffled as one array per batch and bucket.
    """
    min_buckets = 3 * get_shuffle_partitions(texts.sparkSession)
    n_buckets = max(math.ceil(n_shingles / _SHINGLES_PER_BUCKET), min_buckets)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, _BATCH_BYTES):
            ids, first_rows = np.unique(batch["doc_id"].to_numpy(), return_index=True)
            shingles, sizes = _compute_shingle_hashes(
                batch["text"].take(first_rows), width
            )
            for is_lower_band in (False, True):
                signatures, set_indices, groups = scheme.sign(
                    shingles, sizes, is_lower_band
                )
                buckets = _assign_salted_buckets(signatures, n_buckets)
                order = np.sort(buckets << 32 | np.arange(len(buckets))) & 0xFFFFFFFF
                bucket_offsets = run_offsets(buckets[order])
                groups = (~groups if is_lower_band else groups).astype(np.int32)
                yield pa.record_batch(
                    {
                        "bucket": buckets[order[bucket_offsets[:-1]]],
                        "doc_id": to_list_array(
                            ids[set_indices[order]], bucket_offsets
                        ),
                        "signature": to_list_array(signatures[order], bucket_offsets),
                        "group": to_list_array(groups[order], bucket_offsets),
                    }
                )

    def drop_singletons(bucket: pa.Table) -> pa.Table:
        columns = {
            name: flatten(bucket[name])[0] for name in ("doc_id", "signature", "group")
        }
        _, inverse, counts = np.unique(
            columns["signature"], return_inverse=True, return_counts=True
        )
        return pa.table(columns).filter(counts[inverse] > 1)

    packed_schema = (
        "bucket long, doc_id array<long>, signature array<long>, group array<int>"
    )
    by_bucket = texts.mapInArrow(compute_signatures, packed_schema).groupBy("bucket")
    return by_bucket.applyInArrow(
        drop_singletons, "doc_id long, signature long, group int"
    )


def _assign_salted_buckets(signatures: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash-partition a batch's signatures into buckets, salting frequent ones to limit skew.

    Two occurrences go to the unsalted bucket and the rest (at least two) to a batch-specific one.
    The signature is still a duplicate in both buckets, and neither gets every row of a hot key.
    """
    order = np.argsort(signatures)
    counts = np.diff(run_offsets(signatures[order]))
    indices_to_salt = order[
        (positions_within_runs(counts) >= 2) & (np.repeat(counts, counts) >= 4)
    ]
    salted = signatures.copy()
    salted[indices_to_salt] += signatures.sum()
    return (salted % n_buckets).astype(np.int64)


def _choose_probes(shared_signatures: DataFrame, members: DataFrame) -> DataFrame:
    """Prefix-filter the signatures and return `doc_id`, `signature` and `anchor` for each probe.

    Signatures are ordered globally by descending frequency. Each set skips them while their
    cumulative agreement is below the minimum required for a match. The rarest signature shared by
    two matching sets is therefore retained by both.
    """
    band_window = Window.partitionBy("doc_id", "visiting")

    def agreement_increment(*order_by: Column | str) -> Column:
        """Return 1 for the first and third signature of a group, and 0 for the second."""
        group_window = Window.partitionBy("doc_id", "visiting", "group").orderBy(
            *order_by
        )
        return row_number().over(group_window) % 2

    is_lower_band = col("group") < 0
    min_agreement = when(is_lower_band, col("needed_visiting")).otherwise(
        col("needed_at_home")
    )
    candidates = (
        shared_signatures.join(members, "doc_id")
        .select(
            *shared_signatures.columns,
            is_lower_band.alias("visiting"),
            min_agreement.alias("needed"),
        )
        .withColumn("adds", agreement_increment("group"))
        .withColumn("possible", F.sum("adds").over(band_window))
        .filter(col("possible") >= col("needed"))
    )
    candidates = materialize(candidates.drop("adds"), "shared-signatures")

    most_central_id = min_by("doc_id", struct(-col("possible"), "doc_id")).alias(
        "leader"
    )
    signature_stats = candidates.groupBy("signature").agg(
        count("*").alias("n_sets"), most_central_id
    )
    signature_stats = materialize(
        signature_stats.filter(col("n_sets") > 1), "signature-usage"
    )
    frequency_order = (desc("n_sets"), "signature")
    return (
        lookup_join(candidates, signature_stats, "signature")
        .withColumn("adds", agreement_increment(*frequency_order))
        .withColumn("so_far", F.sum("adds").over(band_window.orderBy(*frequency_order)))
        .withColumn("anchor", mode("leader", True).over(Window.partitionBy("doc_id")))
        .filter(col("so_far") >= col("needed"))
        .select("doc_id", "signature", "anchor")
    )


def _build_candidate_sets(texts: DataFrame, probes: DataFrame, width: int) -> DataFrame:
    """Return `shingles` and `anchor` for each document that has probes."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, _BATCH_BYTES):
            shingles, sizes = _compute_shingle_hashes(batch["text"], width)
            sets = to_list_array(shingles, lengths_to_offsets(sizes))
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": sets})

    anchors = probes.select("doc_id", "anchor").distinct()
    sets = keep_by_ids(texts, anchors).mapInArrow(
        compute_shingles, "doc_id long, shingles array<long>"
    )
    return sets.dropDuplicates(["doc_id"]).join(anchors, "doc_id")


def _match_anchors(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Compare each set with its anchor and return its `size` and `family` (`anchor`, `matched`)."""
    anchors = sets.select(col("doc_id").alias("anchor"), col("shingles").alias("other"))
    overlap, size, other_size = (
        F.size(shingles).cast("long")
        for shingles in (array_intersect("shingles", "other"), "shingles", "other")
    )
    is_match = col("other").isNotNull() & scheme.is_similar(overlap, size, other_size)
    # Each row holds a full shingle set, so use a much lower hot-key threshold than usual.
    hot_keys = find_hot_keys(sets, "anchor", _SETS_PER_BLOCK)
    return lookup_join(sets, anchors, "anchor", "left", hot_keys).select(
        "doc_id",
        size.alias("size"),
        struct("anchor", is_match.alias("matched")).alias("family"),
    )


def _build_tiles(families: DataFrame, probes: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign sets to tiles for the remaining comparisons: across families or in an unmatched one.

    Members of a family that share a probe with another family (`rival`) are split into blocks.
    Each pair of blocks, one from each side, forms a `tile`.
    """
    family_probes = probes.select("doc_id", "signature").join(families, "doc_id")
    family_counts = family_probes.groupBy(
        "signature", col("family").alias("rival")
    ).count()
    is_unresolved = (col("family") != col("rival")) | ~col("family.matched") & (
        col("count") > 1
    )
    collisions = lookup_join(
        family_probes,
        family_counts,
        "signature",
        hot=find_hot_keys(probes, "signature"),
    )
    candidates = (
        collisions.filter(is_unresolved)
        .select("doc_id", "size", "family", "rival")
        .distinct()
    )
    candidates = materialize(candidates, "contenders")

    size_in_blocks = greatest(
        count("*") / _SETS_PER_BLOCK, F.sum("size") / _SHINGLES_PER_BLOCK
    )
    block_counts = candidates.groupBy("family", "rival").agg(
        ceil(size_in_blocks).alias("blocks")
    )
    block_counts = block_counts.join(
        block_counts.toDF("rival", "family", "rival_blocks"), ["family", "rival"]
    )
    block_key = xxhash64("family", pmod(xxhash64("doc_id"), col("blocks")) + 1)
    other_block_key = xxhash64("rival", "rival_block")
    return (
        candidates.join(materialize(block_counts, "tile-sides"), ["family", "rival"])
        .withColumn("rival_block", explode(sequence(lit(1), "rival_blocks")))
        .select(
            "doc_id",
            xxhash64(sort_array(array(block_key, other_block_key))).alias("tile"),
        )
        .join(sets.select("doc_id", "shingles"), "doc_id")
    )


def _compare_tiles(
    tiles: DataFrame, scheme: PartEnum, select_edges: Callable
) -> DataFrame:
    """Build each tile's adjacency matrix of matches and return the edges `select_edges` picks."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids, (shingles, sizes) = tile["doc_id"].to_numpy(), flatten(tile["shingles"])
        overlaps = _overlaps(shingles, sizes)
        left, right = select_edges(scheme.is_similar(overlaps, sizes[:, None], sizes)).T
        overlap = overlaps[left, right]
        similarity = overlap / (sizes[left] + sizes[right] - overlap)
        return pa.table(
            {"doc_id": ids[left], "other_id": ids[right], "similarity": similarity}
        )

    return tiles.groupBy("tile").applyInArrow(
        compare_tile, "doc_id long, other_id long, similarity double"
    )


def _overlaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets using matrix products."""
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    chunk_width = max(min(_MATRIX_CELLS // len(sizes), np.count_nonzero(counts > 1)), 1)
    chunks, columns = np.divmod(
        lengths_to_offsets(counts > 1)[inverse[is_shared]], chunk_width
    )
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for chunk in range(chunks.max(initial=-1) + 1):
        incidence = np.zeros((len(sizes), chunk_width), np.float32)
        incidence[rows[chunks == chunk], columns[chunks == chunk]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _spanning_forest(linked: np.ndarray) -> np.ndarray:
    """Return a spanning forest of the adjacency matrix `linked` as pairs of row indices."""
    unvisited, edges = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        stack = [root] if unvisited[root] else []
        unvisited[root] = False
        while stack:
            node = stack.pop()
            neighbors = np.flatnonzero(linked[node] & unvisited)
            unvisited[neighbors] = False
            stack.extend(neighbors)
            edges.extend((node, neighbor) for neighbor in neighbors)
    return np.array(edges, np.int64).reshape(-1, 2)
