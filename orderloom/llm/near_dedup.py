"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents whose sketches match in one band share a bucket. The resulting groups are the same as those from
an all-pairs comparison within every bucket, but take far fewer comparisons:

1. Compare each member with its bucket's *pivot*, the member that shares the most buckets with
   others. This resolves a group of duplicates of any size in linear time.
2. Where a bucket's other members still span several groups, count each member's shingles that also
   occur in another group, and prune members with too few to reach the threshold. This eliminates, in
   linear time, documents that only share a passage.
3. Compare the remaining members outside the bucket's largest group with all other remaining members,
   in tiles of bounded size. Each tile emits only the edges that merge groups.

Every comparison uses the two texts' full shingle sets, so hash collisions cannot cause false matches.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sort_array,
    struct,
)

from orderloom.llm.ragged import Ragged, mix64, lengths_to_offsets
from orderloom.llm.shingles import ShingleSets
from orderloom.llm.tasks import (
    filter_by_ids,
    select_texts_with_id,
    map_groups,
    map_chunks,
)
from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_lookup, salted_join
from orderloom.workspace import materialize

# A tile has two blocks of up to about this many shingles, including a fixed overhead per document.
BLOCK_SHINGLES = 200_000
_DOCUMENT_SHINGLES = 50
_SMALLEST_BLOCK_SHARE = 1 / 16

Counts = np.ndarray | Column


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: texts match if the Jaccard similarity of their word shingle sets is at least ``threshold``.

    With the default banding, the false negative rate (no shared bucket) is about 1 in 50,000 at a similarity of
    exactly 0.75, and 1 in 8 million at 0.8. A lower threshold needs more bands or fewer rows per band.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5

    def links(self, overlaps: Counts, sizes: Counts, other_sizes: Counts) -> Counts:
        """Return whether each pair of sets meets the Jaccard threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (overlaps > 0) & (
            threshold.denominator * overlaps
            >= threshold.numerator * (sizes + other_sizes - overlaps)
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the lowest id in its group) and ``kept``.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with too few words for a shingle
    counts as one shingle; a null or blank text has none and matches nothing. The threshold is inclusive.
    Rows with a null id are excluded. Rows that share an id are treated as one document, with the matches of
    all its texts and the largest of their shingle counts. Empty input produces empty output.
    """
    texts = select_texts_with_id(docs)
    compute_sketches = partial(_compute_sketches, similarity=similarity)
    sketches = materialize(
        map_chunks(
            texts,
            compute_sketches,
            "doc_id bigint, n_shingles bigint, buckets array<bigint>",
        )
    )
    members = _bucket_members(sketches)
    pivot_pairs = materialize(members.select("doc_id", "pivot").distinct())
    candidate_ids = pivot_pairs.select(
        explode(array("doc_id", "pivot")).alias("doc_id")
    ).distinct()
    candidates = materialize(
        join_lookup(texts, candidate_ids, ["doc_id"], "left_semi").distinct()
    )

    components = connected_components(
        _verify_pivot_pairs(pivot_pairs, candidates, similarity)
    )
    labelled_members = _map_nodes_to_components(
        members.where("size > 2").withColumn("node", col("doc_id")), components
    )
    tiles = _tiles(
        _prune_candidates(labelled_members, candidates, similarity), block_shingles
    )
    find_edges = partial(_find_tile_edges, similarity=similarity)
    edges = map_groups(
        salted_join(tiles, candidates, ["doc_id"]),
        ["tile"],
        find_edges,
        "node bigint, other bigint",
    )
    merged_components = connected_components(materialize(edges))

    sizes = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), col("doc_id").alias("node")
    )
    labelled_docs = _map_nodes_to_components(
        _map_nodes_to_components(sizes, components), merged_components
    )
    return labelled_docs.selectExpr(
        "doc_id", "n_shingles", "node AS component_id", "doc_id = node AS kept"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the lowest id in each `find_near_duplicates` group.

    All columns are preserved, and rows with a null id are kept.
    """
    return filter_by_ids(
        docs, find_near_duplicates(docs, **options).where("NOT kept"), listed=False
    )


def _compute_sketches(batch: pa.RecordBatch, similarity: SimilarityConfig) -> dict:
    shingles = ShingleSets.of(batch["text"], similarity.shingle_words)
    sizes = shingles.sets.lengths
    n_bins = similarity.bands * similarity.band_rows
    bin_hashes = mix64(
        shingles.sketches(n_bins)[sizes > 0] + mix64(np.arange(n_bins, dtype=np.uint64))
    )
    buckets = bin_hashes.reshape(-1, similarity.band_rows).sum(axis=1).view(np.int64)
    buckets_by_text = Ragged(
        buckets, lengths_to_offsets((sizes > 0) * similarity.bands)
    )
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sizes,
        "buckets": buckets_by_text.to_lists(),
    }


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the non-pivot members of each bucket, with the bucket's ``pivot`` and ``size``."""
    entries = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        entries.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    buckets_by_doc = (
        salted_join(entries, shared_buckets, ["bucket"])
        .groupBy("doc_id")
        .agg(
            F.sum("size").alias("company"),
            collect_set(struct("bucket", "size", "n_shingles")).alias("entries"),
        )
    )
    members = materialize(buckets_by_doc).select("doc_id", "company", inline("entries"))
    pivots = members.groupBy("bucket").agg(
        min_by("doc_id", struct(-col("company"), "doc_id")).alias("pivot")
    )
    return materialize(
        salted_join(members.drop("company"), materialize(pivots), ["bucket"]).where(
            "doc_id != pivot"
        )
    )


def _verify_pivot_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_batch(batch: pa.RecordBatch) -> dict:
        shingles = ShingleSets.of(
            pa.concat_arrays([batch["text"], batch["pivot_text"]]),
            similarity.shingle_words,
        )
        is_match = similarity.links(
            shingles.overlaps_of_halves(), *np.split(shingles.sets.lengths, 2)
        )
        return {name: batch[name].filter(is_match) for name in ("doc_id", "pivot")}

    pairs_with_texts = salted_join(
        pairs, texts.toDF("pivot", "pivot_text"), ["pivot"]
    ).join(texts, "doc_id")
    return materialize(
        map_chunks(pairs_with_texts, verify_batch, "doc_id bigint, pivot bigint")
    )


def _map_nodes_to_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``node`` with its component id, if it has one."""
    joined = join_lookup(rows, components, ["node"], "left")
    return joined.withColumn("node", coalesce("component", "node")).drop("component")


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members whose upper bound on similarity to a member of another group (``node``) meets the threshold.

    The bound assumes that a single document contains every shingle that the member shares with other groups.
    Shingles are compared by hash, so a collision can retain an extra member but never drop one.
    """

    def hash_shingles(batch: pa.RecordBatch) -> dict:
        shingles = ShingleSets.of(batch["text"], similarity.shingle_words)
        hashes = Ragged(
            shingles.hashes.view(np.int64)[shingles.sets.values], shingles.sets.offsets
        )
        return {
            "doc_id": batch["doc_id"],
            "node": batch["node"],
            "shingles": hashes.to_lists(),
        }

    spans_groups = (F.min("node") < F.max("node")).alias("is_mixed")
    buckets = (
        members.groupBy("bucket")
        .agg(spans_groups, F.min("n_shingles").alias("smallest"))
        .where("is_mixed")
    )
    unresolved = materialize(join_lookup(members, buckets, ["bucket"]))
    documents = join_lookup(
        texts, unresolved.select("doc_id", "node").distinct(), ["doc_id"]
    )
    shingle_sets = materialize(
        map_chunks(
            documents,
            hash_shingles,
            "doc_id bigint, node bigint, shingles array<bigint>",
        )
    )
    postings = shingle_sets.select(
        "doc_id", "node", explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").agg(spans_groups).where("is_mixed")
    )
    shared_counts = (
        salted_join(postings, shared_shingles, ["shingle"], "left_semi")
        .groupBy("doc_id")
        .count()
    )
    can_match = similarity.links(
        col("count"), col("n_shingles"), greatest("smallest", "count")
    )
    return join_lookup(unresolved, shared_counts, ["doc_id"]).where(can_match)


def _tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign members to tiles so that every pair from different groups (``node``) in a bucket shares a tile.

    Returns rows of ``tile``, ``doc_id`` and ``node``. Members outside a bucket's largest group form its first
    blocks, which are paired with every other block. The largest group's blocks need not be paired with each
    other, and are smaller when there are few members to compare them with. Identical tiles from different
    bands are deduplicated.
    """
    n_blocks = F.sum(col("n_shingles") + _DOCUMENT_SHINGLES) / block_shingles
    group_sizes = members.groupBy("bucket", "node").agg(n_blocks.alias("blocks"))
    main_blocks = F.max("blocks")
    other_blocks = F.sum("blocks") - F.max("blocks")
    bucket_stats = group_sizes.groupBy("bucket").agg(
        count("*").alias("groups"),
        F.max(struct("blocks", "node"))["node"].alias("main"),
        ceil(
            main_blocks
            / least(greatest(other_blocks, lit(_SMALLEST_BLOCK_SHARE)), lit(1))
        ).alias("inside"),
        ceil(other_blocks).alias("outside"),
    )
    block_expr = "IF(node = main, outside + pmod(xxhash64(doc_id), inside), pmod(xxhash64(doc_id), outside)) AS block"
    partner_expr = (
        "explode(sequence(0, outside - 1 + IF(node = main, 0, inside))) AS partner"
    )
    unresolved = join_lookup(members, bucket_stats.where("groups > 1"), ["bucket"])
    assignments = unresolved.selectExpr(
        "bucket", "struct(doc_id, node) AS member", block_expr, partner_expr
    ).where("block != partner")
    tile_key = concat_ws(
        " ", "bucket", least("block", "partner"), greatest("block", "partner")
    ).alias("tile")
    tiles = assignments.groupBy(tile_key).agg(
        sort_array(collect_set("member")).alias("members")
    )
    return materialize(
        tiles.groupBy("members")
        .agg(F.min("tile").alias("tile"))
        .select("tile", inline("members"))
    )


def _find_tile_edges(tile: pa.RecordBatch, similarity: SimilarityConfig) -> dict:
    """Return edges between groups with matching members in this tile, at most one outgoing edge per group."""
    shingles = ShingleSets.of(tile["text"], similarity.shingle_words)
    postings = shingles.holders()
    sizes = shingles.sets.lengths
    nodes, group_indices, group_sizes = np.unique(
        tile["node"].to_numpy(), return_inverse=True, return_counts=True
    )
    labels = nodes.copy()
    for doc in np.flatnonzero(group_indices != group_sizes.argmax()):
        overlaps = np.bincount(
            postings.take(shingles.sets[doc]).values, minlength=len(sizes)
        )
        matched_labels = labels[
            group_indices[similarity.links(overlaps, sizes, sizes[doc])]
        ]
        if len(matched_labels) and matched_labels.min() < matched_labels.max():
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return {"node": nodes[labels != nodes], "other": labels[labels != nodes]}
