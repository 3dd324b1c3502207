"""Pack related documents into training sequences using BM25 retrieval.

A first pass computes corpus-level BM25 statistics. The corpus is then sorted by document id and split
into equal-sized shards, each storing its token ids and an inverted index.

Each context window starts with a seed document and is filled with the seed's unpacked neighbours from
the whole corpus, highest score first. The neighbour that overflows the window is split. Its remainder
stays unpacked and takes priority as the next seed.

Seeds are queried in batches against all shards, and windows are then filled sequentially from the merged
results. A seed that runs out of candidates packs nothing and is retried, so the top-k limit never restricts
which documents it can retrieve. A larger corpus increases the size of each search rather than the number
of searches, so it needs no extra index scans. The search is exact, and scoring costs O(windows * documents).
"""

import pickle
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    lit,
    rpad,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from orderloom.llm.bm25 import TERM_SLOTS, CorpusStatistics, Postings, ShardIndex
from orderloom.llm.neighbours import CorpusIndex, pickle_to_chunks
from orderloom.llm.ragged import Ragged, downcast_integers, lengths_to_offsets
from orderloom.llm.tasks import (
    Batches,
    select_texts_with_id,
    map_groups,
    map_tasks,
    iter_chunks,
)
from orderloom.llm.tokenizer import ID_TYPE, TextEncoder, broadcast_encoder
from orderloom.operators.joins import join_lookup
from orderloom.operators.ordering import order_within_groups
from orderloom.sources.tables import create_local_dataframe
from orderloom.workspace import materialize, new_folder

SHARD_BYTES = 4 * 2**20

# Fixed overhead added to each document's size, which caps the row count of a shard of empty texts.
_DOCUMENT_BYTES = 128
_FREQUENCY_PARTS = 256

# The hit budget for one search is the larger of a fixed total and a per-document allowance over the corpus.
# It covers either many seeds with a small top-k or fewer seeds with a larger one.
_HITS_PER_SEARCH = 2**18
_HITS_PER_DOCUMENT = 5
_LEAST_DEPTH = 64

# The SHA-256 digest distinguishes texts that share a document id.
_DOCUMENT_KEY = ["doc_id", "digest"]

# The first pass emits one row per document, plus one row per slice of each task's document frequencies.
_SURVEY_COLUMNS = ("doc_id", "digest", "size", "words", "part", "frequencies")
_SURVEY_SCHEMA = "doc_id bigint, digest binary, size bigint, words bigint, part int, frequencies binary"
_SHARD_SCHEMA = (
    "shard bigint, doc_ids binary, sizes binary, ids binary, index array<binary>"
)

# Parquet reads and writes whole row groups, and by default only checks their size after 100 rows (here, shards).
_SHARD_FILE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}

# A placement is a piece without its token ids. ``doc`` is the document index, and ``left`` is the number of
# tokens from the start of the piece to the end of the document.
_PLACEMENT_COLUMNS = ("doc", "left", "length", "sequence_id", "offset", "score")
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "seed_score double, token_ids binary"
)


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces of ``window``-token sequences.

    Each output row is one piece: its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, its BM25 ``seed_score`` (null for the
    seed) and its ``token_ids``. Every token belongs to exactly one piece. Sequence ids increase in packing
    order. Their upper 32 bits identify a run of about ``shard_bytes`` of text, and only the last sequence of
    a run may be shorter than ``window``.

    Null or empty text is encoded as just ``end_id``, and long text spans as many sequences as needed. Score
    ties are broken by the smaller ``doc_id``. Rows with a null id are dropped, duplicate rows are packed once,
    and distinct texts that share an id are each packed in full under that id. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window holds at least one token.")
    spark = docs.sparkSession
    texts_df = select_texts_with_id(docs).withColumn("digest", unhex(sha2("text", 256)))
    stats_df = materialize(
        map_tasks(texts_df, _compute_partition_stats, _SURVEY_SCHEMA)
    )
    build_shard = partial(
        _build_shard,
        statistics=spark.sparkContext.broadcast(_collect_corpus_stats(stats_df)),
        encoder=broadcast_encoder(spark, tokenizer_path),
        end_id=end_id,
    )
    # Parquet column pruning lets the indexes be scanned repeatedly without reading the token ids.
    work_dir = new_folder(spark, "packing")
    indexed_df = map_groups(
        _assign_shards(texts_df, stats_df, shard_bytes),
        ["task", "shard"],
        build_shard,
        _SHARD_SCHEMA,
    )
    indexed_df.write.options(**_SHARD_FILE_OPTIONS).parquet(
        f"{work_dir}/shards", compression="zstd"
    )
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{work_dir}/shards")
    if shards_df.isEmpty():
        return create_local_dataframe(spark, _PIECE_SCHEMA)
    for placements in _generate_placements(shards_df, window):
        spark.createDataFrame(placements).coalesce(1).write.parquet(
            f"{work_dir}/placements", "append"
        )
    by_shard = spark.read.parquet(f"{work_dir}/placements").groupBy("shard")
    placements_df = by_shard.agg(
        collect_list(struct(*_PLACEMENT_COLUMNS)).alias("placements")
    )
    return map_tasks(
        shards_df.drop("index").join(placements_df.hint("shuffle_hash"), "shard"),
        _slice_pieces,
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Return ``n_tokens`` and ``token_ids`` per sequence, padded to ``window`` unless the length is a power of two."""
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))["token_ids"]
    ids = aggregate(sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece))
    length = F.sum("length")
    pad_bytes = np.array(pad_id, ID_TYPE).tobytes()
    padded_ids = when(bit_count(length) == 1, ids).otherwise(
        rpad(ids, window * len(pad_bytes), lit(pad_bytes))
    )
    return pieces_df.groupBy("sequence_id").agg(
        length.alias("n_tokens"), padded_ids.alias("token_ids")
    )


def _compute_partition_stats(batches: Batches) -> Iterator[dict]:
    def make_stats_rows(num_rows: int, **columns) -> dict:
        return dict.fromkeys(_SURVEY_COLUMNS, [None] * num_rows) | columns

    doc_freqs = np.zeros(TERM_SLOTS, np.int64)
    for batch in iter_chunks(batches):
        postings = Postings.of(batch["text"])
        np.add.at(doc_freqs, postings.slots, 1)
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _DOCUMENT_BYTES
        )
        key_columns = {name: batch[name] for name in _DOCUMENT_KEY}
        yield make_stats_rows(
            batch.num_rows, **key_columns, size=sizes, words=postings.doc_lengths
        )
    if doc_freqs.any():
        parts = [
            part.tobytes()
            for part in np.split(doc_freqs.astype(np.uint32), _FREQUENCY_PARTS)
        ]
        yield make_stats_rows(
            _FREQUENCY_PARTS, part=range(_FREQUENCY_PARTS), frequencies=parts
        )


def _collect_corpus_stats(stats_df: DataFrame) -> CorpusStatistics:
    def sum_frequencies(batches: Batches) -> Iterator[dict]:
        sums = defaultdict(lambda: np.zeros(TERM_SLOTS // _FREQUENCY_PARTS, np.int64))
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["part"]] += np.frombuffer(row["frequencies"], np.uint32)
        yield {
            "part": list(sums),
            "frequencies": [counts.tobytes() for counts in sums.values()],
        }

    partial_freqs_df = (
        stats_df.where("part IS NOT NULL")
        .select("part", "frequencies")
        .repartition("part")
    )
    doc_freqs = np.zeros((_FREQUENCY_PARTS, TERM_SLOTS // _FREQUENCY_PARTS), np.int64)
    for part, counts in map_tasks(
        partial_freqs_df, sum_frequencies, "part int, frequencies binary"
    ).collect():
        doc_freqs[part] = np.frombuffer(counts, np.int64)
    num_docs, num_words = stats_df.agg(count("doc_id"), F.sum("words")).first()
    return CorpusStatistics.of(doc_freqs.ravel(), num_docs, num_words or 0)


def _shards(stats_df: DataFrame, shard_bytes: int) -> DataFrame:
    sizes_df = (
        stats_df.where("doc_id IS NOT NULL")
        .groupBy(*_DOCUMENT_KEY, "size")
        .agg(count("*").alias("copies"))
    )
    cumulative_df = (
        order_within_groups(sizes_df, _DOCUMENT_KEY)
        .scan(running={"filled": "size"})
        .rows
    )
    return cumulative_df.selectExpr(
        *_DOCUMENT_KEY, "copies", f"(filled - size) DIV {shard_bytes} AS shard"
    )


def _assign_shards(
    texts_df: DataFrame, stats_df: DataFrame, shard_bytes: int
) -> DataFrame:
    """Deduplicate rows and assign each a ``shard`` and ``task``. Deduplication only shuffles duplicated rows."""
    sharded_df = join_lookup(
        texts_df, _shards(stats_df, shard_bytes), _DOCUMENT_KEY, "inner"
    )
    deduped_df = sharded_df.where("copies = 1").unionByName(
        sharded_df.where("copies > 1").dropDuplicates(_DOCUMENT_KEY)
    )
    # Assign shards round-robin to avoid skew; hash partitioning would give some tasks three times their share.
    num_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = (col("shard") % num_partitions).cast("int").alias("task")
    return deduped_df.select("doc_id", "text", "shard", partition_id).repartitionById(
        num_partitions, "task"
    )


def _build_shard(
    shard: pa.RecordBatch,
    statistics: Broadcast,
    encoder: Callable[[], TextEncoder],
    end_id: int,
) -> dict:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    token_ids = encoder().encode(shard["text"], end_id)
    return {
        "shard": shard["shard"][:1],
        "doc_ids": [shard["doc_id"].to_numpy().tobytes()],
        "sizes": [token_ids.lengths.astype(np.int32).tobytes()],
        "ids": [
            pickle.dumps(Ragged(downcast_integers(token_ids.values), token_ids.offsets))
        ],
        "index": pickle_to_chunks(ShardIndex(shard["text"], statistics.value)),
    }


def _generate_placements(shards_df: DataFrame, window: int) -> Iterator[pa.Table]:
    """Yield the placements for each page of search results, with document indices local to their ``shard``."""
    rows = sorted(shards_df.select("shard", "sizes").collect())
    shard_ids = np.array([row.shard for row in rows])
    sizes = [np.frombuffer(row.sizes, np.int32) for row in rows]
    shard_offsets = lengths_to_offsets(list(map(len, sizes)))
    doc_ranges = dict(
        zip(
            shard_ids.tolist(),
            map(range, shard_offsets, shard_offsets[1:]),
            strict=True,
        )
    )
    index = CorpusIndex(shards_df, doc_ranges, np.concatenate(sizes))
    for windows in _SequencePacker(np.concatenate(sizes), window, runs=len(rows)).fill(
        index
    ):
        columns = dict(
            zip(
                _PLACEMENT_COLUMNS,
                map(np.concatenate, zip(*windows, strict=True)),
                strict=True,
            )
        )
        shard_idx = np.searchsorted(shard_offsets, columns["doc"], "right") - 1
        yield pa.table(
            columns
            | {
                "shard": shard_ids[shard_idx],
                "doc": columns["doc"] - shard_offsets[shard_idx],
            }
        )


class _SequencePacker:
    """Packs windows sequentially using only each document's remaining token count."""

    def __init__(self, sizes: np.ndarray, window: int, runs: int):
        self._left, self._window = sizes, window
        self._placed, self._total = 0, int(sizes.sum())
        self._run_length = -(-self._total // runs)
        self._sequences = Counter()

    def fill(self, index: CorpusIndex) -> Iterator[list[tuple]]:
        """Yield the windows packed from each page of hits, if any, each as a tuple of placement columns."""
        remainders, top_k, hit_budget = (
            [],
            _LEAST_DEPTH,
            max(_HITS_PER_SEARCH, _HITS_PER_DOCUMENT * len(self._left)),
        )
        while self._placed < self._total:
            unpacked_mask, max_seeds = self._left > 0, max(hit_budget // top_k, 1)
            remainders = [
                doc for doc in dict.fromkeys(remainders) if unpacked_mask[doc]
            ]
            seeds = list(
                dict.fromkeys(
                    remainders + np.flatnonzero(unpacked_mask)[:max_seeds].tolist()
                )
            )[:max_seeds]
            num_matched = 0
            for hits_by_seed in index.neighbours(
                seeds, unpacked_mask, max(top_k, hit_budget // len(seeds))
            ):
                windows = []
                for seed in hits_by_seed:
                    while self._left[seed] and (
                        placements := self._fill_one(seed, hits_by_seed.get(seed))
                    ):
                        windows.append(placements)
                        num_matched += len(placements[0]) > 1
                        seed = int(placements[0][-1])
                        remainders.append(seed)
                if windows:
                    yield windows
            num_pending = np.count_nonzero(self._left[seeds])
            if num_pending > num_matched:
                top_k *= 2
            elif 8 * num_pending < num_matched:
                top_k = max(top_k // 2, _LEAST_DEPTH)

    def _fill_one(self, seed: int, hits: np.ndarray | None) -> tuple | None:
        """Pack one window from the seed and its top unpacked ``hits``, or return None if they have too few tokens."""
        docs, scores = np.array([seed]), np.zeros(1)
        if hits is not None:
            candidates = hits[(self._left[hits["doc"]] > 0) & (hits["doc"] != seed)]
            docs = np.append(docs, candidates["doc"])
            scores = np.append(scores, candidates["score"])
        run_id = self._placed // self._run_length
        ends = np.cumsum(self._left[docs])
        required_tokens = min(
            self._window,
            min((run_id + 1) * self._run_length, self._total) - self._placed,
        )
        if ends[-1] < required_tokens:
            return None
        num_docs = np.searchsorted(ends, required_tokens) + 1
        docs = docs[:num_docs].copy()
        ends = np.minimum(ends[:num_docs], self._window)
        remaining = self._left[docs]
        lengths = np.diff(ends, prepend=0)
        sequence_ids = np.full(num_docs, run_id << 32 | self._sequences[run_id])
        self._left[docs] -= lengths
        self._placed += int(ends[-1])
        self._sequences[run_id] += 1
        return (
            docs,
            remaining,
            lengths,
            sequence_ids,
            ends - lengths,
            scores[:num_docs].copy(),
        )


def _slice_pieces(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for doc_ids, pickled_ids, placements in zip(
            batch["doc_ids"], batch["ids"], batch["placements"], strict=True
        ):
            token_ids = pickle.loads(pickled_ids.as_buffer())
            docs, remaining, lengths, sequence_ids, offsets, scores = map(
                np.asarray, placements.values.flatten()
            )
            starts = token_ids.lengths[docs] - remaining
            yield {
                "doc_id": np.frombuffer(doc_ids.as_py(), np.int64)[docs],
                "start": starts,
                "length": lengths,
                "doc_tokens": token_ids.lengths[docs],
                "sequence_id": sequence_ids,
                "offset": offsets,
                "seed_score": pa.array(scores, mask=offsets == 0),
                "token_ids": token_ids.cut(
                    token_ids.offsets[docs] + starts, lengths
                ).to_binary(ID_TYPE),
            }
