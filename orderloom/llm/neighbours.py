"""Exact BM25 nearest-neighbour search over a corpus: each shard scores the seed queries and Spark merges the top k."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame

from orderloom.llm.bm25 import QUERIES_PER_BLOCK, Candidates, QueryBatch, ShardIndex
from orderloom.llm.ragged import Ragged, lengths_to_offsets, run_start_mask
from orderloom.llm.tasks import Batches, map_groups, map_tasks
from orderloom.sources import filesystem
from orderloom.workspace import materialize, scratch_folder

# Each query block is keyed by its first seed.
_HITS_SCHEMA = "block bigint, seeds array<bigint>, hits binary"
_HIT = np.dtype([("query", np.uint8), ("doc", np.int64), ("score", np.float64)])

# Spark sends Python thousands of rows per batch, so rows must be small or a task would hold many indexes in memory.
_CHUNK_BYTES = 256

# Each query set is a file in shared storage, read like a shard index but with a negative shard id.
# Building one takes about 60 bytes per term.
_QUERIES_SCHEMA = "shard bigint, uri string, load bigint"
_TERMS_PER_SET = 2**19

# A task keeps the queries and top hits of one pass over its shards in memory, so many or long seeds need more passes.
_TOKENS_PER_PASS = 2**24
_TOKENS_PER_HIT = 32

# The merged hit lists are fetched one page at a time. ``turn`` is a seed's position in the request.
_LISTS_SCHEMA = "page int, turn bigint, seed bigint, hits binary"
_HITS_PER_PAGE = 2**18

# Query term lookup costs the same regardless of document count, so shards are buffered until they hold
# this many weights and then scored together.
_WEIGHTS_AT_ONCE = 2**20


def pickle_to_chunks(value: object) -> pa.ListArray:
    """Pickle ``value`` and return it as a single-row array of binary chunks."""
    data = np.frombuffer(pickle.dumps(value), np.uint8)
    chunks = Ragged(
        data, np.append(np.arange(0, len(data), _CHUNK_BYTES), len(data))
    ).to_binary("u1")
    return pa.ListArray.from_arrays([0, len(chunks)], chunks)


class CorpusIndex:
    """A sharded BM25 index, stored as rows of a ``shard`` id and its ``index`` serialised by `pickle_to_chunks`.

    ``numbers`` maps each shard to its range of document numbers, and ``sizes`` holds each document's token count.
    A search scans the stored indexes twice, regardless of the number of seeds: once to build the queries, which
    tasks exchange through shared storage, and once to score them.
    """

    def __init__(self, shards: DataFrame, numbers: dict[int, range], sizes: np.ndarray):
        self._spark = shards.sparkSession
        self._numbers = numbers
        self._sizes = sizes
        # Each task emits its own top hits, so using more tasks than cores would only increase the shuffle size.
        self._shards = shards.select("shard", "index").coalesce(
            self._spark.sparkContext.defaultParallelism
        )

    def neighbours(
        self, seeds: Sequence[int], among: np.ndarray, depth: int
    ) -> Iterator[dict[int, np.ndarray]]:
        """Return the ``doc`` and ``score`` of each seed's top ``depth`` hits within the document mask ``among``.

        Ties are broken by document number. Results follow the order of ``seeds`` and are fetched lazily in
        pages of bounded size.
        """
        turns = np.argsort(seeds)
        seeds = np.sort(seeds)
        per_page = max(_HITS_PER_PAGE // depth, 1)
        merge_hits = partial(
            _merge_block_hits, depth=depth, seeds=seeds, turns=turns, per_page=per_page
        )
        bitmap = self._spark.sparkContext.broadcast(np.packbits(among))
        try:
            with scratch_folder(self._spark, "search") as scratch_dir:
                search = partial(
                    _search_in_passes,
                    passes=self._passes(
                        seeds, depth, filesystem.full_uri(self._spark, scratch_dir)
                    ),
                    search=partial(
                        _search, numbers=self._numbers, among=bitmap, depth=depth
                    ),
                )
                task_hits = map_tasks(_chunk_rows(self._shards), search, _HITS_SCHEMA)
                hit_lists = map_groups(task_hits, ["block"], merge_hits, _LISTS_SCHEMA)
                return _pages(
                    materialize(
                        hit_lists.repartitionById(-(-len(seeds) // per_page), "page")
                    )
                )
        finally:
            bitmap.destroy()

    def _passes(
        self, seeds: np.ndarray, depth: int, folder: str
    ) -> list[list[tuple[int, str]]]:
        """Write the query sets for the sorted ``seeds`` and return their ``(shard, uri)`` pairs, grouped by pass."""
        loads = self._sizes[seeds].astype(np.int64) + _TOKENS_PER_HIT * depth
        limits = {"most_terms": _TERMS_PER_SET, "most_load": _TOKENS_PER_PASS // 4}
        write_queries = partial(
            _write_query_sets,
            numbers=self._numbers,
            seeds=seeds,
            loads=loads,
            folder=folder,
            **limits,
        )
        query_sets = map_tasks(
            _chunk_rows(self._shards), write_queries, _QUERIES_SCHEMA
        ).collect()
        passes = _split_by_size(
            np.array([row.load for row in query_sets]), _TOKENS_PER_PASS
        )
        return [
            [(query_sets[i].shard, query_sets[i].uri) for i in set_indices]
            for set_indices in passes
        ]


class _TopKHits:
    """Accumulator for the top ``depth`` hits of each query in a block."""

    def __init__(self, depth: int):
        self._depth, self._parts = depth, []
        self._last = np.zeros(QUERIES_PER_BLOCK, _HIT)
        self._last["score"] = -1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Update the top hits from a query-by-document score matrix for ``docs``."""
        kth_hits = self._last[: len(scores)]
        min_scores = np.where(
            docs.min() < kth_hits["doc"],
            kth_hits["score"],
            np.nextafter(kth_hits["score"], np.inf),
        )
        is_candidate = scores >= min_scores[:, None]
        if np.count_nonzero(is_candidate) > 2 * len(scores) * self._depth:
            is_candidate &= (
                scores >= np.partition(scores, -self._depth)[:, [-self._depth]]
            )
        indices = np.flatnonzero(is_candidate)
        hits = np.empty(len(indices), _HIT)
        hits["query"], hits["doc"], hits["score"] = (
            indices // len(docs),
            docs[indices % len(docs)],
            scores.take(indices),
        )
        self._parts.append(hits)
        if sum(map(len, self._parts)) >= 2 * len(scores) * self._depth:
            top_hits = self.hits()
            counts = np.bincount(top_hits["query"], minlength=QUERIES_PER_BLOCK)
            self._last[counts == self._depth] = top_hits[
                np.cumsum(counts)[counts == self._depth] - 1
            ]
            self._parts = [top_hits]

    def hits(self) -> np.ndarray:
        """Return the top hits, sorted by query and then by descending score."""
        return _select_top_hits(self._parts, self._depth)


def _select_top_hits(parts: list[np.ndarray], depth: int) -> np.ndarray:
    hits = np.concatenate(parts, dtype=_HIT)
    order = np.lexsort((hits["doc"], -hits["score"], hits["query"]))
    ranked = Ragged.grouped(order, hits["query"][order], QUERIES_PER_BLOCK)
    return hits.take(
        ranked.cut(ranked.offsets[:-1], np.minimum(ranked.lengths, depth)).values
    )


def _split_by_size(sizes: np.ndarray, limit: int) -> list[np.ndarray]:
    """Split the indices of ``sizes`` into balanced contiguous groups, each at most ``limit`` plus one item's size."""
    offsets = lengths_to_offsets(sizes)
    total = max(offsets[-1], 1)
    group_ids = offsets[:-1] * -(-total // limit) // total
    return np.split(
        np.arange(len(sizes)), np.flatnonzero(run_start_mask(group_ids))[1:]
    )


def _chunk_rows(shards: DataFrame) -> DataFrame:
    return shards.selectExpr("shard", "explode(index) AS chunk")


def _reassemble_pickles(batches: Batches) -> Iterator[tuple[int, bytes]]:
    """Yield each shard id and its complete pickle, reassembled from batches of `_chunk_rows`."""
    for shard, parts in groupby(_concat_batch_chunks(batches), itemgetter(0)):
        yield shard, b"".join(part for _, part in parts)


def _concat_batch_chunks(batches: Batches) -> Iterator[tuple[int, bytes]]:
    """Yield each shard id and its concatenated chunks, batch by batch. A shard may span several batches."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        chunks = batch["chunk"]
        run_starts = np.flatnonzero(run_start_mask(shards))
        runs = pa.ListArray.from_arrays(
            np.append(run_starts, len(shards)).astype(np.int32), chunks
        )
        yield from zip(
            shards[run_starts].tolist(),
            pc.binary_join(runs, pa.scalar(b"", chunks.type)).to_pylist(),
        )


def _make_chunk_batch(shard: int, data: bytes) -> pa.RecordBatch:
    return pa.record_batch({"shard": [shard], "chunk": [data]})


def _write_query_sets(
    batches: Batches,
    numbers: dict[int, range],
    seeds: np.ndarray,
    loads: np.ndarray,
    folder: str,
    most_terms: int,
    most_load: int,
) -> Iterator[dict]:
    """Write query sets for the seeds in this task's shards. ``seeds`` must be sorted in ascending order.

    Each set stays within ``most_terms`` and ``most_load``, unless it contains only one seed.
    """

    def write_query_set(terms_by_seed: dict[int, np.ndarray], load: int) -> dict:
        # Use unique file names so that task attempts never overwrite each other.
        rows = list(terms_by_seed.values())
        uri = f"{folder}/{uuid.uuid4().hex}"
        queries = QueryBatch(
            Ragged(np.concatenate(rows), lengths_to_offsets(list(map(len, rows))))
        )
        fs, path = FileSystem.from_uri(uri)
        with fs.open_output_stream(path) as file:
            file.write(pickle.dumps((list(terms_by_seed), queries)))
        return {"shard": [-1 - min(terms_by_seed)], "uri": [uri], "load": [load]}

    buffer, n_terms, load = {}, 0, 0
    for shard, data in _reassemble_pickles(batches):
        seed_slice = slice(
            *np.searchsorted(seeds, [numbers[shard].start, numbers[shard].stop])
        )
        if seed_slice.start == seed_slice.stop:
            continue
        terms = pickle.loads(data).terms_of(np.isin(numbers[shard], seeds[seed_slice]))
        for row, (seed, seed_load) in enumerate(
            zip(seeds[seed_slice].tolist(), loads[seed_slice].tolist(), strict=True)
        ):
            if buffer and (
                n_terms + len(terms[row]) > most_terms or load + seed_load > most_load
            ):
                yield write_query_set(buffer, load)
                buffer, n_terms, load = {}, 0, 0
            buffer[seed], n_terms, load = (
                terms[row],
                n_terms + len(terms[row]),
                load + seed_load,
            )
    if buffer:
        yield write_query_set(buffer, load)


def _read_query_set(shard: int, uri: str) -> pa.RecordBatch:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path) as file:
        return _make_chunk_batch(shard, file.read())


def _search_in_passes(
    batches: Batches,
    passes: list[list[tuple[int, str]]],
    search: Callable[[Batches], Iterator[dict]],
) -> Iterator[dict]:
    """Spill the task's shards to a temporary file, then run ``search`` on each pass's queries followed by the shards."""
    with TemporaryFile() as spill_file:
        n_shards = 0
        for shard in _reassemble_pickles(batches):
            pickle.dump(shard, spill_file)
            n_shards += 1
        for query_sets in passes if n_shards else []:
            spill_file.seek(0)
            shards = (
                _make_chunk_batch(*pickle.load(spill_file)) for _ in range(n_shards)
            )
            yield from search(
                chain((_read_query_set(*query_set) for query_set in query_sets), shards)
            )


def _search(
    batches: Batches, numbers: dict[int, range], among: Broadcast, depth: int
) -> Iterator[dict]:
    doc_mask, query_sets, seed_blocks, accumulators, buffer = (
        np.unpackbits(among.value).view(bool),
        [],
        [],
        [],
        [],
    )

    def score_buffered_shards() -> None:
        docs = np.concatenate([docs for docs, _ in buffer])
        candidates = Candidates.merged([part for _, part in buffer])
        buffer.clear()
        accumulators.extend(_TopKHits(depth) for _ in seed_blocks[len(accumulators) :])
        for top_k, scores in zip(
            accumulators, candidates.search(query_sets), strict=True
        ):
            top_k.add(scores, docs)

    for shard, data in _reassemble_pickles(batches):
        if shard < 0:
            seeds, queries = pickle.loads(data)
            query_sets.append(queries)
            seed_blocks += [
                seeds[start : start + QUERIES_PER_BLOCK]
                for start in range(0, len(seeds), QUERIES_PER_BLOCK)
            ]
        elif (shard_mask := doc_mask[numbers[shard].start : numbers[shard].stop]).any():
            buffer.append(
                (
                    numbers[shard].start + np.flatnonzero(shard_mask),
                    pickle.loads(data).candidates(shard_mask),
                )
            )
            if sum(part.size for _, part in buffer) >= _WEIGHTS_AT_ONCE:
                score_buffered_shards()
    if buffer:
        score_buffered_shards()
    if accumulators:
        yield {
            "block": [block[0] for block in seed_blocks],
            "seeds": seed_blocks,
            "hits": [top_k.hits().tobytes() for top_k in accumulators],
        }


def _merge_block_hits(
    rows: pa.RecordBatch,
    depth: int,
    seeds: np.ndarray,
    turns: np.ndarray,
    per_page: int,
) -> dict:
    """Merge a block's per-task hits into one top-``depth`` list per seed.

    ``seeds`` holds all seeds of the search in ascending order, and ``turns`` holds their positions in the request.
    """
    block_seeds = rows["seeds"][0].as_py()
    hits = _select_top_hits(
        [np.frombuffer(hits, _HIT) for hits in rows["hits"].to_pylist()], depth
    )
    hit_lists = Ragged.grouped(hits, hits["query"], len(block_seeds))
    positions = turns[np.searchsorted(seeds, block_seeds)]
    return {
        "page": positions // per_page,
        "turn": positions,
        "seed": block_seeds,
        "hits": hit_lists.to_binary(_HIT),
    }


def _pages(lists: DataFrame) -> Iterator[dict[int, np.ndarray]]:
    for _, rows in groupby(lists.toLocalIterator(), itemgetter("page")):
        yield {row.seed: np.frombuffer(row.hits, _HIT) for row in sorted(rows)}
