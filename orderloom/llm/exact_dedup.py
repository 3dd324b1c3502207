"""Exact deduplication with Patricia tries.

Each input task first deduplicates its own rows in a trie, so a heavily duplicated text is shuffled
only about once per task. The strings are then partitioned by length and content hash, and inserted
in full into a second trie, whose terminal nodes track each text's canonical row. The hash is only
a shuffle key: two texts are duplicates only if they match byte for byte.

Partitions are sorted, so unprocessed subtrees remain in Spark's own spill files, and earlier subtrees
are complete. Completed subtrees are flushed to the output whenever the trie exceeds its memory budget.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    max_by,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from orderloom.llm.patricia import PatriciaTrie
from orderloom.llm.tasks import (
    Batches,
    filter_by_ids,
    select_texts_with_id,
    map_tasks,
    iter_chunks,
    to_utf8_bytes,
    sanitize_text,
)
from orderloom.llm.words import WHITE_SPACE
from orderloom.operators.joins import join_lookup
from orderloom.workspace import materialize

TRIE_BYTES = 32 * 2**20

_LENGTH_BYTES = 4
_SHUFFLE_KEY_BYTES = _LENGTH_BYTES + hashlib.sha256().digest_size
_MEMBER_BYTES = 40
_ROWS_PER_BATCH = 1024

# Shuffle schema. Duplicates within a task form a *local group*, keyed by ``route`` (length and hash) and
# ``local_id``. Each group emits one row with its content, plus one row per member with just the key and ``doc_id``.
_FIELDS = {
    "route": "binary",
    "local_id": "bigint",
    "doc_id": "bigint",
    "content": "string",
    "rank": "bigint",
    "keep_id": "bigint",
    "group_size": "bigint",
}
_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in _FIELDS.items())


@dataclass(slots=True)
class _DuplicateGroup:
    """Rows with the same text: their minimum ``(rank, doc_id)``, row count, and the member IDs to emit results for."""

    owner: tuple[int, int]
    size: int = 0
    members: list[int] = field(default_factory=list)


def find_exact_duplicates(
    docs: DataFrame,
    ignored: str = WHITE_SPACE,
    prefer_longest: bool = True,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Group documents whose text is identical after removing the ASCII characters in ``ignored``.

    Returns, for each row, ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept``, and the
    SHA-256 ``digest`` of the normalized text. A group's canonical row is the one with the smallest ID,
    considering only the rows with the most code points if ``prefer_longest`` is set.

    Null, empty and blank texts form one group. Rows with a null ID are excluded. Repeated rows are
    each counted and returned with the same result. Empty input produces empty output.
    """
    rank = -length("text") if prefer_longest else lit(0)
    ranked = select_texts_with_id(docs).withColumn("rank", rank)
    local_groups = map_tasks(
        ranked,
        partial(
            _deduplicate_partition, ignored=ignored.encode("ascii"), budget=trie_bytes
        ),
        _SCHEMA,
    )
    shuffled = local_groups.repartition("route", "doc_id").sortWithinPartitions(
        "route", "content"
    )
    resolved = materialize(
        map_tasks(
            shuffled, partial(_resolve_global_groups, budget=trie_bytes), _SCHEMA
        ).drop("content")
    )
    members = resolved.where("doc_id IS NOT NULL").select("route", "local_id", "doc_id")
    groups = resolved.where("doc_id IS NULL").select(
        "route", "local_id", "keep_id", "group_size"
    )
    return members.join(groups, ["route", "local_id"]).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        f"substr(route, {_LENGTH_BYTES + 1}) AS digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, ignored: str = WHITE_SPACE, **options
) -> DataFrame:
    """Keep one row per `find_exact_duplicates` group, preserving all columns.

    Rows with a null ID are kept. Rows that share an ID are distinguished by digest, so dropping a duplicate never
    drops a different text with the same ID. Among duplicates that also share an ID, the longest is kept.
    """
    groups = find_exact_duplicates(docs, ignored, **options)
    duplicates = materialize(
        groups.where("group_size > 1").select("doc_id", "digest", "kept").distinct()
    )
    normalized_text = reduce(replace, map(lit, ignored), sanitize_text())
    candidates = filter_by_ids(docs, duplicates, listed=True).select(
        col("doc_id").cast("bigint"),
        unhex(sha2(normalized_text, 256)).alias("digest"),
        struct(length(sanitize_text()), xxhash64("text")).alias("rank"),
        struct("*").alias("row"),
    )
    retained = join_lookup(candidates, duplicates, ["doc_id", "digest"], "left").where(
        "kept IS NOT FALSE"
    )
    deduplicated = retained.groupBy("doc_id", "digest").agg(
        max_by("row", "rank").alias("row")
    )
    return filter_by_ids(docs, duplicates, listed=False).union(
        deduplicated.select("row.*")
    )


def _deduplicate_partition(
    batches: Batches, ignored: bytes, budget: int
) -> Iterator[dict]:
    """Combine a partition's rows into local duplicate groups before the shuffle."""
    trie = PatriciaTrie()
    for batch in iter_chunks(batches):
        rank_keys = zip(
            batch["rank"].to_pylist(), batch["doc_id"].to_pylist(), strict=True
        )
        for text, rank_key in zip(to_utf8_bytes(batch["text"]), rank_keys, strict=True):
            content = text.translate(None, ignored)
            shuffle_key = (
                len(content).to_bytes(_LENGTH_BYTES) + hashlib.sha256(content).digest()
            )
            _insert(trie, shuffle_key + content, rank_key, 1)
        if trie.size > budget:
            yield from _batch_rows(_emit_local_groups(trie.spill()))
    yield from _batch_rows(_emit_local_groups(trie.spill()))


def _emit_local_groups(
    entries: Iterable[tuple[bytes, _DuplicateGroup]],
) -> Iterator[dict]:
    for key, group in entries:
        rank, local_id = group.owner
        group_key = {"route": key[:_SHUFFLE_KEY_BYTES], "local_id": local_id}
        yield {
            **group_key,
            "content": key[_SHUFFLE_KEY_BYTES:],
            "rank": rank,
            "group_size": group.size,
        }
        yield from ({**group_key, "doc_id": doc_id} for doc_id in group.members)


def _resolve_global_groups(batches: Batches, budget: int) -> Iterator[dict]:
    """Replace each local group's content with its global group's canonical ID and size. Member rows pass through."""
    trie = PatriciaTrie()
    for batch in iter_chunks(batches):
        yield dict(
            zip(_FIELDS, batch.filter(batch["doc_id"].is_valid()).columns, strict=True)
        )
        groups, key = batch.filter(batch["doc_id"].is_null()), None
        metadata = (
            groups[name].to_pylist()
            for name in ("route", "rank", "local_id", "group_size")
        )
        for content, shuffle_key, rank, local_id, size in zip(
            to_utf8_bytes(groups["content"]), *metadata, strict=True
        ):
            key = shuffle_key + content
            _insert(trie, key, (rank, local_id), size)
        if key and trie.size > budget:
            yield from _batch_rows(_emit_resolved_groups(trie.spill(keep=key)))
    yield from _batch_rows(_emit_resolved_groups(trie.spill()))


def _emit_resolved_groups(
    entries: Iterable[tuple[bytes, _DuplicateGroup]],
) -> Iterator[dict]:
    for key, group in entries:
        result = {
            "route": key[:_SHUFFLE_KEY_BYTES],
            "keep_id": group.owner[1],
            "group_size": group.size,
        }
        yield from ({**result, "local_id": local_id} for local_id in set(group.members))


def _insert(
    trie: PatriciaTrie, key: bytes, rank_key: tuple[int, int], size: int
) -> None:
    group = trie.setdefault(key, _DuplicateGroup(rank_key))
    group.owner = min(group.owner, rank_key)
    group.size += size
    group.members.append(rank_key[1])
    trie.size += _MEMBER_BYTES


def _batch_rows(rows: Iterator[dict]) -> Iterator[dict]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield {name: [row.get(name) for row in batch] for name in _FIELDS}
