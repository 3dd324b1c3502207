"""Read and write token ids as binary files that a training job can memory-map.

A folder contains shards in ascending ``doc_id`` order:

``part-*.bin``
    The concatenated token ids of the shard's documents, as little-endian unsigned 16-bit integers,
    or 32-bit if the vocabulary requires it.
``part-*.idx``
    A header, followed by the document boundaries and the document ids as two Elias-Fano sequences. This
    takes about 2 bytes per document, compared with 16 for tables of 64-bit offsets and ids.
``manifest``
    A Parquet table listing the shards, written last. Only listed shards are read, so orphaned files
    from failed tasks are harmless.
"""

import struct
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.elias_fano import EliasFano
from orderloom.llm.ragged import Ragged, lengths_to_offsets, run_start_mask
from orderloom.llm.tasks import Batches, select_texts_with_id, map_tasks, iter_chunks
from orderloom.llm.tokenizer import ID_TYPE, TextEncoder, broadcast_encoder
from orderloom.operators.ordering import order_within_groups
from orderloom.sources import filesystem
from orderloom.workspace import materialize

SHARD_TOKENS = 2**25

# Header fields: magic bytes, bytes per token id, first document id.
_HEADER = struct.Struct("<8sIq")
_MAGIC = b"TOKENEF1"

_SHARD_SCHEMA = "shard string, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
_ENCODE_BATCH_BYTES = 8 * 2**20
_READ_BATCH_TOKENS = 2**20

# Per-document overhead, in tokens, used when sizing shards. It bounds the index size for a shard of empty texts.
_DOCUMENT_WEIGHT = 64


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id`` and write shards of about ``shard_tokens`` tokens to ``folder``.

    ``folder`` must be accessible from all executors and must not already contain a manifest. A null or empty
    text is encoded as just ``end_id``. Rows with a null id are dropped. Rows with duplicate ids are all
    written, sorted by text. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    filesystem.make_folder(spark, folder)
    write_partition = partial(
        _write_partition,
        folder=filesystem.full_uri(spark, folder),
        encoder=broadcast_encoder(spark, tokenizer_path),
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    sorted_docs = (
        select_texts_with_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = materialize(map_tasks(sorted_docs, write_partition, _SHARD_SCHEMA))
    running_totals = (
        order_within_groups(shards, ["shard"]).scan(running={"through": "tokens"}).rows
    )
    running_totals.selectExpr(
        *shards.columns, "through - tokens AS start"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``."""
    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )
    repartitioned = manifest.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "shard"
    )
    return map_tasks(
        repartitioned,
        partial(_read_shards, folder=filesystem.full_uri(spark, folder)),
        _DOCUMENT_SCHEMA,
    )


class TokenShard:
    """Random-access reader for the shard at ``uri``, given without a file extension."""

    def __init__(self, uri: str):
        self._store, self._path = FileSystem.from_uri(uri)
        with self._store.open_input_stream(f"{self._path}.idx") as file:
            index = file.read()
        magic, self._id_bytes, self._first_doc_id = _HEADER.unpack_from(index)
        if magic != _MAGIC:
            raise ValueError(f"{uri}.idx is not the index of a token file.")
        self.boundaries, next_offset = EliasFano.parse(index, _HEADER.size)
        self._id_distances, _ = EliasFano.parse(index, next_offset)

    def __len__(self) -> int:
        return len(self._id_distances)

    def doc_ids(self, start: int, end: int) -> np.ndarray:
        """Return the ids of the documents at positions ``[start, end)``."""
        return (
            self._id_distances.take(np.arange(start, end)).astype(np.int64)
            + self._first_doc_id
        )

    def read(self, start: int, end: int) -> Ragged:
        """Read the token ids of the documents at positions ``[start, end)``."""
        offsets = self.boundaries.take(np.arange(start, end + 1)).astype(np.int64)
        token_offset = int(offsets[0])
        num_tokens = int(offsets[-1] - offsets[0])
        with self._store.open_input_file(f"{self._path}.bin") as file:
            data = file.read_at(
                num_tokens * self._id_bytes, token_offset * self._id_bytes
            )
        return Ragged(
            np.frombuffer(data, f"<u{self._id_bytes}", num_tokens),
            offsets - token_offset,
        )

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids for ``doc_id``, or None if it is not in this shard."""
        relative_id = doc_id - self._first_doc_id
        position = bisect_left(self._id_distances, relative_id)
        found = position < len(self) and self._id_distances[position] == relative_id
        return self.read(position, position + 1).values if found else None


def _write_partition(
    batches: Batches,
    folder: str,
    encoder: Callable[[], TextEncoder],
    end_id: int,
    shard_tokens: int,
) -> Iterator[dict]:
    def encode_chunks() -> Iterator[tuple[int, np.ndarray, Ragged]]:
        total_weight = 0
        for batch in iter_chunks(batches, min(_ENCODE_BATCH_BYTES, shard_tokens)):
            token_ids = encoder().encode(batch["text"], end_id)
            yield total_weight // shard_tokens, batch[
                "doc_id"
            ].to_numpy().copy(), token_ids
            total_weight += len(token_ids.values) + _DOCUMENT_WEIGHT * len(token_ids)

    for shard_number, chunks in groupby(encode_chunks(), key=lambda chunk: chunk[0]):
        # The random suffix keeps file names unique across task attempts.
        shard_name = f"part-{TaskContext.get().partitionId():07d}-{shard_number:07d}-{uuid.uuid4().hex[:12]}"
        id_bytes = 2 if max(encoder().highest_id, end_id) < 2**16 else 4
        stats = _write_shard(
            f"{folder}/{shard_name}", (chunk[1:] for chunk in chunks), id_bytes
        )
        yield {
            column: [value] for column, value in {"shard": shard_name, **stats}.items()
        }


def _write_shard(
    uri: str, chunks: Iterable[tuple[np.ndarray, Ragged]], id_bytes: int
) -> dict:
    fs, path = FileSystem.from_uri(uri)
    doc_ids, lengths = [], []
    with fs.open_output_stream(f"{path}.bin") as file:
        for chunk_doc_ids, token_ids in chunks:
            file.write(token_ids.values.astype(f"<u{id_bytes}").tobytes())
            doc_ids.append(chunk_doc_ids)
            lengths.append(token_ids.lengths)
    doc_ids = np.concatenate(doc_ids)
    boundaries = lengths_to_offsets(np.concatenate(lengths))
    with fs.open_output_stream(f"{path}.idx") as file:
        file.write(_HEADER.pack(_MAGIC, id_bytes, doc_ids[0]))
        file.write(EliasFano.encode(boundaries).to_bytes())
        file.write(
            EliasFano.encode((doc_ids - doc_ids[0]).astype(np.uint64)).to_bytes()
        )
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "documents": len(doc_ids),
        "tokens": boundaries[-1],
    }


def _read_shards(batches: Batches, folder: str) -> Iterator[dict]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        shard = TokenShard(f"{folder}/{entry['shard']}")
        token_offsets = shard.boundaries.take(np.arange(len(shard))).astype(np.int64)
        batch_starts = np.flatnonzero(
            run_start_mask(token_offsets // _READ_BATCH_TOKENS)
        )
        for start, end in zip(
            batch_starts, [*batch_starts[1:], len(shard)], strict=True
        ):
            token_ids = shard.read(start, end)
            yield {
                "doc_id": shard.doc_ids(start, end),
                "start": entry["start"] + token_offsets[start:end],
                "n_tokens": token_ids.lengths,
                "token_ids": token_ids.to_binary(ID_TYPE),
            }
