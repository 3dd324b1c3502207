"""SentencePiece encoding and decoding of a corpus. The model is compiled once, and no shuffle is required."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from orderloom.llm.piece_model import PieceModel
from orderloom.llm.ragged import Ragged
from orderloom.llm.tasks import map_chunks, select_texts
from orderloom.llm.transducer import PieceTransducer

_ENCODE_BATCH_BYTES = 4 * 2**20


def compile_model(model_path: str) -> PieceTransducer:
    """Compile a model file into a transducer for broadcasting. It uses a few hundred bytes per piece."""
    return PieceTransducer(PieceModel.parse(Path(model_path).read_bytes()))


def encode_pieces(docs_df: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``piece_ids`` and a ``round_trip`` flag.

    ``round_trip`` is true if the ids decode to the original text. This holds unless the model's normalizer
    changes the text, a character is out of vocabulary and the model has no byte fallback, or the text
    contains U+2581, which SentencePiece treats as a space.

    Null or empty text produces no pieces. Ties between shortest paths are broken by the longer last piece.
    Rows with null or duplicate ids are encoded normally. Empty input gives empty output.
    """
    transducer_bc = docs_df.sparkSession.sparkContext.broadcast(transducer)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        piece_ids = transducer_bc.value.encode(batch["text"])
        round_trip = pc.equal(transducer_bc.value.decode(piece_ids), batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "piece_ids": piece_ids.to_lists(),
            "round_trip": round_trip,
        }

    schema = "doc_id bigint, piece_ids array<int>, round_trip boolean"
    return map_chunks(select_texts(docs_df), encode_batch, schema, _ENCODE_BATCH_BYTES)


def decode_pieces(encoded_df: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    Null piece ids are skipped, and a null or empty array decodes to an empty string. An id outside the
    vocabulary indicates a model mismatch and fails the job.
    """
    transducer_bc = encoded_df.sparkSession.sparkContext.broadcast(transducer)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "text": transducer_bc.value.decode(Ragged.of_arrow(batch["piece_ids"])),
        }

    piece_ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), array_compact("piece_ids").alias("piece_ids")
    )
    return map_chunks(piece_ids_df, decode_batch, "doc_id bigint, text string")
