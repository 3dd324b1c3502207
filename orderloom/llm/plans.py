"""Prebuilt corpus pipelines over a directory of Parquet tables.

The input tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``toxic``) and ``pages``
(``page_id``, ``url``, ``html``). Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    sha2,
    size,
    transform,
)

from orderloom.llm.exact_dedup import find_exact_duplicates
from orderloom.llm.html_extraction import extract_main_text
from orderloom.llm.near_dedup import find_near_duplicates
from orderloom.llm.packing import pack_by_retrieval
from orderloom.llm.pieces import compile_model, encode_pieces
from orderloom.llm.repetition import evaluate_repetition
from orderloom.llm.secret_scan import PATTERN_KINDS, scan_secrets
from orderloom.llm.token_files import read_token_files, write_token_files
from orderloom.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from orderloom.llm.url_filter import classify_urls
from orderloom.sources.raw_files import read_lines
from orderloom.sources.tables import table_path
from orderloom.workspace import new_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(base_dir, filename)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents, excluding the labels of the 25% holdout set."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs_df, labels_df.where(~_is_held_out()))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into 4096-token sequences and return the pieces with token id checksums."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return _with_checksum(
        pack_by_retrieval(
            docs_df, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID
        )
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return evaluate_repetition(read_corpus_table(spark, data_dir, "documents")).drop(
        "repeated_spans"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the container element it was extracted from."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "container", "by_consensus"
    )


def url_verdicts(spark: SparkSession, data_dir: str, block_list: str) -> DataFrame:
    """Allow or block each page using ``block_list``, a text file or directory of files with one URL per line."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        read_lines(spark, block_list).toDF("url"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a 0.75 similarity threshold."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the labelled examples that support it."""
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return them with token id checksums."""
    output_path = output_dir or new_folder(spark, "tokens")
    docs_df = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs_df, output_path, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID
    )
    return _with_checksum(read_token_files(spark, output_path))


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    transducer = compile_model(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded_df = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), transducer
    )
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(piece_ids)) AS n_tokens", "piece_ids", "round_trip"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalization, and which member is retained."""
    groups_df = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
