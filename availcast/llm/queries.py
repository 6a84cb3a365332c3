"""Entry points that run each corpus operator on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.llm.byte_bpe import encode_documents
from availcast.llm.chats import format_chats
from availcast.llm.chunk_cache import TOKEN_ID_DTYPE
from availcast.llm.jaccard import jaccard_join
from availcast.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from availcast.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from availcast.llm.repetition import apply_quality_rules
from availcast.llm.token_files import (
    read_token_files,
    with_corpus_start,
    write_token_files,
)
from availcast.llm.token_ledger import TokenLedger, count_tokens
from availcast.llm.tokenization import Tokenizer, vocabulary_path
from availcast.llm.vector_dedup import deduplicate_vectors
from availcast.session import resolve_output_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_table(spark, input_dir, "documents"))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether it is in the holdout set."""
    docs = read_table(spark, input_dir, "documents")
    model = train_quality_classifier(docs, read_table(spark, input_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the classifier on 75% of the labels, holding out the rest for evaluation.

    The metadata features are the text's log2 size bucket and an ASCII-only flag. Language and
    source are deliberately excluded so that no document is rejected based on its origin.
    """
    text = F.coalesce("text", F.lit(""))
    n_bytes = F.octet_length(text)
    metadata_features = [F.floor(F.log2(n_bytes + 1)), n_bytes == F.length(text)]
    return fit_quality_model(docs, labels.filter(~_is_held_out()), metadata_features)


def repetition_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and its quality filter result."""
    docs = read_table(spark, input_dir, "documents")
    return apply_quality_rules(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "longest_repeat",
        "covered_fraction",
    )


def byte_bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's multilingual BPE token count and its id and decoded-byte digests."""
    docs = read_table(spark, input_dir, "documents")
    encoded = encode_documents(
        docs, vocabulary_path("byte_bpe_multi_50k.tiktoken"), decode=True
    )
    return encoded.select(
        "doc_id",
        (F.length("token_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the position of each document or document piece in packed 2,048-token sequences."""
    return build_packing_manifest(read_table(spark, input_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents, shuffling only a checksum of each piece's token ids."""
    return pack_pieces(_replace_ids_with_checksum(_tokenise_into_pieces(docs)))


def training_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the packed sequences with their token ids and source pieces."""
    return assemble_sequences(
        pack_pieces(_tokenise_into_pieces(read_table(spark, input_dir, "documents")))
    )


def near_duplicate_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster and link count."""
    return deduplicate_vectors(read_table(spark, input_dir, "embeddings"))


def chat_transcripts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format the most complete version of each conversation as training text with answer spans."""
    chats = format_chats(read_table(spark, input_dir, "conversations"))
    spans = F.transform(
        "answer_spans", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return chats.withColumn("answer_spans", F.array_join(spans, ","))


def token_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of documents into the token ledger and return the updated totals.

    The input directory is used as the batch id, so reruns are idempotent.
    """
    ledger = TokenLedger(spark, f"{resolve_output_dir(spark, output_dir)}/token_ledger")
    ledger.commit(
        input_dir, document_token_counts(read_table(spark, input_dir, "documents"))
    )
    return ledger.totals()


def document_token_counts(docs: DataFrame) -> DataFrame:
    return count_tokens(
        docs, Tokenizer(docs.sparkSession, vocabulary_path("byte_bpe_50k.json"))
    )


def token_file_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the corpus as binary token files, then read them back to build a document manifest."""
    folder = f"{resolve_output_dir(spark, output_dir)}/tokens"
    tokenizer = Tokenizer(spark, vocabulary_path("byte_bpe_50k.json"), end_id=2)
    write_token_files(read_table(spark, input_dir, "documents"), tokenizer, folder)
    stored_docs = _replace_ids_with_checksum(read_token_files(spark, folder))
    return with_corpus_start(stored_docs, folder).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def _tokenise_into_pieces(docs: DataFrame) -> DataFrame:
    tokenizer = Tokenizer(
        docs.sparkSession, vocabulary_path("word_bpe_49k.json"), end_id=0
    )
    return split_into_pieces(docs, tokenizer)


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _replace_ids_with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
