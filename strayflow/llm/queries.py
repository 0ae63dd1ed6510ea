"""Queries that run the corpus operators on the standard tables in a data directory. Each takes ``(spark, data_dir)``.

Where an operator returns full texts or token ids, the query returns digests instead, which are small and easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow import files
from strayflow.llm.bpe import encode_documents, load_tokenizer, tokenizer_file
from strayflow.llm.embedding_dedup import dedup_embeddings
from strayflow.llm.jaccard_join import jaccard_components
from strayflow.llm.language_model import score_corpus
from strayflow.llm.line_dedup import dedup_lines
from strayflow.llm.packing import tokenize_and_split, pack_pieces, pack_wide_pieces
from strayflow.llm.quality_classifier import classify_quality
from strayflow.llm.quality_rules import evaluate_quality
from strayflow.llm.substring_dedup import dedup_passages
from strayflow.llm.warc import read_archives, write_archives
from strayflow.runtime import new_scratch_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, including any extra columns."""
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or outliers for their language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled good, training on the labels from 80% of the corpus."""
    return classify_quality(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual tokenizer, returning token counts and digests."""
    tokenizer = load_tokenizer(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with payload deduplication and read back the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    records = read_archives(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9 and select one representative per cluster."""
    return dedup_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, returning line counts and a digest of the remaining text."""
    deduped = dedup_lines(
        read_corpus_table(spark, data_dir, "documents"), min_chars=40, min_documents=5
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in an earlier document, returning the removed spans and a digest of the remaining text."""
    return dedup_passages(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.size("spans") > 0).alias("has_repeats"),
        F.size("spans").cast("bigint").alias("n_spans"),
        "removed_bytes",
        F.sha2("text", 256).alias("kept_sha256"),
        "spans",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under recurrent and unigram language models trained on 90% of the corpus."""
    return score_corpus(read_corpus_table(spark, data_dir, "documents"), folds=10)


def _pieces_with_checksums(docs: DataFrame) -> DataFrame:
    tokenizer = load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    return tokenize_and_split(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def sequence_pieces(docs: DataFrame) -> DataFrame:
    """Return :func:`sequence_layout` plus each piece's ``ids``. Concatenate in ``offset`` order to build each sequence."""
    return pack_wide_pieces(_pieces_with_checksums(docs), SEQUENCE_TOKENS)


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each piece's position in the packed 1024-token sequences, with a checksum instead of its token ids."""
    return pack_pieces(_pieces_with_checksums(docs).drop("ids"), SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into as few sequences as possible and return the position of each document piece."""
    return sequence_layout(read_corpus_table(spark, data_dir, "documents"))
