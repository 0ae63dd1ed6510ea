"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last preserves its input columns. Null and empty texts fail the quality filter; when a later stage is run standalone,
they pass through unchanged and are packed as a single end token. The near-duplicate stage keeps one copy of duplicate
rows. Null ids sort last when choosing which document to keep, extra columns are passed through regardless of name, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow.llm.jaccard_join import drop_near_duplicates
from strayflow.llm.line_dedup import drop_repeated_lines
from strayflow.llm.quality_rules import drop_low_quality
from strayflow.llm.queries import read_corpus_table, sequence_pieces
from strayflow.llm.substring_dedup import drop_repeated_passages
from strayflow.runtime import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of 40 or more characters found in at least five documents, keeping each in one document."""
    return drop_repeated_lines(docs, min_chars=40, min_documents=5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove paragraphs and passages of 50 or more words that appear in an earlier document."""
    return drop_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's token ids and position in a packed 1024-token sequence."""
    return sequence_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as retain:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return retain(final_stage(spark, docs, sf_dir))
