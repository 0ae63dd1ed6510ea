import zlib

import numpy as np
import pytest

import corpus_pipeline
from strayflow.llm.bpe import load_tokenizer, tokenizer_file
from strayflow.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
from strayflow.runtime import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    row_multiset,
    make_corpus,
    replace_words,
    random_text,
)

FOOTER = random_text("footer", 12)
PASSAGE = random_text("passage", 90)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {n: random_text(n, 150, 50) for n in range(50)}
    # Synthetic data quality issues: markup, a shared footer, exact and near duplicates, and a repeated passage.
    dirty = {
        100: random_text(100, 90).replace(" ", "$$$ "),
        101: clean[0],
        102: f"{replace_words(clean[0], 20)}\n{FOOTER}",
    }
    dirty |= {n: f"{random_text(n, 90)}\n{FOOTER}" for n in range(110, 114)}
    dirty |= {
        n: f"{random_text(n, 200)} {PASSAGE} {random_text(n + 10, 200)}"
        for n in (120, 121)
    }
    docs = make_corpus(spark, [*clean.items(), *dirty.items(), *EDGE_CASE_ROWS])

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes and set(
            row_multiset(docs, *CONFLICTING_COLUMNS)
        ) == {CONFLICTING_COLUMNS}
        assert docs.filter("n_chars != length(text)").isEmpty()
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
        assert clean.items() <= stage_outputs[-1].items()

    filtered, after_line_dedup, after_doc_dedup, after_passage_dedup = stage_outputs
    assert filtered.keys() == {*clean, *dirty, 9007, 9009, 9010, None, -(2**63)} - {100}
    assert [n for n, text in after_line_dedup.items() if FOOTER in text] == [113]
    assert after_line_dedup.keys() - after_doc_dedup.keys() == {101, 102}
    assert [
        n for n, text in after_passage_dedup.items() if PASSAGE[150:-150] in text
    ] == [120]
    first_chunks = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).filter(
        "piece = 0"
    )
    assert (
        row_multiset(first_chunks, "doc_id") == row_multiset(docs, "doc_id")
        and row_multiset(docs, "doc_id")[9009,] == 1
    )


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.remove_boilerplate, corpus_pipeline.remove_repeated_passages],
)
def test_text_rewriting_stages_leave_edge_case_rows_unchanged(spark, tmp_path, stage):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    assert row_multiset(stage(spark, docs, str(tmp_path))) == row_multiset(docs)


def test_sequences_and_cleaned_texts_can_be_reconstructed_from_output(spark, tmp_path):
    clean = {n: random_text(n, 400, 50) for n in range(8)}
    docs = make_corpus(spark, [(n, f"{text}\n{FOOTER}") for n, text in clean.items()])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()

    sequences, documents = {}, {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequence = sequences.setdefault(chunk.sequence_id, [])
        assert (chunk.offset, chunk.ids_crc32) == (len(sequence), zlib.crc32(chunk.ids))
        sequence += np.frombuffer(chunk.ids, "<u4").tolist()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        documents.setdefault(chunk.doc_id, []).extend(
            sequences[chunk.sequence_id][chunk.offset :][: chunk.length]
        )

    tokenizer = load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    assert max(map(len, sequences.values())) == SEQUENCE_TOKENS
    assert {ids[-1] for ids in documents.values()} == {END_OF_DOCUMENT_ID}
    assert {n: tokenizer.decode(ids[:-1]) for n, ids in documents.items()} == clean | {
        7: f"{clean[7]}\n{FOOTER}"
    }


def test_handles_empty_corpus(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed.collect() == []
