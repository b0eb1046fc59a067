"""Per-stage and end-to-end tests for the corpus pipeline."""

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from carelake.llm.tokenizer import TOKEN_DTYPE
from carelake.storage.scratch import materialize
from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_rows, table


def test_applies_each_stage_and_retains_clean_documents(
    spark, sample_dir, sample_documents, library
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    good_ids, bad_ids = (
        {row["doc_id"] for row in labels if row["quality"] == label} for label in (1, 0)
    )
    english_texts = [
        d["text"]
        for d in sample_documents
        if d["doc_id"] in good_ids and d["lang"] == "en"
    ]
    # The email address is synthetic.
    long_text = "\n".join(english_texts[:60]) + " ann.1@mail.example.com"
    extra_rows = [
        (5000, long_text),
        (5000, long_text),
        (5001, f"{long_text} again"),
        *edge_case_rows(6000),
    ]
    rows = [tuple(row.values()) for row in sample_documents] + extra_rows
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    docs, stage_outputs = table(spark, rows, dict(zip(schema.names, schema.types))), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir), name)
        assert docs.columns == schema.names + CONFLICTING_COLUMNS.split()
        stage_outputs[name] = {row.doc_id: row for row in docs.collect()}
    language_filtered, quality_filtered, deduplicated, redacted = stage_outputs.values()

    assert language_filtered.keys() >= good_ids and not language_filtered.keys() & {
        6000,
        6001,
        6002,
        6004,
    }
    assert (
        len(good_ids - quality_filtered.keys()) <= 2
        and len(bad_ids & quality_filtered.keys()) <= 2
    )
    assert 5001 in quality_filtered and 5001 not in deduplicated
    assert (
        len({row.text for row in deduplicated.values()})
        == docs.count()
        == len(redacted)
    )
    assert "ann.1@" in deduplicated[5000].text and "ann.1@" not in redacted[5000].text
    assert all(row.n_chars == len(row.text) for row in redacted.values())

    tokens_by_doc = {doc_id: [] for doc_id in redacted}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, TOKEN_DTYPE).tolist()
    assert tokens_by_doc == {
        doc_id: [*library.encode(row.text).ids, 1] for doc_id, row in redacted.items()
    }


def test_empty_tables_pass_through_all_stages(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        schema = pq.read_schema(f"{sample_dir}/{name}")
        pq.write_table(schema.empty_table(), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
