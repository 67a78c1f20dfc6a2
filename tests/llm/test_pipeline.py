"""Test the corpus pipeline stages individually and end to end. All PII here is synthetic."""

import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldlake.llm.jobs import (
    SURROGATE_KEY_CONF,
    SURROGATE_KEY_ENV_VAR,
    get_surrogate_key,
)
from fieldlake.sources.scratch import materialize
from tests.helpers import configured, collect_rows
from tests.llm.corpus import (
    make_document_table,
    documents,
    ids_to_bytes,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    write_tables,
)

BENCHMARK_ITEM = generate_text(30, "item")
BENCHMARK = pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]})
CLEAN_DOCS = [
    (n, generate_text(300, n, lang), lang)
    for n, lang in enumerate(["en", "de", "es"] * 4)
]
FLAWED_DOCS = [
    (20, "12345 !!!", "en"),
    (21, "λόγος και μύθος", None),
    (30, CLEAN_DOCS[0][1], "en"),
    (31, f"{CLEAN_DOCS[1][1]} ende", "de"),
    (40, f"{generate_text(50, 40)} {BENCHMARK_ITEM} {generate_text(50, 41)}", "en"),
    (50, f"{generate_text(50, 50)} Dr. Ott has jo@example.org", "en"),
]


@pytest.fixture(autouse=True)
def secret(spark):
    with configured(spark, {SURROGATE_KEY_CONF: "made-up key"}):
        yield


def run_stages(spark, docs, input_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, input_dir))
        yield docs


def test_pipeline_applies_each_stage_and_packs_remaining_documents(spark, tmp_path):
    corpus = make_document_table(CLEAN_DOCS + FLAWED_DOCS)
    input_dir = write_tables(tmp_path, benchmark=BENCHMARK, documents=corpus)
    docs = documents(spark, CLEAN_DOCS + FLAWED_DOCS).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    *stage_outputs, packed = run_stages(spark, docs, input_dir)

    flawed_ids_by_stage = [
        [i for (i,) in collect_rows(df, "doc_id") if i >= 20] for df in stage_outputs
    ]
    assert flawed_ids_by_stage == [[30, 31, 40, 50], [40, 50], [50], [50]]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    *clean_rows, (_, text, _, n_chars) = final_rows = collect_rows(stage_outputs[-1])
    assert clean_rows == collect_rows(docs.filter("doc_id < 20"))
    assert "jo@example.org" not in text and "Ott " not in text and n_chars == len(text)

    expected = [
        (row[0], zlib.crc32(ids_to_bytes(reference_token_ids(row[1]))))
        for row in final_rows
    ]
    assert collect_rows(packed, "doc_id", "ids_crc32") == expected
    assert collect_rows(corpus_pipeline.run(spark, input_dir)) == collect_rows(packed)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_stage_preserves_schema_and_clean_rows_on_edge_case_input(
    spark, tmp_path, name
):
    output_columns = ("score", "spans", "matches", "n_replaced", "fingerprint")
    docs = add_conflicting_columns(
        documents(spark, CLEAN_DOCS + FLAWED_DOCS + make_edge_case_rows()),
        *output_columns,
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result = materialize(
        stage(spark, docs, write_tables(tmp_path, benchmark=BENCHMARK))
    )
    assert result.dtypes == docs.dtypes
    assert collect_rows(result.filter("doc_id < 20")) == collect_rows(
        docs.filter("doc_id < 20")
    )


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, benchmark=BENCHMARK[:0], documents=make_document_table([])
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []


def test_missing_secret_falls_back_to_random_session_key(spark, monkeypatch):
    monkeypatch.setenv(SURROGATE_KEY_ENV_VAR, "")
    keys = []
    for _ in range(2):
        with configured(spark, {SURROGATE_KEY_CONF: ""}):
            keys += [get_surrogate_key(spark), get_surrogate_key(spark)]
    assert keys[0] == keys[1] != keys[2] and len(keys[0]) >= 32


def test_packing_stage_preserves_token_count_on_edge_case_input(spark):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "ids", "length", "offset"
    )
    chunks = corpus_pipeline.pack_sequences(spark, docs, "")
    expected = sum(len(reference_token_ids(text)) for _, text in make_edge_case_rows())
    assert chunks.agg(F.sum("length")).first()[0] == expected


def test_language_stage_fills_null_labels_and_handles_missing_lang_column(spark):
    docs = documents(
        spark, [*CLEAN_DOCS, (20, generate_text(80, 20, "de")), (21, "12345 !!!")]
    )
    result = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert collect_rows(result.filter("doc_id >= 20"), "doc_id", "lang") == [(20, "de")]
    unlabelled = corpus_pipeline.keep_known_languages(spark, docs.drop("lang"), "")
    assert collect_rows(unlabelled) == collect_rows(
        docs.drop("lang").filter("doc_id != 21")
    )
