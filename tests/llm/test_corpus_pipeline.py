"""End-to-end pipeline tests on a synthetic corpus with injected defects."""

import pytest

import corpus_pipeline
from kerbline.llm.corpus import read_corpus
from kerbline.sources.inputs import input_path, create_local_dataframe
from kerbline.sources.scratch import materialize
from tests.llm.samples import documents, generate_noisy_text, generate_prose

CLEAN_DOCS = {n: generate_prose(n, 150 + 5 * n) for n in range(200)}
NOISY_DOCS = {200 + n: generate_noisy_text(n) for n in range(40)}
REJECTED_DOCS = {
    300: None,
    301: "",
    302: generate_prose(302, 10),
    303: f"{CLEAN_DOCS[2]} {CLEAN_DOCS[2]}",
}
DUPLICATE_DOCS = {400 + n: CLEAN_DOCS[198] for n in range(5)} | {
    410: CLEAN_DOCS[196] + " kakaka"
}


def write_corpus(spark, data_dir, rows) -> str:
    documents(spark, rows).write.parquet(input_path(str(data_dir), "documents"))
    labels = [(n, int(n in CLEAN_DOCS), 0) for n in [*CLEAN_DOCS, *NOISY_DOCS][::2]]
    schema = dict.fromkeys(("doc_id", "quality", "toxic"), "bigint")
    create_local_dataframe(spark, labels, schema).write.parquet(
        input_path(str(data_dir), "labels")
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    rows = [
        *(CLEAN_DOCS | NOISY_DOCS | REJECTED_DOCS | DUPLICATE_DOCS).items(),
        (7, CLEAN_DOCS[7]),
    ]
    data_dir = write_corpus(spark, tmp_path, rows)
    docs = original = read_corpus(spark, data_dir, "documents")
    expected_by_stage = [
        CLEAN_DOCS | REJECTED_DOCS | DUPLICATE_DOCS,
        CLEAN_DOCS | DUPLICATE_DOCS,
        CLEAN_DOCS,
        CLEAN_DOCS,
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=True
    ):
        assert docs.dtypes == original.dtypes and docs.exceptAll(original).isEmpty()
        docs = materialize(stage(spark, docs, data_dir))
        assert {row.doc_id for row in docs.select("doc_id").collect()} == set(expected)
    assert docs.filter("piece = 0").count() == len(CLEAN_DOCS)


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["empty", "null"])
def test_corpus_without_text_returns_no_sequences(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).collect() == []
    )
