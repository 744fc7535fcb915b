"""Tests for the n-gram ratio, quality rules and importance resampling."""

import math
import re
import string
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, desc

from kerbline.llm.balanced import salted_left_join, with_global_rank
from kerbline.llm.calibration import find_best_threshold
from kerbline.llm.corpus import semi_join_documents, build_quality_examples, read_corpus
from kerbline.llm.ngram_ratio import fit_ratio, hash_ngrams
from kerbline.llm.quality_rules import evaluate_documents, filter_by_quality
from kerbline.llm.queries import BASE_COUNTS_SQL, quality_sample, quality_verdicts
from kerbline.llm.resampling import gumbel_top_k, filter_resampled, resample_documents
from kerbline.sources.inputs import create_local_dataframe
from kerbline.sources.scratch import materialize
from tests.comparison import sort_rows, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_noisy_text,
    make_edge_case_documents,
    get_executed_plan,
    generate_prose,
    read_table_rows,
)

CLEAN_DOCS = [(100 + n, generate_prose(n)) for n in range(240)]
NOISY_DOCS = [(400 + n, generate_noisy_text(n)) for n in range(45)]


def examples(spark, good=CLEAN_DOCS[::2], bad=NOISY_DOCS[::2]):
    rows = [(doc_id, True) for doc_id, _ in good] + [
        (doc_id, False) for doc_id, _ in bad
    ]
    return create_local_dataframe(spark, rows, {"doc_id": "bigint", "good": "boolean"})


def reference_base_counts(rows) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.register(
            "documents", pa.table(list(map(list, zip(*rows))), ["doc_id", "text"])
        )
        return sort_rows(conn.sql(BASE_COUNTS_SQL).fetchall())


def test_ngram_hashes_are_consistent_and_collision_free():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_prose(1),
        generate_noisy_text(1),
        generate_noisy_text(3),
        "ab ba",
        "ba ab",
    ]
    punctuation = re.escape(string.punctuation)
    tokenized = [
        re.findall(rf"[{punctuation}]+|[^{punctuation}\x20\x09-\x0D]+", text)
        for text in texts
    ]
    expected = [(n, token) for n, tokens in enumerate(tokenized) for token in tokens]
    expected += [
        (n, bigram)
        for n, tokens in enumerate(tokenized)
        for bigram in zip(tokens, tokens[1:])
    ]
    row_indices, hashes = hash_ngrams(pa.array(texts), 62)
    expected_indices, ngrams = zip(*expected)
    assert tuple(row_indices) == expected_indices
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_fit_ratio_counts_each_document_once(spark):
    rows = make_edge_case_documents() + CLEAN_DOCS[:20]
    trusted_ids = create_local_dataframe(
        spark, [(100,), (100,), (101,), (999,), (None,)], {"doc_id": "bigint"}
    )
    ratio = fit_ratio(
        documents(spark, rows), trusted_ids, bucket_bits=8, pseudo_count=2
    )
    raw, target = (
        np.bincount(
            hash_ngrams(pa.array([text or "" for _, text in subset]), 8)[1],
            minlength=256,
        )
        for subset in (rows, CLEAN_DOCS[:2])
    )
    assert np.allclose(
        np.exp(ratio.log_ratio), (target + 2) / (raw * target.sum() / raw.sum() + 2)
    )


def test_edge_case_counts_match_sql(spark):
    eight_gram = "a b c d e f g h"
    rows = make_edge_case_documents() + [
        (20, f"{eight_gram} x {eight_gram}"),
        (21, "z " * 9),
        (22, "z " * 8),
    ]
    rows += [
        (23 + n, f"{eight_gram} i " * 2 + " ".join(map(str, range(41 + n))))
        for n in range(2)
    ]
    docs = documents(spark, rows)
    evaluated = evaluate_documents(docs, fit_ratio(docs, examples(spark, [], [])))
    assert collect_sorted(evaluated.drop("kept", "score")) == reference_base_counts(
        rows
    )
    assert evaluated.filter("kept = base_failed OR score != 0").isEmpty()
    assert collect_sorted(
        evaluated.filter("doc_id >= 23 AND kept").select("doc_id")
    ) == [(24,)]


def test_sample_counts_match_sql(spark, sample_dir):
    expected = reference_base_counts(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted(quality_verdicts(spark, sample_dir).drop("kept", "score"))
        == expected
    )


@pytest.mark.parametrize(
    "rows", [CLEAN_DOCS + NOISY_DOCS, CLEAN_DOCS], ids=["with junk", "clean"]
)
def test_both_filters_keep_exactly_the_clean_rows(spark, rows):
    docs = documents(spark, rows)
    expected = collect_sorted(documents(spark, CLEAN_DOCS))
    assert (
        collect_sorted(
            filter_by_quality(docs, fit_ratio(docs, examples(spark, bad=[])))
        )
        == expected
    )
    assert collect_sorted(filter_resampled(docs, examples(spark))) == expected


def test_classifies_holdout_documents_accurately(spark, large_dir):
    docs = read_corpus(spark, large_dir, "documents")
    labelled = build_quality_examples(read_corpus(spark, large_dir, "labels"))
    train = labelled.filter("doc_id % 2 = 0")
    holdout = labelled.filter("doc_id % 2 = 1")
    rule_results = evaluate_documents(docs, fit_ratio(docs, train.filter("good")))
    assert (
        "Exchange" not in get_executed_plan(rule_results)
        and get_executed_plan(rule_results).count("EvalPython") == 1
    )
    for evaluated in (rule_results, resample_documents(docs, train)):
        keep_rates_df = (
            evaluated.join(holdout, "doc_id")
            .groupBy("good")
            .agg(avg(col("kept").cast("int")))
        )
        keep_rates = dict(keep_rates_df.collect())
        assert keep_rates[True] > 0.97 and keep_rates[False] < 0.1


def test_resampling_edge_cases_returns_exact_size_regardless_of_partitioning(spark):
    rows = make_edge_case_documents() + CLEAN_DOCS + [(900, CLEAN_DOCS[0][1])] * 120
    docs = documents(spark, rows)
    multi_partition = resample_documents(docs, examples(spark), size=77)
    single_partition = resample_documents(docs.coalesce(1), examples(spark), size=77)
    actual = multi_partition.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert sorted(row.rank for row in actual if row.kept) == list(range(1, 78))
    assert {row.log_weight for row in actual if row.doc_id in (0, 1)} == {0.0}
    assert sort_rows(actual) == collect_sorted(single_partition)


@pytest.mark.parametrize("size", [0, 77, 10_000])
def test_selects_sampled_rows_without_shuffle(spark, size):
    docs = materialize(
        documents(spark, make_edge_case_documents() + CLEAN_DOCS + NOISY_DOCS)
    )
    sampled = resample_documents(docs, examples(spark), size, seed=3).filter("kept")
    filtered = filter_resampled(docs, examples(spark), size, seed=3)
    assert (
        "Exchange" not in get_executed_plan(filtered)
        and get_executed_plan(filtered).count("EvalPython") <= 1
    )
    assert collect_sorted(filtered) == collect_sorted(
        semi_join_documents(docs, sampled)
    )


def test_sampling_is_proportional_to_weights(spark):
    weighted = spark.range(60_000).selectExpr(
        "id AS doc_id", "0L AS text_hash", "ln(1 + id % 3) AS log_weight"
    )
    counts = Counter(
        row.doc_id % 3 for row in gumbel_top_k(weighted, 1800).filter("kept").collect()
    )
    assert [counts[n] for n in range(3)] == pytest.approx([300, 600, 900], abs=60)


def test_ranks_every_sample_document(spark, sample_dir):
    ranks = collect_sorted(quality_sample(spark, sample_dir).select("rank"))
    assert ranks == [
        (n + 1,) for n in range(len(read_table_rows(sample_dir, "documents", "doc_id")))
    ]


def test_empty_input_returns_no_results(spark):
    docs = documents(spark, [])
    assert evaluate_documents(docs, fit_ratio(docs, examples(spark))).collect() == []
    assert resample_documents(docs, examples(spark)).collect() == []


def test_examples_exclude_toxic_positives_and_null_ids_or_quality(spark):
    rows = [(1, 1, 0), (2, 1, None), (3, 1, 1), (4, 0, 1), (5, None, 0), (None, 1, 0)]
    labels = create_local_dataframe(
        spark, rows, dict.fromkeys(("doc_id", "quality", "toxic"), "bigint")
    )
    assert collect_sorted(build_quality_examples(labels)) == [
        (1, True),
        (2, True),
        (4, False),
    ]


@pytest.mark.parametrize(
    ("good", "bad", "good_weight", "cut"),
    [
        ([1.0, 2.0], [-3.0, -1.0], 1, 0.0),
        ([-4.0, 1.0, 2.0], [-3.0, -1.0], 1, 0.0),
        ([-4.0, 1.0, 2.0], [-6.0, -3.0, -1.0], 3, -5.0),
        ([1.0, 2.0], [], 1, -math.inf),
        ([], [1.0, 2.0], 1, -math.inf),
    ],
)
def test_best_threshold_minimizes_weighted_errors(spark, good, bad, good_weight, cut):
    rows = [(score, True) for score in good] + [(score, False) for score in bad]
    scored = create_local_dataframe(spark, rows, {"score": "double", "good": "boolean"})
    assert find_best_threshold(scored, good_weight) == pytest.approx(cut, abs=0.01)


def test_global_rank_and_salted_join_handle_skewed_key(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    ranked = with_global_rank(skewed, "key", desc("id")).orderBy("rank").collect()
    assert [row.rank for row in ranked] == list(range(1, 3001))
    assert ranked == sorted(ranked, key=lambda row: (row.key, -row.id))
    lookup = spark.range(2000).selectExpr("id AS key", "-id AS value")
    actual = salted_left_join(skewed, lookup, "key", ["id"])
    assert collect_sorted(actual) == collect_sorted(skewed.join(lookup, "key", "left"))
