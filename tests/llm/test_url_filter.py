"""Tests for URL rules and character n-gram models. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from kerbline.llm.queries import URL_RULES, url_verdicts
from kerbline.llm.url_filter import UrlRule, count_ngrams, classify_urls, score_urls
from kerbline.sources.inputs import create_local_dataframe
from tests.comparison import sort_rows, collect_sorted
from tests.llm.samples import (
    get_executed_plan,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, {"page_id": "bigint", "url": "string"})
    )


def extract_ngrams(url: str) -> list[str]:
    normalised = re.sub("[^a-zA-Z0./?=&%#:_-]", "*", re.sub("[0-9]", "0", url)).lower()
    return [f"^^^{normalised}^"[i : i + 4] for i in range(len(normalised) + 1)]


def mean_log_likelihood(url: str, training_urls: list[str]) -> float:
    counts_by_context = defaultdict(Counter)
    for ngram in (
        ngram
        for training_url in training_urls
        for ngram in extract_ngrams(training_url)
    ):
        for start in range(4):
            counts_by_context[ngram[start:3]][ngram[3]] += 1
    total = 0.0
    for ngram in extract_ngrams(url):
        probability = 1 / 39
        for counts in filter(
            None, (counts_by_context[ngram[start:3]] for start in (3, 2, 1, 0))
        ):
            probability = (counts[ngram[3]] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / len(extract_ngrams(url))


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "http://a.Example.NET/en/1?q=/de/#x",
            "a.example.net",
            "/en/1",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("x://net/", "net", "/", "net/"),
        ("http://a.net", "a.net", "", None),
        ("http://a.net?x=/y", "a.net", "", None),
        ("http://a.net:80/", "a.net:80", "/", None),
        ("http://internet/", "internet", "/", None),
        ("http://notexample.com/de/", "notexample.com", "/de/", None),
        (
            "http://www.example.com/de/a\nb",
            "www.example.com",
            "/de/a\nb",
            "example.com/de/",
        ),
        ("://É.org/fr/http://b.net/", "É.org", "/fr/http://b.net/", "org/fr/"),
        ("http://a.org/" + "x" * 100_000, "a.org", "/" + "x" * 100_000, None),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    classified_df = classify_urls(
        pages(spark, [(page_id, case[0]) for page_id, case in rows]), URL_RULES
    )
    actual = classified_df.collect()
    assert sort_rows(row[:4] for row in actual) == sort_rows(
        (n, *case[1:]) for n, case in rows
    )
    verdicts_by_rule = {rule.host + rule.path: [rule.verdict] for rule in URL_RULES}
    assert all(
        row.verdict in verdicts_by_rule.get(row.rule, ["allow", "block"])
        for row in actual
    )


def test_scores_match_witten_bell_reference(spark):
    accepted = ["news.org/2021/story", "news.org/a", "b.org/a"]
    rejected = ["win-big.biz/?id=77"]
    labelled = [(a, True) for a in accepted] + [(a, False) for a in rejected]
    ngram_counts = count_ngrams(
        create_local_dataframe(
            spark, labelled, {"address": "string", "good": "boolean"}
        )
    )
    addresses = ["", "NEWS.org/1999", "win.biz/?id=1", "ü^*~", *accepted]
    urls_df = create_local_dataframe(spark, zip(addresses), {"address": "string"})
    scored_df = score_urls(urls_df, ngram_counts, "address")
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(scored_df))
    assert dict(scored_df.collect()) == pytest.approx(
        {
            a: mean_log_likelihood(a, accepted) - mean_log_likelihood(a, rejected)
            for a in addresses
        },
        abs=1e-5,
    )


def test_unlisted_hosts_fall_back_to_ngram_model(spark):
    rng, urls = random.Random(0), []
    for n in range(600):
        tld = "test" if n >= 400 else "good" if n % 2 else "bad"
        domain, *slug_words = generate_prose(n, 4).replace(".", "").split()
        spam_url = f"win{rng.randrange(999)}-casino.{tld}/?id={rng.getrandbits(40):x}"
        urls.append(
            (
                n,
                "http://"
                + (f"{domain}.{tld}/{'-'.join(slug_words)}" if n % 2 else spam_url),
            )
        )
    rules = [UrlRule("allow", "good", "/"), UrlRule("block", "bad", "/")]
    unmatched_df = classify_urls(pages(spark, urls), rules).where("rule IS NULL")
    expected = [(n, "allow" if n % 2 else "block") for n in range(400, 600)]
    assert collect_sorted(unmatched_df.select("page_id", "verdict")) == expected


def test_defaults_to_allow_without_training_examples(spark):
    assert (
        classify_urls(pages(spark, [(1, "http://a.test/")]), []).first().verdict
        == "allow"
    )
    assert classify_urls(pages(spark, []), URL_RULES).collect() == []


def test_classifies_all_sample_pages(spark, sample_dir):
    actual = url_verdicts(spark, sample_dir).collect()
    urls = dict(read_table_rows(sample_dir, "pages", "page_id", "url"))
    assert sorted(row.page_id for row in actual) == sorted(urls)
    assert all(f"://{row.host}{row.path}" in urls[row.page_id] for row in actual)
    assert {row.verdict for row in actual if row.rule is None} == {"allow", "block"}
