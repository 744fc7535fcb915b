"""Allow or block URLs using rules, falling back to a character-level language model.

URLs labelled by the rules train two Markov models, one for accepted URLs and one for rejected URLs.
Each interpolates contexts of zero to three characters with Witten-Bell smoothing, which weights a
context by the data supporting it. A URL's score is its log-likelihood ratio per character. The
implementation uses only DataFrame expressions.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    struct,
    translate,
    try_divide,
    when,
)

from kerbline.llm.calibration import find_best_threshold, is_held_out
from kerbline.sources.scratch import materialize

# The alphabet has 39 symbols: 26 letters, ten punctuation marks, and one each for digits, other
# characters and boundaries. A context length of three gives at most 39 ** 4 = 2.3 million n-grams.
_CONTEXT_LENGTH = 3
_OTHER_CHARACTER = "[^a-z0./?=&%#:_-]"
_BOUNDARY_SYMBOL = "^"

# Log ratios are summed as fixed-point integers so that summation order cannot change a verdict.
_UNITS_PER_NAT = 1_000_000


class UrlRule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a lower-case host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each page.

    The longest matching rule wins, with ties going to the first. Unmatched URLs are allowed if
    their score reaches the threshold that minimises errors on a 20% holdout of the rule-labelled
    URLs. If the holdout is missing either class, all unmatched URLs are allowed.

    A null URL, or one without ``://``, has an empty host and path and is scored as an empty URL.
    Each input row produces one output row, even with a null or duplicate ``page_id``. Other columns
    are ignored.
    """
    urls = apply_rules(pages, rules).withColumn("number", monotonically_increasing_id())
    urls = materialize(urls.withColumn("good", col("verdict") == "allow"))
    is_labelled = isnotnull("good")
    in_holdout = is_held_out("address")
    counts = count_ngrams(urls.filter(is_labelled & ~in_holdout))
    scored = materialize(score_urls(urls, counts, "number"))
    meets_threshold = col("score") >= find_best_threshold(
        scored.filter(is_labelled & in_holdout)
    )
    verdict = coalesce("verdict", when(meets_threshold, "allow").otherwise("block"))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "score"
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse each URL and apply the longest matching rule.

    Returns ``page_id``, ``address`` (the URL after ``://``), ``host``, ``path``, ``rule`` and
    ``verdict``. The last two are null if no rule matches. Only ASCII letters in the host are
    lower-cased.
    """
    address = coalesce(regexp_extract("url", "(?s)://(.*)", 1), lit(""))
    parsed = pages.select("page_id", address.alias("address")).withColumns(
        {
            "host": _lower_ascii(regexp_extract("address", "^[^/?#]*", 0)),
            "path": regexp_extract("address", "^[^/?#]*([^?#]*)", 1),
        }
    )
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{host}")
            & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    longest_match = coalesce(
        *matches, lit(None).cast("struct<rule string, verdict string>")
    )
    return parsed.withColumn("longest", longest_match).select(
        *parsed.columns, "longest.*"
    )


def count_ngrams(examples: DataFrame) -> DataFrame:
    """Build a persistable count table for both models from URLs with ``address`` and ``good``.

    Each row counts one ``gram`` of one to four symbols in ``accepted`` and ``rejected`` URLs.
    """
    highest_order = (
        examples.select("good", _address_ngrams()).groupBy("gram", "good").count()
    )
    all_orders = highest_order.withColumn("gram", explode(_suffixes(col("gram"))))
    return all_orders.groupBy("gram").agg(
        expr("sum(IF(good, count, 0)) AS accepted"),
        expr("sum(IF(good, 0, count)) AS rejected"),
    )


def score_urls(urls: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Add ``score`` to rows with an ``address`` and a unique ``key``; positive favours acceptance.

    The log ratio is computed once per distinct n-gram. The alphabet bounds the size of that table,
    so it is broadcast and each URL's n-grams are summed map-side.
    """
    ratios = _log_ratios(urls.select(_address_ngrams()).distinct(), materialize(counts))
    ngrams = urls.select(key, _address_ngrams()).join(
        broadcast(materialize(ratios)), "gram"
    )
    score = F.sum("log_ratio") / count("*") / _UNITS_PER_NAT
    return urls.join(ngrams.groupBy(key).agg(score.alias("score")), key)


def _log_ratios(ngrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the two models' log probability ratio for the last symbol of each ``gram``."""
    models = ("accepted", "rejected")
    context = expr("left(suffix, length(suffix) - 1)")
    counts = counts.withColumnRenamed("gram", "suffix")
    contexts = counts.groupBy(context.alias("context")).agg(
        *[F.sum(model).alias(f"{model}_total") for model in models],
        *[count_if(col(model) > 0).alias(f"{model}_kinds") for model in models],
    )
    orders = (
        ngrams.withColumn("suffix", explode(_suffixes(col("gram"))))
        .withColumn("context", context)
        .join(counts, "suffix", "left")
        .join(broadcast(contexts), "context", "left")
        .fillna(0)
    )
    stats = struct(
        F.length("suffix"), *orders.drop("gram", "suffix", "context").columns
    )
    ngram_stats = orders.groupBy("gram").agg(
        sort_array(collect_list(stats)).alias("orders")
    )
    log_ratio = log(
        _witten_bell_probability("accepted") / _witten_bell_probability("rejected")
    )
    scaled_ratio = F.round(log_ratio * _UNITS_PER_NAT).cast("bigint")
    return ngram_stats.select("gram", scaled_ratio.alias("log_ratio"))


def _witten_bell_probability(model: str) -> Column:
    """Interpolate probabilities by increasing order, starting from the uniform distribution.

    Each context weights the lower-order estimate by its number of distinct following symbols.
    """

    def interpolate(backoff: Column, order: Column) -> Column:
        total = order[f"{model}_total"]
        n_types = order[f"{model}_kinds"]
        return coalesce(
            try_divide(order[model] + n_types * backoff, total + n_types), backoff
        )

    return aggregate("orders", lit(1 / 39), interpolate)


def _address_ngrams() -> Column:
    """Explode ``address`` into a ``gram`` ending at each symbol, including the end boundary."""
    normalised = translate(_lower_ascii(col("address")), string.digits, "0" * 10)
    symbols = regexp_replace(normalised, _OTHER_CHARACTER, "*")
    padded = concat(
        lit(_BOUNDARY_SYMBOL * _CONTEXT_LENGTH), symbols, lit(_BOUNDARY_SYMBOL)
    )
    ngram_pattern = lit(f"(?=({'.' * (_CONTEXT_LENGTH + 1)}))")
    return explode(regexp_extract_all(padded, ngram_pattern)).alias("gram")


def _suffixes(ngram: Column) -> Column:
    return array(
        *[right(ngram, lit(length)) for length in range(1, _CONTEXT_LENGTH + 2)]
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
