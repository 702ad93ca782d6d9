"""URL classification tests. All URLs are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from tacholab.llm.queries import URL_RULES, url_filter
from tacholab.llm.starter_urls import (
    BLOCKED_TOPICS,
    ALLOWED_TOPICS,
    generate_starter_urls,
)
from tacholab.llm.urls import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from tacholab.sources.tables import table_path
from tests.llm.corpus import to_sorted_tuples

CASES = [
    (
        "https://WWW.Example.NET/en/a?b=/c#d",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        ALLOW,
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
    ("http://a.example.com/de/x", "a.example.com", "/de/x", "example.com/de/", BLOCK),
    ("http://example.com/de", "example.com", "/de", None, ALLOW),
    ("x://org/fr/://net/", "org", "/fr/://net/", "org/fr/", ALLOW),
    ("http://example.net?q=/", "example.net", "", None, ALLOW),
    ("http://ÉX.planet/\nb#c", "Éx.planet", "/\nb", None, ALLOW),
    ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
    ("://h/" + "é" * 50_000, "h", "/" + "é" * 50_000, None, ALLOW),
    ("example.net/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def make_pages(spark, urls):
    df = spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )
    return df.withColumns(
        {name: F.lit("extra") for name in ("host", "path", "rule", "slots", "verdict")}
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return UrlModel.fit(generate_starter_urls(spark, 0))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untrained):
    result_df = classify_urls(
        make_pages(spark, [case[0] for case in CASES]), untrained, URL_RULES
    )
    assert to_sorted_tuples(
        result_df.select("host", "path", "rule", "verdict")
    ) == to_sorted_tuples(case[1:] for case in CASES)
    assert classify_urls(make_pages(spark, []), untrained).collect() == []


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark, untrained):
    rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "org", "/x/")]
    assert (
        classify_urls(make_pages(spark, ["http://a.org/x/"]), untrained, rules)
        .first()
        .verdict
        == BLOCK
    )


def test_model_classifies_unseen_urls_and_rules_override_predictions(spark):
    model = UrlModel.fit(generate_starter_urls(spark, 900))
    holdout_df = (
        generate_starter_urls(spark, 1500)
        .subtract(generate_starter_urls(spark, 900))
        .withColumnRenamed("blocked", "page_id")
    )
    is_correct = F.col("page_id") == (F.col("verdict") == BLOCK)
    assert (
        classify_urls(holdout_df, model).agg(F.avg(is_correct.cast("int"))).first()[0]
        >= 0.97
    )

    urls = [
        "http://poker-jackpot.example.org/en/1",
        "http://poker-jackpot.example.org/fr/1",
        "http://qzv.example.org/",
    ]
    rows = (
        classify_urls(make_pages(spark, urls), model, URL_RULES)
        .orderBy("host", "path")
        .collect()
    )
    assert [row.verdict for row in rows] == [BLOCK, ALLOW, ALLOW]


@pytest.fixture(scope="module")
def trained(spark):
    return UrlModel.fit(generate_starter_urls(spark))


def test_model_generalizes_to_unseen_host_patterns_and_tlds(spark, trained):
    templates = [
        "http://www.{}.com",
        "https://{}.nl/index",
        "http://my{}24.biz/a/b.htm",
        "https://cdn.{}-zone.co.jp/",
    ]
    blocked_counts = [
        classify_urls(
            make_pages(
                spark,
                [template.format(topic) for topic in topics for template in templates],
            ),
            trained,
        )
        .where(F.col("verdict") == BLOCK)
        .count()
        for topics in (
            BLOCKED_TOPICS,
            ALLOWED_TOPICS
            + "bakery kayak violin plumbing chess zoo tailor origami".split(),
        )
    ]
    assert blocked_counts[0] >= 0.9 * len(templates) * len(
        BLOCKED_TOPICS
    ) and blocked_counts[0] >= 0.98 * sum(blocked_counts)


def test_block_probability_is_sigmoid_of_ngram_weights(spark, trained):
    parts = (b".poker.example.org", ".é.ab".encode())
    ngrams = [
        (part_idx, part[i : i + n])
        for part_idx, part in enumerate(parts)
        for n in (3, 4, 5)
        for i in range(len(part) - n + 1)
    ]
    hashes = (
        spark.createDataFrame(ngrams, "part int, gram binary")
        .select(F.hash(F.hash("part", "gram")))
        .collect()
    )
    buckets = {hash_value % len(trained.weights) for (hash_value,) in hashes}
    margin = (
        sum(trained.weights[bucket] for bucket in buckets) / math.sqrt(len(buckets))
        + trained.intercept
    )
    result = classify_urls(
        make_pages(spark, ["http://POKER-24.example.org/É/ab?q"]), trained
    ).first()
    assert result.block_probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_url_labels_table_overrides_starter_urls(spark, tmp_path):
    labels = [
        (f"http://{topic}{n}.test/", topic == "museum")
        for topic in ("museum", "poker")
        for n in range(20)
    ]
    spark.createDataFrame(labels, "url string, blocked boolean").write.parquet(
        table_path(str(tmp_path), "url_labels")
    )
    make_pages(spark, ["http://museum.test/", "http://poker.test/"]).write.parquet(
        table_path(str(tmp_path), "pages")
    )
    result_df = url_filter(spark, str(tmp_path)).select("host", "verdict")
    assert to_sorted_tuples(result_df) == [
        ("museum.test", BLOCK),
        ("poker.test", ALLOW),
    ]
