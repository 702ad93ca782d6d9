"""Allow or block pages by URL, using only DataFrame operations.

Explicit rules take precedence. All other URLs are classified by a logistic regression on the hashed character n-grams
of their host and path.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.functions.cells import array_literal
from tacholab.runtime.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NGRAM_BYTES = (3, 4, 5)
_N_HASH_BUCKETS = 1 << 16
# Normalised to a single separator so that a word produces the same features at any position.
_SEPARATORS = r"[-_./0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lower-case host and all its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """One weight per n-gram hash bucket. A URL's margin is sum(weights) / sqrt(n) + intercept, over its n buckets."""

    weights: Sequence[float]
    intercept: float

    @staticmethod
    def fit(labelled: DataFrame, reg_param: float = 1e-6) -> UrlModel:
        """Train the model with MLlib on `url` and the boolean label `blocked`.

        Unlabelled rows are ignored. If either class is missing, the model blocks nothing.
        """
        df = _extract_url_parts(
            labelled.where(F.col("blocked").isNotNull()),
            F.col("blocked").cast("double"),
        )
        df = df.select("blocked", _ngram_hashes().alias("grams"))
        df, metrics = materialize_with_metrics(
            df, "labelled-urls", n=F.count("*"), n_blocked=F.sum("blocked")
        )
        if not 0 < (metrics["n_blocked"] or 0) < metrics["n"]:
            return UrlModel([0.0] * _N_HASH_BUCKETS, -math.inf)

        df = HashingTF(
            inputCol="grams",
            outputCol="slots",
            numFeatures=_N_HASH_BUCKETS,
            binary=True,
        ).transform(df)
        df = Normalizer(inputCol="slots", outputCol="features").transform(df)
        model = LogisticRegression(
            labelCol="blocked", regParam=reg_param, standardization=False, tol=1e-4
        ).fit(df)
        return UrlModel(model.coefficients.toArray().round(9).tolist(), model.intercept)

    def block_probability(self, buckets: Column) -> Column:
        weights = array_literal(self.weights, "double")
        total = F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + F.get(weights, bucket)
        )
        return 1 / (1 + F.exp(-total / F.sqrt(F.size(buckets)) - self.intercept))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each row independently, returning `page_id`, `host`, `path`, `rule`, `verdict` and `block_probability`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A to Z lower-cased; the path runs from there
    to `?` or `#`. Both are empty if the URL is null or has no `://`. The longest matching rule applies, and block rules
    win ties. If no rule matches, `rule` is null and the model's prediction is used. Empty input returns no rows, and
    URLs of any length are scored without truncation.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(rule.fits(host, path), F.lit([rule.name, rule.verdict]))
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    matched_rule = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    # Reproduce the bucket that `HashingTF` assigns to an integer.
    buckets = F.array_distinct(
        F.transform(
            _ngram_hashes(), lambda ngram: F.pmod(F.hash(ngram), F.lit(_N_HASH_BUCKETS))
        )
    )
    df = _extract_url_parts(pages, F.col("page_id")).withColumns(
        {"slots": buckets, "rule": matched_rule}
    )
    df = df.withColumn("block_probability", model.block_probability(F.col("slots")))
    prediction = F.when(F.col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    rule_name = F.col("rule")[0].alias("rule")
    verdict = F.coalesce(F.col("rule")[1], prediction).alias("verdict")
    return df.select("page_id", "host", "path", rule_name, verdict, "block_probability")


def _extract_url_parts(df: DataFrame, passthrough_col: Column) -> DataFrame:
    host, path = (
        F.regexp_extract(
            F.coalesce(F.col("url").cast("string"), F.lit("")), _URL_PARTS_PATTERN, n
        )
        for n in (1, 2)
    )
    return df.select(
        passthrough_col,
        F.translate(host, _UPPER_CASE, _UPPER_CASE.lower()).alias("host"),
        path.alias("path"),
    )


def _ngram_hashes() -> Column:
    """Hash every n-gram of the host and path. Uses UTF-8 bytes so that a substring costs the same at any position."""

    def hash_part(part: Column, part_index: Column) -> Column:
        def hash_ngrams(n: int) -> Column:
            starts = F.sequence(F.lit(1), F.greatest(F.length(part) - n + 1, F.lit(1)))
            return F.transform(
                starts, lambda start: F.hash(part_index, F.substring(part, start, n))
            )

        return F.concat(*map(hash_ngrams, _NGRAM_BYTES))

    parts = (F.concat(F.lit("."), "host"), F.lower("path"))
    parts = F.array(
        *(F.regexp_replace(part, _SEPARATORS, ".").cast("binary") for part in parts)
    )
    return F.flatten(F.transform(parts, hash_part))
