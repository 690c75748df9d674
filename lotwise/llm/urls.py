"""Allowing or blocking pages by their URL.

Rules decide first.  A rule names a host with all its subdomains and the start
of a path; of the rules that fit, the longest wins.  URLs that no rule fits are
judged by gradient-boosted trees over lexical features (lengths, depth, digits,
entropy, parameters, and how common the end of the host is among all URLs).
The trees learn from URLs that rules have labelled.

No feature may tell which rule fits: the trees would repeat the rules for all
other URLs of that domain, whatever these look like.  So the end of a host has
three labels, more than the domains that rules usually name, and counts by its
order of magnitude only.

Everything is a DataFrame expression or a Spark ML stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.keys import join_spread
from lotwise.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The trees are fitted on at most this many labelled URLs, chosen by hash.
TRAINING_URLS = 20_000
FEATURES = ["chars", "host_chars", "depth", "digits", "entropy", "parameters", "suffix_urls"]


@dataclass(frozen=True)
class Rule:
    """``block`` or allow URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    block: bool

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        own = (host == self.host) | host.endswith(f".{self.host}")
        return own & path.startswith(self.path)


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with the lower-case ``host`` and the ``path`` of the URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(known, parts, 1), UPPER, LOWER)
    return pages.withColumns({"host": host, "path": F.regexp_extract(known, parts, 2)})


def with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` with the longest ``rule`` that fits and whether it blocks (``rule_blocks``), or NULL."""
    longest_first = sorted(rules, key=lambda r: (-len(r.text), r.text))
    fits = [(r, r.fits(F.col("host"), F.col("path"))) for r in longest_first]
    none = F.lit(None)
    return pages.withColumns({
        "rule": F.coalesce(*[F.when(f, r.text) for r, f in fits], none.cast("string")),
        "rule_blocks": F.coalesce(*[F.when(f, r.block) for r, f in fits], none.cast("boolean")),
    })


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.length(text)

    def add(total: Column, char: Column) -> Column:
        share = (n - F.length(F.replace(text, char, F.lit("")))) / n
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add)


def with_suffix(pages: DataFrame) -> DataFrame:
    """``pages`` with the last three labels of the host as ``suffix``."""
    return pages.withColumn("suffix", F.substring_index("host", ".", -3))


def suffix_sizes(pages: DataFrame) -> DataFrame:
    """``suffix`` and ``suffix_urls``, the order of magnitude of the number of ``pages`` that have it."""
    return with_suffix(pages).groupBy("suffix").agg(F.round(F.log10(F.count(F.lit(1)))).alias("suffix_urls"))


def with_features(pages: DataFrame, suffixes: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with the columns of ``FEATURES`` as one vector; ``suffixes`` holds the sizes of all their suffixes."""
    text, path = F.coalesce(F.col(url), F.lit("")), F.col("path")
    query = F.regexp_extract(text, r"(?s)\?([^#]*)", 1)
    measures = {
        "chars": F.length(text),
        "host_chars": F.length("host"),
        "depth": F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit(""))),
        "digits": F.coalesce(F.length(F.regexp_replace(text, "[^0-9]", "")) / F.nullif(F.length(text), F.lit(0)), F.lit(0)),
        "entropy": F.coalesce(_entropy(text), F.lit(0.0)),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
    }
    joined = join_spread(with_suffix(pages), suffixes, "suffix").withColumns(measures)
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined)


def judge(pages: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    Without labelled URLs of both kinds there is nothing to learn: all other URLs
    then get the one verdict that occurs, or allow.
    """
    checkpoint_root(pages.sparkSession)
    ruled = with_rule(with_host_and_path(pages.select(page_id, url), url), rules)
    training = (
        ruled.filter("rule is not null")
        .select(url, "host", "path", F.col("rule_blocks").cast("double").alias("label"))
        .orderBy(F.xxhash64(url), url)
        .limit(TRAINING_URLS)
        .checkpoint()
    )
    labels = [r.label for r in training.select("label").distinct().collect()]
    if len(labels) < 2:
        block = F.lit(labels == [1.0])
        judged = ruled
    else:
        suffixes = suffix_sizes(ruled)
        trees = GBTClassifier(maxIter=15, maxDepth=4, seed=7).fit(with_features(training, suffixes, url))
        block = F.col("prediction") == 1
        judged = trees.transform(with_features(ruled, suffixes, url))
    verdict = F.when(F.coalesce(F.col("rule_blocks"), block), "block").otherwise("allow")
    return judged.select(page_id, "host", "path", "rule", verdict.alias("verdict"))
