"""URL filter: curated host/path rules, and boosted trees for all other URLs.

The trees see lexical features only (length, path depth, digit ratio, character
entropy, parameter count, host shape) and statistics of the host's suffix among
the labelled URLs.  Everything runs as Spark SQL and Spark ML stages, so URLs
never pass through Python.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import spread_sample, stored

ALLOW, BLOCK = "allow", "block"
FEATURES = ["url_length", "path_depth", "digit_ratio", "char_entropy", "param_count", "host_labels",
            "host_hyphens", "suffix_block_rate", "suffix_urls"]


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, or null.

    A rule fits its host and every subdomain when the path starts with the
    rule's path.  The curated list is part of the plan, so keep it to hundreds.
    """
    found = [F.lit(None).cast("string")]
    for rule in sorted(set(rules), key=lambda r: (len(r), len(r.partition("/")[0])), reverse=True):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found.insert(-1, F.when(fits, F.lit(rule)))
    return F.coalesce(*found)


def lexical_features(url: Column) -> list[Column]:
    """Features of the URL text alone; an empty or null URL gives zeros."""
    text = F.coalesce(url, F.lit(""))
    size = F.length(text)
    host, path = host_of(url), path_of(url)

    def count(column: Column, char: str) -> Column:
        return F.length(column) - F.length(F.replace(column, F.lit(char)))

    share = F.transform(F.array_distinct(F.split(text, "")),
                        lambda c: (size - F.length(F.replace(text, c))) / F.greatest(size, F.lit(1)))
    entropy = F.aggregate(share, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return [
        size.cast("double").alias("url_length"),
        count(path, "/").cast("double").alias("path_depth"),
        ((size - F.length(F.translate(text, string.digits, ""))) / F.greatest(size, F.lit(1))).alias("digit_ratio"),
        entropy.alias("char_entropy"),
        count(text, "=").cast("double").alias("param_count"),
        count(host, ".").cast("double").alias("host_labels"),
        count(host, "-").cast("double").alias("host_hyphens"),
    ]


def score_urls(urls: DataFrame, labelled: DataFrame, id_col: str, max_labelled: int = 20_000,
               trees: int = 20, depth: int = 4) -> DataFrame:
    """Probability that each URL should be blocked.

    ``urls`` has ``id_col`` and ``url``; ``labelled`` has ``url`` and ``blocked``
    (0 or 1).  The trees are grown on at most ``max_labelled`` labelled URLs, the
    first by hash; every URL is scored.  Without labels of both kinds the score is
    the share of blocked labels (0 without any).  Returns ``id_col``, ``url`` and
    ``score``, one row per input row, repeated rows included.
    """
    suffix = F.substring_index(host_of(F.col("url")), ".", -1)
    sample = stored(
        spread_sample(labelled.where("url is not null and blocked is not null")
                      .select("url", F.col("blocked").cast("double").alias("blocked")), "url", max_labelled)
        .withColumn("suffix", suffix), "labelled-urls")
    total = sample.agg(F.count("*"), F.coalesce(F.avg("blocked"), F.lit(0.0))).first()
    rate = total[1]
    if rate in (0.0, 1.0):
        return urls.select(id_col, "url", F.lit(rate).alias("score"))

    # One row per suffix of the bounded sample, so at most max_labelled small rows are copied.
    suffixes = sample.groupBy("suffix").agg(
        ((F.sum("blocked") + 10 * rate) / (F.count("*") + 10)).alias("suffix_block_rate"),
        F.log1p(F.count("*").cast("double")).alias("suffix_urls"))

    def featured(rows: DataFrame, *kept: str) -> DataFrame:
        wide = rows.select(*kept, suffix.alias("suffix"), *lexical_features(F.col("url")))
        wide = wide.join(F.broadcast(suffixes), "suffix", "left")
        wide = wide.fillna({"suffix_block_rate": rate, "suffix_urls": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(wide).select(*kept, "features")

    model = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=17).fit(
        featured(sample, "url", "blocked"))
    return (model.transform(featured(urls.select(F.col(id_col).alias("url_id"), "url"), "url_id", "url"))
            .select(F.col("url_id").alias(id_col), "url", vector_to_array("probability")[1].alias("score")))


def filter_urls(urls: DataFrame, allow: Sequence[str], block: Sequence[str], id_col: str = "page_id",
                labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Allow or block every URL: by the longest fitting rule, else by the trees.

    Without ``labelled`` URLs the trees learn from those that a rule decides.
    Null URLs and URLs without ``://`` have an empty host and path, fit no rule
    and are scored like any other.  Returns ``id_col``, ``url``, ``host``,
    ``path``, ``rule``, ``score`` and ``verdict``.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rule = matching_rule(host, path, [*allow, *block])
    if labelled is None:
        labelled = (urls.select("url", rule.alias("rule")).where("rule is not null")
                    .select("url", F.col("rule").isin(*block).cast("int").alias("blocked")))
    scored = score_urls(urls, labelled, id_col).select(
        id_col, "url", host.alias("host"), path.alias("path"), rule.alias("rule"), "score")
    by_rule = F.when(F.col("rule").isin(*block), BLOCK).when(F.col("rule").isNotNull(), ALLOW)
    by_score = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce(by_rule, by_score))
