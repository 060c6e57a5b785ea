"""Block unwanted URLs before they are fetched.

Explicit rules decide first. The URLs that no rule fits are judged by
gradient-boosted trees over lexical features of the URL alone (length, depth,
digit share, entropy, parameter counts, and how often training URLs with the
same host endings were bad), so a verdict needs no download.

Defined results: a NULL URL, or one without ``://``, has an empty host and
path, fits no rule and is scored like any other text. Repeated URLs get equal
verdicts. An empty table gives an empty result. If the labelled URLs hold one
class only, that class is every verdict of the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that public block lists use to name gambling, adult, pill, spam and advertising hosts.
BAD_HOST_WORDS = (
    "ad", "ads", "adult", "banner", "bet", "bets", "betting", "casino", "cheap", "click", "escort",
    "gambling", "loan", "loans", "pharmacy", "pill", "pills", "poker", "porn", "sex", "slots", "spam",
    "tracker", "viagra", "warez", "xxx",
)
#: Labelled URLs that a model is fitted on at most, the first in hash order.
TRAINING_URLS = 50_000
#: Host endings whose share of bad URLs is kept, the most frequent ones.
SUFFIXES = 1_000
FEATURES = (
    "url_length", "host_length", "path_length", "depth", "host_labels", "digit_share", "punctuation_share",
    "host_hyphens", "entropy", "parameters", "suffix_bad_share",
)


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` every URL of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    trees: GBTClassificationModel | None
    suffix_shares: dict[str, float]
    base_share: float


def host_of(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule], value=str) -> Column:
    """``value`` of the longest rule that fits, else NULL; for rule lists that fit in one expression."""
    cases = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.lit(value(rule)),
        )
        for rule in sorted(rules, key=lambda r: (-len(str(r)), str(r), r.verdict))
    ]
    return F.coalesce(*cases, F.lit(None).cast("string"))


def label_by_host_words(urls: DataFrame, url_col: str, words: tuple[str, ...] = BAD_HOST_WORDS) -> DataFrame:
    """Distant labels ``(url, label)``: 1 where a word of the host stands on a block-list vocabulary."""
    url = F.col(url_col)
    named = F.arrays_overlap(F.split(host_of(url), "[^a-z]+"), F.array(*map(F.lit, words)))
    return urls.select(url.alias("url"), named.cast("int").alias("label"))


def _suffix(host: Column) -> Column:
    """The last three labels of a host: its registrable name under a two-label public suffix."""
    return F.substring_index(host, ".", -3)


def _features(rows: DataFrame, model: UrlModel) -> DataFrame:
    """``rows`` with a ``url`` column, and the model's features beside it."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path, length = host_of(url), path_of(url), F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    known = F.create_map(*[F.lit(x) for pair in model.suffix_shares.items() for x in pair]) if model.suffix_shares else None
    chars = F.split(url, "")
    repeats = F.aggregate(
        F.array_distinct(chars),
        F.lit(0.0),
        lambda total, char: total
        + (lambda n: F.when(n > 0, n * F.log2(n)).otherwise(0.0))(F.size(F.filter(chars, lambda x: x == char)).cast("double")),
    )
    values = {
        "url_length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"),
        "depth": count(path, "/[^/]"),
        "host_labels": count(host, r"\."),
        "digit_share": count(url, "[0-9]") / length,
        "punctuation_share": count(url, "[^A-Za-z0-9]") / length,
        "host_hyphens": count(host, "-"),
        "entropy": F.log2(length.cast("double")) - repeats / length,
        "parameters": count(url, "[?&][^=&#]+="),
        "suffix_bad_share": F.coalesce(F.try_element_at(known, _suffix(host)), F.lit(model.base_share))
        if known is not None
        else F.lit(model.base_share),
    }
    return rows.withColumns(values)


def fit(labelled: DataFrame, training_urls: int = TRAINING_URLS) -> UrlModel:
    """Fit on ``(url, label)`` rows; equal URLs count once, and at most ``training_urls`` of them are used.

    A URL's own label does not enter the suffix share it is trained with: the
    shares come from one half of the sample, the trees from the other.
    """
    spark = labelled.sparkSession
    kept = (
        labelled.where("url IS NOT NULL AND label IS NOT NULL")
        .groupBy("url")
        .agg(F.max("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("url"), "url")
        .limit(training_urls)
        .collect()
    )
    if not kept:
        return UrlModel(None, {}, 0.0)
    sample = spark.createDataFrame(kept, "url string, label double").withColumn("half", F.pmod(F.xxhash64(F.lit(1), "url"), F.lit(2)))
    base = sum(row.label for row in kept) / len(kept)
    if base in (0.0, 1.0):
        return UrlModel(None, {}, base)
    shares = (
        sample.where("half = 0")
        .groupBy(_suffix(host_of(F.col("url"))).alias("suffix"))
        .agg(F.count("*").alias("n"), F.sum("label").alias("bad"))
        .orderBy(F.desc("n"), "suffix")
        .limit(SUFFIXES)
        .collect()
    )
    model = UrlModel(None, {row.suffix: (row.bad + 5 * base) / (row.n + 5) for row in shares}, base)
    rows = _features(sample.where("half = 1"), model).withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(0.5 / base)).otherwise(F.lit(0.5 / (1 - base)))
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).coalesce(1).cache()
    try:
        if vectors.select("label").distinct().count() < 2:
            return model
        trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7, weightCol="weight").fit(vectors)
    finally:
        vectors.unpersist()
    return UrlModel(trees, model.suffix_shares, base)


def judge(urls: DataFrame, id_col: str, url_col: str, rules: list[Rule], model: UrlModel) -> DataFrame:
    """One row per input row: id, host, path, the deciding rule or NULL, the verdict, and the model's bad-URL odds."""
    rows = _features(urls.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), model)
    if model.trees is None:
        scored = rows.withColumn("bad_score", F.lit(float(model.base_share > 0.5)))
    else:
        from pyspark.ml.functions import vector_to_array

        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
        scored = model.trees.transform(vectors).withColumn("bad_score", vector_to_array("probability")[1])
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    return scored.select(
        F.col("id").alias(id_col),
        host.alias("host"),
        path.alias("path"),
        matching_rule(host, path, rules).alias("rule"),
        F.coalesce(
            matching_rule(host, path, rules, value=lambda rule: rule.verdict),
            F.when(F.col("bad_score") > 0.5, "block").otherwise("allow"),
        ).alias("verdict"),
        "bad_score",
    )
