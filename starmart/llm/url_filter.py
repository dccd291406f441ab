"""Allow or block URLs: explicit rules first, gradient-boosted trees for the rest.

The trees see only how a URL is built: its length, depth, digits, entropy, hyphens,
parameters, and how often hosts under the same suffix were unwanted among the labelled
URLs. They are trained on a bounded sample of labelled URLs. Everything, scoring
included, runs as Spark expressions and Spark ML on the JVM.

Labels come with the caller's URLs, or from ``label_by_host``: hosts that carry a
telling word are unwanted. The trees then carry that judgement over to hosts of the
same build whose names hold no such word.

Defined results: a URL that is NULL or holds no ``://`` has an empty host and path, which
fit no rule and are allowed. Without labelled URLs of both kinds no URL is blocked
but by a rule. Repeated rows are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import labelled_sample, read_table
from starmart.session import materialize

# Words in host names of gambling, adult, drug, advertising and spam sites.
UNWANTED_WORDS = ["ads", "adult", "bets", "casino", "cheap", "escort", "pills", "poker",
                  "porn", "spam", "tracker", "viagra"]
# (domain and start of the path, verdict); a rule also covers all subdomains.
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block")]
FEATURES = ["url_length", "host_length", "depth", "digits", "hyphens", "entropy", "parameters",
            "suffix_share"]
CELLS = 1024  # suffixes are hashed, so that their table has one size for any data

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host with ASCII letters in lower case; empty where there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def url_parts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, url, host, path) of every row; other columns are dropped."""
    url = F.col(url_col)
    return pages.select(F.col(id_col).alias("page_id"), url.alias("url"),
                        host_of(url).alias("host"), path_of(url).alias("path"))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits as (rule, verdict), or NULL."""
    choice = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):  # the longest asks first
        domain, _, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(f"/{start}")
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                        ).otherwise(choice)
    return choice


def entropy(text: Column) -> Column:
    """Shannon entropy of the characters of ``text``, in bits."""
    size = F.greatest(F.length(text), F.lit(1)).cast("double")

    def add(total: Column, sign: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, sign, F.lit("")))) / size
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add)


def _cell(host: Column) -> Column:
    """Place of the host's suffix in the table of suffix shares."""
    return F.crc32(F.substring_index(host, ".", -1).cast("binary")) % CELLS


def with_features(urls: DataFrame, suffix_shares: list[float]) -> DataFrame:
    """``urls`` (url, host, path) with the columns of ``FEATURES``."""
    url = F.coalesce("url", F.lit(""))

    def count(pattern: str, text: Column) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    values = [F.length(url), F.length("host"), count("/[^/]", F.col("path")),
              count("[0-9]", url) / F.greatest(F.length(url), F.lit(1)),
              count("-", F.col("host")), entropy(F.col("host")), count(r"[?&][^?&#=]+", url),
              F.get(F.array(*map(F.lit, suffix_shares)), _cell(F.col("host")).cast("int"))]
    return urls.select("*", *[v.cast("double").alias(n) for n, v in zip(FEATURES, values, strict=True)])


@dataclass(frozen=True)
class UrlModel:
    suffix_shares: list[float]
    trees: GBTClassificationModel


def label_by_host(urls: DataFrame, words: list[str]) -> DataFrame:
    """``urls`` with label 1 where the host holds one of ``words`` as a part, else 0."""
    held = F.arrays_overlap(F.split("host", "[^a-z]+"), F.array(*map(F.lit, words)))
    return urls.withColumn("label", held.cast("int"))


def train(labelled: DataFrame, per_label: int = 20_000, trees: int = 12, depth: int = 4,
          smoothing: float = 20.0) -> UrlModel | None:
    """Fit on about ``per_label`` URLs of each label; None if a label is missing.

    ``labelled`` holds the columns of ``url_parts`` and a 0/1 ``label``.
    Suffix shares are counted over all labelled URLs; ``smoothing`` URLs of the overall
    share are added to each suffix, so that rare suffixes say little.
    """
    labelled = labelled.where("label is not null and host != ''")
    cells = {r[0]: (r[1], r[2]) for r in labelled.groupBy(_cell(F.col("host")))
             .agg(F.count(F.lit(1)), F.sum("label")).collect()}
    total, unwanted = (sum(c[i] for c in cells.values()) for i in (0, 1))
    if not 0 < unwanted < total:
        return None
    shares = [(cells.get(i, (0, 0))[1] + smoothing * unwanted / total)
              / (cells.get(i, (0, 0))[0] + smoothing) for i in range(CELLS)]
    sample = materialize(with_features(labelled_sample(labelled, "page_id", "label", per_label), shares)
                         .select("label", *FEATURES))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
    return UrlModel(shares, GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7,
                                          minInstancesPerNode=5).fit(vectors))


def judge(urls: DataFrame, model: UrlModel | None, rules: list[tuple[str, str]]) -> DataFrame:
    """``urls`` as from ``url_parts``, with ``rule`` and ``verdict``."""
    if model is None:
        scored = urls.withColumn("prediction", F.lit(0.0))
    else:
        scored = model.trees.transform(VectorAssembler(
            inputCols=FEATURES, outputCol="features").transform(with_features(urls, model.suffix_shares)))
    blocked = (F.col("prediction") == 1) & (F.col("host") != "")
    return scored.withColumn("found", rule_for(F.col("host"), F.col("path"), rules)).select(
        *urls.columns, F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"))


def filter_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    urls = url_parts(read_table(spark, source_dir, "pages"))
    model = train(label_by_host(urls, UNWANTED_WORDS))
    return judge(urls, model, RULES).select("page_id", "host", "path", "rule", "verdict")
