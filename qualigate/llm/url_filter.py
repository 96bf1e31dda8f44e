"""Decide by its address alone whether a web page may enter the corpus.

Rules decide for the hosts and paths that they name. All other addresses are
judged by gradient-boosted trees over lexical features, learnt from addresses
whose verdict is known. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualigate.llm.common import ascii_lower, checkpointed

ALLOW, BLOCK = "allow", "block"
# Distinct addresses, about, that the trees learn from.
SAMPLE_ROWS = 50_000
# A suffix counts as so many addresses of average quality besides its own.
SMOOTHING = 20
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "suffix_blocked", "domain_blocked", "suffix_share")


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """From behind the first `://` to the path, in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From the host to the first `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _entropy(text: Column) -> Column:
    """Bits for each character; those outside ASCII count as one."""
    plain = F.regexp_replace(text, r"[^\x21-\x7D]", "~")
    letters = F.filter(F.array_distinct(F.split(plain, "")), lambda c: c != "")
    counts = F.transform(letters, lambda c: (F.length(plain) - F.length(F.replace(plain, c, F.lit("")))).cast("double"))
    spent = F.aggregate(counts, F.lit(0.0), lambda total, n: total + n * F.log2(n))
    return F.when(F.length(plain) > 0, F.log2(F.length(plain)) - spent / F.length(plain)).otherwise(0.0)


def _lexical(urls: DataFrame) -> DataFrame:
    """`urls` with the features that an address has by itself."""
    url, host = F.coalesce("url", F.lit("")), url_host(F.col("url"))
    asked = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.withColumns(
        {
            "length": F.length(url).cast("double"),
            "depth": F.regexp_count(url_path(url), F.lit("/[^/]")).cast("double"),
            "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
            "entropy": _entropy(url),
            "parameters": F.regexp_count(asked, F.lit("[^&]+")).cast("double"),
            "suffix": F.substring_index(host, ".", -1),
            "domain": F.substring_index(host, ".", -2),
        }
    )


def _shares(sample: DataFrame, column: str) -> DataFrame:
    """Share of blocked addresses for each value of `column`, drawn towards the
    average, and its share of all addresses. One row at most for each row of
    the sample."""
    whole = sample.agg(F.avg("blocked").alias("_average"), F.count("*").alias("_all"))
    groups = sample.groupBy(column).agg(F.sum("blocked").alias("_blocked"), F.count("*").alias("_n"))
    smooth = (F.col("_blocked") + SMOOTHING * F.col("_average")) / (F.col("_n") + SMOOTHING)
    return groups.crossJoin(F.broadcast(whole)).select(column, smooth.alias(f"{column}_blocked"), (F.col("_n") / F.col("_all")).alias(f"{column}_share"))


def _with_shares(urls: DataFrame, suffixes: DataFrame, domains: DataFrame, average: float) -> DataFrame:
    known = urls.join(F.broadcast(suffixes), "suffix", "left").join(F.broadcast(domains), "domain", "left")
    return known.na.fill({"suffix_blocked": average, "domain_blocked": average, "suffix_share": 0.0})


def score_urls(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """`urls` with `score`, from 0 (harmless) to 1 (to be blocked).

    `labelled` has `url` and `blocked` (0 or 1). The trees learn from a sample
    of about `SAMPLE_ROWS` of its distinct rows, drawn by a hash of the address.

    - A missing address is scored like an empty one.
    - If `labelled` knows one verdict only, all addresses get that one; if it is
      empty, the score is 0. Rows without `url` or `blocked` are not learnt.
    - Repeated rows all stay, and `urls` keeps its columns.
    """
    known = labelled.where(F.col("url").isNotNull() & F.col("blocked").isNotNull()).select("url", F.col("blocked").cast("double").alias("blocked"))
    part = min(1.0, SAMPLE_ROWS / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < max(1, round(part * 1_000_000))).distinct()
    sample = checkpointed(_lexical(drawn))
    average, kinds = sample.agg(F.avg("blocked"), F.countDistinct("blocked")).first()
    if kinds < 2:
        return urls.withColumn("score", F.lit(average or 0.0))
    tables = [_shares(sample, "suffix"), _shares(sample, "domain").drop("domain_share")]
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol="blocked", maxIter=20, maxDepth=4, stepSize=0.3, seed=7)
    model = trees.fit(gather.transform(_with_shares(sample, *tables, average)))
    row = urls.select(F.struct("*").alias("_row"), "url")
    scored = model.transform(gather.transform(_with_shares(_lexical(row), *tables, average)))
    return scored.select("_row.*", vector_to_array("probability")[1].alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], labelled: DataFrame | None = None) -> DataFrame:
    """A verdict for each row of `pages`: `page_id`, `host`, `path`, `rule` (the
    longest that fits, else NULL), `verdict` (`allow` or `block`) and `score`.

    `labelled` (`url`, `blocked`) teaches the trees that judge addresses
    without a rule; by default they learn from those that have one. Rules are
    configuration: they become one expression.

    - A missing address, or one without `://`, has an empty host and path, so
      no rule fits it; it is judged like any other.
    - Repeated rows all stay; an empty table gives an empty result, and other
      columns are ignored.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    by_length = sorted(rules, key=lambda r: (-len(r.text), -len(r.host), r.text))
    first = lambda value: F.coalesce(F.lit(None).cast("string"), *(F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in by_length))
    ruled = parts.withColumns({"rule": first(lambda r: r.text), "_ruled": first(lambda r: r.verdict)})
    if labelled is None:
        labelled = ruled.where("_ruled IS NOT NULL").select("url", (F.col("_ruled") == BLOCK).cast("int").alias("blocked"))
    learnt = F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)
    return score_urls(ruled, labelled).select("page_id", "host", "path", "rule", F.coalesce("_ruled", learnt).alias("verdict"), "score")
