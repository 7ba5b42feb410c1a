"""Allow or block URLs: host and path rules first, then boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = (
    "url_length", "host_length", "host_depth", "host_hyphens", "path_depth", "digit_ratio",
    "host_entropy", "parameters", "suffix_share", "suffix_blocked",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, and the path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    after = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    host = F.regexp_extract(after, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(after, r"\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that covers the host or a parent of it, and the start of the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        covers = (host == domain) | host.endswith("." + domain)
        found = F.when(covers & path.startswith(slash + start), F.lit(rule)).otherwise(found)
    return found


def _verdict(rule: Column, rules: dict[str, str]) -> Column:
    """What a rule says: allow or block; null without a rule."""
    return reduce(lambda c, r: F.when(rule == r[0], r[1]).otherwise(c), rules.items(), F.lit(None).cast("string"))


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """The columns of ``FEATURES`` beside ``url``, ``host`` and ``path``."""
    url, host = F.coalesce("url", F.lit("")), F.col("host")
    length = F.greatest(F.length(host), F.lit(1))

    def information(total, letter):
        share = (F.length(host) - F.length(F.replace(host, letter))) / length
        return total - share * F.log2(share)

    letters = F.array_distinct(F.filter(F.split(host, ""), lambda c: c != ""))
    columns = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "host_depth": F.size(F.split(host, r"\.")),
        "host_hyphens": F.length(host) - F.length(F.replace(host, F.lit("-"))),
        "path_depth": F.length("path") - F.length(F.replace("path", F.lit("/"))),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "host_entropy": F.aggregate(letters, F.lit(0.0), information),
        "parameters": F.when(url.contains("?"), F.size(F.split(F.substring_index(url, "?", -1), "&"))).otherwise(0),
    }
    known = urls.withColumns({k: v.cast("double") for k, v in columns.items()}).withColumn("suffix", _suffix(host))
    return known.join(suffixes, "suffix", "left").drop("suffix")


class UrlFilter:
    """Boosted trees over lexical features of URLs.

    Trained on at most ``sample`` URLs ``(url, blocked)``, chosen by a hash
    of the URL; how common and how often blocked each suffix is comes from all
    of them.  If all have the same label, so has every URL.  Repeated rows
    count one by one.
    """

    def __init__(self, labelled: DataFrame, sample: int = 20_000, trees: int = 15, depth: int = 4):
        host, path = host_and_path(F.col("url"))
        rows = labelled.where("url is not null and blocked is not null").select("url", F.col("blocked").cast("double").alias("blocked"))
        rows = rows.withColumn("host", host).withColumn("path", path)
        totals = rows.agg(F.count("*"), F.sum("blocked")).first()
        self._count, self._blocked = totals[0], totals[1] or 0.0
        self._mean = self._blocked / max(1, self._count)
        self._suffixes = (
            rows.groupBy(_suffix(F.col("host")).alias("suffix"))
            .agg(F.count("*").alias("n"), F.sum("blocked").alias("b"))
            .select(
                "suffix",
                (F.col("n") / F.lit(max(1, self._count))).alias("suffix_share"),
                ((F.col("b") + 10 * self._mean) / (F.col("n") + 10)).alias("suffix_blocked"),
            )
        )
        self._model = None
        if 0 < self._blocked < self._count:
            trainer = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1)
            assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
            rows = rows.orderBy(F.xxhash64("url"), "url", "blocked").limit(sample)
            data = assembler.transform(self._features(rows)).select("features", "blocked")
            self._model = PipelineModel([assembler, trainer.fit(data.coalesce(4))])

    def _features(self, urls: DataFrame) -> DataFrame:
        """All features; a suffix never seen is as often blocked as URLs are on the whole."""
        return _features(urls, self._suffixes).fillna({"suffix_share": 0.0, "suffix_blocked": self._mean})

    def judge(self, pages: DataFrame, rules: dict[str, str], id_col: str = "page_id") -> DataFrame:
        """``(page_id, host, path, rule, verdict, blocked_probability)`` for every row.

        ``rules`` maps ``host/path`` prefixes to ``allow`` or ``block``; the
        longest that fits decides, else the trees do.  A null URL has an
        empty host and path, and the trees judge it as an empty text.
        """
        host, path = host_and_path(F.col("url"))
        urls = pages.select(F.col(id_col).alias("page_id"), "url").withColumn("host", host).withColumn("path", path)
        if self._model:
            urls = self._model.transform(self._features(urls))
            blocked = vector_to_array("probability")[1]
        else:
            blocked = F.lit(1.0 if self._blocked else 0.0)
        rule = F.coalesce("host", F.lit("")), F.coalesce("path", F.lit(""))
        urls = urls.withColumn("blocked_probability", blocked).withColumn("rule", matching_rule(*rule, rules))
        verdict = F.coalesce(_verdict(F.col("rule"), rules), F.when(F.col("blocked_probability") >= 0.5, "block").otherwise("allow"))
        return urls.select("page_id", *(c.alias(n) for c, n in zip(rule, ("host", "path"), strict=True)), "rule", verdict.alias("verdict"), "blocked_probability")


def labelled_by_terms(pages: DataFrame, terms: Iterable[str]) -> DataFrame:
    """``(url, blocked)``: a URL is labelled as blocked if its host has one of ``terms`` as a whole word."""
    host, _ = host_and_path(F.col("url"))
    return pages.select("url", F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, terms))).cast("int").alias("blocked"))
