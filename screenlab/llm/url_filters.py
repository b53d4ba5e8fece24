"""URL filtering by association rules.

Every URL is a basket of tokens from its host and path.  Frequent-pattern
mining over labelled URLs finds token combinations that nearly always go with
one verdict.  To judge a URL, each mined rule is filed under its rarest token:
a URL is only compared with the rules filed under tokens that it has.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlab.llm.texts import stored
from screenlab.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.001, 0.9

# Host, path and verdict; the longest rule that fits a URL decides.
RULES = (("org", "/", ALLOW), ("example.org", "/es/", BLOCK), ("example.org", "/en/1", BLOCK),
         ("com", "/fr/", ALLOW), ("com", "/de/", BLOCK))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*(/[^?#]*)", 1), F.lit(""))


def fixed_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits (null if none does), and its verdict."""
    ordered = sorted(rules, key=lambda rule: (-len(rule[0] + rule[1]), rule))
    fits = [((host == name) | host.endswith("." + name)) & path.startswith(start) for name, start, _ in ordered]
    written, verdict = (F.coalesce(*(F.when(fit, F.lit(value(rule))) for fit, rule in zip(fits, ordered)))
                        for value in (lambda rule: rule[0] + rule[1], lambda rule: rule[2]))
    return written, verdict


def tokens(host: Column, path: Column) -> Column:
    """The distinct words of the host and the path, marked by where they stand.
    Numbers only tell pages apart and are left out."""
    words = lambda text, mark: F.transform(
        F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: (w != "") & ~w.rlike(r"^[0-9]+$")),
        lambda w: F.concat(F.lit(mark), w))
    return F.array_distinct(F.concat(words(host, "host:"), words(path, "path:")))


def mine_rules(labelled: DataFrame, least_support: float = LEAST_SUPPORT,
               least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Rules from ``items`` (arrays of tokens) and ``verdict``: the token set, the
    verdict that goes with it, and the rule's confidence and support."""
    verdict = lambda name: F.concat(F.lit("verdict:"), name)
    baskets = labelled.where("verdict is not null and items is not null").select(
        F.array_append("items", verdict(F.col("verdict"))).alias("items"))
    if baskets.isEmpty():
        return labelled.sparkSession.createDataFrame(
            [], "tokens array<string>, verdict string, confidence double, support double")
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    return model.associationRules.where(F.col("consequent")[0].startswith("verdict:")
                                        & ~F.exists("antecedent", lambda t: t.startswith("verdict:"))).select(
        F.col("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"),
        "confidence", "support")


def judge(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """For every distinct ``items`` array the verdict of the most confident rule
    whose tokens it has all of; ties go to more support, then to ``allow``.
    Token sets without such a rule are missing from the result."""
    sets = baskets.select("items").distinct()
    counts = sets.select(F.explode("items").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    filed = (rules.withColumn("rule", F.monotonically_increasing_id())
             .select("*", F.explode("tokens").alias("token")).join(counts, "token")
             .groupBy("rule").agg(F.min_by("token", F.struct("n", "token")).alias("token"),
                                  *(F.first(c).alias(c) for c in ("tokens", "verdict", "confidence", "support"))))
    hits = (sets.select("items", F.explode("items").alias("token")).join(filed, "token")
            .where(F.size(F.array_except("tokens", "items")) == 0))
    return hits.groupBy("items").agg(F.min_by("verdict", F.struct(-F.col("confidence"), -F.col("support"), "verdict")).alias("mined"))


def filter_urls(pages: DataFrame) -> DataFrame:
    """``page_id, host, path``, the fixed ``rule`` that fits and the ``verdict``.

    Fixed rules label the URLs they fit; what is mined from those decides the
    rest, and a URL that no rule speaks against is allowed.  Only ``page_id`` and
    ``url`` are read.  One row per input row, repeated rows included; a null URL
    or one without ``://`` has an empty host and path.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = fixed_rule(F.col("host"), F.col("path"))
    table = stored(parts.select("*", rule.alias("rule"), verdict.alias("verdict"), tokens(F.col("host"), F.col("path")).alias("items")),
                   "urls")
    open_urls = table.where("verdict is null")
    mined = stored(judge(open_urls, stored(mine_rules(table), "url-rules")), "url-verdicts")
    return table.join(mined, "items", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to allow and which to block, by their URL."""
    return filter_urls(read_table(spark, folder, "pages"))
