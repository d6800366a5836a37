"""URLs allowed or blocked, by rules and by a character model for the rest.

URLs that a rule decides teach two Markov models over characters, one of allowed and
one of blocked URLs.  A model mixes contexts of several lengths: the longer one's
counts, smoothed with what the shorter one says.  The counts are exact and lie in a
table that grows with the URLs.  Any other URL is judged by the
difference of its log-likelihoods per character, against a limit that is set on
URLs the models haven't seen.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.tables import let, read_table, small_side, stored

# Host suffix and start of the path, with the verdict.
RULES = {
    ("com", "/"): "allow",
    ("example.com", "/en/"): "block",
    ("www.example.com", "/en/"): "allow",
    ("net", "/es/"): "block",
    ("net", "/fr/"): "block",
}
ORDER = 5  # characters of the longest context
SMOOTHING = 4.0
HELD_OUT = 5  # one URL in so many sets the limit instead of teaching
BINS = 4000  # of the score, from -10 to 10


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[tuple[str, str], str] = RULES) -> Column:
    """The longest rule for a host or its subdomains and the start of a path; null without any."""
    out = F.lit(None).cast("string")
    for suffix, start in sorted(rules, key=lambda r: len(r[0] + r[1])):  # later ones come before
        out = F.when(((host == suffix) | host.endswith("." + suffix)) & path.startswith(start), suffix + start).otherwise(out)
    return out


def _grams(url: Column) -> Column:
    """Every character with up to ``ORDER`` before it; shorter strings only stand at the start."""
    return let(F.split(url, ""), lambda chars: F.transform(chars, lambda c, i: F.concat(
        *[F.coalesce(F.get(chars, i - k), F.lit("")) for k in range(ORDER, 0, -1)], c)))


def character_models(urls: DataFrame) -> DataFrame:
    """gram and ratio: the log-likelihood ratio of allowed to blocked for each gram's last character.

    ``urls``: url, n (its rows), blocked, teaches.  All grams of ``urls`` get a ratio; those with ``teaches`` count.
    """
    taught = lambda blocked: F.when(F.col("teaches") & (F.col("blocked") == blocked), F.col("n")).otherwise(0)
    grams = stored(
        urls.select(F.explode(_grams(F.col("url"))).alias("gram"), taught(False).alias("allowed"), taught(True).alias("blocked"))
        .groupBy("gram").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")), "url-grams")
    same_context = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))  # a row for each next character
    shorter = None
    for k in range(ORDER + 1):
        level = grams.groupBy(F.expr(f"right(gram, {k + 1})").alias("gram")).agg(
            F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        level = level.select("*", *[F.sum(c).over(same_context).alias(f"all_{c}") for c in ("allowed", "blocked")])
        if shorter is None:
            level = level.select("*", F.lit(1 / 256).alias("p_allowed"), F.lit(1 / 256).alias("p_blocked"))
        else:
            level = level.withColumn("end", F.expr(f"right(gram, {k})")).join(shorter.withColumnRenamed("gram", "end"), "end")
        shorter = level.select("gram", *[
            ((F.col(c) + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"all_{c}") + SMOOTHING)).alias(f"p_{c}") for c in ("allowed", "blocked")])
    return stored(shorter.select("gram", (F.log("p_allowed") - F.log("p_blocked")).alias("ratio")), "url-models")


def scored(urls: DataFrame, models: DataFrame) -> DataFrame:
    """url, n, blocked, teaches and ``score``, the mean ratio of its characters, of different ``urls``."""
    keys = ["url", "n", "blocked", "teaches"]
    return urls.select(*keys, F.explode(_grams(F.col("url"))).alias("gram")).join(small_side(models), "gram").groupBy(*keys).agg(
        F.avg("ratio").alias("score"))


def limit_of(held_out: DataFrame) -> float:
    """The score from which a URL is allowed: the one that gets most of either kind right in ``held_out`` (score, blocked, n)."""
    share = F.least(F.greatest(F.floor((F.col("score") + 10) * BINS / 20), F.lit(0)), F.lit(BINS - 1)).cast("int")
    counts = np.zeros((2, BINS))
    for row in held_out.groupBy("blocked", share.alias("bin")).agg(F.sum("n").alias("count")).collect():  # 2 * BINS at most
        counts[int(row["blocked"]), row["bin"]] = row["count"]
    if not counts.sum(axis=1).all():
        return 0.0
    allowed, blocked = np.cumsum(counts / counts.sum(axis=1, keepdims=True), axis=1)
    right = np.concatenate([[0.0], blocked - allowed])  # what lies below a limit
    best = np.flatnonzero(right == right.max())
    return float(best[len(best) // 2]) * 20 / BINS - 10


def judge_urls(pages: DataFrame, rules: dict[tuple[str, str], str] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and score of every row of ``pages`` (page_id, url).

    A null url, or one without ``://``, has an empty host and path and no rule.  An
    empty url scores 0; it is allowed if the limit is 0 or less.  Without any blocked
    or any allowed URL among the ruled ones, the limit is 0.
    """
    blocked = F.lit(None).cast("boolean")
    for (suffix, start), verdict in rules.items():
        blocked = F.when(F.col("rule") == suffix + start, F.lit(verdict == "block")).otherwise(blocked)

    def ruled(urls: DataFrame) -> DataFrame:
        parts = urls.select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        return parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)).withColumn("blocked", blocked)

    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    urls = stored(
        ruled(pages.where("url <> ''").groupBy("url").agg(F.count("*").alias("n")))
        .select("url", "n", "blocked", (F.col("blocked").isNotNull() & ~held_out).alias("teaches")), "urls")
    scores = stored(scored(urls, character_models(urls)), "url-scores")
    limit = limit_of(scores.where("blocked IS NOT NULL AND NOT teaches"))
    score = F.coalesce("score", F.lit(0.0))
    return ruled(pages.select("page_id", "url")).join(scores.select("url", "score"), "url", "left").select(
        "page_id", "host", "path", "rule",
        F.when(F.coalesce("blocked", score < limit), "block").otherwise("allow").alias("verdict"), score.alias("score"))


def run_judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the url of every page."""
    return judge_urls(read_table(spark, data_dir, "pages", "page_id", "url"))
