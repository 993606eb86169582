"""URL filter: a list of rules, and for URLs without a rule a character model of both verdicts.

Two smoothed Markov models of variable order, one of allowed and one of blocked URLs, learn
from the URLs that the rules decide. A URL's score is its log-likelihood under the first
less that under the second, for each character. The cut-off is calibrated on URLs that the
models have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from cadence.sources.tables import saved


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and a path, such as ``example.org/en/``."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        """The host or a subdomain of it, with a path that starts with the rule's."""
        own_host, slash, own_path = self.pattern.partition("/")
        return ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)


RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies behind the first ``://``: the host, A-Z lower-cased, and the path without query
    and fragment. Both are empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def with_rules(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, and the longest rule that fits with its verdict (else null)."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    longest = sorted(rules, key=lambda r: -len(r.pattern))
    first = lambda value: F.coalesce(*(
        F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in longest), F.lit(None).cast("string"))
    return parts.withColumns({"rule": first(lambda r: r.pattern), "rule_verdict": first(lambda r: r.verdict)})


def character_windows(urls: DataFrame, order: int) -> DataFrame:
    """A row for each character of ``address``: ``seen``, that character and up to ``order`` before it."""
    padded = urls.withColumn("address", F.concat(F.lit("^"), "address", F.lit("$")))
    at = padded.withColumn("place", F.explode(F.sequence(F.lit(2), F.length("address"))))
    seen = F.expr(f"substring(address, greatest(1, place - {order}), least(place, {order} + 1))")
    return at.withColumn("seen", seen).drop("address", "place")


def train(labelled: DataFrame, order: int = 5, smoothing: float = 2.0) -> DataFrame:
    """Log-likelihood ratios of character windows from URLs with a verdict.

    labelled: ``address`` and ``allowed``. Each window of one to ``order + 1`` characters gets
    its probability given the characters before the last one, mixed with that of the next
    shorter window (weight ``smoothing``), under either verdict. Returns window and ratio for
    every window. The model is a table to join with, so its size needs no bound.
    """
    full = character_windows(labelled, order).groupBy("seen").agg(
        F.count_if("allowed").alias("yes"), F.count_if(~F.col("allowed")).alias("no"))
    ends = full.withColumn("window", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("seen")), lambda n: F.right("seen", n))))
    counts = saved(ends.groupBy("window").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")), "url-windows")
    contexts = counts.groupBy(F.expr("left(window, length(window) - 1)").alias("context")).agg(
        F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    known = counts.withColumn("context", F.expr("left(window, length(window) - 1)")).join(contexts, "context")
    # Shorter windows first: each length takes its back-off probability from the one before.
    shorter = None
    for length in range(1, order + 2):
        level = known.where(F.length("window") == length)
        if shorter is None:
            level = level.withColumns({"low_yes": F.lit(1 / 256), "low_no": F.lit(1 / 256)})
        else:
            level = level.withColumn("tail", F.expr("right(window, length(window) - 1)")).join(shorter, "tail")
        level = level.select("window", *(
            ((F.col(c) + smoothing * F.col(f"low_{c}")) / (F.col(f"all_{c}") + smoothing)).alias(c) for c in ("yes", "no")))
        level = saved(level, "url-level")
        model = level if shorter is None else model.unionByName(level)
        shorter = level.select(F.col("window").alias("tail"), F.col("yes").alias("low_yes"), F.col("no").alias("low_no"))
    return model.select("window", F.log(F.col("yes") / F.col("no")).alias("ratio"))


def score(urls: DataFrame, model: DataFrame, order: int = 5) -> DataFrame:
    """Mean log-likelihood ratio per character of each ``address``; other columns stay.

    Distinct windows are matched with the model first, each with the longest of its ends
    that the model knows, so that common windows meet the model once.
    """
    windows = character_windows(urls, order)
    distinct = windows.select("seen").distinct()
    ends = distinct.select("seen", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("seen")), lambda n: F.right("seen", n))).alias("window"))
    best = ends.join(model, "window").groupBy("seen").agg(F.max_by("ratio", F.length("window")).alias("ratio"))
    keys = [c for c in urls.columns if c != "address"]
    return windows.join(best, "seen", "left").groupBy(*keys).agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("score"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, order: int = 5, wrongly_blocked: float = 0.02) -> DataFrame:
    """Verdict of every URL: its rule's, else that of the character models.

    pages: columns ``page_id`` and ``url`` (null: an empty host and path); others are ignored
    and each row gives one row. The models learn from four fifths of the addresses that rules
    decide. On the last fifth the cut-off is set so that about the share ``wrongly_blocked``
    of the allowed ones would fall below it. If rules leave either verdict without an
    example, URLs without a rule are allowed.
    Returns page_id, host, path, rule, verdict and score (null where a rule decides).
    """
    judged = with_rules(pages, rules).withColumn("address", F.concat("host", "path"))
    part = F.pmod(F.xxhash64("address"), F.lit(5))
    known = judged.where(F.col("rule").isNotNull()).select("address", (F.col("rule_verdict") == "allow").alias("allowed"))
    model = saved(train(known.where(part > 0), order), "url-model")
    held_out = known.where((part == 0) & F.col("allowed")).select("address", F.monotonically_increasing_id().alias("id"))
    blocked = known.where(~F.col("allowed")).limit(1).count()
    cut = score(held_out, model, order).agg(F.percentile_approx("score", wrongly_blocked, 10_000)).first()[0] if blocked else None
    open_addresses = judged.where(F.col("rule").isNull()).select("address").distinct()
    scored = score(open_addresses.withColumn("key", F.col("address")), model, order)
    verdict = F.coalesce("rule_verdict", F.when(F.col("score") < F.lit(cut), "block").otherwise("allow"))
    return judged.join(scored.withColumnRenamed("key", "address"), "address", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("score")).alias("score"))
