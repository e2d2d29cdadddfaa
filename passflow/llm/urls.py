"""Allow and block pages by URL rules and by the reputation of their host.

Reputation comes from labelled pages. A host with few labels says little of
itself, so its share of good pages is shrunk towards that of its registered
domain, the domain's towards its suffix, and the suffix's towards all pages. The
beta-binomial prior of each level is as strong as the groups of that level are
alike. A host without labels is judged by the level above it. A host is blocked when even the upper end of what its posterior allows is
below the demanded share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty for null and without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _CAPITALS, _CAPITALS.lower()),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def matching_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (``host/path``) that fits ``host`` and ``path``, and its verdict; else null.

    A rule holds for its host and all subdomains, where the path starts with the rule's.
    """
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, path = rule.partition("/")
        fits = ((F.col("host") == domain) | F.col("host").endswith("." + domain)) & F.col("path").startswith(slash + path)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, rules[rule]).otherwise(verdict)
    return name, verdict


def _strength(groups: DataFrame) -> float:
    """Weight of a level's prior in pages, from how much its groups (``n`` labels, ``good``) differ.

    Moments of the beta-binomial: the share of variance that lies between groups is 1 / (weight + 1).
    """
    total = groups.agg(F.count(F.lit(1)).alias("g"), F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum(F.col("n") * F.col("n")).alias("nn"),
                       F.sum(F.col("good") * F.col("good") / F.col("n")).alias("between")).first()
    if not total["n"] or total["g"] < 2 or total["n"] <= total["g"]:
        return 10.0
    g, n, good = total["g"], total["n"], total["good"]
    between = (total["between"] - good * good / n) / (g - 1)
    within = (good - total["between"]) / (n - g)
    size = (n - total["nn"] / n) / (g - 1)
    share = (between - within) / max(between + (size - 1) * within, 1e-12)
    return min(max(1 / max(share, 1e-4) - 1, 1.0), 1000.0)


def host_reputation(labelled: DataFrame, pages: DataFrame, deviations: float = 1.645) -> DataFrame:
    """Posterior share of good pages for every host of ``pages`` (``host``), from ``labelled`` (``host``, ``good``).

    Returns ``host``, ``n``, ``share`` and ``upper``, the share plus ``deviations`` posterior standard deviations.
    A host without labels has ``n`` 0 and the share of its domain, else of its suffix, else of all labelled pages.
    """
    above = {"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)}
    hosts = (labelled.where("good is not null and host <> ''").groupBy("host")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("good").cast("long")).alias("good"))
             .withColumns(above))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    mean = F.lit((total["good"] or 0) / total["n"] if total["n"] else 0.5)

    def shrunk(level: DataFrame, towards: Column) -> Column:
        weight = _strength(level)
        return (F.col("good") + weight * towards) / (F.col("n") + weight)

    suffixes = suffixes.select("suffix", shrunk(suffixes, mean).alias("of_suffix"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(domains, F.col("of_suffix")).alias("of_domain"))
    weight = _strength(hosts)
    share = F.col("share")
    every = (pages.select("host").where("host <> ''").distinct().join(hosts.select("host", "n", "good"), "host", "left")
             .fillna(0, ["n", "good"]).withColumns(above))
    prior = F.coalesce("of_domain", "of_suffix", mean)
    return (every.join(domains, "domain", "left").join(suffixes, "suffix", "left")
            .withColumn("share", (F.col("good") + weight * prior) / (F.col("n") + weight))
            .select("host", "n", "share", (share + deviations * F.sqrt(share * (1 - share) / (F.col("n") + weight + 1))).alias("upper")))


def judged_pages(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], least_share: float = 0.5) -> DataFrame:
    """Verdict on every URL of ``pages`` (``page_id``, ``url``).

    ``outcomes`` (``page_id``, ``good``) labels some pages. ``rules`` maps ``host/path`` to ``allow`` or ``block``.
    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``: the rule's, else ``block`` for hosts whose
    reputation stays below ``least_share``, else ``allow``. URLs without a host are allowed.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    labels = outcomes.select("page_id", "good").where("page_id is not null")
    bad = host_reputation(parsed.join(labels, "page_id").select("host", "good"), parsed).where(F.col("upper") < least_share)
    rule, verdict = matching_rule(rules)
    return (parsed.join(bad.select("host", F.lit("block").alias("reputation")), "host", "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, "reputation", F.lit("allow")).alias("verdict")))
