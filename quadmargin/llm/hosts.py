"""URL filtering: fixed rules first, then a host reputation learned from labelled pages.

Bad-page counts are shrunk down a tree: all pages, public suffix (``com``), registered domain
(``example.com``), host (``blog.example.com``).  Each node's bad rate has a beta prior centred on its parent's
estimate; how strongly it pulls is estimated from how much the nodes of that level differ (empirical Bayes).
A host with few pages so follows its domain, and one with many its own record.  A page is blocked when even
the lower bound of its host's bad rate is well above the rate of all pages.  Everything is a column expression or a join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadmargin.session import checkpointed

# Labels that stand before a two-letter country code in a public suffix, as in co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """Public suffix by rule: the last label, or the last two as in ``co.uk``."""
    two = F.regexp_extract(host, rf"(?:^|\.)((?:{'|'.join(SECOND_LEVEL)})\.[a-z]{{2}})$", 1)
    return F.when(two != "", two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """Registered domain: the public suffix and one label before it."""
    two = F.size(F.split(suffix_of(host), r"\.", -1)) == 2
    return F.when(two, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct (``rule``, ``verdict``) of the longest rule that fits, or null.

    ``rules`` is a short list of (verdict, ``host/path``).  A rule fits its host and all subdomains when the
    page's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        of, slash, start = rule.partition("/")
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrink(level: DataFrame) -> DataFrame:
    """Add ``strength`` and ``rate`` to rows of (``pages``, ``bad``, ``above``: the parent's rate).

    A node of n pages deviates from its parent's rate m by n (p - m)² / (m (1 - m)), which is 1 + (n - 1) rho on
    average; rho, summed over the level, gives the prior's weight in pages, (1 - rho) / rho.
    """
    apart = F.col("pages") * F.pow(F.col("bad") / F.col("pages") - F.col("above"), 2) / (F.col("above") * (1 - F.col("above")))
    found = level.agg(((F.sum(apart) - F.count("*")) / (F.sum("pages") - F.count("*"))).alias("rho")).first()["rho"]
    rho = min(max(found, 1e-4), 0.99) if found is not None else 0.5  # null: one page in every node
    strength = (1 - rho) / rho
    rate = (F.col("bad") + strength * F.col("above")) / (F.col("pages") + strength)
    return level.withColumns({"strength": F.lit(strength), "rate": rate})


def host_reputation(outcomes: DataFrame, url: str = "url", bad: str = "bad", z: float = 1.645) -> DataFrame:
    """One row per host: ``pages``, ``bad``, posterior mean ``rate`` of bad pages, its lower bound ``at_least``, and
    ``odds_ratio``, the odds of a bad page at that bound divided by those over all pages.

    ``outcomes`` has one row per labelled page (``bad`` true, false, or null for unknown, which counts as no
    page).  Repeated rows count each time.  ``z`` is the bound's distance in posterior standard deviations.
    """
    host = F.col("host")
    hosts = checkpointed(
        outcomes.where(F.col(bad).isNotNull()).select(host_of(F.col(url)).alias("host"), F.col(bad).cast("long").alias("bad"))
        .groupBy("host").agg(F.count("*").alias("pages"), F.sum("bad").alias("bad"))
        .select("host", domain_of(host).alias("domain"), suffix_of(host).alias("suffix"), "pages", "bad"),
        "hosts",
    )
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    # half a good and half a bad page keep the overall rate inside 0 and 1
    overall = hosts.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 0.5) / (F.coalesce(F.sum("pages"), F.lit(0)) + 1)).alias("rate")).first()["rate"]
    suffixes = _shrink(hosts.groupBy("suffix").agg(*sums).withColumn("above", F.lit(overall)))
    domains = _shrink(hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes.select("suffix", F.col("rate").alias("above")), "suffix"))
    found = _shrink(hosts.join(domains.select("suffix", "domain", F.col("rate").alias("above")), ["suffix", "domain"]))
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("pages") + F.col("strength") + 1))
    found = found.withColumn("at_least", F.greatest(F.col("rate") - z * spread, F.lit(0.0)))
    odds_ratio = F.col("at_least") / (1 - F.col("at_least")) * (1 - overall) / overall
    return found.select("host", "pages", "bad", "rate", "at_least", odds_ratio.alias("odds_ratio"))


def judge_urls(
    pages: DataFrame, reputation: DataFrame, rules: list[tuple[str, str]], url: str = "url", limit: float = 2.0,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``at_least``, ``odds_ratio`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides; without one, a host is blocked when its ``odds_ratio`` is above ``limit``.  Hosts
    without labelled pages are allowed.  Null urls and urls without ``://`` have an empty host and path.  Columns of
    these names already in ``pages`` are replaced.  Every row is kept.
    """
    kept = pages.drop("host", "path", "rule", "at_least", "odds_ratio", "verdict")
    judged = kept.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    # written first, so that a host with very many pages can be split by the join
    known = checkpointed(reputation.select("host", "at_least", "odds_ratio"), "reputation")
    judged = judged.join(known, "host", "left").withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("odds_ratio") > limit, "block").otherwise("allow")
    return judged.select(
        *kept.columns, "host", "path", F.col("_rule.rule").alias("rule"), "at_least", "odds_ratio",
        F.coalesce("_rule.verdict", own).alias("verdict"),
    )
