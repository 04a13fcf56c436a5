"""URL filtering by host reputation, learned from pages with known outcomes.

Few pages of a host have a known outcome, so its rate of bad pages is estimated by
empirical Bayes: a beta prior for every public suffix comes from all pages, one for every
registered domain from its suffix, and one for every host from its domain.  How strongly a
level follows the one above is fitted to how much the groups of that level really differ.
A host without any known outcome is judged by its prior alone.  A host is blocked when even
the lower posterior bound of its rate exceeds the limit.

Explicit rules come first: a rule names a host and the beginning of a path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

# Second-level labels under which domains are registered below a two-letter country suffix.
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")
MOST_PRIOR_PAGES = 1000.0   # weight of a prior, in pages, where groups do not differ at all

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a null url or one without ``://``."""
    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.char_length(url))).otherwise("")
    pages = pages.withColumn("_rest", F.coalesce(rest, F.lit("")))
    return (pages.withColumn("host", F.translate(F.regexp_extract("_rest", r"^([^/?#]*)", 1), _UPPER, _LOWER))
            .withColumn("path", F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1)).drop("_rest"))


def suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """The public suffix of a host and the domain registered under it."""
    labels = F.split(host, r"\.")
    shared = (F.char_length(F.element_at(labels, -1)) == 2) & (F.size(labels) > 2) & F.coalesce(
        F.try_element_at(labels, F.lit(-2)).isin(*SHARED_SECOND_LEVELS), F.lit(False))
    n = F.when(shared, 2).otherwise(1)
    tail = lambda count: F.array_join(F.slice(labels, F.greatest(F.size(labels) - count, F.lit(0)) + 1, count), ".")
    return tail(n), tail(n + 1)


def matching_rule(rules: Sequence[tuple[str, str]], host: str = "host", path: str = "path") -> Column:
    """Struct of ``rule`` and ``verdict`` for the longest rule that fits, else null.

    ``rules`` are pairs such as ``("block", "example.org/es/")``.  A rule fits its host and
    all subdomains where the path begins with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _prior_weight(groups: DataFrame, above: str) -> DataFrame:
    """One row: the pages that a group's prior counts for, by the method of moments.

    ``groups`` has ``bad`` and ``n`` per group and the rate of the level ``above``.  The
    spread of the groups' rates beyond what chance gives is what the groups differ by;
    groups without known outcomes say nothing about it.
    """
    groups = groups.where("n > 0")
    rate, p = F.col("bad") / F.col("n"), F.col(above)
    chance = F.sum(p * (1 - p))
    spread = F.sum(F.col("n") * F.pow(rate - p, 2))
    differing = F.greatest((spread - chance) / F.greatest(F.sum(F.col("n") * p * (1 - p)) - chance, F.lit(1e-9)),
                           F.lit(1 / (MOST_PRIOR_PAGES + 1)))
    return groups.agg(F.coalesce(F.least(1 / differing - 1, F.lit(MOST_PRIOR_PAGES)), F.lit(MOST_PRIOR_PAGES))
                      .alias("weight")).select(F.greatest("weight", F.lit(1.0)).alias("weight"))


def host_reputations(pages: DataFrame, outcomes: DataFrame, key: str = "page_id", bad: str = "bad",
                     deviations: float = 1.645) -> DataFrame:
    """Per host: expected share of bad pages and its lower bound.

    ``pages`` has ``key`` and ``host``; ``outcomes`` has ``key`` and ``bad`` (0 or 1).  The
    bound lies ``deviations`` posterior standard deviations below the expected share.  A
    host without known outcomes has the share of its domain, a domain without any that of
    its suffix, and a suffix without any the overall one; its bound allows both for what is
    unsure about that share and for how much hosts, domains and suffixes differ.
    """
    known = outcomes.where(F.col(bad).isNotNull()).select(key, F.col(bad).cast("double").alias("bad"))
    hosts = pages.join(known, key, "left").groupBy("host").agg(
        F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad"), F.count("bad").cast("double").alias("n"))
    suffix, domain = suffix_and_domain(F.col("host"))
    hosts = hosts.withColumn("suffix", suffix).withColumn("domain", domain)
    overall = hosts.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("rate_above"), (F.sum("n") + 1).alias("total_above"))
    above, level = overall, None
    for column in ("suffix", "domain", "host"):
        keys = [c for c in ("suffix", "domain", "host")[:("suffix", "domain", "host").index(column) + 1]]
        groups = hosts.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
        groups = groups.crossJoin(F.broadcast(above)) if level is None else groups.join(above, level)
        weighted = groups.crossJoin(F.broadcast(_prior_weight(groups, "rate_above")))   # one row
        a = F.col("bad") + F.col("weight") * F.col("rate_above")
        total = F.col("n") + F.col("weight")
        # without outcomes the variances of the prior and of the level above add up
        sure = F.when(F.col("n") > 0, total).otherwise(1 / (1 / F.col("weight") + 1 / F.col("total_above")))
        rated = weighted.select(*keys, (a / total).alias("rate"), sure.alias("total"))
        above, level = rated.select(*keys, F.col("rate").alias("rate_above"), F.col("total").alias("total_above")), keys
    sd = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("total") + 1))
    return rated.select("host", "rate", F.greatest(F.col("rate") - deviations * sd, F.lit(0.0)).alias("lower_bound"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (),
                key: str = "page_id", url: str = "url", most_bad: float = 0.5) -> DataFrame:
    """Judge every page: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share``.

    The verdict is the rule's, else ``block`` where the lower bound of the host's bad share
    exceeds ``most_bad``, else ``allow``.
    """
    located = with_host(pages.select(key, url), url).drop(url)
    hosts = host_reputations(located, outcomes, key).select(F.col("host").alias("_host"), "rate", "lower_bound")
    judged = (located.withColumn("_rule", matching_rule(rules))
              .join(hosts, F.col("host") == F.col("_host"), "left"))
    own = F.when(F.col("lower_bound") > most_bad, "block").otherwise("allow")
    return judged.select(key, "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", own).alias("verdict"), F.col("rate").alias("bad_share"))
