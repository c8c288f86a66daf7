"""URL filters: editors' rules first, then the reputation of the host.

Some pages have a label, good or bad. A host with few labels can't be judged by its
own share of bad pages, so that share is shrunk towards what is usual around it:

    all pages -> suffix (org, co.uk) -> registered domain (example.org) -> host

On each level, the mean of the level above is the mean of a beta prior. Its strength
is estimated from the labels themselves (empirical Bayes): where the shares of
siblings differ little beyond chance, the prior is strong. A host is blocked if the
lower bound of its posterior share of bad pages is over ``max_bad``, so a few bad
pages don't condemn one.

Labels are counted for each host before anything is shuffled, and only the hosts to
block are joined back to the pages.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.text import broadcast_if_small, unused_name
from vigil.operators.components import stored

#: Names under which registries of countries hand out domains, as in co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path with its first slash, up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else NULL.

    A rule is a host and the beginning of a path, such as ``example.com/en/``. It fits
    the host and all its subdomains. Every rule is tried in turn, so this is meant for
    lists that people write, not for feeds of a million entries.
    """

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest_first], F.lit(None).cast("string"))


def _levels(host: Column) -> dict[str, Column]:
    """Suffix, registered domain and host name, without user and port. An address in
    numbers is its own domain and has no suffix."""
    name = F.regexp_replace(host, r"^.*@|:\d*$|\.$", "")
    country = rf"(?:(?:{'|'.join(SECOND_LEVEL)})\.)?[^.]{{2}}"
    numeric = name.rlike(r"^[\d.]+$") | name.startswith("[")
    suffix = F.when(numeric, "").otherwise(F.regexp_extract(name, rf"(?:^|\.)({country}|[^.]+)$", 1))
    domain = F.when(numeric, name).otherwise(F.regexp_extract(name, rf"([^.]+\.(?:{country}|[^.]+)|^[^.]*)$", 1))
    return {"suffix": suffix, "domain": domain, "host": name}


def _strength(children: DataFrame) -> float:
    """How many labels the prior of a level is worth, from ``(n, bad, prior)`` of its
    members: the beta-binomial spread that their counts have beyond chance (method of
    moments)."""
    chance = F.col("prior") * (1 - F.col("prior"))
    sums = children.agg(
        F.sum((F.col("bad") - F.col("n") * F.col("prior")) ** 2).alias("spread"),
        F.sum(F.col("n") * chance).alias("expected"),
        F.sum(F.col("n") * (F.col("n") - 1) * chance).alias("pairs"),
    ).first()
    if not sums.pairs:
        return 10.0  # no member has two labels: nothing to learn from
    alike = min(max((sums.spread - sums.expected) / sums.pairs, 1e-3), 0.9)
    return 1 / alike - 1


def host_reputations(outcomes: DataFrame, bound: float = 1.645) -> DataFrame:
    """``(host, n, bad, bad_share, least_bad)`` for each host of ``outcomes(host, bad)``.

    ``bad`` is 1 or 0, or NULL for a page without a label: a host without labels gets
    the share of its domain. ``bad_share`` is the posterior mean, and ``least_bad`` lies
    ``bound`` standard deviations below it. Empty hosts are passed over.
    """
    levels = _levels(F.col("host"))
    counted = stored(
        outcomes.where("host != ''")
        .groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad"))
        .select("n", "bad", F.col("host").alias("as_written"), *[column.alias(name) for name, column in levels.items()])
    )
    total = counted.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total.bad or 0) + 1) / ((total.n or 0) + 2)
    above = None
    for number, level in enumerate(LEVELS, 1):
        members = counted.groupBy(*LEVELS[:number]).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if above is None:
            members = members.withColumn("prior", F.lit(overall))
        else:
            members = members.join(above, list(LEVELS[: number - 1]))
        members = stored(members)
        strength = _strength(members)
        share = (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)
        if level != "host":
            above = members.select(*LEVELS[:number], share.alias("prior"))
    certainty = F.col("labels") + strength + 1
    found = members.select(*LEVELS, share.alias("bad_share"), F.col("n").alias("labels"))
    found = found.withColumn("least_bad", F.col("bad_share") - bound * F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / certainty))
    return counted.join(found, list(LEVELS)).select(F.col("as_written").alias("host"), "n", "bad", "bad_share", "least_bad")


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: dict[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    max_bad: float = 0.5,
    bound: float = 1.645,
) -> DataFrame:
    """``(id, url, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` gives ``allow`` or ``block`` for hosts and paths; the longest that fits a
    page decides. All other pages are blocked if their host's reputation is bad, which
    is learnt from ``labels(id, bad)`` with ``bad`` 1 or 0. If an id has several labels,
    a bad one counts. A page whose URL is NULL or has no host is allowed unless a rule
    says otherwise, and so are all where there are no labels. Repeated pages count
    each time. Other columns of ``pages`` are not read.
    """
    if unknown := set(rules.values()) - {"allow", "block"}:
        raise ValueError(f"rules must say allow or block, not {unknown}")
    if malformed := [rule for rule in rules if not re.match(r"[^/]+/", rule)]:
        raise ValueError(f"rules need a host and a slash: {malformed}")
    url = F.col(f"`{url_col}`")
    urls = pages.select(F.col(f"`{id_col}`").alias("id"), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    known = labels.select(F.col("id"), F.col("bad").cast("int").alias("bad")).where("bad IS NOT NULL")
    known = known.groupBy("id").agg(F.max("bad").alias("bad"))
    reputations = host_reputations(urls.select("id", "host").join(known, "id", "left"), bound)
    shunned = stored(reputations.where(F.col("least_bad") > max_bad).select("host", F.lit(True).alias("shunned")))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    decided = reduce(lambda so_far, item: so_far.when(F.col("rule") == item[0], item[1]), rules.items(), F.when(F.lit(False), ""))
    return (
        urls.join(broadcast_if_small(shunned, 1_000_000), "host", "left")
        .withColumn("rule", rule)
        .select(
            F.col("id").alias(id_col),
            F.col("url").alias(url_col),
            "host",
            "path",
            "rule",
            F.coalesce(decided, F.when(F.col("shunned"), "block").otherwise("allow")).alias("verdict"),
        )
    )
