"""Allow or block pages based on explicit rules and host reputation, using only built-in DataFrame functions.

Reputation is an empirical Bayes estimate of a host's share of bad pages. The hierarchy runs from the whole web through
the public suffix and registered domain to the host, and each level has a beta prior centred on its parent. The prior's
weight is estimated from the variance between siblings. A host with few labels is therefore shrunk towards its domain's
reputation, while a host with many labels is scored mostly on its own data.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from snapharbor.llm.corpus import store
from snapharbor.operators.keyed import skew_join, split_skew_join

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.za",
    ),
    *(
        "com.ar",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "com.tw",
        "blogspot.com",
        "github.io",
        "wordpress.com",
    ),
)

LEVELS = ("suffix", "domain", "host")

# Prior weights as pseudo-counts of labelled pages: minimum, default (when siblings give no estimate) and maximum.
_WEAKEST_PRIOR = 2.0
_USUAL_PRIOR = 10.0
_STRONGEST_PRIOR = 1000.0


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    z_score: float = 1.645,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Classify each row of ``pages`` as allowed or blocked.

    ``labelled_pages`` provides ``url`` and ``is_bad``; rows without a host or a label are ignored. The longest matching
    rule takes precedence, with ties broken by rule order. If no rule matches, a page is blocked when the posterior
    lower bound of its host's bad share, at ``z_score`` standard deviations, exceeds ``max_bad_share``. A URL that is
    null or has no ``://`` gets an empty host and path, and the global reputation. Duplicate rows get the same verdict;
    extra columns are ignored.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_floor``.
    """
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    reputation = store(host_reputation(parsed.select("host"), labelled_pages, suffixes))
    matched_rule = _longest_matching_rule(rules)
    lower_bound = _wilson_lower_bound(col("bad_share"), col("weight"), z_score)
    reputation_verdict = when(lower_bound > max_bad_share, "block").otherwise("allow")
    return split_skew_join(parsed, reputation, ["host"]).select(
        *parsed.columns,
        matched_rule.rule.alias("rule"),
        coalesce(matched_rule.verdict, reputation_verdict).alias("verdict"),
        F.round("bad_share", 6).alias("bad_share"),
        F.round(lower_bound, 6).alias("bad_share_floor"),
    )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase its ASCII letters."""
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    return translate(
        coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")),
        alphabet.upper(),
        alphabet,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def host_reputation(
    hosts: DataFrame,
    labelled_pages: DataFrame,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Compute the beta posterior of each given or labelled ``host``: its mean ``bad_share`` and ``weight`` in pages."""
    host_labels = labelled_pages.select(
        url_host("url").alias("host"), col("is_bad").cast("boolean")
    ).filter("host != ''")
    counts = (
        host_labels.unionByName(hosts, allowMissingColumns=True)
        .groupBy("host")
        .agg(count("is_bad").alias("n"), count_if("is_bad").alias("n_bad"))
    )
    counts = store(
        counts.withColumns({"web": lit(""), **_parent_domains(col("host"), suffixes)})
    )
    totals = F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")

    posterior = _with_posterior(
        counts.groupBy("web").agg(*totals), lit(0.5), _WEAKEST_PRIOR
    )
    for parent_level, level in zip(("web", *LEVELS), LEVELS):
        parents = posterior.select(
            parent_level, struct("n", "n_bad", "bad_share").alias("parent")
        )
        children = store(
            skew_join(
                counts.groupBy(parent_level, level).agg(*totals),
                parents,
                [parent_level],
            )
        )
        posterior = _with_posterior(
            children,
            col("parent.bad_share"),
            _estimate_prior_weight(children, parent_level),
        )
    return posterior.select("host", "bad_share", "weight")


def _parent_domains(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract the public suffix and registered domain, ignoring user info, port and trailing dot.

    An IP address is its own domain and has an empty suffix.
    """
    hostname = regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    suffix, domain = (substring_index(hostname, ".", -n_labels) for n_labels in (1, 2))
    for n_labels in sorted(
        {public_suffix.count(".") + 1 for public_suffix in suffixes}
    ):
        candidate = substring_index(hostname, ".", -n_labels)
        suffix = when(candidate.isin(*suffixes), candidate).otherwise(suffix)
        domain = when(
            candidate.isin(*suffixes), substring_index(hostname, ".", -n_labels - 1)
        ).otherwise(domain)
    is_ip = hostname.rlike(r"^[0-9.]+\z|^\[")
    return {
        "suffix": when(is_ip, "").otherwise(suffix),
        "domain": when(is_ip, hostname).otherwise(domain),
    }


def _with_posterior(
    counts: DataFrame, prior_mean: Column, prior_weight: float
) -> DataFrame:
    weight = prior_weight + col("n")
    return counts.withColumns(
        {
            "bad_share": (prior_weight * prior_mean + col("n_bad")) / weight,
            "weight": weight,
        }
    )


def _estimate_prior_weight(children: DataFrame, parent_level: str) -> float:
    """Estimate a level's prior weight by the method of moments, as the ratio of within- to between-sibling variance."""
    n = col("n")
    share = col("n_bad") / col("n")
    parent = col("parent")
    stats = (
        children.filter(n > 0)
        .agg(
            F.sum(n * share * (1 - share)).alias("within"),
            F.sum(n - 1).alias("within_freedom"),
            F.sum(n * (share - parent.n_bad / parent.n) ** 2).alias("between"),
            (count("*") - count_distinct(parent_level)).alias("between_freedom"),
            F.sum(n * (1 - n / parent.n)).alias("spread"),
        )
        .first()
    )
    if not (stats.within_freedom and stats.between_freedom):
        return _USUAL_PRIOR
    within_var = stats.within / stats.within_freedom
    between_var = (stats.between - within_var * stats.between_freedom) / stats.spread
    return (
        min(max(within_var / between_var, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if between_var > 0
        else _STRONGEST_PRIOR
    )


def _wilson_lower_bound(share: Column, weight: Column, z_score: float) -> Column:
    """Approximate a lower beta quantile with the Wilson score bound. Unlike a normal approximation, it stays above 0."""
    correction = z_score**2 / weight
    return (
        share
        + correction / 2
        - sqrt(correction * (share * (1 - share) + correction / 4))
    ) / (1 + correction)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*matches, lit(None).cast("struct<rule string, verdict string>"))
