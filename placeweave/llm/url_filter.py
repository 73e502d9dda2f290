"""URL allow/block filtering with hierarchical host and path rules, scalable to large rule sets.

Reversing a host's labels makes each parent domain a prefix. One prefix join finds the matching
rule hosts for each distinct host, and a second finds the longest matching rule path for each of
those. The rules do not need to fit in memory, each distinct (host, path) pair is evaluated once,
and no Python UDFs are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
)

from placeweave.llm.frames import with_lookup_columns
from placeweave.llm.prefix_join import prefix_join
from placeweave.llm.words import ascii_lower
from placeweave.schemas import require_columns
from placeweave.sources.scratch import checkpoint

RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` and ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The rule
    with the longest combined host and path takes precedence, with ties broken by the longer host.
    For duplicate rules, ``block`` overrides ``allow``. If no rule matches, ``rule`` is null and
    ``default`` applies. A null URL, or one without ``://``, has an empty host and path and matches
    no rule.

    A rule with no path covers its entire host. Rules with no host or no verdict are ignored.
    """
    require_columns(pages, ["url"], "pages")
    require_columns(rules, ["verdict", "host", "path"], "rules")
    pages = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    distinct_urls = checkpoint(pages.select("host", "path").distinct())
    rules = checkpoint(
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )

    host_matches = prefix_join(
        _reversed_host_keys(distinct_urls), _reversed_host_keys(rules)
    )
    rule_hosts = checkpoint(
        host_matches.select("host", explode("stack.host").alias("ruled_host"))
    )
    # Hosts cannot contain a slash, so it is a safe delimiter even when the path is empty.
    candidates = distinct_urls.join(rule_hosts, "host").selectExpr(
        "host", "path", "concat(ruled_host, '/', path) AS key"
    )
    path_matches = prefix_join(
        candidates, rules.withColumn("key", expr("concat(host, '/', path)"))
    )

    longest_match = element_at("stack", -1)
    rule = concat(longest_match.host, longest_match.path)
    ranked_rule = struct(
        length(rule),
        length(longest_match.host),
        rule.alias("rule"),
        longest_match.verdict.alias("verdict"),
    )
    url_key = struct("host", "path")
    best_matches = path_matches.groupBy(url_key.alias("key")).agg(
        F.max(ranked_rule).alias("claim")
    )
    return with_lookup_columns(
        pages,
        url_key,
        checkpoint(best_matches.select("key", "claim.rule", "claim.verdict")),
        lambda match: {
            "rule": match.rule,
            "verdict": coalesce(match.verdict, lit(default)),
        },
    )


def _reversed_host_keys(df: DataFrame) -> DataFrame:
    """Return distinct hosts with a reversed ``key``, e.g. ``com.example.`` for ``example.com``."""
    labels = reverse(split("host", r"\."))
    return (
        df.select("host").distinct().withColumn("key", concat_ws(".", labels, lit("")))
    )
