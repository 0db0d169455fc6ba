"""URL filtering with allowlists and blocklists of hosts and path prefixes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import pack_columns, unpack_columns
from tillbook.llm.prefix_sweep import with_matching_prefixes
from tillbook.operators.joins import attach, broadcast_if_small
from tillbook.session import materialize_narrow

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def with_url_verdict(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule``, and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block), and may be arbitrarily large.
    A rule matches its host and all subdomains (ASCII case-insensitive) when its path is a prefix of
    the URL path. The longest rule takes precedence, then the longer host, then block over allow.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host is everything between the first ``://`` and the path, query or fragment. A null URL,
    or one without ``://``, has an empty host and path. Rules without a host or a verdict are
    ignored, and a null rule path matches every path. URLs may have any length. Duplicate pages are
    preserved and get the same verdict; rules are deduplicated.
    Empty input returns an empty DataFrame. Existing columns with the output names are overwritten.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_pages = pack_columns(
        pages,
        host=_lowercase_host(F.regexp_extract(url, _HOST_AND_PATH, 1)),
        path=F.regexp_extract(url, _HOST_AND_PATH, 2),
    )
    best_matches = _find_best_matching_rules(
        parsed_pages.select("host", "path").distinct(), _normalize_rules(rules)
    )
    best_matches = broadcast_if_small(materialize_narrow(best_matches))
    classified_pages = attach(parsed_pages, best_matches, ["host", "path"]).fillna(
        {"verdict": default}
    )
    return unpack_columns(classified_pages, "host", "path", "rule", "verdict")


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the best rule per URL by prefix matching, first on domain and then on path."""
    domains = rules.select(F.col("domain").alias("key")).distinct()
    domain_matches = with_matching_prefixes(
        urls.withColumn("key", _reverse_host("host")), domains
    )
    candidates = domain_matches.select(
        "host", "path", F.explode("stack.key").alias("domain")
    )

    key = F.concat("domain", F.lit("/"), "path").alias("key")
    rule = F.concat("host", "path")
    priority = F.struct(F.length(rule), F.length("host"), rule.alias("rule"), "verdict")
    path_matches = with_matching_prefixes(
        candidates.select(key, "host", "path"),
        rules.select(key, priority.alias("standing")),
    )
    return (
        path_matches.filter(F.size("stack") > 0)
        .groupBy("host", "path")
        .agg(F.max(F.element_at("stack.standing", -1)).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path. Block takes precedence because it sorts after allow."""
    return (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            _lowercase_host("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("domain", _reverse_host("host"))
    )


def _reverse_host(host: str) -> Column:
    """Convert ``www.example.net`` to ``net.example.www.``, so parent domains become prefixes."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _lowercase_host(host: Column | str) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
