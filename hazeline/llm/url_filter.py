"""Apply URL allow and block rules using Bloom cascade lookups instead of a join.

Each URL generates a few lookup keys: every host suffix, combined with every path prefix whose length
matches some rule's. The keys of all URLs form the cascade's universe, so every lookup is exact, and
the pages themselves are never shuffled, regardless of host skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.bloom_cascade import BloomCascade
from hazeline.llm.columns import let, as_text, unpacked
from hazeline.workspace import materialize

RULES_SCHEMA = "host string, path string, verdict string"
KEYS_PER_CASCADE = 2_000_000

_VERDICTS = ("allow", "block")
_LISTED = "listed"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    url: str = "url",
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `listed_host` and `verdict` columns.

    A rule (`RULES_SCHEMA`) matches its host and all subdomains if its path is a prefix of the URL's.
    The longest matching rule applies; ties go to the longer host, then to ``block``. If no rule
    matches, a URL is blocked if `blocklist` contains its `host` or a parent domain, else allowed.

    A null URL, or one without ``://``, has an empty host and path. Rules without a host or a valid
    verdict are ignored; a null or empty rule path matches every path. Duplicate rows and other columns
    pass through, and empty input gives empty output. Lists longer than `keys_per_cascade` are sharded
    across several cascades, applied sequentially, which bounds per-task memory.
    """
    entries = materialize(_build_lookup_entries(rules, blocklist))
    num_entries, depths, lengths = entries.select(
        F.count("*"), F.collect_set("depth"), F.collect_set("length")
    ).first()
    host, path = parse_url_parts(url)
    df = pages.select(
        F.struct("*").alias("row"), host.alias("host"), path.alias("path")
    )
    candidates = _candidate_entries(sorted(depths), sorted(lengths))
    universe = df.select(F.explode(candidates["key"]).alias("key"))
    df = df.withColumn("hits", F.array())
    num_shards = max(math.ceil(num_entries / keys_per_cascade), 1)
    for shard in range(num_shards):
        shard_entries = entries.filter(
            F.pmod(F.hash("key"), F.lit(num_shards)) == shard
        )
        cascade = BloomCascade.of(shard_entries, universe)
        matches = F.filter(
            candidates, lambda candidate: cascade.contains(candidate["key"])
        )
        df = (materialize(df) if shard else df).withColumn(
            "hits", F.concat("hits", matches)
        )
    return _with_verdict(df)


def parse_url_parts(url: Column | str) -> tuple[Column, Column]:
    """Extract the host (after the first ``://``, with A-Z lowercased) and the path (up to ? or #)."""
    host, path = (
        F.regexp_extract(as_text(url), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _ascii_lower(host: Column | str) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _lookup_key(kind: Column, host: Column, path: Column) -> Column:
    """Build a ``?``-delimited key. No URL has ``?`` in its host or path, so keys cannot collide."""
    return F.concat_ws("?", kind, host, path)


def _build_lookup_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Build the rule and blocklist lookup keys, with their host label counts and path lengths."""
    valid_rules = rules.filter(F.col("verdict").isin(*_VERDICTS))
    entries = valid_rules.select("verdict", "host", as_text("path").alias("path"))
    if blocklist is not None:
        entries = entries.union(blocklist.select(F.lit(_LISTED), "host", F.lit("")))
    return entries.filter(F.col("host") != "").select(
        _lookup_key(F.col("verdict"), _ascii_lower("host"), F.col("path")).alias("key"),
        F.size(F.split("host", r"\.")).alias("depth"),
        F.when(F.col("verdict") != _LISTED, F.length("path")).alias("length"),
    )


def _candidate_entries(depths: list[int], lengths: list[int]) -> Column:
    """Build every entry that could match `host` and `path`. Larger structs take precedence."""
    host, path = F.col("host"), F.col("path")
    num_labels = F.size(F.split(host, r"\."))
    valid_depths = F.filter(
        F.lit(depths).cast("array<int>"), lambda depth: depth <= num_labels
    )
    domains = F.transform(
        valid_depths,
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )
    valid_lengths = F.filter(
        F.lit(lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )
    prefixes = F.transform(valid_lengths, lambda length: F.substring(path, 1, length))

    def build_entry(kind: str, domain: Column, prefix: Column) -> Column:
        return F.struct(
            (F.length(domain) + F.length(prefix)).alias("length"),
            F.length(domain).alias("host_length"),
            F.lit(kind).alias("kind"),
            F.concat(domain, prefix).alias("name"),
            _lookup_key(F.lit(kind), domain, prefix).alias("key"),
        )

    def build_domain_entries(domain: Column) -> Column:
        rules = F.transform(
            prefixes,
            lambda prefix: F.array(
                *(build_entry(kind, domain, prefix) for kind in _VERDICTS)
            ),
        )
        return F.concat(
            F.flatten(rules), F.array(build_entry(_LISTED, domain, F.lit("")))
        )

    return F.flatten(F.transform(domains, build_domain_entries))


def _with_verdict(df: DataFrame) -> DataFrame:
    def select_best_matches(hits: Column) -> Column:
        rule_match = F.array_max(F.filter(hits, lambda hit: hit["kind"] != _LISTED))
        blocklist_match = F.array_max(
            F.filter(hits, lambda hit: hit["kind"] == _LISTED)
        )
        return F.array(
            F.struct(rule_match.alias("rule"), blocklist_match.alias("listed"))
        )

    best_matches = df.select(
        "row", "host", "path", F.inline(let(F.col("hits"), select_best_matches))
    )
    blocklist_verdict = F.when(F.col("listed").isNull(), "allow").otherwise("block")
    return unpacked(
        best_matches,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        listed_host=F.col("listed.name"),
        verdict=F.coalesce("rule.kind", blocklist_verdict),
    )
