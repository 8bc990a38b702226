"""URL allowlist and blocklist filtering using only built-in Spark functions.

Each URL is expanded into the few canonical lookup keys it could be listed under. A blocked Bloom
filter built from the list drops nearly all keys during the scan. An exact hash join then removes
the false positives, so the list itself is never broadcast.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    inline,
    left,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from larder.llm.bloom import apply_bloom_filter
from larder.llm.rows import unused_name
from larder.session import shuffle_partitions

ALLOW, BLOCK = "allow", "block"
# Bounds the set of distinct rule lengths, the only rule data collected to the driver.
MAX_RULE_LENGTH = 4096

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TRACKING_PARAMETER = "^(utm_[a-z]+|fbclid|gclid|msclkid)="
# Prefix that distinguishes exact-URL keys from rule keys. No host can start with it.
_EXACT_MATCH_MARKER = "?"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, between the host and ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    params = split(regexp_extract(url, r"://[^?#]*+(?:\?([^#]*))?", 1), "&")
    filtered_params = F.filter(
        params, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
    )
    query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
    base_url = concat(host, rtrim(url_path(url), lit("/")))
    return when(host != "", concat_ws("?", base_url, query))


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of ``(verdict, host, path)`` rules."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    array_type = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1, numPartitions=1).select(inline(rows.cast(array_type)))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    bits_per_key: float = 16,
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule matches by path prefix on its host and all subdomains. The longest rule takes precedence,
    and ties resolve to ``block``. Rules without a host or a verdict are ignored, and a null path is
    treated as empty. A page with no matching rule is blocked if it matches a ``url`` in
    ``blocklist`` after canonicalization, and is allowed otherwise. A URL that is null or lacks
    ``://`` is allowed, with an empty host and path. ``rules`` and ``blocklist`` can be any size.
    """
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/").alias("path"),
        "verdict",
    ).filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    lookup = rules.select(concat("host", "path").alias("form"), "verdict")
    lookup_keys = _candidate_rule_keys(rules, col("host"), col("path"))
    if blocklist is not None:
        exact_key = concat(lit(_EXACT_MATCH_MARKER), canonical_url("url"))
        lookup = lookup.union(blocklist.select(exact_key, lit(BLOCK))).dropna()
        lookup_keys = array_append(lookup_keys, exact_key)

    page_key = xxhash64("page_id")
    candidates = pages.select(
        page_key.alias("page"),
        "url",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    ).select("page", "url", explode(lookup_keys).alias("form"))
    hits = _verify_candidate_hits(
        apply_bloom_filter(candidates, lookup, ["form"], bits_per_key), lookup
    )

    rule = when(~col("form").startswith(_EXACT_MATCH_MARKER), col("form"))
    best_match = F.max(struct(length(rule), "verdict", rule.alias("rule"))).alias(
        "best"
    )
    temp_name = unused_name(pages)
    matches = (
        hits.groupBy("page", "url").agg(best_match).select(struct("*").alias(temp_name))
    )
    match = col(temp_name)
    joined = pages.join(
        matches, [page_key == match["page"], col("url") == match["url"]], "left"
    )
    return joined.withColumns(
        {
            "host": url_host("url"),
            "path": url_path("url"),
            "rule": match["best"]["rule"],
            "verdict": coalesce(match["best"]["verdict"], lit(ALLOW)),
        }
    ).drop(temp_name)


def _candidate_rule_keys(rules: DataFrame, host: Column, path: Column) -> Column:
    """Combine each domain suffix with each path prefix, at the depths and lengths rules use."""
    too_long = length(concat("host", "path")) > MAX_RULE_LENGTH
    depths, lengths, n_too_long = rules.agg(
        collect_set(when(~too_long, size(split("host", r"\.")))),
        collect_set(when(~too_long, length("path"))),
        count_if(too_long),
    ).first()
    if n_too_long:
        raise ValueError(
            f"{n_too_long} rule(s) are longer than {MAX_RULE_LENGTH} characters"
        )

    def build_slices(sizes: list[int], slice_fn) -> Column:
        return array_distinct(
            transform(lit(sorted(sizes)).cast("array<int>"), slice_fn)
        )

    domains = build_slices(
        depths, lambda n: call_function("substring_index", host, lit("."), -n)
    )
    prefixes = build_slices(lengths, lambda n: left(path, n))
    return flatten(
        transform(domains, lambda d: transform(prefixes, lambda p: concat(d, p)))
    )


def _verify_candidate_hits(candidates: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join candidates to the lookup table to drop false positives and add the verdict.

    A single rule can match a third of all pages. To avoid skew, candidates are salted and only
    their distinct salted keys are joined to the lookup table.
    """
    salt = pmod(
        xxhash64("page", "url"), lit(shuffle_partitions(candidates.sparkSession))
    )
    salted = candidates.withColumn("salt", salt)
    distinct_keys = salted.select("form", "salt").distinct()
    matched_keys = distinct_keys.join(lookup.distinct().hint("shuffle_hash"), "form")
    return salted.join(matched_keys.hint("shuffle_hash"), ["form", "salt"])


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
