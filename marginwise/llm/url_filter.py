"""Allow or block pages by URL, using a Bloom filter cascade instead of a join.

Each URL is expanded into the candidate keys a rule could match: every host suffix combined with
every path prefix. The cascade is exact over the candidate keys of the whole corpus. Classification
is then a projection, so host skew adds no cost.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from marginwise.errors import InputError
from marginwise.llm.bloom import FilterCascade
from marginwise.llm.text import ascii_lower, coalesce_empty
from marginwise.llm.urls import extract_host, extract_path
from marginwise.session import materialize_table

# Keywords that mark a domain name as gambling, adult, pharmacy spam or advertising.
BLOCKED_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# One-character prefixes that identify which list a key belongs to.
_ALLOW, _BLOCK, _DOMAIN = "+", "-", "*"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    keys_per_pass: int = 2_000_000,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of ``allow`` or ``block``. A rule matches
    its host and all subdomains if its path is a prefix of the page's path. The longest match wins,
    and ``block`` wins ties. If no rule matches, ``rule`` is null and the page is blocked only if
    its host is a ``host`` in ``blocked_domains`` or a subdomain of one.

    Each cascade holds about ``keys_per_pass`` entries, which bounds the data sent to the executors.
    Longer lists need one extra pass over the URLs per additional cascade.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Entries without
    a host never match, and a null rule path matches every path. Duplicate pages each get a row,
    long URLs are not truncated, other columns are ignored, and empty input returns no rows.
    """
    entries = _build_rule_table(rules, blocked_domains)
    num_entries, num_invalid, label_counts, path_lengths = entries.agg(
        F.count("*"),
        count_if(col("list").isNull()),
        collect_set(size(split("host", r"\."))),
        collect_set(when(col("list") != _DOMAIN, length("path"))),
    ).first()
    if num_invalid:
        raise InputError(
            f"{num_invalid} rules have a verdict other than 'allow' or 'block'"
        )

    rule_keys = entries.select(concat("list", "host", "path").alias("key"))
    url_keys = _candidate_keys(label_counts, path_lengths)
    urls = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        array().cast("array<string>").alias("hits"),
    )
    num_passes = math.ceil(num_entries / keys_per_pass)
    for pass_index in range(num_passes):
        if pass_index:
            urls = materialize_table(urls)
        pass_keys = rule_keys.filter(pmod(F.hash("key"), lit(num_passes)) == pass_index)
        cascade = FilterCascade.of(pass_keys, urls.select(explode(url_keys)))
        urls = urls.withColumn(
            "hits", concat("hits", F.filter(url_keys, cascade.contains))
        )
    return _resolve_verdicts(urls)


def build_domain_blocklist(
    pages: DataFrame, keywords: Iterable[str] = BLOCKED_KEYWORDS
) -> DataFrame:
    """Return the corpus domains whose first label has a keyword as a hyphen-delimited part."""
    alternation = "|".join(map(re.escape, keywords))
    pattern = rf"(?:^|\.)((?:[^.]*-)?(?:{alternation})(?:-[^.]*)?\..+)"
    domains = pages.select(
        regexp_extract(extract_host("url"), pattern, 1).alias("host")
    )
    return domains.filter(col("host") != "").distinct()


def _build_rule_table(rules: DataFrame, blocked_domains: DataFrame | None) -> DataFrame:
    verdict = col("verdict")
    host = ascii_lower("host").alias("host")
    list_prefix = when(verdict == "allow", _ALLOW).when(verdict == "block", _BLOCK)
    entries = rules.select(
        list_prefix.alias("list"), host, coalesce_empty("path").alias("path")
    )
    if blocked_domains is not None:
        entries = entries.union(blocked_domains.select(lit(_DOMAIN), host, lit("")))
    return materialize_table(entries.filter(col("host") != ""))


def _candidate_keys(label_counts: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Build a URL's lookup keys, limited to the label counts and path lengths in the rule table."""
    hosts = array(
        *[substring_index("host", ".", -count) for count in sorted(label_counts)]
    )
    lengths = lit(sorted(path_lengths)).cast("array<int>")

    def build_host_keys(host: Column) -> Column:
        def build_path_keys(prefix: str) -> Column:
            return transform(
                lengths, lambda n: concat(lit(prefix), host, left("path", n))
            )

        return concat(
            build_path_keys(_ALLOW),
            build_path_keys(_BLOCK),
            array(concat(lit(_DOMAIN), host)),
        )

    return flatten(transform(hosts, build_host_keys))


def _resolve_verdicts(urls: DataFrame) -> DataFrame:
    ranked_matches = transform(
        F.filter("hits", lambda key: ~key.startswith(_DOMAIN)),
        lambda key: struct(length(key), key.startswith(_BLOCK), key.alias("key")),
    )
    best_match = array_max(ranked_matches)["key"]
    is_blocked = coalesce(best_match.startswith(_BLOCK), size("hits") > 0)
    return urls.select(
        "page_id",
        "host",
        "path",
        substr(best_match, lit(2)).alias("rule"),
        when(is_blocked, "block").otherwise("allow").alias("verdict"),
    )
