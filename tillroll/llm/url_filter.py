"""Allow or block pages based on their URLs and URL aliases."""

from __future__ import annotations

import contextlib
import re
from collections.abc import Sequence
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.markup import MARKUP_PATTERN, parse_attributes
from tillroll.llm.url_rules import ALLOW, BLOCK, Matcher, Rule, build_matcher
from tillroll.llm.urls import normalise_url, extract_host, extract_path
from tillroll.llm.workers import map_chunks
from tillroll.scale.components import connected_components
from tillroll.scale.joins import lookup_join
from tillroll.sources.scratch import materialize_to_parquet

META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""", re.IGNORECASE
)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    redirects: DataFrame | None = None,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and the blocking alias (`blocked_by`) for each row of `pages`.

    The longest matching rule takes precedence, and allow wins ties. A page with no matching rule is
    blocked if a chain of links, in either direction, connects it to a URL that a rule blocks; otherwise
    it is allowed. An explicitly allowed page therefore stays allowed regardless of its aliases. Links
    come from the pages' canonical links and meta refresh redirects, and from the crawler's `redirects`
    log (url, target). Chains may include URLs that were never fetched. A list of `rules` is inlined in
    the query plan, so pass large rule sets as a DataFrame (verdict, host, path) instead.

    A null or malformed URL has an empty host and path, no rule and no aliases, and is allowed. Null html
    has no links, and html is never truncated. Null and duplicate ids pass through.
    """
    match_rules = build_matcher(rules)
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    blocked = _find_blocked_aliases(
        links.select(
            *(normalise_url(F.col(name)).alias(name) for name in links.columns)
        ),
        match_rules,
    )

    url = F.col("url")
    parsed = pages.select(
        "page_id", normalise_url(url).alias("address"), *_host_and_path(url)
    )
    matched = match_rules(lookup_join(parsed, blocked, "address"))
    blocked_by = F.when(F.col("fit").isNull(), F.col("blocked_by"))
    verdict = F.coalesce(
        "fit.verdict", F.when(blocked_by.isNull(), ALLOW).otherwise(BLOCK)
    )
    return matched.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        blocked_by.alias("blocked_by"),
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return one (`url`, `target`) row per canonical link or meta refresh redirect."""

    def find_targets(chunk: pa.RecordBatch) -> list:
        return [
            chunk["url"],
            list(
                map(
                    _extract_alias_targets,
                    chunk["url"].to_pylist(),
                    chunk["html"].to_pylist(),
                )
            ),
        ]

    candidates = pages.select("url", "html").filter(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")
    )
    page_targets = map_chunks(
        candidates, find_targets, "url string, targets array<string>", "html"
    )
    return page_targets.select("url", F.explode("targets").alias("target"))


def _extract_alias_targets(url: str, html: str) -> list[str]:
    base_href, raw_targets = None, []
    for _, _, tag, raw_attributes in (
        match.groups("") for match in MARKUP_PATTERN.finditer(html)
    ):
        if (tag := tag.lower()) not in ("base", "link", "meta"):
            continue
        attributes = parse_attributes(raw_attributes)
        if tag == "base":
            base_href = base_href or attributes.get("href")
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            raw_targets.append(attributes.get("href", ""))
        elif attributes.get("http-equiv", "").lower() == "refresh":
            if redirect := META_REFRESH_PATTERN.match(attributes.get("content", "")):
                raw_targets.append(redirect[1])
    targets = []
    for target in filter(None, map(str.strip, raw_targets)):
        # Skip targets that cannot be parsed as URLs.
        with contextlib.suppress(ValueError):
            targets.append(urljoin(urljoin(url, base_href), target))
    return targets


def _find_blocked_aliases(links: DataFrame, match_rules: Matcher) -> DataFrame:
    """Return each `address` connected to a blocked URL, with the lexicographically first such URL as `blocked_by`."""
    non_roots = connected_components(links).toDF("address", "root")
    members = non_roots.unionByName(
        non_roots.select(F.col("root").alias("address"), "root").distinct()
    )
    parsed = members.select("*", *_host_and_path(F.concat(F.lit("://"), "address")))
    blocked_roots = (
        match_rules(parsed)
        .filter(F.col("fit.verdict") == BLOCK)
        .groupBy("root")
        .agg(F.min("address"))
    )
    propagated = lookup_join(
        members,
        materialize_to_parquet(blocked_roots.toDF("root", "blocked_by")),
        "root",
    )
    return materialize_to_parquet(
        propagated.filter(F.col("blocked_by").isNotNull()).drop("root")
    )


def _host_and_path(url: Column) -> list[Column]:
    return [extract_host(url).alias("host"), extract_path(url).alias("path")]
