"""Find the longest allow or block rule that matches a URL.

A hand-written list of rules compiles to a single expression and needs no shuffle. A DataFrame of rules,
such as a published blocklist, is joined and can be any size. Both give the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.llm.arrays import let
from tillroll.llm.urls import lower_ascii
from tillroll.scale.joins import lookup_join
from tillroll.sources.scratch import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"
_INVALID_RULE_MESSAGE = f"a rule needs a host and the verdict {ALLOW} or {BLOCK}"

Matcher = Callable[[DataFrame], DataFrame]


class Rule(NamedTuple):
    """A verdict for URLs on `host` or its subdomains whose path starts with `path`. None matches any path."""

    verdict: str
    host: str
    path: str | None = "/"


def build_matcher(rules: Sequence[Rule] | DataFrame) -> Matcher:
    """Build a function that adds `fit` (the matched `rule` and `verdict`, or null) to a DataFrame with host and path.

    The longest matching rule takes precedence, and allow wins ties. Rule hosts are case-insensitive, and
    duplicate rules are ignored. A DataFrame of rules must have the fields of `Rule` as columns.
    """
    return (
        _build_join_matcher(rules)
        if isinstance(rules, DataFrame)
        else _build_expression_matcher(rules)
    )


def _build_expression_matcher(rules: Sequence[Rule]) -> Matcher:
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise InputError(_INVALID_RULE_MESSAGE)
    normalised = {
        Rule(verdict, host.encode().lower().decode(), path or "")
        for verdict, host, path in rules
    }
    match_exprs = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host}")
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            normalised, key=lambda rule: (-len(rule.host + rule.path), rule)
        )
    ]
    best_match = F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return lambda urls: urls.withColumn("fit", best_match)


def _build_join_matcher(rules: DataFrame) -> Matcher:
    """Join on paths truncated to each domain's rule lengths, which avoids collecting or scanning a domain's rules."""
    host, path = F.col("host"), F.col("path")
    normalised = materialize_to_parquet(
        rules.select(
            "verdict",
            lower_ascii(host).alias("host"),
            F.coalesce(path, F.lit("")).alias("path"),
        )
    )
    is_valid = (F.col("verdict").isin(ALLOW, BLOCK) & (host != "")).eqNullSafe(True)
    ((invalid_count, max_labels),) = normalised.agg(
        F.count_if(~is_valid), F.max(F.size(_host_labels(host)))
    ).collect()
    if invalid_count:
        raise InputError(_INVALID_RULE_MESSAGE)
    precedence = F.struct(
        (-F.length(F.concat(host, path))).alias("order"), "verdict", host, path
    )
    rule_by_prefix = materialize_to_parquet(
        normalised.groupBy(_host_path_key(host, path).alias("prefix")).agg(
            F.min(precedence).alias("best")
        )
    )
    lengths_by_domain = materialize_to_parquet(
        normalised.groupBy(host.alias("domain")).agg(
            F.collect_set(F.length(path)).alias("lengths")
        )
    )

    def match_rules(urls: DataFrame) -> DataFrame:
        keyed_urls = materialize_to_parquet(
            urls.withColumn("place", _host_path_key(host, path))
        )
        url_domains = keyed_urls.select(
            "place",
            path,
            F.explode(_domain_suffixes(host, max_labels or 1)).alias("domain"),
        )
        with_lengths = lookup_join(url_domains, lengths_by_domain, "domain").withColumn(
            "length", F.explode("lengths")
        )
        prefix = _host_path_key(F.col("domain"), F.left(path, F.col("length"))).alias(
            "prefix"
        )
        prefixes = materialize_to_parquet(
            with_lengths.filter(F.col("length") <= F.length(path)).select(
                "place", prefix
            )
        )
        matches = lookup_join(prefixes, rule_by_prefix, "prefix").filter(
            F.col("best").isNotNull()
        )
        best = F.min("best")
        best_match = F.struct(
            F.concat(best["host"], best["path"]).alias("rule"),
            best["verdict"].alias("verdict"),
        )
        return lookup_join(
            keyed_urls,
            materialize_to_parquet(
                matches.groupBy("place").agg(best_match.alias("fit"))
            ),
            "place",
        ).drop("place")

    return match_rules


def _domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, limited to those with at most `max_labels` labels."""

    def build_suffixes(labels: Column) -> Column:
        counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
        return F.transform(
            counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
        )

    return let(_host_labels(host), build_suffixes)


def _host_labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _host_path_key(host: Column, path: Column) -> Column:
    """Build a composite join key, using a delimiter that cannot occur in a URL's host or path."""
    return F.concat(host, F.lit("?"), path)
