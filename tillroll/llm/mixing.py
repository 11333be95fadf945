"""Mix sources to target weights by allocating a token budget over a domain-language-source hierarchy."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.llm.corpus import row_key, text_or_empty
from tillroll.scale.joins import lookup_join
from tillroll.sources.scratch import materialize_to_parquet

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"
# Target minimum rows per slice. Each leaf is sliced by sampling hash range so that only one slice needs sorting.
SLICE_ROWS = 64


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    `domains` maps sources to domains; unmapped sources default to `OTHER_DOMAIN`. For each of `LEVELS`,
    `weights` gives a node's weight relative to its siblings. Unlisted and null names default to 1,
    and a weight of 0 excludes the node. The total budget is `tokens` if set, otherwise the fraction
    `share` of the corpus's tokens. No document is used more than `max_epochs` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        amounts = [
            self.share,
            self.tokens or 0,
            *(w for level in self.weights.values() for w in level.values()),
        ]
        if self.max_epochs < 1 or not all(0 <= amount < math.inf for amount in amounts):
            raise InputError(
                "weights and budgets must be finite and not negative, and max_epochs at least 1"
            )
        if not set(self.weights) <= set(LEVELS):
            raise InputError(f"weights can be given for {', '.join(LEVELS)}")


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))


def mix_sources(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample the mixture, returning one row per selected document and epoch with domain, n_tokens and epoch added.

    Each leaf of the hierarchy is sampled epoch by epoch from 0, with a separate seeded order per epoch,
    until its budget is reached. Documents are never truncated, so the last one may exceed the budget.
    `tokens` is the token count expression and defaults to `word_count`. The result does not depend on
    how `docs` is partitioned.

    A null language or source is treated as a regular node. Null and empty texts have zero tokens and
    are included if they sort before the cutoff, so a leaf with only such texts yields no rows. Rows
    with the same id and text, including null ids, are selected or dropped together. Existing columns
    with the same names as the three added ones are overwritten.
    """
    domain = F.coalesce(
        _map_lookup(config.domains, F.col("source")), F.lit(OTHER_DOMAIN)
    )
    token_count = F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    added_columns = {"domain": domain, "n_tokens": token_count}
    leaf_key = F.to_json(F.array(domain, "lang", "source")).alias("leaf")

    doc_sizes = materialize_to_parquet(
        docs.select(leaf_key, row_key().alias("row_key"), token_count.alias("tokens"))
    )
    path = F.from_json("leaf", "array<string>")
    leaves = doc_sizes.groupBy("leaf").agg(
        F.sum("tokens").alias("supply"), F.count("*").alias("rows")
    )
    budgets = allocate_leaf_budgets(
        materialize_to_parquet(
            leaves.withColumns({name: path[n] for n, name in enumerate(LEVELS)})
        ),
        config,
    )
    cutoffs = materialize_to_parquet(
        _find_budget_cutoffs(
            doc_sizes, materialize_to_parquet(budgets.filter("budget > 0")), config.seed
        )
    )

    keyed_docs = docs.select(
        leaf_key, row_key().alias("row_key"), F.struct("*").alias("row")
    )
    num_epochs = F.col("last_epoch") + (
        _sampling_hash(config.seed) <= F.col("last_draw")
    ).cast("int")
    selected = lookup_join(keyed_docs, cutoffs, "leaf").filter(num_epochs > 0)
    exploded = selected.select(
        "row", F.explode(F.sequence(F.lit(0), num_epochs - 1)).alias("epoch")
    )
    return (
        exploded.select(F.col("row").withField("epoch", F.col("epoch")).alias("row"))
        .select("row.*")
        .withColumns(added_columns)
    )


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token `budget` column to `leaves`, which must have the `LEVELS` columns and `supply` (tokens per epoch).

    Budget that exceeds a node's capacity is redistributed to its siblings by weight. Only the excess
    over their combined capacity propagates to the parent and is redistributed to the parent's siblings.
    """
    weights = {
        name: F.coalesce(
            _map_lookup(config.weights.get(name, {}), F.col(name)), F.lit(1.0)
        )
        for name in LEVELS
    }
    capacity = F.sum(
        F.when(F.least(*weights.values()) > 0, F.col("supply") * config.max_epochs)
    )
    corpus_tokens = leaves.agg(F.sum("supply")).first()[0] or 0
    total_budget = (
        round(corpus_tokens * config.share) if config.tokens is None else config.tokens
    )

    budgets = None
    for depth, level in enumerate(LEVELS):
        nodes = (
            leaves.groupBy(*LEVELS[: depth + 1])
            .agg(capacity.alias("capacity"))
            .filter("capacity > 0")
        )
        nodes = nodes.select(
            _node_key(depth).alias("parent"),
            _node_key(depth + 1),
            "capacity",
            weights[level].alias("weight"),
        )
        if budgets is None:
            siblings = nodes.withColumn("shared", F.lit(total_budget))
        else:
            siblings = nodes.join(budgets.toDF("parent", "shared"), "parent")
        budgets = _allocate_sibling_budgets(siblings)
    return (
        leaves.withColumn("node", _node_key(len(LEVELS)))
        .join(budgets, "node", "left")
        .fillna(0, "budget")
        .drop("node")
    )


def _allocate_sibling_budgets(siblings: DataFrame) -> DataFrame:
    """Allocate integer token budgets to siblings by weighted water-filling, capping each at its capacity."""
    asc_window = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "node"
    )
    cumulative_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Spark recomputes an unbounded-following frame for every row, so reverse the sort order instead.
    desc_window = Window.partitionBy("parent").orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("node")
    )
    remaining_budget = (
        F.col("shared") - F.sum("capacity").over(cumulative_window) + F.col("capacity")
    )
    with_level = siblings.withColumn(
        "level", remaining_budget / F.sum("weight").over(desc_window)
    )
    fill_level = F.max("level").over(Window.partitionBy("parent"))
    unrounded = with_level.withColumn(
        "exact", F.least("capacity", fill_level * F.col("weight"))
    )
    rounded = unrounded.withColumn(
        "through", F.round(F.sum("exact").over(cumulative_window)).cast("long")
    )
    return rounded.select(
        "node",
        (F.col("through") - F.lag("through", 1, 0).over(asc_window)).alias("budget"),
    )


def _find_budget_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return the epoch and sampling hash of the document that exhausts each leaf's budget.

    A leaf with n rows is split into about sqrt(n) slices, which bounds both windows to about that many rows.
    """
    last_epoch = F.expr("int((budget - 1) div supply)")
    plans = budgets.select(
        "leaf",
        last_epoch.alias("last_epoch"),
        (F.col("budget") - last_epoch * F.col("supply")).alias("wanted"),
        F.ceil(F.least(F.sqrt("rows"), F.col("rows") / SLICE_ROWS)).alias("slices"),
    )
    hashed = (
        lookup_join(doc_sizes, plans, "leaf")
        .filter("wanted > 0")
        .withColumn("draw", _sampling_hash(seed))
    )
    sliced = hashed.withColumn(
        "slice", F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("slices"))
    )
    slice_key = F.concat("leaf", "slice").alias("place")
    cutoff_slices = materialize_to_parquet(
        _find_cumulative_cutoff(sliced, "slice").select(slice_key, "still_wanted")
    )
    candidates = lookup_join(
        sliced.select("*", slice_key), cutoff_slices, "place"
    ).filter("still_wanted > 0")
    cutoff_rows = _find_cumulative_cutoff(
        candidates.withColumn("wanted", F.col("still_wanted")), "draw"
    )
    return cutoff_rows.select("leaf", "last_epoch", F.col("draw").alias("last_draw"))


def _find_cumulative_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value where each leaf's running token total reaches `wanted`.

    `still_wanted` is the budget remaining just before that value.
    """
    totals = df.groupBy("leaf", "last_epoch", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("tokens")
    return totals.withColumn("still_wanted", F.col("wanted") - prior_tokens).filter(
        "still_wanted BETWEEN 1 AND tokens"
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), "last_epoch", "row_key")


def _node_key(depth: int) -> Column:
    return F.to_json(F.array(F.lit(""), *LEVELS[:depth])).alias("node")


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )
