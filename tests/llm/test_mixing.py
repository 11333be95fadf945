"""Tests for source mixing against hand-computed budgets and a reference that fully sorts each leaf."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_text
from tests.samples import table
from tillroll.llm import queries, settings
from tillroll.llm.corpus import row_key
from tillroll.llm.mixing import MixtureConfig, allocate_leaf_budgets, mix_sources

LEAF_SOURCES = [
    ("web", "en", "a", 10),
    ("web", "en", "b", 500),
    ("web", None, "c", 500),
    ("books", "en", None, 1000),
]


@pytest.mark.parametrize(
    ("recipe", "budgets"),
    [
        (MixtureConfig(tokens=40), [5, 5, 10, 20]),
        (MixtureConfig(tokens=400), [10, 90, 100, 200]),
        (
            MixtureConfig(
                tokens=1000, weights={"domain": {"web": 4}, "lang": {"en": 3}}
            ),
            [10, 500, 290, 200],
        ),
        (
            MixtureConfig(tokens=1500, weights={"domain": {"web": 4}}),
            [10, 500, 500, 490],
        ),
        (
            MixtureConfig(share=5, max_epochs=2, weights={"source": {"b": 0}}),
            [20, 0, 1000, 2000],
        ),
    ],
    ids=["enough", "to a sibling", "to an uncle", "to another domain", "all there is"],
)
def test_reallocates_shortfall_to_nearest_leaves_with_capacity(spark, recipe, budgets):
    leaves_df = table(
        spark, LEAF_SOURCES, "domain string, lang string, source string, supply long"
    )
    budget_by_source = dict(
        allocate_leaf_budgets(leaves_df, recipe).select("source", "budget").collect()
    )
    assert [budget_by_source[leaf[2]] for leaf in LEAF_SOURCES] == budgets


def test_each_leaf_selects_shortest_epoch_ordered_prefix_meeting_budget(
    spark, join_strategy
):
    rng = random.Random(6)
    rows = [
        (n, generate_text(n, rng.randrange(9)), "en", "hot" if n % 30 else None)
        for n in range(1500)
    ]
    docs = documents(spark, rows)
    config = MixtureConfig(tokens=1000, max_epochs=5, seed=3)
    sort_keys_col = F.array(
        *(
            F.xxhash64(F.lit(3).cast("long"), F.lit(epoch), row_key())
            for epoch in range(5)
        )
    )
    candidates_by_source = defaultdict(list)
    for doc_id, text, source, sort_keys in docs.select(
        "doc_id", "text", "source", sort_keys_col
    ).collect():
        candidates_by_source[source] += [
            (epoch, key, doc_id, len(text.split()))
            for epoch, key in enumerate(sort_keys)
        ]

    expected = []
    for candidates in candidates_by_source.values():
        remaining_budget = 500
        for epoch, _, doc_id, num_tokens in sorted(candidates):
            expected += [(doc_id, epoch, num_tokens)] * (remaining_budget > 0)
            remaining_budget -= num_tokens
    assert_rows_equal(
        mix_sources(docs, config).select("doc_id", "epoch", "n_tokens").collect(),
        expected,
    )
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (None, "a b", None, None),
        (1, "c", "en", "s"),
        (1, "c", "en", "s"),
        (2, generate_text(1, 10**5), "", "s"),
    ]
    docs = documents(spark, [*rows, (3, None, "xx", "empty"), (4, "", "xx", "empty")])
    mixed_df = mix_sources(docs, MixtureConfig(domains={"s": "web"}))
    expected = [
        (None, "other", 2, 0),
        (1, "web", 1, 0),
        (1, "web", 1, 0),
        (2, "web", 10**5, 0),
    ]
    assert_rows_equal(
        mixed_df.select("doc_id", "domain", "n_tokens", "epoch").collect(), expected
    )
    assert mixed_df.columns == [*docs.columns, "n_tokens"]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), MixtureConfig()).collect() == []


@pytest.mark.parametrize(
    "change",
    [{"max_epochs": 0}, {"weights": {"lang": {"en": -1}}}, {"weights": {"topic": {}}}],
)
def test_rejects_invalid_config(change):
    with pytest.raises(ValueError):
        replace(settings.MIXTURE_CONFIG, **change)


def test_query_token_shares_match_domain_weights(spark, data_root):
    token_counts = Counter()
    for domain, count in (
        queries.source_mixture(spark, str(data_root / "sf0.1"))
        .select("domain", "n_tokens")
        .collect()
    ):
        token_counts[domain] += count
    shares = {
        domain: count / token_counts.total() for domain, count in token_counts.items()
    }
    assert shares == pytest.approx({"web": 0.5, "news": 0.3, "books": 0.2}, abs=0.01)
