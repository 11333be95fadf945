"""Tests for text normalisation, term matching and lexicon training. All insults are synthetic."""

import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text
from tests.samples import table
from tillroll.llm import queries
from tillroll.llm.lexicon import Lexicon, fold
from tillroll.llm.toxicity import learn_lexicon, score_toxicity

LEXICON = Lexicon(
    {"dolt": 5, "numbskull*": 5, "sore toad": 5, "toad": 1},
    -4,
    ["toad in the hole", "cane toad*"],
)


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    "disguise",
    [
        "DOLT",
        "d0l7",
        "do1t",
        "do|t",
        "ｄｏｌｔ",
        "d\N{CYRILLIC SMALL LETTER O}lt",
        "do\N{ZERO WIDTH SPACE}lt",
        "«dolt»!",
    ],
)
def test_obfuscated_terms_are_normalised(disguise):
    assert LEXICON.score(f"what a {disguise}") == (
        pytest.approx(0.731, abs=1e-3),
        ["dolt"],
    )


def test_normalisation_drops_numbers_keeps_accents_and_is_idempotent():
    assert fold("Room 455, $5: Café_2 in 2024!") == "room café 2 in"
    assert fold(fold(generate_text(1, 100) + " B4D wοrd")) == fold(
        generate_text(1, 100) + " bad word"
    )


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("doltish toadstools", []),
        ("Numbskullery!", ["numbskull*"]),
        ("sore,\ntoad", ["sore toad", "toad"]),
        ("Toad in the hole, and a cane toad", []),
        ("toad toad in the hole", ["toad"]),
    ],
)
def test_terms_match_whole_words_outside_allowlisted_phrases(text, terms):
    assert LEXICON.score(text)[1] == terms


def test_evidence_decreases_with_text_length_and_increases_with_term_frequency():
    assert LEXICON.evidence(fold("dolt dolt")) == {"dolt": 2}
    assert LEXICON.evidence(fold("dolt" + " word" * 199)) == {"dolt": 0.5}


def test_scoring_handles_edge_case_rows_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            (1, None),
            (1, ""),
            (None, "dolt"),
            (None, "dolt"),
            (2, generate_text(1, 200_000) + " dolt"),
        ],
    )
    scored = score_toxicity(docs, LEXICON)
    actual = sorted((round(row.score, 3), row.terms) for row in scored.collect())
    assert actual == [
        (0.018, []),
        (0.018, []),
        (0.019, ["dolt"]),
        (0.731, ["dolt"]),
        (0.731, ["dolt"]),
    ]
    assert (
        scored.columns == docs.columns
        and score_toxicity(docs.limit(0), LEXICON).collect() == []
    )


def test_learns_words_and_stems_without_overfitting_to_near_duplicates(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {['', '', '', 'dolt', 'grump' + generate_text(n, 1)][n % 5]}",
        )
        for n in range(300)
    ]
    rows += [
        (n, f"{generate_text(-1, 300)} bystander dolt dolt {n}x")
        for n in range(300, 400)
    ] + [(400, None), (None, "x")]
    label_rows = [(n, int(n % 5 > 2 or n >= 300)) for n in range(400)] + [
        (3, 0),
        (400, 0),
        (None, 1),
        (5, None),
        (999, 1),
    ]
    lexicon = learn_lexicon(documents(spark, rows), labels(spark, label_rows))
    assert lexicon.score("D0LT")[0] > 0.8 and lexicon.score("so grumpish")[0] > 0.8
    assert (
        lexicon.score(f"{generate_text(-1, 300)} bystander")[0] < 0.1
        and lexicon.score("gruel")[1] == []
    )


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)]])
def test_insufficient_training_data_predicts_non_toxic(spark, marks):
    assert (
        learn_lexicon(documents(spark, [(1, "dolt")]), labels(spark, marks)).score(
            "dolt"
        )[0]
        < 0.1
    )


def test_query_is_accurate_on_holdout_set_without_label_leakage(
    spark, data_root, tmp_path
):
    labels_df = queries.read_table(spark, data_root / "sf0.01", "labels")
    scores = queries.toxicity_scores(spark, str(data_root / "sf0.01"))
    rows = scores.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    flagged, toxic = (
        {row.doc_id for row in rows if row.held_out and row[name]}
        for name in ("predicted", "toxic")
    )
    assert len(flagged & toxic) >= 0.85 * max(len(flagged), len(toxic))

    flipped_label = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.01" / "documents.parquet"
    )
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        scores.collect()
    )
