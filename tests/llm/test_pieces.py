"""Tests for segmentation sampling against exhaustive enumeration, and round trips via our decoder and SentencePiece."""

import math
import os
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import sentencepiece

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_text
from tests.samples import table
from tillroll.llm import queries, settings
from tillroll.llm.lattice import sample_segmentations
from tillroll.llm.pieces import decode, sample_encodings

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "line\nbreak\t\0",
    "😀 𐍈 漢字",
    "<s> <0x41> <unk>",
]
EDGE_CASE_TEXTS += [
    "a" * 200_000 + "\N{CYRILLIC SMALL LETTER EN}" * 2000,
    generate_text(1, 40_000),
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], settings.TOKENIZER_FILE)
    )


def enumerate_segmentations(vocabulary, text: bytes) -> dict[tuple, float]:
    id_by_piece = {vocabulary.pieces[i]: i for i in vocabulary.ordinary_ids}

    def segment(suffix: bytes) -> list[tuple]:
        prefix_lengths = [
            n for n in range(1, len(suffix) + 1) if suffix[:n] in id_by_piece
        ]
        return (
            [
                (id_by_piece[suffix[:n]], *tail)
                for n in prefix_lengths
                for tail in segment(suffix[n:])
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(vocabulary.log_probabilities[list(ids)].sum())
        for ids in segment(b" " + text)
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def test_requesting_too_many_samples_returns_each_segmentation_once(vocabulary):
    expected = enumerate_segmentations(vocabulary, b"to the")
    (samples,) = sample_segmentations(vocabulary, [b"to the"], [7], len(expected) + 5)
    assert len(samples) == len(expected) > 20 and {
        sample.log_inclusion for sample in samples
    } == {0}
    assert {
        tuple(sample.ids): math.exp(sample.log_probability) for sample in samples
    } == pytest.approx(expected)


def test_sampling_without_replacement_matches_lattice_with_unbiased_weights(vocabulary):
    text, num_trials = b"thonen erst", 6000
    vocabulary = replace(vocabulary, log_probabilities=vocabulary.log_probabilities / 2)
    probs = enumerate_segmentations(vocabulary, text)
    trials = sample_segmentations(vocabulary, [text] * num_trials, range(num_trials), 3)
    first_counts, second_counts = (
        Counter(tuple(samples[rank].ids) for samples in trials) for rank in range(2)
    )
    total_odds = sum(prob / (1 - prob) for prob in probs.values())
    assert max(probs.values()) < 0.8
    for ids, prob in probs.items():
        assert first_counts[ids] / num_trials == pytest.approx(prob, abs=0.02)
        assert second_counts[ids] / num_trials == pytest.approx(
            prob * (total_odds - prob / (1 - prob)), abs=0.02
        )
    mass_estimates = [
        sum(
            math.exp(sample.log_probability - sample.log_inclusion)
            for sample in samples
        )
        for samples in trials
    ]
    assert np.mean(mass_estimates) == pytest.approx(1, abs=0.02)


def test_samples_depend_on_seed_but_not_on_batch(vocabulary):
    texts = [generate_text(n, 50).encode() for n in range(5)]
    batched = sample_segmentations(vocabulary, texts, range(5), 3)[3]
    unbatched, reseeded = (
        sample_segmentations(vocabulary, texts[3:4], [seed], 3)[0] for seed in (3, 4)
    )
    assert [(s.ids.tolist(), *s[1:]) for s in batched] == [
        (s.ids.tolist(), *s[1:]) for s in unbatched
    ]
    assert unbatched[0].ids.tolist() != reseeded[0].ids.tolist()


def test_samples_are_distinct_and_round_trip(spark, vocabulary, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (100, "a ▁ mark"),
        (100, "a ▁ mark"),
    ]
    actual = decode(
        sample_encodings(documents(spark, rows), vocabulary, 3), vocabulary
    ).collect()
    assert all(
        row.text == (dict(rows)[row.doc_id] or "") and row.restores_text
        for row in actual
    )
    assert all(
        model.decode(row.ids) == row.text and row.n_pieces == len(row.ids)
        for row in actual
    )
    assert Counter(row.doc_id for row in actual) == {
        **dict.fromkeys(range(8), 3),
        0: 1,
        1: 2,
        4: 1,
        None: 1,
        100: 6,
    }
    assert len({(row.doc_id, tuple(row.ids)) for row in actual}) == len(actual) - 3


def test_decode_handles_null_control_and_invalid_ids(spark, vocabulary, model):
    word_ids = model.encode("word")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, -1, 10**6],
        [model.piece_to_id("<0xFF>")],
    ]
    actual = decode(
        table(spark, [(ids, 0) for ids in id_lists], "ids array<int>, text int"),
        vocabulary,
    ).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "word",
        "word" + " ⁇ " * 3,
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(sample_encodings(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_query_encodes_every_document_regardless_of_partitioning(
    spark, data_root, vocabulary, model
):
    docs = queries.read_table(spark, data_root / "sf0.001", "documents")
    actual = queries.sampled_encodings(spark, str(data_root / "sf0.001")).collect()
    assert {(row.doc_id, model.decode(row.ids)) for row in actual} == set(
        docs.select("doc_id", "text").collect()
    )
    reencoded_df = sample_encodings(
        docs.repartition(5), vocabulary, settings.NUM_SEGMENTATIONS, settings.SEED
    )
    assert_rows_equal(reencoded_df.collect(), actual)
