"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text
from tests.samples import table
from tillroll.llm import queries, randomness
from tillroll.llm.secret_scan import scan_secrets

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def known_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_spans(spark, texts) -> list[list[tuple]]:
    rows = sorted(scan_secrets(documents(spark, enumerate(texts))).collect())
    return [[finding[:3] for finding in row.findings] for row in rows]


def test_reports_known_patterns_with_code_point_offsets(spark):
    rng = random.Random(1)
    parts = [
        "PassWord",
        "api_key",
        "token",
        *"=\"' \n",
        " : ",
        "AKIA",
        "A1B2C3",
        "0123456789abcdef",
        "😀é",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=secret: hunter2hunter2",
        "ſecret=not-ascii-case",
        "😀 token='" + "ab" * 16 + "'",
    ]
    texts.append((generate_text(1, 30) + " secret=made.up.1234 ") * 5000)
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_spans(spark, texts)
    ]
    assert actual == list(map(known_spans, texts))
    assert actual[-2] == [("assign", 2, 41), ("hex", 9, 41)]


def test_detects_random_tokens_and_ignores_identifiers(spark):
    rng = random.Random(2)
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    keys = [
        encode(rng.randbytes(30)).decode() for encode in encoders for _ in range(25)
    ]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameAndAttribute2",
        "com/example/project/src/main/java8/Application",
        "SOME_VERY_LONG_CONSTANT_NAME_42",
        "123456789012345678901234567890",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "A1" * 30,
        "x" * 100_000 + "Y1",
        generate_text(3, 2000),
    ]
    actual = scan_spans(
        spark, [f"é {token}." for token in keys + non_secrets] + [f"token={keys[0]}"]
    )
    assert (
        sum(spans == [("random", 2, 2 + len(key))] for key, spans in zip(keys, actual))
        >= 95
    )
    assert actual[len(keys) :] == [*[[]] * len(non_secrets), [("assign", 0, 46)]]


def test_reports_each_key_once_in_long_document(spark):
    rng = random.Random(3)
    keys = [
        (
            base64.b32encode(rng.randbytes(25)).decode()
            if n % 3
            else rng.randbytes(20).hex()
        )
        for n in range(12_000)
    ]
    lines = [
        f"token={key}" if n % 3 == 1 else f"item: {key}" for n, key in enumerate(keys)
    ]
    (spans,) = scan_spans(spark, [text := "\n".join(lines)])
    assert [span for span in spans if span[0] != "random"] == known_spans(text)
    tokens = {text[start:end] for kind, start, end in spans if kind == "random"}
    assert tokens <= set(keys[2::3]) and len(tokens) >= 0.95 * len(keys[2::3])


def test_each_randomness_statistic_detects_its_target_pattern(spark):
    tokens = ["0" * 16 + "f" * 16, "08" * 16, "0123456789abcdef" * 2]
    stats_col = randomness.run_randomness_tests(
        F.col("token"), F.lit(randomness.ENCODINGS["hex"])
    )
    (clustered,), (alternating,), (sequential,) = (
        table(spark, zip(tokens), "token string").select(stats_col).collect()
    )
    assert clustered.symbols > 10 and clustered.runs == pytest.approx(-29 / 31**0.5)
    assert alternating.runs == pytest.approx(
        31**0.5
    ) and alternating.classes == pytest.approx(19.2**0.5)
    assert sequential.symbols < 0 and sequential.classes == 0 and sequential.serial > 4


def test_benjamini_hochberg_weights_tokens_by_length(spark):
    families = [
        [(0.04, 20)],
        [(0.04, 20), (0.9, 20)],
        [(0.04, 20), (0.045, 20)],
        [(0.04, 180), (0.9, 20)],
        [],
    ]
    families_df = table(
        spark, zip(families), "tested array<struct<p_value double, length int>>"
    )
    discovery_counts = families_df.select(
        F.size(randomness.benjamini_hochberg(F.col("tested"), 0.05))
    ).collect()
    assert [row[0] for row in discovery_counts] == [1, 0, 2, 1, 0]


def test_preserves_null_and_duplicate_ids_and_handles_empty_input(spark):
    docs = documents(spark, [(None, "passwd:12345678"), (1, ""), (1, "")])
    scanned_df = scan_secrets(docs).select("doc_id", "findings.secret_start")
    assert sorted(scanned_df.collect(), key=str) == [(1, []), (1, []), (None, [7])]
    assert scan_secrets(docs.limit(0)).collect() == []


def test_query_lists_and_hashes_spans_without_python_udfs_or_shuffles(
    spark, data_root, capsys
):
    result_df = queries.secret_spans(spark, str(data_root / "sf0.01"))
    text_by_id = dict(
        queries.read_table(spark, data_root / "sf0.01", "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = result_df.collect()
    for row in rows:
        spans = known_spans(text_by_id.pop(row.doc_id))
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert row[1:4] == tuple(
            sum(span[0] == pattern[0] for span in spans)
            for pattern in REFERENCE_PATTERNS
        )
    assert not text_by_id and any(row.spans for row in rows)
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
