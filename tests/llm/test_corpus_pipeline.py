"""Per-stage and end-to-end tests for the corpus pipeline. The toxic examples are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents, generate_text
from tillroll.llm import queries
from tillroll.llm.corpus import DOCUMENT_COLUMNS
from tillroll.llm.pieces import decode
from tillroll.sources.scratch import materialize_to_parquet


def test_each_stage_drops_only_expected_rows(spark, data_root):
    long_text = generate_text(1, 20_000)
    rows = [(n, generate_text(n, 80)) for n in range(10, 40)] + [
        (10, generate_text(10, 80)),
        (None, generate_text(99, 80), None, None),
    ]
    rows += [
        (1, "you w0rthless idiot"),
        (2, long_text),
        (3, long_text.replace(" ", "\n")),
        (4, f"{long_text} more"),
    ]
    rows += [
        (5, None),
        (6, ""),
        (7, " "),
        (11, generate_text(-500, 80)),
        (None, generate_text(12, 80)),
    ]
    docs, expected_ids = documents(spark, rows), [row[0] for row in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[1], [3, 6, 10, None], [4, 7]]
    ):
        docs = materialize_to_parquet(stage(spark, docs, str(data_root / "sf0.01")))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            expected_ids, key=str
        )

    mixed_df = corpus_pipeline.mix_sources(spark, docs, "")
    assert set(mixed_df.collect()) <= set(docs.collect())


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, data_root, stage):
    assert (
        stage(
            spark,
            materialize_to_parquet(documents(spark, [])),
            str(data_root / "sf0.001"),
        ).collect()
        == []
    )


def test_pipeline_encodes_deduplicated_subset_of_corpus(spark, data_root):
    decoded_df = decode(
        corpus_pipeline.run(spark, str(data_root / "sf0.001")),
        queries.load_vocabulary(),
    )
    actual = set(decoded_df.select("doc_id", "text").collect())
    docs = queries.read_table(spark, data_root / "sf0.001", "documents")
    assert actual < set(docs.select("doc_id", F.coalesce("text", F.lit(""))).collect())
    assert len({text for _, text in actual}) == len(actual) > 50
