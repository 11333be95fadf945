"""Tests for filtering documents by deduplication results."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents
from tillroll.llm.corpus import select_documents, row_key

ROWS = [
    (0, "stays"),
    (1, "goes"),
    (1, "stays"),
    (None, "goes"),
    (None, "stays"),
    (2, None),
]


@pytest.mark.parametrize(
    "repeats", [[], [*ROWS, (0, "stays", "fr")]], ids=["distinct", "repeated"]
)
def test_returns_each_selected_document_once(spark, join_strategy, repeats):
    docs = documents(spark, ROWS + repeats)
    keys_df = docs.filter(~F.col("text").eqNullSafe("goes")).select(
        "doc_id", row_key().alias("row_key")
    )
    result_df = select_documents(docs, keys_df).select("doc_id", "text", "lang")
    assert_rows_equal(
        result_df.collect(), [(*row, "en") for row in ROWS if row[1] != "goes"]
    )
