"""Convert raw documents to training token IDs: filter toxic text, deduplicate, mix sources, and tokenize.

    python corpus_pipeline.py DATA_DIR OUTPUT

Every stage except the last returns only the columns of the documents table. Empty input produces
empty output, and texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    exact_dedup,
    mixing,
    pieces,
    queries,
    settings,
    simhash,
    toxicity,
)
from tillroll.llm.corpus import DOCUMENT_COLUMNS, select_documents, materialise_stage
from tillroll.session import build_session
from tillroll.sources.scratch import tidied


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in sf_dir. Null texts and duplicates are kept."""
    scored_df = toxicity.score_toxicity(docs, queries.learned_lexicon(spark, sf_dir))
    return scored_df.filter(F.col("score") < settings.TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the lowest-ID row (nulls last) unchanged. Null and empty texts compare equal."""
    return select_documents(
        docs, exact_dedup.find_exact_duplicates(docs).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row (nulls last) in each SimHash cluster. Texts with no words form a single cluster."""
    clusters_df = simhash.find_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE, settings.SEED
    )
    return select_documents(docs, clusters_df.filter("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch. A null language or source is treated as its own group."""
    return mixing.mix_sources(
        docs.select(*DOCUMENT_COLUMNS), settings.MIXTURE_CONFIG
    ).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample segmentations for each row and verify them by decoding.

    Null texts produce no tokens, and duplicate rows get identical samples.
    """
    return pieces.sample_encodings(
        docs, queries.load_vocabulary(), settings.NUM_SEGMENTATIONS, settings.SEED
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in sf_dir, materialising each stage's output in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_stage(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded mixture")
    args = parser.parse_args()
    with tidied(spark := build_session()):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
