"""Entry points that take `(spark, data_dir)` and run each operator on its full input table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.llm import (
    exact_dedup,
    html_extraction,
    mixing,
    neighbours,
    pieces,
    repeats,
    secret_scan,
    settings,
    simhash,
    toxicity,
    url_filter,
)
from tillroll.llm.lexicon import Lexicon
from tillroll.llm.vocabulary import Vocabulary
from tillroll.sources.inputs import get_table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: documents, labels, pages or embeddings."""
    return spark.read.parquet(get_table_path(data_dir, name))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document. The digest covers only findings that match known patterns."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    known_kinds = [pattern.kind for pattern in secret_scan.KNOWN_PATTERNS]
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_findings(filter_findings(*known_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
        F.size(filter_findings(secret_scan.CANDIDATE_PATTERN.kind))
        .cast("long")
        .alias("n_random"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return per-document removal counts and a digest of the remaining bytes."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), settings.MIN_REPEAT_BYTES
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using SimHash."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE, settings.SEED
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    ).drop("row_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether the URL rules allow each page, directly or through its aliases."""
    return url_filter.filter_urls(
        read_table(spark, data_dir, "pages"), settings.URL_RULES
    )


def sampled_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training token ids for each document's sampled segmentations."""
    docs = read_table(spark, data_dir, "documents")
    return pieces.sample_encodings(
        docs, load_vocabulary(), settings.NUM_SEGMENTATIONS, settings.SEED
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of `QUERY_SAMPLE_INTERVAL`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % settings.QUERY_SAMPLE_INTERVAL == 0)
    index = neighbours.build_index(embeddings)
    return neighbours.find_nearest_neighbours(
        index, queries, settings.NUM_NEIGHBOURS, settings.RELAXATION
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability. Rows flagged `held_out` can be used to evaluate the lexicon."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), learned_lexicon(spark, data_dir)
    )
    predicted = (F.col("score") >= settings.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify exact duplicates of earlier documents, ignoring whitespace differences."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("row_key")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    texts = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture, with one row per selected document and epoch."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), settings.MIXTURE_CONFIG
    )


def learned_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the data in `data_dir`, excluding the held-out quarter of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.learn_lexicon(
        read_table(spark, data_dir, "documents"),
        train_labels,
        settings.ALLOWLISTED_PHRASES,
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the configured tokenizer from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise InputError(
            f"set TOKENIZER_DIR to the folder that holds {settings.TOKENIZER_FILE}"
        )
    return Vocabulary.load(os.path.join(model_dir, settings.TOKENIZER_FILE))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
