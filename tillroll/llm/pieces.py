"""Encode documents as sampled SentencePiece ids and decode them. Neither operation requires a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.llm.corpus import row_key, text_or_empty
from tillroll.llm.lattice import sample_segmentations
from tillroll.llm.vocabulary import Vocabulary
from tillroll.llm.workers import map_chunks, ship_library

ENCODINGS_SCHEMA = (
    "doc_id long, sample int, ids array<int>, n_pieces int, "
    "log_probability double, log_inclusion double, restores_text boolean"
)


def sample_encodings(
    docs: DataFrame, vocabulary: Vocabulary, num_samples: int = 1, seed: int = 0
) -> DataFrame:
    """Sample `num_samples` segmentations per document without replacement, returning `ENCODINGS_SCHEMA` rows.

    `sample` is the 1-based draw order. `log_probability` is the segmentation's log-probability given
    the text, and `log_inclusion` is its log inclusion probability; weighting samples by the ratio of
    the two probabilities gives unbiased estimates. `restores_text` indicates whether the ids round-trip
    to the original text. Sampling depends only on `seed` and the row's id and text, so the ids are
    the same across task retries, repartitioning and duplicate rows.

    If a text has fewer segmentations, all are returned with inclusion probability 1. A null or empty
    text yields one empty segmentation. Texts are never truncated, but unbroken runs longer than
    `lattice.MAX_WORD_BYTES` get a forced piece boundary at that interval. Null ids pass through.
    """
    if num_samples < 1:
        raise InputError("samples must be at least 1")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        texts = chunk["text"].to_pylist()
        seeds = chunk["seed"].to_numpy().view(np.uint64).tolist()
        samples_by_doc = sample_segmentations(
            broadcast_vocab.value, texts, seeds, num_samples
        )
        rows, sample_numbers = zip(
            *(
                (row, n)
                for row, samples in enumerate(samples_by_doc)
                for n in range(1, len(samples) + 1)
            )
        )
        sequences, log_probabilities, log_inclusions = zip(
            *(sample for samples in samples_by_doc for sample in samples)
        )
        lengths = np.fromiter(map(len, sequences), np.int32)
        offsets = np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)
        ids = pa.ListArray.from_arrays(offsets, np.concatenate(sequences))
        round_trips = [
            text == texts[row]
            for row, text in zip(rows, broadcast_vocab.value.decode(ids))
        ]
        return [
            chunk["doc_id"].take(list(rows)),
            sample_numbers,
            ids,
            lengths,
            log_probabilities,
            log_inclusions,
            round_trips,
        ]

    seeded_docs = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().cast("binary").alias("text"),
        F.xxhash64(F.lit(seed).cast("long"), row_key()).alias("seed"),
    )
    return map_chunks(seeded_docs, encode_chunk, ENCODINGS_SCHEMA)


def decode(encodings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a `text` column, overwriting any existing column of that name.

    Null and empty lists decode to an empty string. Control ids are skipped, null and out-of-vocabulary
    ids decode to the model's unknown symbol, and invalid UTF-8 bytes become replacement characters.
    """
    ship_library(encodings.sparkSession)
    broadcast_vocab = encodings.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return pa.array(
            (
                text.decode(errors="replace")
                for text in broadcast_vocab.value.decode(ids)
            ),
            pa.string(),
        )

    return encodings.withColumn("text", decode_ids("ids"))
