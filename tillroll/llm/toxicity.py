"""Score documents for toxicity with a weighted lexicon, and train that lexicon from labels.

Spark computes the document frequency of each word and stem in toxic and clean documents, and the most
discriminative ones become candidates. A logistic regression with non-negative weights and an L1 penalty
then selects those that predict the labels. Scoring is a single shuffle-free pass that reads only the text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import row_key, materialise_stage
from tillroll.llm.lexicon import STEM_WILDCARD, Lexicon, fold
from tillroll.llm.workers import map_chunks, ship_library
from tillroll.scale.ordering import top_n_per_group
from tillroll.sources.scratch import materialize_to_parquet

STEM_LENGTHS = range(3, 9)
# Candidate thresholds: the number of toxic documents with the term, and the ratio of its toxic to clean frequency.
MIN_DOCUMENT_FREQUENCY = 2
MIN_LIFT = 4
# Cap duplicates in the training set, or every rare word in a heavily duplicated toxic document would look toxic.
MAX_TRAINING_DUPLICATES = 3
LASSO, RIDGE, STEPS = 2.0, 0.01, 600


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the matched lexicon `terms` to each row of `docs`.

    Each row is scored independently on its full text, so duplicate rows and nulls in other columns pass
    through. Null or empty text gets the minimum score, as if nothing matched. Existing `score` and `terms`
    columns are overwritten. The lexicon is broadcast; a trained one has at most `max_terms` terms.
    """
    ship_library(docs.sparkSession)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    result_type = pa.struct({"score": pa.float64(), "terms": pa.list_(pa.string())})

    @F.arrow_udf("score double, terms array<string>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            (broadcast_lexicon.value.score(text.as_py()) for text in texts), result_type
        )

    result = score_texts("text")
    return docs.withColumns({"score": result["score"], "terms": result["terms"]})


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = (),
    max_labelled: int = 50_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Fit a lexicon with the given `exceptions` to `labels` (doc_id, toxic as 0 or 1).

    Training uses at most `max_labelled` labelled documents, sampled by id hash, and at most `max_terms`
    candidate terms. These limits bound the data that is broadcast and collected. Labels with a null id,
    a null value or no matching document are ignored, and an id with conflicting labels counts as toxic.
    Without usable training data, the lexicon is empty and flags nothing as toxic.
    """
    sample = _sample_labelled_docs(docs, labels, max_labelled)
    candidates = _select_candidate_terms(sample, max_terms)
    if not candidates:
        return Lexicon({}, exceptions=tuple(exceptions))
    matcher = Lexicon(dict.fromkeys(candidates, 0.0), exceptions=tuple(exceptions))
    term_to_index = {term: index for index, term in enumerate(candidates)}

    def match_terms(chunk: pa.RecordBatch) -> list:
        features = [matcher.evidence(text) for text in chunk["text"].to_pylist()]
        term_indices = [
            [term_to_index[term] for term in evidence] for evidence in features
        ]
        return [
            chunk["row_key"],
            chunk["toxic"],
            term_indices,
            [list(evidence.values()) for evidence in features],
        ]

    schema = "row_key long, toxic boolean, terms array<int>, amounts array<double>"
    # Reapply the limit because any number of rows may share a labelled id.
    matches = (
        map_chunks(sample, match_terms, schema).orderBy("row_key").limit(max_labelled)
    )
    bias, *weights = _fit_weights(matches.toArrow(), len(candidates))
    return Lexicon(
        {term: weight for term, weight in zip(candidates, weights) if weight > 0},
        bias,
        tuple(exceptions),
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample the training documents and return their `row_key`, label and normalised `text`."""

    def fold_texts(chunk: pa.RecordBatch) -> list:
        texts = list(map(fold, chunk["text"].to_pylist()))
        return [chunk["row_key"], chunk["toxic"], texts, list(map(_minhash, texts))]

    deduped = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")))
    )
    sampled = materialize_to_parquet(
        deduped.toDF("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .withColumn("row_key", row_key())
    )
    folded = map_chunks(
        labelled, fold_texts, "row_key long, toxic boolean, text string, sketch long"
    )
    capped = top_n_per_group(
        folded, ["sketch", "toxic"], ["row_key"], MAX_TRAINING_DUPLICATES
    )
    return materialise_stage(capped.select("row_key", "toxic", "text"))


def _minhash(folded: str) -> int:
    """Compute a single MinHash value over three-word shingles. Near-duplicates usually get the same value."""
    words = (encoded := folded.encode()).split()
    return min(
        map(zlib.crc32, map(b" ".join, zip(words, words[1:], words[2:]))),
        default=zlib.crc32(encoded),
    )


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems most significantly overrepresented in toxic documents, sorted alphabetically."""

    def count_words(chunk: pa.RecordBatch) -> list:
        doc_freq, toxic_doc_freq = Counter(), Counter()
        for is_toxic, text in zip(
            chunk["toxic"].to_pylist(), chunk["text"].to_pylist()
        ):
            doc_freq.update(words := set(text.split()))
            if is_toxic:
                toxic_doc_freq.update(words)
        return [
            list(doc_freq),
            list(doc_freq.values()),
            [toxic_doc_freq.get(word, 0) for word in doc_freq],
        ]

    ((num_toxic_docs, num_docs),) = sample.agg(
        F.count_if("toxic"), F.count("*")
    ).collect()
    if num_toxic_docs in (0, num_docs):
        return []
    sums = [F.sum(name).alias(name) for name in ("documents", "toxic")]
    words = (
        map_chunks(sample, count_words, "word string, documents long, toxic long")
        .groupBy("word")
        .agg(*sums)
    )
    stems = [
        F.when(
            F.length("word") >= n,
            F.concat(F.substring("word", 1, n), F.lit(STEM_WILDCARD)),
        )
        for n in STEM_LENGTHS
    ]
    exploded = words.withColumn("term", F.explode(F.array("word", *stems))).filter(
        F.col("term").isNotNull()
    )
    next_letter = F.when(
        F.col("toxic") > 0, F.ascii(F.substring("word", F.length("term"), 1))
    )
    next_letter_varies = F.min(next_letter) != F.max(next_letter)
    terms = exploded.groupBy("term").agg(
        *sums, F.max("toxic").alias("commonest"), next_letter_varies.alias("branches")
    )

    toxic_count = F.col("toxic")
    toxic_rate = num_toxic_docs / num_docs
    clean_count = F.col("documents") - toxic_count
    # A stem must be the longest common prefix of several words, or it would only add false positives.
    is_valid_term = ~F.col("term").endswith(STEM_WILDCARD) | (
        F.col("branches") & (2 * F.col("commonest") <= toxic_count)
    )
    is_predictive = (toxic_count >= MIN_DOCUMENT_FREQUENCY) & (
        toxic_count * (1 - toxic_rate) >= MIN_LIFT * toxic_rate * clean_count
    )
    significance = (toxic_count - toxic_rate * F.col("documents")) / F.sqrt("documents")
    top_terms = (
        terms.filter(is_valid_term & is_predictive)
        .orderBy(significance.desc(), "term")
        .limit(max_terms)
    )
    return sorted(row.term for row in top_terms.select("term").collect())


def _fit_weights(matches: pa.Table, term_count: int) -> list[float]:
    """Fit the bias and term weights by accelerated projected gradient descent with per-coordinate step sizes."""
    labels = matches["toxic"].to_numpy().astype(float)
    num_rows = len(labels)
    # Sparse feature matrix in COO format. Column 0 is the bias, which is present in every row.
    row_idx = np.concatenate(
        (
            np.arange(num_rows),
            pc.list_parent_indices(matches["terms"].combine_chunks()).to_numpy(),
        )
    )
    col_idx = np.concatenate(
        (np.zeros(num_rows, int), pc.list_flatten(matches["terms"]).to_numpy() + 1)
    )
    data = np.concatenate(
        (np.ones(num_rows), pc.list_flatten(matches["amounts"]).to_numpy())
    )

    def sum_by_column(values: np.ndarray) -> np.ndarray:
        return np.bincount(col_idx, values, term_count + 1)

    # Terms that occur in few toxic documents get a larger L1 penalty.
    l1 = LASSO / np.sqrt(1 + sum_by_column(labels[row_idx]))
    l2 = np.full(term_count + 1, RIDGE)
    min_weights = np.zeros(term_count + 1)
    l1[0], min_weights[0] = 0, -math.inf
    step_size = 1 / (sum_by_column(data * np.bincount(row_idx, data)[row_idx]) / 4 + l2)

    weights = lookahead = np.zeros(term_count + 1)
    for iteration in range(STEPS):
        error = (
            0.5
            + 0.5 * np.tanh(np.bincount(row_idx, data * lookahead[col_idx]) / 2)
            - labels
        )
        updated = np.maximum(
            lookahead
            - step_size * (sum_by_column(data * error[row_idx]) + l1 + l2 * lookahead),
            min_weights,
        )
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return weights.tolist()
