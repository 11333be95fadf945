"""Data curation settings shared by the queries and the pipeline."""

from __future__ import annotations

from tillroll.llm.mixing import MixtureConfig
from tillroll.llm.url_rules import ALLOW, BLOCK, Rule

MIN_REPEAT_BYTES = 100
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

TOKENIZER_FILE = "piece_bpe_32k.model"
NUM_SEGMENTATIONS = 2
SEED = 42

QUERY_SAMPLE_INTERVAL = 100
NUM_NEIGHBOURS = 10
RELAXATION = 2.0

TOXICITY_THRESHOLD = 0.3
# Common benign phrases that contain a potentially offensive word.
ALLOWLISTED_PHRASES = (
    "class clown",
    "circus clown*",
    "clown fish",
    "garbage collect*",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collect*",
)

# Documents have a source but no domain, so the mixture config maps sources to domains.
_DOMAIN_SOURCES = {"web": range(0, 10), "news": range(10, 15), "books": range(15, 20)}

MIXTURE_CONFIG = MixtureConfig(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _DOMAIN_SOURCES.items()
        for source_id in source_ids
    },
    weights={
        "domain": {"web": 5.0, "news": 3.0, "books": 2.0},
        "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0},
        "source": {"src0": 3.0},
    },
    share=0.8,
    max_epochs=2,
    seed=SEED,
)
