"""Credential detection in text, using known regex patterns and statistical randomness tests.

The scan is a single projection of built-in functions, so it needs no shuffle or Python worker.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import randomness
from tillroll.llm.arrays import let, prefix_scan


class SecretPattern(NamedTuple):
    """A regex whose capture `group` is the secret, which must end the match and have at least `shortest` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
CANDIDATE_PATTERN = SecretPattern("random", r"[A-Za-z0-9+/_-]{20,}")
WORDS_OR_NUMBERS = r"\A(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)?+(?:[+/_-]++|\z))++\z"


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return doc_id and `findings` (kind, start, end, secret_start, encoding, p_value) for each row of `docs`.

    Offsets are zero-based code point positions and `end` is exclusive. Findings are sorted by start,
    then by kind: assign, access, hex, random. The first three are leftmost matches of `KNOWN_PATTERNS`
    and may overlap; the value to redact begins at `secret_start`, after any key name. A `random` finding
    is a token of 20 or more characters that is not made of plain words and numbers, is not contained in
    another finding, and tests as random at the per-document `false_discovery_rate`. Only `random`
    findings have an encoding and a p_value.

    Each row is scanned independently and in full, so null and duplicate ids pass through. Null or empty
    text produces no findings.
    """
    text = F.col("text")
    findings = F.concat(
        *(_scan_pattern(text, rule) for rule in KNOWN_PATTERNS),
        _scan_random_tokens(text, false_discovery_rate),
    )
    # The sort is stable, so findings with the same start offset stay ordered by kind.
    ordered = F.array_sort(findings, lambda a, b: a["start"] - b["start"])
    return docs.select("doc_id", let(ordered, _drop_covered_tokens).alias("findings"))


def _find_matches(text: Column, rule: SecretPattern) -> Column:
    """Return the start, end and secret `token` of each match. Offsets are prefix sums of gap and match lengths."""

    def build_span(match: Column, end: Column) -> Column:
        token = F.regexp_extract(match, rule.pattern, rule.group)
        return F.struct(
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            token.alias("token"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(matches, ends, build_span)
        valid_spans = F.filter(
            spans, lambda span: F.length(span["token"]) >= rule.shortest
        )
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)


def _scan_pattern(text: Column, rule: SecretPattern) -> Column:
    return F.transform(
        _find_matches(text, rule),
        lambda match: _build_finding(rule, match, F.lit(None), F.lit(None)),
    )


def _build_finding(
    rule: SecretPattern, match: Column, encoding: Column, p_value: Column
) -> Column:
    return F.struct(
        F.lit(rule.kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        (match["end"] - F.length(match["token"])).alias("secret_start"),
        encoding.cast("string").alias("encoding"),
        p_value.cast("double").alias("p_value"),
    )


def _scan_random_tokens(text: Column, fdr: float) -> Column:
    def score_candidate(match: Column) -> Column:
        token = match["token"]
        length = F.length(match["token"])

        def score_with_encoding(encoding: Column) -> Column:
            test_stats = randomness.run_randomness_tests(token, encoding["alphabet"])
            p_value = let(
                test_stats, lambda stats: randomness.structure_p_value(stats, length)
            )
            return F.when(
                encoding.isNotNull(),
                _build_finding(CANDIDATE_PATTERN, match, encoding["name"], p_value),
            )

        return let(randomness.infer_encoding(token), score_with_encoding)

    candidates = F.filter(
        _find_matches(text, CANDIDATE_PATTERN),
        lambda match: ~match["token"].rlike(WORDS_OR_NUMBERS),
    )
    return let(
        F.array_compact(F.transform(candidates, score_candidate)),
        lambda findings: _filter_by_fdr(findings, fdr),
    )


def _filter_by_fdr(findings: Column, fdr: float) -> Column:
    with_length = F.transform(
        findings,
        lambda finding: finding.withField("length", finding["end"] - finding["start"]),
    )
    significant = let(
        with_length, lambda candidates: randomness.benjamini_hochberg(candidates, fdr)
    )
    return F.transform(significant, lambda finding: finding.dropFields("length"))


def _drop_covered_tokens(ordered: Column) -> Column:
    """Drop `random` findings that are fully contained in a preceding known-pattern finding."""

    def is_known(finding: Column) -> Column:
        return finding["kind"] != CANDIDATE_PATTERN.kind

    def keep_uncovered(running_max_end: Column) -> Column:
        return F.filter(
            ordered,
            lambda finding, i: is_known(finding)
            | (finding["end"] > running_max_end[i]),
        )

    known_ends = F.transform(
        ordered, lambda finding: F.when(is_known(finding), finding["end"]).otherwise(0)
    )
    return let(prefix_scan(known_ends, F.greatest), keep_uncovered)
