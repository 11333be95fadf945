"""Statistical randomness tests for short tokens, implemented as SQL expressions.

Each test measures how far a token deviates from uniform draws from its encoding's alphabet. These
tests have little power on short tokens, so passing them is not evidence of randomness. The null
hypothesis is therefore that the token is *structured*: it deviates from randomness by at least
`STRUCTURE_PER_SYMBOL` per symbol. Rejecting it requires a token that is both uniform and long.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.arrays import let, total

# Alphabets used to encode keys, ordered by increasing size.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "_-",
}
SYMBOL_CLASSES = ("[a-z]", "[A-Z]", "[^a-zA-Z]")
# Mean of the combined statistic on random tokens, and its minimum increase per symbol of a name or path.
RANDOM_MEAN = 4.5
STRUCTURE_PER_SYMBOL = 0.7


def infer_encoding(token: Column) -> Column:
    """Return the name and alphabet of the smallest encoding that matches `token`, or null if none does."""
    return F.coalesce(
        *(
            F.when(
                token.rlike(rf"\A[{alphabet}]+\z"),
                F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")),
            )
            for name, alphabet in ENCODINGS.items()
        )
    )


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Compute a token's four test statistics. On random tokens, each is roughly on the scale of a z-score."""
    symbols = F.transform(
        F.split(token, ""), lambda symbol: F.instr(alphabet, symbol) - 1
    )
    radix = F.length(alphabet)
    return let(
        symbols,
        lambda values: F.struct(
            _symbol_uniformity(values, radix).alias("symbols"),
            _class_uniformity(token, alphabet).alias("classes"),
            _runs_test(values, radix).alias("runs"),
            _serial_correlation(values, radix).alias("serial"),
        ),
    )


def structure_p_value(stats: Column, length: Column) -> Column:
    """Return the probability that a structured token of this `length` looks at least as random as `stats` indicates.

    The sum of the squared statistics is a chi-squared value. For a structured token it is non-central,
    and its square root is approximately normal.
    """
    chi_squared = F.greatest(stats["symbols"], F.lit(0.0)) ** 2 + stats["classes"] ** 2
    chi_squared += stats["runs"] ** 2 + stats["serial"] ** 2
    z_score = F.sqrt(chi_squared) - F.sqrt(
        length * STRUCTURE_PER_SYMBOL + RANDOM_MEAN - 1
    )
    # Logistic approximation of the normal CDF (Bowling et al., 2009).
    return let(z_score, lambda z: 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z**3)))


def benjamini_hochberg(candidates: Column, fdr: float) -> Column:
    """Return the `candidates` (structs with p_value and length) that are significant at false discovery rate `fdr`.

    Uses the Benjamini-Hochberg step-up procedure with weights proportional to length (Genovese, Roeder
    and Wasserman, 2006), so that many short tokens do not consume a long token's error budget.
    """

    def apply_step_up(p_values: Column) -> Column:
        passing = F.filter(
            F.sort_array(p_values), lambda p_value, i: p_value <= fdr * (i + 1)
        )
        return let(
            F.array_max(passing),
            lambda cutoff: F.filter(candidates, lambda _, i: p_values[i] <= cutoff),
        )

    def weight_p_values(total_length: Column) -> Column:
        return F.transform(
            candidates, lambda token: token["p_value"] * total_length / token["length"]
        )

    return let(let(total(candidates["length"]), weight_p_values), apply_step_up)


def _symbol_uniformity(values: Column, radix: Column) -> Column:
    """Compute Pearson's chi-squared over the whole alphabet, normalised by the Wilson-Hilferty transformation."""
    squared_counts = F.transform(
        F.sequence(F.lit(0), radix - 1),
        lambda s: F.size(F.filter(values, lambda v: v == s)) ** 2,
    )
    chi_squared = total(squared_counts) * radix / F.size(values) - F.size(values)
    variance = 2 / (9 * (radix - 1))
    return (F.cbrt(chi_squared / (radix - 1)) - 1 + variance) / F.sqrt(variance)


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    """Compute sqrt(chi-squared) over lowercase, uppercase and other symbols. Has power on much shorter tokens."""

    def chi_squared_term(pattern: str) -> Column:
        expected = (
            F.regexp_count(alphabet, F.lit(pattern))
            / F.length(alphabet)
            * F.length(token)
        )
        return F.coalesce(
            F.try_divide(
                (F.regexp_count(token, F.lit(pattern)) - expected) ** 2, expected
            ),
            F.lit(0.0),
        )

    return F.sqrt(sum(map(chi_squared_term, SYMBOL_CLASSES)))


def _runs_test(values: Column, radix: Column) -> Column:
    """Compute the standardised number of runs in the lower and upper halves of the alphabet."""
    transitions = F.zip_with(
        *_adjacent_slices(values),
        lambda a, b: ((a * 2 < radix) != (b * 2 < radix)).cast("int"),
    )
    num_pairs = F.size(values) - 1
    return (2 * total(transitions) - num_pairs) / F.sqrt(num_pairs)


def _serial_correlation(values: Column, radix: Column) -> Column:
    """Compute the standardised lag-1 autocorrelation of the symbols."""
    mean = (radix - 1) / 2
    variance = (radix * radix - 1) / 12
    products = F.zip_with(
        *_adjacent_slices(values), lambda a, b: (a - mean) * (b - mean)
    )
    return total(products) / variance / F.sqrt(F.size(values) - 1)


def _adjacent_slices(values: Column) -> tuple[Column, Column]:
    num_pairs = F.size(values) - 1
    return F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs)
