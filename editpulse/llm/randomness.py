"""Statistical randomness tests for short strings, using only native Spark expressions."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from editpulse.llm.columns import let

# Common key encodings as (pattern, alphabet) pairs, smallest alphabet first. Base32 and base36
# require a digit, since ordinary single-case words would otherwise match.
ENCODINGS = (
    (r"[0-9]+", digits),
    (r"[0-9a-f]+", digits + "abcdef"),
    (r"[0-9A-F]+", digits + "ABCDEF"),
    (r"(?=.*\d)[A-Z2-7]+", ascii_uppercase + "234567"),
    (r"(?=.*\d)[a-z2-7]+", ascii_lowercase + "234567"),
    (r"(?=.*\d)[0-9A-Z]+", digits + ascii_uppercase),
    (r"(?=.*\d)[0-9a-z]+", digits + ascii_lowercase),
    (r"[A-Za-z0-9]+", ascii_uppercase + ascii_lowercase + digits),
    (r"[A-Za-z0-9+/]+", ascii_uppercase + ascii_lowercase + digits + "+/"),
)

# A statistic above this marks a string as non-random. About 1 in 5,000 random strings exceed it.
REJECTION_THRESHOLD = 30.0

# Approximate minimum per-character contribution to the statistic for words, names and paths.
ORDINARY_EFFECT_SIZE = 1.0


def _infer_alphabet(token: Column) -> Column:
    choices = (
        F.when(token.rlike(f"^{pattern}$"), alphabet) for pattern, alphabet in ENCODINGS
    )
    return F.coalesce(*choices)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared over symbol counts as a z-score (Wilson-Hilferty transform)."""
    n, k = F.length(token), F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""), lambda x: (n - F.length(F.replace(token, x))) ** 2
    )
    variance = 2 / (9 * (k - 1))
    return (
        F.cbrt((_array_sum(squared_counts) * k / n - n) / (k - 1)) - 1 + variance
    ) / F.sqrt(variance)


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    """Return chi-squared over character classes: digits and ``+/``, uppercase, and lowercase.

    This has more power than the per-symbol test when the token is shorter than the alphabet.
    """

    def chi_squared_term(char_class: Column) -> Column:
        expected = (
            F.regexp_count(alphabet, char_class) / F.length(alphabet) * F.length(token)
        )
        return F.zeroifnull(
            F.try_divide((F.regexp_count(token, char_class) - expected) ** 2, expected)
        )

    return _array_sum(
        F.transform(F.lit(["[0-9+/]", "[A-Z]", "[a-z]"]), chi_squared_term)
    )


def _adjacent_pair_statistic(values: Column, combine) -> Column:
    """Sum ``combine`` over adjacent pairs and divide by the square root of the pair count."""
    n_pairs = F.size(values) - 1
    terms = F.zip_with(
        F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), combine
    )
    return _array_sum(terms) / F.sqrt(n_pairs)


def _standardise_symbols(token: Column, alphabet: Column) -> Column:
    """Scale each symbol's alphabet index so that random symbols have mean 0 and variance 1."""
    mean = (F.length(alphabet) + 1) / 2
    stddev = F.sqrt((F.length(alphabet) ** 2 - 1) / 12)
    return F.transform(
        F.split(token, ""), lambda x: (F.position(x, alphabet) - mean) / stddev
    )


def run_randomness_tests(token: Column) -> Column:
    """Run the tests on a string of two or more base64 characters, using its inferred encoding.

    ``symbols``, ``runs`` (above and below the alphabet midpoint) and ``serial`` (lag-1
    autocorrelation) are standard normal for random strings. ``classes`` is chi-squared.
    """

    def compute_statistics(normalized: Column, alphabet: Column) -> Column:
        return let(
            _standardise_symbols(normalized, alphabet),
            lambda values: F.struct(
                _symbol_uniformity(normalized, alphabet).alias("symbols"),
                _class_uniformity(normalized, alphabet).alias("classes"),
                _adjacent_pair_statistic(values, lambda a, b: -F.signum(a * b)).alias(
                    "runs"
                ),
                _adjacent_pair_statistic(values, lambda a, b: a * b).alias("serial"),
            ),
        )

    return let(
        F.translate(token, "-_", "+/"),
        lambda normalized: let(
            _infer_alphabet(normalized),
            lambda alphabet: compute_statistics(normalized, alphabet),
        ),
    )


def _normal_cdf(z: Column) -> Column:
    """Compute the standard normal CDF using Page's approximation."""
    return 1 / (1 + F.exp(-math.sqrt(8 / math.pi) * z * (1 + 0.044715 * z * z)))


def ordinary_text_p_value(token: Column) -> Column:
    """Return the probability that ordinary text of the same length looks at least this random.

    Passing the tests is weak evidence for a short string. The null hypothesis is therefore a source
    that adds ``ORDINARY_EFFECT_SIZE`` per character to the combined statistic, whose square root is
    then approximately normal around the square root of that sum. Longer random strings get smaller
    p-values.
    """

    def combine_statistics(stats: Column) -> Column:
        nonuniformity = F.greatest(stats.symbols, F.lit(0.0))
        return nonuniformity**2 + stats.classes + stats.runs**2 + stats.serial**2

    def to_p_value(statistic: Column) -> Column:
        z_score = F.sqrt(statistic) - F.sqrt(F.length(token) * ORDINARY_EFFECT_SIZE)
        return F.when(statistic <= REJECTION_THRESHOLD, _normal_cdf(z_score)).otherwise(
            1.0
        )

    return let(let(run_randomness_tests(token), combine_statistics), to_p_value)


def filter_by_fdr(candidates: Column, fdr: float) -> Column:
    """Keep structs whose first field ``p`` passes the Benjamini-Hochberg procedure at ``fdr``."""

    def take_significant(ranked: Column) -> Column:
        n_tests = F.size(ranked)
        passing_ranks = F.transform(
            ranked, lambda x, i: F.when(x.p * n_tests <= fdr * (i + 1), i + 1)
        )
        return F.slice(ranked, 1, F.zeroifnull(F.array_max(passing_ranks)))

    return let(F.sort_array(candidates), take_significant)
