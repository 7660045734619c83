"""Statistical tests of whether a token could have been drawn at random from its encoding's alphabet.

Three tests check for uneven symbol frequencies (chi-squared), runs within one half of the alphabet, and
serial correlation between adjacent symbols. Each statistic is standardised for the token's length.
These tests have little power to distinguish long words or paths from random strings, so a character
bigram test is also applied. Everything is implemented with built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain
from math import log
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    cbrt,
    col,
    concat_ws,
    desc,
    exp,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log1p,
    log2,
    octet_length,
    position,
    regexp_count,
    replace,
    signum,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    when,
)

from shelfpulse.functions.columns import sql_number_array
from shelfpulse.llm.arrays import indices, let

# Alphabets used to encode keys, narrowest first. The symbols of each are ordered by value.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "letters": ascii_lowercase,
    "upper_letters": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "lower_base32": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "mixed_letters": ascii_uppercase + ascii_lowercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
    "mixed": ascii_uppercase + ascii_lowercase + digits + "+/-_",
}

# Maps each letter to the letters that commonly follow it in English, German, French or Spanish.
_COMMON_BIGRAMS = """
    a:bcdfgiklmnprstuvxy b:aeiloruy c:acehiklortu d:adeiorsu e:abcdefghilmnprstuvwx f:aefilortu g:aehilnorstu
    h:aeilortu i:abcdefglmnoprstvz j:aeou k:aeiostu l:adeilostuy m:abeimopu n:acdefgiknostuz o:bcdfgilmnoprstuvw
    p:aefhiloprstu q:u r:abcdegiklmnorstuvy s:acehiopstu t:aehiorstuyz u:abcdefgilmnprstx v:aeio w:aehio x:eipt
    y:eops z:aeiou
"""
_BIGRAM_SUCCESSORS = dict(entry.split(":") for entry in _COMMON_BIGRAMS.split())

# A grade encodes a p-value rounded up to a power of exp(-1/8). Rounding up keeps the p-value valid.
_GRADES_PER_NAT = 8
_MAX_GRADE = 400


def grade_token(token: Column) -> Column:
    """Return a struct of the token's `stratum` and `grade`. Higher grades mean stronger evidence of non-randomness.

    A stratum groups tokens with the same encoding whose lengths are within a factor of two.
    """

    def grade_for_encoding(encoding: Column) -> Column:
        stratum = concat_ws(
            "/", encoding["name"], floor(log2(length(token))).cast("string")
        )
        grade = least(
            floor(_GRADES_PER_NAT * combined_surprisal(token, encoding["alphabet"])),
            lit(_MAX_GRADE),
        )
        return struct(stratum.alias("stratum"), grade.alias("grade"))

    return let(infer_encoding(token), grade_for_encoding)


def infer_encoding(token: Column) -> Column:
    """Return the `name` and `alphabet` of the narrowest encoding that contains all of the token's symbols."""

    def prepend_case(fallback: Column, encoding: tuple[str, str]) -> Column:
        name, alphabet = encoding
        encoding_struct = struct(
            lit(name).alias("name"), lit(alphabet).alias("alphabet")
        )
        return when(translate(token, alphabet, "") == "", encoding_struct).otherwise(
            fallback
        )

    return reduce(prepend_case, reversed(ENCODINGS.items()), lit(None))


def combined_surprisal(token: Column, alphabet: Column) -> Column:
    """Return the negative log p-value of all tests combined by Fisher's method. Requires at least three symbols."""

    def combine_surprisals(surprisals: Column) -> Column:
        general = surprisals[0] + surprisals[1]
        order = surprisals[1]
        bigram = surprisals[2]
        unweighted = let(
            general + bigram, lambda total: total - log1p(total + total * total / 2)
        )
        # For letter-only tokens the bigram test is the most informative, so it gets double weight (Good, 1955). A tenth
        # of the error rate is reserved for the order test, the only one that detects alphabetical sequences.
        weighted = let(
            bigram + (general - log1p(general)) / 2,
            lambda total: total - F.log(2 - exp(-total)),
        )
        letters_surprisal = greatest(weighted + log(0.9), order + log(0.1))
        return when(
            alphabet.isin(ascii_lowercase, ascii_uppercase), letters_surprisal
        ).otherwise(unweighted)

    tests = _uniformity_surprisal, _order_surprisal, _bigram_surprisal
    return let(array(*(test(token, alphabet) for test in tests)), combine_surprisals)


def structure_cutoffs(grades: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return the lowest `grade` per `stratum` at which the Benjamini-Hochberg procedure rejects randomness.

    The expected fraction of random tokens among those at or above the cutoff is at most `false_discovery_rate`.
    Strata are tested separately because power is low for short tokens and high for long ones. Only a histogram
    is ranked, so a stratum may contain any number of tokens. Strata with no rejections are omitted.
    """
    stratum_window = Window.partitionBy("stratum")
    tail_fraction = F.sum("count").over(stratum_window.orderBy(desc("grade"))) / F.sum(
        "count"
    ).over(stratum_window)
    ranked = (
        grades.groupBy("stratum", "grade").count().withColumn("share", tail_fraction)
    )
    rejected = ranked.where(
        exp(-col("grade") / _GRADES_PER_NAT) <= false_discovery_rate * col("share")
    )
    return rejected.groupBy("stratum").agg(F.min("grade").alias("grade"))


def _uniformity_surprisal(token: Column, alphabet: Column) -> Column:
    """Return the surprisal of Pearson's chi-squared test for uniform symbol frequencies.

    Most tokens are shorter than their alphabet, so the asymptotic distribution is a poor approximation. The
    statistic is instead matched on its exact first three moments and normalised with a cube-root transform.
    """
    n = length(token).cast("double")
    k = length(alphabet).cast("double")

    def add_squared_count(acc: Column, symbol: Column) -> Column:
        return acc + F.pow(
            octet_length(token) - octet_length(replace(token, symbol)), 2.0
        )

    chi_squared = (
        aggregate(split(alphabet, ""), lit(0.0), add_squared_count) * k / n - n
    )
    variance = 2 * (k - 1) * (n - 1) / n
    skewness = 2 * (k + 2 * n - 6) / n / sqrt(variance)
    standardised = (chi_squared - (k - 1)) / sqrt(variance)
    return let(
        (cbrt(1 + skewness * standardised / 2) - 1) * 6 / skewness + skewness / 6,
        _normal_surprisal,
    )


def _order_surprisal(token: Column, alphabet: Column) -> Column:
    """Return the joint surprisal of a runs test about the alphabet midpoint and a lag-1 serial correlation test.

    The two statistics are correlated, so they are combined using Mahalanobis distance.
    """
    n_pairs = length(token) - 1
    k = length(alphabet).cast("double")

    def centre_symbols(symbols: Column) -> Column:
        def get_centred_value(i: Column) -> Column:
            return (
                position(substring(symbols, i + 1, 1).cast("string"), alphabet)
                - (k + 1) / 2
            )

        return transform(indices(n_pairs + 1), get_centred_value)

    def compute_z_scores(values: Column) -> Column:
        def aggregate_pairs(term_fn) -> Column:
            total = aggregate(
                indices(n_pairs),
                lit(0.0),
                lambda acc, i: acc + term_fn(values[i] * values[i + 1]),
            )
            return total / sqrt(n_pairs)

        # A pair adds 1 if it continues a run and -1 if it starts a new one.
        return array(
            aggregate_pairs(signum),
            aggregate_pairs(lambda product: product) * 12 / (k * k - 1),
        )

    def combine_z_scores(z: Column) -> Column:
        correlation = 0.75 * k * k / (k * k - 1)
        return (
            (z[0] * z[0] - 2 * correlation * z[0] * z[1] + z[1] * z[1])
            / (1 - correlation * correlation)
            / 2
        )

    return let(
        let(let(token.cast("binary"), centre_symbols), compute_z_scores),
        combine_z_scores,
    )


def _common_successors(symbol: str, alphabet: str) -> str:
    """Return the symbols that commonly follow `symbol` in words, numbers and paths. Uppercase never follows lowercase."""

    def is_common_successor(other: str) -> bool:
        if symbol.isalpha() and other.isalpha():
            return other.lower() in _BIGRAM_SUCCESSORS[symbol.lower()] and (
                symbol.isupper() or other.islower()
            )
        return (
            symbol.isdigit() and other.isdigit()
        ) or symbol.isalnum() != other.isalnum()

    return "".join(filter(is_common_successor, alphabet))


def _bigram_moments(alphabet: str) -> list[float]:
    """Return the probability that a random bigram is common, and the correlation of that event for overlapping bigrams."""
    successors = {symbol: _common_successors(symbol, alphabet) for symbol in alphabet}
    k = len(alphabet)
    all_successors = "".join(successors.values())
    p_common = len(all_successors) / k**2
    p_both_common = sum(len(successors[symbol]) for symbol in all_successors) / k**3
    return [p_common, (p_both_common - p_common**2) / (p_common - p_common**2)]


def _bigram_surprisal(token: Column, alphabet: Column) -> Column:
    """Return the surprisal of a signed-root likelihood ratio test for an excess of common bigrams."""
    symbols = ENCODINGS["mixed"]
    n_pairs = length(token) - 1
    bigram_regex = "|".join(
        f"[{symbol}](?=[{_common_successors(symbol, symbols)}])" for symbol in symbols
    ).replace("-", r"\-")
    moments = (
        (f"'{charset}'", sql_number_array(_bigram_moments(charset)))
        for charset in ENCODINGS.values()
    )
    moments_by_alphabet = expr(f"map({', '.join(chain.from_iterable(moments))})").cast(
        "map<string, array<double>>"
    )

    def compute_signed_root(values: Column) -> Column:
        expected = values[0]
        correlation = values[1]
        observed = values[2]
        terms = (
            when(p > 0, p * F.log(p / q)).otherwise(0.0)
            for p, q in ((observed, expected), (1 - observed, 1 - expected))
        )
        n_effective = n_pairs / (1 + 2 * correlation * (n_pairs - 1) / n_pairs)
        return signum(observed - expected) * sqrt(
            2 * n_effective * greatest(sum(terms), lit(0.0))
        )

    bigram_stats = array_append(
        moments_by_alphabet[alphabet], regexp_count(token, lit(bigram_regex)) / n_pairs
    )
    return let(let(bigram_stats, compute_signed_root), _normal_surprisal)


def _normal_surprisal(z: Column) -> Column:
    """Return the negative log of the standard normal upper-tail probability, using Lin's (1989) approximation."""
    tail_surprisal = F.log(lit(2.0)) + 0.717 * F.abs(z) + 0.416 * z * z
    return when(z >= 0, tail_surprisal).otherwise(-log1p(-exp(-tail_surprisal)))
