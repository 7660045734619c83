"""Detect and redact credentials using known patterns and token randomness tests."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    explode_outer,
    flatten,
    inline_outer,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from shelfpulse.llm.arrays import let
from shelfpulse.llm.randomness import grade_token, structure_cutoffs
from shelfpulse.llm.rows import unwrap_rows, wrap_rows
from shelfpulse.llm.spans import match_spans, prefix_max_end, replace_spans

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Known patterns: an assignment to a sensitive name, a cloud access key id, and a hexadecimal string.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX = "[0-9a-f]{16,}"

# Tokens that could be encoded keys, and the plain ones to exclude: numbers and single-case words.
_TOKEN = "[A-Za-z0-9+/_-]{20,}"
_PLAIN = "^(?:[0-9+/_-]+|[A-Z]?[a-z+/_-]+|[A-Z+/_-]+)$"
# A mixed-case token is also plain if at least 5/6 of it is words and separators, as in an identifier or path.
# This wrongly excludes about 4 in 10,000 random 20-character keys, and fewer at greater lengths.
_WORD_OR_SEPARATOR = "[A-Z]?[a-z]{3,}|[+/_-]"
# A key may be one segment of a path or URL, or the part of an identifier between separators.
_SEGMENTS = ("[^/]{20,}", "[A-Za-z0-9]{20,}")
# A long single-case run of letters may be a word or a key, so it is tested even if its token is plain.
_LETTER_RUN = "(?<![A-Za-z])(?:[a-z]{20,}|[A-Z]{20,})(?![A-Za-z])"


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, with_names: bool = False
) -> DataFrame:
    """Add a `secrets` column of spans in `text` with their `kind`, sorted by start and then in `KINDS` order.

    The three pattern kinds are leftmost regex matches and may overlap each other. An `assign` span covers
    only the value, or the whole match including the name if `with_names` is set.

    A `random` span is a token of 20 or more characters that is not contained in another span, is not plain
    words, and is not classified as non-random by the randomness tests. The tests are conservative: a short
    identifier full of abbreviations and digits can be a false positive. Path and identifier segments and
    single-case letter runs are also tested as separate tokens, so only the key within a URL is flagged.

    The false discovery rate is controlled over the distinct tokens of all documents: of those classified as
    non-random, at most `false_discovery_rate` are expected to be truly random. The texts are scanned once
    for the cutoffs and once for the spans, and are never shuffled.

    Null or empty texts have no spans, and long texts are scanned in full. Each input row yields one output
    row with its other columns preserved, and duplicate rows do not affect classification. Empty input gives
    empty output. Invalid UTF-8 bytes are read as U+FFFD.
    """
    return unwrap_rows(_with_secrets(docs, false_discovery_rate, with_names), "secrets")


def redact_secrets(
    docs: DataFrame, placeholder: str = "[SECRET]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace each span detected by `find_secrets` with `placeholder`. Null texts stay null."""
    scanned = _with_secrets(docs, false_discovery_rate)
    return unwrap_rows(
        scanned.withColumn(
            "text", replace_spans(col("row.text"), col("secrets"), placeholder)
        ),
        "text",
    )


def _with_secrets(
    docs: DataFrame, false_discovery_rate: float, with_names: bool = False
) -> DataFrame:
    if not 0 < false_discovery_rate < 1:
        raise ValueError("the false discovery rate must be between 0 and 1")
    df = wrap_rows(docs, text=coalesce(make_valid_utf8("text"), lit("")))
    text = col("text")
    cutoffs = _build_cutoff_map(df, false_discovery_rate)

    def looks_random(match: Column) -> Column:
        non_random = let(
            grade_token(match["value"]),
            lambda score: score["grade"] >= try_element_at(cutoffs, score["stratum"]),
        )
        return ~non_random.eqNullSafe(True)

    spans = concat(
        _label_spans(_assignment_spans(text, with_names), "assign"),
        _label_spans(match_spans(text, _ACCESS_KEY), "access"),
        _label_spans(match_spans(text, _HEX), "hex"),
        _label_spans(F.filter(_candidate_spans(text), looks_random), "random"),
    )
    return df.withColumn("found", sort_array(spans)).withColumn(
        "secrets", _drop_covered_spans(col("found"))
    )


def _candidate_spans(text: Column) -> Column:
    """Return the spans to test for randomness: non-plain tokens and segments, plus long letter runs."""

    def extract_candidates(token: Column) -> Column:
        def to_text_offsets(span: Column) -> Column:
            return span.withField("start", token["start"] + span["start"]).withField(
                "end", token["start"] + span["end"]
            )

        matches = (
            match_spans(token["value"], pattern)
            for pattern in (*_SEGMENTS, _LETTER_RUN)
        )
        *segments, letter_runs = (
            transform(spans, to_text_offsets) for spans in matches
        )
        candidates = array_prepend(
            F.filter(concat(*segments), lambda span: span["value"] != token["value"]),
            token,
        )
        return concat(
            F.filter(candidates, lambda span: ~_is_plain(span["value"])), letter_runs
        )

    return flatten(transform(match_spans(text, _TOKEN), extract_candidates))


def _is_plain(token: Column) -> Column:
    is_mostly_words = 6 * length(
        regexp_replace(token, _WORD_OR_SEPARATOR, "")
    ) <= length(token)
    return token.rlike(_PLAIN) | (token.rlike("[A-Z]") & is_mostly_words)


def _assignment_spans(text: Column, with_names: bool) -> Column:
    def value_length(match: Column) -> Column:
        return length(regexp_extract(match["value"], _ASSIGNMENT, 2))

    def to_value_span(match: Column) -> Column:
        return match.withField("start", match["end"] - value_length(match))

    matches = F.filter(
        match_spans(text, _ASSIGNMENT),
        lambda match: value_length(match) >= _MIN_VALUE_LENGTH,
    )
    return matches if with_names else transform(matches, to_value_span)


def _build_cutoff_map(df: DataFrame, false_discovery_rate: float) -> Column:
    """Map each stratum to the minimum grade of a non-random token. There are at most about 300 strata."""
    tokens = df.select(
        explode_outer(regexp_extract_all("text", lit(_TOKEN), 0)).alias("token")
    )
    *segments, letter_runs = (
        regexp_extract_all("token", lit(pattern), 0)
        for pattern in (*_SEGMENTS, _LETTER_RUN)
    )
    candidates = concat(
        F.filter(concat(array("token"), *segments), lambda token: ~_is_plain(token)),
        letter_runs,
    )
    tokens = tokens.select(explode(candidates).alias("token")).distinct()
    grades = tokens.select(inline_outer(array(grade_token(col("token")))))
    cutoffs = structure_cutoffs(grades, false_discovery_rate).collect()
    return create_map(*map(lit, chain.from_iterable(cutoffs))).cast(
        "map<string, bigint>"
    )


def _label_spans(matches: Column, kind: str) -> Column:
    """Convert matches to spans that sort by start, then by the `order` of their kind, then longest first."""

    def to_sortable_span(match: Column) -> Column:
        sort_keys = (
            match["start"].alias("start"),
            lit(KINDS.index(kind)).alias("order"),
            (-match["end"]).alias("brevity"),
        )
        return struct(*sort_keys, match["end"].alias("end"))

    return transform(matches, to_sortable_span)


def _drop_covered_spans(spans: Column) -> Column:
    def drop_covered(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["order"] != KINDS.index("random"))
            | (span["end"] > max_ends[i]),
        )

    def with_kind(span: Column) -> Column:
        return span.withField("kind", lit(list(KINDS))[span["order"]]).dropFields(
            "order", "brevity"
        )

    return transform(let(prefix_max_end(spans), drop_covered), with_kind)
