"""Match text passages to templates by the cosine similarity of sparse TF-IDF vectors.

The `wording` column is an array of word hashes. Its terms are its unigrams and bigrams.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import e, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    element_at,
    explode_outer,
    expr,
    flatten,
    get,
    lit,
    log1p,
    lower,
    nvl2,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    split,
    sqrt,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from shelfpulse.functions.columns import aliased_exprs, text_literal
from shelfpulse.llm.arrays import indices, let
from shelfpulse.session import checkpoint

# Limit the total size of the templates, because every task holds them in memory.
MAX_TEMPLATE_CHARS = 10_000_000

# Strip copyright notices, which are not part of the licence text, and a trailing ".0", so version 2.0 matches 2.
_IGNORED = r"copyright *(?:\(c\)|©)? *\d{4}[\d, -]*[^.,;\n]*|\.(?<=\d\.)0\b"
_WORD = r"\p{L}+|\d+(?:\.\d+)?"


def to_word_hashes(text: Column) -> Column:
    return _hash_words(_normalise_text(text))


@dataclass(frozen=True)
class TemplateIndex:
    """An inverted index of templates: term `postings`, IDF per term (`rarity`) and out-of-vocabulary IDF (`unknown`).

    IDF is based on the number of licences that use a term, so scores are independent of the rest of the corpus.
    """

    postings: DataFrame
    rarity: DataFrame
    unknown: float

    @classmethod
    def of(
        cls, spark: SparkSession, templates: Sequence[tuple[str, str]]
    ) -> TemplateIndex:
        if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"the templates must hold between 1 and {MAX_TEMPLATE_CHARS} characters"
            )
        values = (
            f"({i}, {text_literal(name)}, {text_literal(text)})"
            for i, (name, text) in enumerate(templates)
        )
        templates_df = spark.sql(
            f"VALUES {', '.join(values)} AS templates(template, license, text)"
        ).coalesce(1)
        counts_df = checkpoint(
            _term_counts(
                templates_df.withColumn("wording", to_word_hashes(col("text"))),
                "template",
                "license",
            )
        )
        oov_idf = 1 + log(1 + len({name for name, _ in templates}))
        idf_df = checkpoint(
            counts_df.groupBy("term").agg(
                (oov_idf - log1p(count_distinct("license"))).alias("idf")
            )
        )
        postings_df = _with_tfidf_weights(
            counts_df, idf_df, oov_idf, "template"
        ).withColumnRenamed("weight", "template_weight")
        return cls(postings_df, idf_df, oov_idf)

    def passages(
        self, text: Column, include_full_text: Column, min_score: float
    ) -> Column:
        """Return the word hashes of each line, paragraph and quotation, and of the full text if `include_full_text`.

        Paragraphs are separated by lines without words. A line is quoted if at least half of the bigrams that overlap
        it occur in a template. A quotation is a run of quoted lines, skipping lines without words and bridging single
        unquoted lines, so a header is found regardless of line wrapping and without the surrounding code.

        Passages are pruned only if they cannot reach `min_score` against any template. Runtime and output size are
        linear in the length of the text.
        """

        def build_passages(
            lookup: Column, lines: Column, nonempty_lines: Column
        ) -> Column:
            paragraphs = _merge_line_runs(
                lines, transform(lines, lambda line: size(line) > 0)
            )
            full_text = when(
                include_full_text, array(flatten(nonempty_lines))
            ).otherwise(array())
            candidates = concat(
                nonempty_lines,
                paragraphs,
                _merge_line_runs(
                    nonempty_lines, _flag_quoted_lines(nonempty_lines, lookup)
                ),
                full_text,
            )
            return F.filter(
                candidates,
                lambda word_hashes: self._may_reach(word_hashes, lookup, min_score),
            )

        def with_lookup(lookup: Column) -> Column:
            def with_lines(lines: Column) -> Column:
                return let(
                    F.filter(lines, lambda line: size(line) > 0),
                    lambda nonempty: build_passages(lookup, lines, nonempty),
                )

            return let(
                transform(split(_normalise_text(text), "\n"), _hash_words), with_lines
            )

        return let(self._table(), with_lookup)

    def cosines(self, notices_df: DataFrame) -> DataFrame:
        """Compute the cosine `score` between the `wording` of each `notice` and every template it shares a term with."""
        # A short passage can fan out to a thousand rows, so fix the partition count to prevent AQE coalescing.
        repartitioned_df = notices_df.repartition(
            int(notices_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "notice",
        )
        terms_df = _with_tfidf_weights(
            _term_counts(repartitioned_df, "notice"),
            self.rarity,
            self.unknown,
            "notice",
        )
        score = aliased_exprs(score="round(sum(weight * template_weight), 9)")
        return (
            terms_df.join(broadcast(self.postings), "term")
            .groupBy("notice", "template", "license")
            .agg(*score)
        )

    def _table(self) -> Column:
        """Build a lookup of squared IDF by term, hash-bucketed into small maps because Spark scans maps linearly."""
        idf_rows = self.rarity.collect()
        buckets = [[] for _ in range(len(idf_rows) // 2 + 1)]
        for term, idf in idf_rows:
            buckets[term % len(buckets)].append(f"{term}L, {idf * idf}D")
        maps = ", ".join(f"map({', '.join(bucket)})" for bucket in buckets)
        return expr(f"CAST(array({maps}) AS ARRAY<MAP<BIGINT, DOUBLE>>)")

    def _may_reach(
        self, word_hashes: Column, lookup: Column, min_score: float
    ) -> Column:
        """Check whether an upper bound on the passage's cosine similarity reaches `min_score`.

        The similarity is at most the norm of the in-vocabulary terms divided by the norm of the full vector.
        A term that occurs n times contributes its squared IDF times (1 + ln n)^2, a factor between 1 and 4n/e.
        """

        def check_bound(terms: Column) -> Column:
            oov_count = size(
                array_distinct(
                    F.filter(terms, lambda term: _look_up(lookup, term).isNull())
                )
            )
            squared_idf_sum = aggregate(
                terms,
                lit(0.0),
                lambda acc, term: acc + coalesce(_look_up(lookup, term), lit(0)),
            )
            return (
                4 / e * (1 - min_score**2) * squared_idf_sum
                >= min_score**2 * self.unknown**2 * oov_count
            )

        return let(concat(word_hashes, _bigram_hashes(word_hashes)), check_bound)


def _normalise_text(text: Column) -> Column:
    return regexp_replace(lower(text), _IGNORED, " ")


def _hash_words(normalised_text: Column) -> Column:
    return transform(
        regexp_extract_all(normalised_text, lit(_WORD), 0), lambda word: xxhash64(word)
    )


def _bigram_hashes(word_hashes: Column) -> Column:
    bigrams = transform(
        sequence(lit(1), size(word_hashes) - 1),
        lambda i: _hash_bigram(word_hashes[i - 1], word_hashes[i]),
    )
    return when(size(word_hashes) > 1, bigrams).otherwise(array())


def _hash_bigram(first: Column, second: Column) -> Column:
    return shiftleft(first, 1).bitwiseXOR(second)


def _look_up(lookup: Column, term: Column) -> Column:
    return lookup[pmod(term, size(lookup)).cast("int")][term]


def _flag_quoted_lines(lines: Column, lookup: Column) -> Column:
    """Flag the lines that belong to a template quotation. Every line must contain at least one word."""

    def is_quoted(line: Column, i: Column) -> Column:
        prev_word = try_element_at(get(lines, i - 1), lit(-1))
        next_word = get(get(lines, i + 1), 0)
        boundary_bigrams = array_compact(
            array(
                _hash_bigram(prev_word, line[0]),
                _hash_bigram(element_at(line, -1), next_word),
            )
        )
        bigrams = concat(_bigram_hashes(line), boundary_bigrams)
        return (
            aggregate(
                bigrams,
                lit(0),
                lambda acc, bigram: acc
                + nvl2(_look_up(lookup, bigram), lit(1), lit(-1)),
            )
            >= 0
        )

    def fill_single_gaps(flags: Column) -> Column:
        return transform(
            flags,
            lambda flag, i: flag
            | (get(flags, i - 1) & get(flags, i + 1)).eqNullSafe(True),
        )

    return let(transform(lines, is_quoted), fill_single_gaps)


def _merge_line_runs(lines: Column, mask: Column) -> Column:
    """Concatenate each run of two or more lines selected by `mask`. Avoids `slice`, which scans all lines per call."""

    def concat_lines(first: Column, last: Column) -> Column:
        return flatten(transform(sequence(first, last), lambda i: lines[i]))

    def merge_runs(flags: Column) -> Column:
        def find_boundaries(direction: int) -> Column:
            def is_boundary(i: Column) -> Column:
                return (
                    flags[i]
                    & get(flags, i + direction)
                    & ~get(flags, i - direction).eqNullSafe(True)
                )

            return F.filter(indices(size(flags)), is_boundary)

        return zip_with(find_boundaries(1), find_boundaries(-1), concat_lines)

    return let(mask, merge_runs)


def _term_counts(df: DataFrame, *keys: str) -> DataFrame:
    terms = explode_outer(concat("wording", _bigram_hashes(col("wording"))))
    return (
        df.select(*keys, terms.alias("term"))
        .dropna(subset="term")
        .groupBy(*keys, "term")
        .count()
    )


def _with_tfidf_weights(
    counts_df: DataFrame, idf_df: DataFrame, oov_idf: float, key: str
) -> DataFrame:
    weight = (1 + F.log("count")) * coalesce("idf", lit(oov_idf))
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
    return (
        counts_df.join(broadcast(idf_df), "term", "left")
        .withColumn("weight", weight / norm)
        .drop("count", "idf")
    )
