"""URL allowlist and blocklist filtering, using hashes of host suffixes and path prefixes."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    least,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from shelfpulse.functions.columns import sql_number_array
from shelfpulse.llm.rows import join_lookup, unwrap_rows, wrap_rows
from shelfpulse.operators.skew import salted_join
from shelfpulse.session import checkpoint, temporary_checkpoints

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

_MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best matching `rule`, if any, and the resulting `verdict`.

    `rules` has the columns `verdict`, `host` and `path`, and may be of any size. A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with ties
    going to the longer host, then to "block". URLs with no matching rule get the `default` verdict.

    Each URL is expanded into candidate combinations of host suffix and path prefix. Candidates are prefiltered
    with a semi join on the first `prefix_bytes` of the rules' SHA-256 digests, then joined on the full digest.
    Before expansion, URLs are truncated to the part that rules can match and deduplicated.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased and any port retained;
    the path runs from there to `?` or `#`. Both are empty for a null URL or one without `://`, and such URLs
    match no rule. Duplicate pages are preserved. A null rule path is treated as empty; rules without a host
    or a valid verdict are ignored. URLs may be of any length, other columns pass through unchanged, and
    either DataFrame may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    with temporary_checkpoints() as checkpoint_result:
        rules = checkpoint(_hash_rules(rules))
        rule_shapes = _RuleShapes.of(rules)
        parsed_df = wrap_rows(pages, host=_lower(host), path=path).withColumn(
            "stem", rule_shapes.stem()
        )
        candidates_df = rule_shapes.expand(parsed_df.select("stem").distinct())
        prefix = substring("digest", 1, prefix_bytes).alias("prefix")
        prefiltered_df = join_lookup(
            candidates_df.select("*", prefix),
            rules.select(prefix).distinct(),
            "prefix",
            "left_semi",
        )
        matches_df = salted_join(checkpoint(prefiltered_df), [rules], ["digest"])
        rule = concat("host", "path").alias("rule")
        precedence = struct(F.length(rule), F.length("host"), "verdict", rule)
        best_matches_df = matches_df.groupBy("stem").agg(
            F.max(precedence).alias("best")
        )
        verdicts_df = checkpoint_result(
            best_matches_df.select("stem", "best.rule", "best.verdict")
        )
    # Broadcast when possible: a small rule set yields few distinct join keys, which would skew a shuffle join.
    if (
        verdicts_df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    ) <= _MAX_BROADCAST_BYTES:
        joined_df = parsed_df.join(broadcast(verdicts_df), "stem", "left")
    else:
        joined_df = salted_join(parsed_df, [verdicts_df], ["stem"], "left")
    return unwrap_rows(
        joined_df.fillna({"verdict": default}), "host", "path", "rule", "verdict"
    )


@dataclass(frozen=True)
class _RuleShapes:
    """The distinct host label counts and path lengths in a rule set.

    Most rule paths end with a slash. Their lengths are stored in `folders`, and a URL prefix of such a length
    is generated only if it also ends with a slash. Each list's size is bounded by the length of the longest rule.
    """

    labels: list[int]
    folders: list[int]
    others: list[int]

    @classmethod
    def of(cls, rules: DataFrame) -> _RuleShapes:
        is_folder = col("path").endswith("/")
        length = F.length("path")
        shape_cols = (
            size(_host_labels(col("host"))),
            when(is_folder, length),
            when(~is_folder, length),
        )
        return cls(*rules.agg(*map(collect_set, shape_cols)).first())

    def stem(self) -> Column:
        """Truncate `host` and `path` to the longest suffix and prefix that a rule could match."""
        labels = _host_labels(col("host"))
        host = _host_suffix(
            labels, least(size(labels), lit(max(self.labels, default=1)))
        )
        path = left("path", coalesce(array_max(self._cuts(col("path"))), lit(0)))
        return struct(host.alias("host"), path.alias("path"))

    def expand(self, stems_df: DataFrame) -> DataFrame:
        """Explode each `stem` into one `digest` per candidate combination of host suffix and path prefix."""
        labels = _host_labels(col("stem.host"))
        path = col("stem.path")
        label_counts = F.filter(
            _int_array(self.labels), lambda count: count <= size(labels)
        )
        exploded_df = stems_df.withColumn("labels", explode(label_counts)).withColumn(
            "cut", explode(self._cuts(path))
        )
        return exploded_df.select(
            "stem",
            _join_key_digest(_host_suffix(labels, col("labels")), left(path, "cut")),
        )

    def _cuts(self, path: Column) -> Column:
        folder_lengths = F.filter(
            _int_array(self.folders), lambda length: substring(path, length, 1) == "/"
        )
        return array_union(
            folder_lengths,
            F.filter(_int_array(self.others), lambda length: length <= F.length(path)),
        )


def _hash_rules(rules: DataFrame) -> DataFrame:
    valid_df = rules.where(col("verdict").isin(*VERDICTS) & (col("host") != ""))
    host = _lower(col("host")).alias("host")
    path = coalesce("path", lit("")).alias("path")
    return valid_df.select(
        "verdict", host, path, _join_key_digest(host, path)
    ).distinct()


def _join_key_digest(host: Column, path: Column) -> Column:
    # "?" is a safe separator because it cannot occur in a URL's host or path.
    return unhex(sha2(concat(host, lit("?"), path), 256)).alias("digest")


def _lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _host_suffix(labels: Column, count: Column) -> Column:
    return array_join(F.slice(labels, -count, count), ".")


def _int_array(values: list[int]) -> Column:
    return expr(sql_number_array(sorted(values))).cast("array<int>")
