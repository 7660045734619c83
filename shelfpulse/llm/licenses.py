"""Detect the licence of each repository file from its own notice, falling back to the nearest ancestor licence file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
)

from shelfpulse.functions.columns import aliased_exprs, with_columns
from shelfpulse.llm.license_templates import SPDX_TAG, TEMPLATES
from shelfpulse.llm.rows import unwrap_rows, wrap_rows
from shelfpulse.llm.wordings import TemplateIndex, to_word_hashes
from shelfpulse.operators.skew import salted_join
from shelfpulse.session import checkpoint, temporary_checkpoints

UNRECOGNISED = "NOASSERTION"
PROPRIETARY = "LicenseRef-Proprietary"

_LICENSE_FILE = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.\d+)?)?(?:\.(?:txt|md|rst|lesser))?$"

# Patterns for an SPDX tag's expression; its operators, exceptions and version suffixes; and its licence identifiers.
_SPDX_EXPRESSION = rf"{SPDX_TAG}([\w.+:() \t-]*)"
_NON_OPERAND = r"(?i)\sWITH\s+[\w.-]+|(?<=[\s)])(?:AND|OR)(?=[\s(])|-only\b|-or-later\b"
_OPERAND = r"\w[\w.:-]*"

# Patterns for text that declares its own licence terms, and for text that refers to a licence file.
_LICENSE_DECLARATION = r"(?i)\b(?:licen[cs]ed\W+under|(?:released|distributed|provided|available)\W+under\W+(?:the\W+terms|.{0,80}licen))"
_LICENSE_FILE_REFERENCE = r"\b(?:LICEN[CS]E|COPYING)\b|(?i:licen[cs]e\W+file)"

_OWN_LICENSE_SQL = f"""CASE
    WHEN size(tagged) > 0 THEN struct(array_join(tagged, IF(is_choice, ' OR ', ' AND ')) AS license,
                                      IF(array_contains(tagged, '{UNRECOGNISED}'), NULL, 1D) AS score)
    WHEN claims AND best.reserves IS NOT FALSE THEN struct('{UNRECOGNISED}' AS license, NULL AS score)
    WHEN best IS NOT NULL THEN struct(best.license, -best.cost AS score) END"""


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = 0.6,
) -> DataFrame:
    """Detect each file's licence, replacing `text` with `license`, the match `score`, `origin` and `license_dir`.

    `files_df` must have `repo`, `path` and `text`. Every line, paragraph and quoted block anywhere in a file is a
    candidate notice, as is the full text of a file named like LICENSE or COPYING; see `TemplateIndex.passages`.
    Each distinct notice is scored against the `(license, wording)` templates by TF-IDF cosine similarity over
    word unigrams and bigrams. A file gets its best match scoring at least `min_score`, but any licence grant takes
    precedence over a bare "All rights reserved". Ties go to the licence that sorts first.

    SPDX tags override similarity matches. Each identifier must match a template exactly, or becomes `NOASSERTION`.
    Identifiers are joined with OR if a single tag lists only alternatives, and with AND otherwise. A file that
    declares licence terms matching no template is also `NOASSERTION`, unless it refers to a licence file.

    For these direct matches, `origin` is `license_file` or `notice`. Otherwise it is `inherited`, and `license_dir`
    is the nearest directory at or above the file that contains licence files. Multiple licences in that directory
    are joined with AND and take the minimum score. An unmatched licence file is `NOASSERTION` and still
    overrides those in parent directories. If there is nothing to inherit, all four columns are null.

    A null text is treated as empty, a null path as a file at the root, and a null repo as a regular repository.
    Texts are scanned in full regardless of length. Returns one row per input row, including duplicates, and
    preserves the other columns. Empty input gives empty output.
    """
    segments = F.filter(
        split(coalesce("path", lit("")), "/"), lambda segment: ~segment.isin("", ".")
    )
    df = wrap_rows(
        files_df, repo=col("repo"), segments=segments, text=coalesce("text", lit(""))
    )
    dir_expr = "array_join(slice(segments, 1, greatest(size(segments) - 1, 0)), '/')"
    df = with_columns(
        df,
        folder=f"struct(repo, {dir_expr} AS dir)",
        name="try_element_at(segments, -1)",
    )
    df = df.withColumn(
        "is_license", coalesce(col("name").rlike(_LICENSE_FILE), lit(False))
    )
    df = df.withColumns(
        {"row": col("row").dropFields("text"), "row_id": monotonically_increasing_id()}
    )
    df = df.withColumn(
        "tags", array_distinct(regexp_extract_all("text", lit(_SPDX_EXPRESSION), 1))
    )
    with temporary_checkpoints() as temp_checkpoint:
        template_index = TemplateIndex.of(files_df.sparkSession, templates)
        df = temp_checkpoint(
            df.select(
                "row",
                "row_id",
                "folder",
                "is_license",
                *_evidence_columns(template_index, min_score),
            )
        )
        df = with_columns(
            df.join(
                temp_checkpoint(_match_licenses(df, template_index, min_score)),
                "row_id",
                "left",
            ),
            own=_OWN_LICENSE_SQL,
        )
        df = df.select("row", "folder", "is_license", "own")
        inherited_df = temp_checkpoint(_resolve_inherited_licenses(df))
    df = salted_join(df, [inherited_df], ["folder"], "left")
    result_expr = f"""CASE
        WHEN is_license THEN struct(coalesce(own.license, '{UNRECOGNISED}') AS license, own.score AS score,
                                    'license_file' AS origin, folder.dir AS license_dir)
        WHEN own IS NOT NULL THEN struct(own.license, own.score, 'notice' AS origin, NULL AS license_dir)
        ELSE inherited END"""
    result_df = with_columns(df, verdict=result_expr).select("row", "verdict.*")
    return unwrap_rows(result_df, "license", "score", "origin", "license_dir")


def _evidence_columns(template_index: TemplateIndex, min_score: float) -> list[Column]:
    """Build the columns that extract licence evidence from a file's `text` and `tags`."""
    text = col("text")
    expressions = array_join("tags", " ")
    identifiers = regexp_extract_all(
        regexp_replace(expressions, _NON_OPERAND, " "), lit(_OPERAND), 0
    )
    return [
        template_index.passages(text, col("is_license"), min_score).alias("notices"),
        transform(
            identifiers, lambda name: to_word_hashes(concat(lit(SPDX_TAG), name))
        ).alias("operands"),
        ((size("tags") == 1) & ~expressions.rlike(r"(?i)[\s)]AND[\s(]")).alias(
            "is_choice"
        ),
        (text.rlike(_LICENSE_DECLARATION) & ~text.rlike(_LICENSE_FILE_REFERENCE)).alias(
            "claims"
        ),
    ]


def _match_licenses(
    df: DataFrame, template_index: TemplateIndex, min_score: float
) -> DataFrame:
    """Return the `best` notice match and the `tagged` SPDX licences per `row_id`. Duplicate notices are scored once."""
    notices_df = df.selectExpr(
        "row_id", "stack(2, false, notices, true, operands) AS (is_tag, wordings)"
    )
    notices_df = notices_df.selectExpr(
        "row_id", "is_tag", "explode(wordings) AS wording"
    )
    notices_df = with_columns(notices_df, notice="unhex(sha2(string(wording), 256))")
    scores_df = template_index.cosines(
        notices_df.select("notice", "wording").distinct()
    ).where(col("score") >= min_score)
    sort_key = f"struct(license = '{PROPRIETARY}' AS reserves, -score AS cost, license)"
    best_match_df = checkpoint(
        scores_df.groupBy("notice").agg(*aliased_exprs(best=f"min({sort_key})"))
    )
    tagged_expr = f"sort_array(collect_set(IF(is_tag, IF(best.cost = -1, best.license, '{UNRECOGNISED}'), NULL)))"
    matched_df = salted_join(
        notices_df.drop("wording"), [best_match_df], ["notice"], "left"
    )
    return matched_df.groupBy("row_id").agg(
        *aliased_exprs(tagged=tagged_expr, best="min(best)")
    )


def _resolve_inherited_licenses(df: DataFrame) -> DataFrame:
    """Return the `inherited` licence for each `folder` that has a licence file in it or in an ancestor directory."""
    license_expr = f"array_join(sort_array(collect_set(coalesce(own.license, '{UNRECOGNISED}'))), ' AND ')"
    license_dirs_df = df.where("is_license").groupBy(col("folder").alias("ancestor"))
    license_dirs_df = license_dirs_df.agg(
        *aliased_exprs(license=license_expr, score="min(own.score)")
    )
    folders_df = checkpoint(df.select("folder").distinct())
    folders_df = with_columns(
        folders_df, steps="array_remove(split(folder.dir, '/'), '')"
    )
    folders_df = with_columns(folders_df, depth="explode(sequence(0, size(steps)))")
    folders_df = with_columns(
        folders_df,
        ancestor="struct(folder.repo, array_join(slice(steps, 1, depth), '/') AS dir)",
    )
    result_expr = (
        "struct(license, score, 'inherited' AS origin, ancestor.dir AS license_dir)"
    )
    ancestors_df = salted_join(
        folders_df.drop("steps"), [license_dirs_df], ["ancestor"]
    )
    return ancestors_df.groupBy("folder").agg(
        *aliased_exprs(inherited=f"max_by({result_expr}, depth)")
    )
