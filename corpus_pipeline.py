"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns.

Every stage processes texts of any length without truncation, accepts nulls in any column and extra columns
with any name, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from shelfpulse.llm.decontamination import drop_contaminated
from shelfpulse.llm.jobs import default_tokenizer, read_table
from shelfpulse.llm.language_id import filter_by_language, train_language_model
from shelfpulse.llm.near_dedup import drop_near_duplicates
from shelfpulse.llm.packing import assemble_sequences, pack_pieces
from shelfpulse.llm.secret_scan import redact_secrets
from shelfpulse.llm.tokens import token_pieces
from shelfpulse.session import build_session, temporary_checkpoints


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop texts it cannot classify confidently.

    Texts that are null, empty or contain no letters are dropped. A null label only excludes a document from
    training. If no text is labeled, nothing else is dropped. Duplicates are preserved.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster.

    Rows that share an ID are deduplicated. Null and empty texts never match other texts, and rows with a null ID
    are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder and recompute `n_chars`. All rows and null values are preserved."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token `ids` of each document piece and its position in a 2,048-token sequence.

    A null or empty text produces only the end-of-text token, and duplicates are packed separately. Use
    `assemble_sequences` to build the sequences from these rows.
    """
    return pack_pieces(
        token_pieces(docs, default_tokenizer()).withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed as Parquet in the shared directory. Only the final checkpoint is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_checkpoints() as checkpoint_result:
        for _, stage in upstream_stages:
            with temporary_checkpoints() as checkpoint_stage:
                docs = checkpoint_stage(stage(spark, docs, sf_dir))
        return checkpoint_result(final_stage(spark, docs, sf_dir))


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("out", help="new folder for the sequences")
    options = parser.parse_args(argv)
    with temporary_checkpoints():
        pieces_df = run(
            SparkSession.getActiveSession() or build_session(), options.data
        )
        assemble_sequences(pieces_df).write.parquet(options.out)


if __name__ == "__main__":
    main()
