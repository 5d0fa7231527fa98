"""Corpus processing jobs over a directory containing the ``documents``, ``pages`` and ``embeddings`` tables.

Each job applies one operator to a full table with production settings.
"""

from __future__ import annotations

import os
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    sha1,
    sha2,
    size,
)

from enrollsync.llm import (
    bpe,
    exact_dedup,
    language,
    line_templates,
    mixing,
    near_dedup,
    repeats,
    unit_dedup,
    warc,
)
from enrollsync.llm.fill_in_middle import fill_in_middle, restore
from enrollsync.llm.frames import read_table, utf8_bytes
from enrollsync.llm.lm_scoring import fit_text_model, score_texts
from enrollsync.llm.prefix_forest import nearest_neighbors
from enrollsync.llm.spelling import group_variants, word_occurrences
from enrollsync.session import new_scratch_path

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def predict_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents flagged ``held_out`` are excluded from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    docs = read_table(spark, input_dir, "documents").withColumn("held_out", held_out)
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def drop_boilerplate_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines whose template appears in at least five documents."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    cleaned_df = line_templates.drop_template_lines(
        docs, line_templates.mine_templates(docs)
    )
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", "dropped_lines", "text")


def mix_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample into a shuffled corpus of the same size, weighting each source by the square root of its size."""
    docs = read_table(spark, input_dir, "documents")
    return mixing.mix_sources(docs, mixing.source_rates(docs))


def search_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of each vector whose id is divisible by 100."""
    vectors = read_table(spark, input_dir, "embeddings")
    return nearest_neighbors(vectors, vectors.filter("vec_id % 100 = 0"))


def archive_pages(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a new WARC archive, then read it back and return a summary of each page."""
    output_dir = archive_dir or new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, input_dir, "pages"), output_dir)
    records = warc.read_records(warc.read_index(spark, output_dir), output_dir)
    summary_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    resolved_df = warc.resolve_revisits(
        records.withColumns(summary_cols).drop("payload", "url"), list(summary_cols)
    )
    return resolved_df.select("page_id", *summary_cols, "record_type", "refers_to")


def find_exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.deduplicate(read_table(spark, input_dir, "documents"))


def tokenize_documents(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    decoded_df = bpe.round_trip(
        read_table(spark, input_dir, "documents"), load_tokenizer(tokenizer_file)
    )
    return decoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% similarity on five-word shingles."""
    return near_dedup.near_duplicates(
        read_table(spark, input_dir, "documents"), threshold=0.85
    )


def remove_repeated_strings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier, returning per-document counts and a digest of what remains."""
    cleaned_df = repeats.remove_repeats(
        read_table(spark, input_dir, "documents"), length=100
    )
    return cleaned_df.select(
        "doc_id",
        length(utf8_bytes()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(removed, 0L, (total, run) -> total + run.end - run.start)"
        ).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove duplicate lines and duplicate runs of clauses of at least 100 characters, keeping the first occurrence.

    Each removed span includes its offsets and those of the earlier occurrence. Shorter repeats within a line are
    treated as common phrases and kept.
    """
    docs = read_table(spark, input_dir, "documents")
    cleaned_df = unit_dedup.remove_repeated_units(docs, unit="clause", min_chars=100)
    return cleaned_df.select("doc_id", "n_removed", "removed", "text")


def group_spelling_variants(
    spark: SparkSession, input_dir: str, min_length: int = 7
) -> DataFrame:
    """Map each long word that occurs at least twice to a much more frequent word at edit distance one."""
    return group_variants(
        word_occurrences(read_table(spark, input_dir, "documents"), min_length),
        min_length,
    )


def rearrange_for_infilling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle to each document and return digests of the output and restored text."""
    return fill_in_middle(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def score_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, minus the 20% flagged ``held_out``."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 1, lit(True))
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    model = fit_text_model(docs.filter("NOT held_out"))
    scored_df = score_texts(docs, model).withColumn(
        "train_tokens", lit(model.train_tokens).cast("long")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def load_tokenizer(path: str | None = None) -> dict[str, Any]:
    """Load the tokenizer at ``path``, defaulting to :data:`DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``."""
    return bpe.read_tokenizer(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


JOBS = {
    job.__name__: job
    for job in (
        predict_languages,
        drop_boilerplate_lines,
        mix_documents,
        search_embeddings,
        archive_pages,
        find_exact_duplicates,
        tokenize_documents,
        find_near_duplicates,
        remove_repeated_strings,
        remove_repeated_lines,
        group_spelling_variants,
        rearrange_for_infilling,
        score_documents,
    )
}
