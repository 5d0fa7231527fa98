"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the ``documents`` schema and ignore extra columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from enrollsync.llm import bpe, language, line_templates, mixing, near_dedup
from enrollsync.llm.frames import read_table, settle
from enrollsync.llm.jobs import load_tokenizer

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose most likely language scores below ``MIN_LANGUAGE_SCORE``.

    This also drops null texts, texts with no letters, and all documents if none is labelled. A null ``lang`` is
    filled with the prediction. Texts are never truncated, and duplicate rows are kept or dropped together.
    """
    scored = language.identify_language(docs, language.fit_language_model(docs))
    confident = scored.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return confident.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines from all but their first document, then drop null or blank documents.

    Copies of that document also keep the lines, so the next stage can compare their full text. Duplicate rows count as
    one document and are all retained. No lines are removed from rows with a null id, and there is no text length limit.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    boilerplate = line_templates.exclude_copied_lines(
        docs, line_templates.mine_templates(docs)
    )
    cleaned = line_templates.drop_template_lines(docs, boilerplate, keep_first=True)
    non_blank = cleaned.filter(col("text").rlike(r"\S"))
    return non_blank.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% full-text similarity, keeping the smallest id in each group.

    Documents with no id or no words are retained, including null and empty texts. Among rows with the same id and
    text, the first is kept, ordered by the JSON of the other columns.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return near_dedup.keep_group_representatives(docs, near_dedup.near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size.

    Null counts as a source. Null, empty and very long texts are copied unchanged. Duplicate rows get the same repeat
    count, and their copies are adjacent in unspecified order.
    """
    return mixing.mix_sources(docs, mixing.source_rates(docs)).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ``token_ids``, token count and decoded text for every row, including duplicates.

    Null text is treated as empty and yields no tokens. Texts are never truncated.
    """
    decoded = bpe.round_trip(docs, load_tokenizer())
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return decoded.select("doc_id", "lang", "source", n_tokens, "token_ids", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results in the shared scratch directory."""
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in preprocessing_stages:
        docs = settle(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
