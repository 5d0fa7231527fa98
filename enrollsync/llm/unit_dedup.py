"""Hash-based deduplication of paragraphs, lines or clauses across a corpus.

Each unit is normalized and hashed, and only the first occurrence of each digest in the corpus is kept. First
occurrences are found with map-side partial aggregation and joined back with a join whose skewed keys Spark splits,
so a line that appears in every document costs no more than any other.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from enrollsync.llm.arrays import batches_to_rows
from enrollsync.llm.frames import (
    TEXT_KEY,
    keyed_texts,
    map_rows,
    settle,
    with_derived,
    join_text_results,
)
from enrollsync.operators.keyed import lookup_join

# Trailing separator per unit type. It is part of the unit and is removed with it. "clause" also splits lines at each
# punctuation mark that ends a span of 20 or more characters, so it detects passages pasted into a line as well.
SEPARATORS = {
    "paragraph": r"\n\s*\n",
    "line": r"\n",
    "clause": r"[\n。！？]|[.!?,;:](?<=[^.!?,;:\n]{20}.) +",
}

_REMOVED_SPAN_SCHEMA = (
    "struct<start: long, end: long, first_doc_id: long, first_start: long>"
)


def normalize(unit: str) -> str:
    """Normalize a unit for comparison: apply NFKC, fold case and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def remove_repeated_units(
    docs: DataFrame, unit: str = "line", min_chars: int = 0, rank: Column | None = None
) -> DataFrame:
    """Remove from ``text`` each ``unit`` that already occurred in the same or another document.

    Occurrences are ordered by ``rank`` (nulls last), then ``doc_id``, then offset. Blank units are kept. Duplicate
    lines and paragraphs are removed regardless of length, and "clause" removes everything that "line" does.
    ``min_chars`` only applies to duplicate clauses in the remaining lines: a clause is kept if it and its adjacent
    duplicates together span fewer characters than that.

    Sets ``text``, ``n_removed`` (in code points) and ``removed``. The latter lists each removed span's ``start`` and
    ``end`` as code point offsets into the original text, and the ``first_doc_id`` and ``first_start`` of its first
    occurrence. All rows and other columns are preserved. A row without an id or text passes through unchanged and
    does not affect other rows. Duplicate rows count as one document and get the same result; different texts with
    the same id count as separate documents, ordered by hash. Texts are never truncated, and empty input gives empty
    output.
    """
    if unit not in SEPARATORS:
        raise ValueError(f"unit must be one of {', '.join(SEPARATORS)}")
    duplicate_spans = settle(
        _find_duplicate_units(
            _extract_units(docs, unit, lit(0) if rank is None else rank)
        ),
        "unit-cuts",
    )
    docs_with_spans = join_text_results(
        docs, duplicate_spans, lambda spans: {"removed": spans}
    )

    @arrow_udf(f"struct<text: string, removed: array<{_REMOVED_SPAN_SCHEMA}>>")
    def remove_spans_udf(
        texts: pa.Array, whole_spans: pa.Array, clause_spans: pa.Array
    ) -> pa.Array:
        rows = batches_to_rows(
            [
                pa.record_batch(
                    {"text": texts, "wholes": whole_spans, "clauses": clause_spans}
                )
            ]
        )
        results = (
            (
                _remove_duplicate_spans(text, *span_lists, min_chars)
                if text
                else (None, [])
            )
            for text, *span_lists in rows
        )
        return pa.array(
            results, pa.struct([("text", texts.type), ("removed", whole_spans.type)])
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        n_removed = aggregate(
            result.removed,
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )
        return {
            "text": coalesce(result.text, "text"),
            "removed": result.removed,
            "n_removed": n_removed,
        }

    input_text = when(isnotnull("removed"), make_valid_utf8("text"))
    return with_derived(
        docs_with_spans,
        remove_spans_udf.asNondeterministic()(
            input_text, "removed.wholes", "removed.clauses"
        ),
        build_output_columns,
    )


def _extract_units(docs: DataFrame, unit: str, rank: Column) -> DataFrame:
    texts = keyed_texts(docs, rank.alias("rank")).select(
        "rank", *TEXT_KEY, make_valid_utf8("text").alias("text")
    )
    rank_type = texts.schema["rank"].dataType.simpleString()
    schema = f"rank {rank_type}, doc_id long, text_hash long, whole boolean, start long, end long, digest binary"
    # Hash lines too, since clauses alone cannot identify a duplicate line: equal lines may be split differently,
    # and a unique line may consist entirely of duplicate clauses.
    unit_types = ["line", "clause"] if unit == "clause" else [unit]
    separators = {
        unit_type: re.compile(SEPARATORS[unit_type]) for unit_type in unit_types
    }
    return settle(map_rows(texts, partial(_hash_units, separators), schema), "units")


def _hash_units(
    separators: dict[str, re.Pattern], rows: Iterator[tuple]
) -> Iterator[tuple]:
    for *key, text in rows:
        for unit_type, separator in separators.items():
            ends = [*(match.end() for match in separator.finditer(text)), len(text)]
            for start, end in zip([0, *ends], ends):
                if normalized := normalize(text[start:end]):
                    digest = hashlib.blake2b(
                        normalized.encode(), digest_size=16, person=unit_type.encode()
                    ).digest()
                    yield *key, unit_type != "clause", start, end, digest


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return the sorted duplicate spans of each text that has any: ``wholes`` (lines or paragraphs) and ``clauses``."""
    # Most units are unique, and filtering them out by count is far cheaper than ranking them.
    duplicate_digests = settle(
        units.groupBy("digest").count().filter("count > 1").drop("count"),
        "recurring-digests",
    )
    units = settle(
        lookup_join(units, duplicate_digests, ["digest"], "left_semi"),
        "recurring-units",
    )
    sort_key = struct(isnull("rank").alias("unranked"), "rank", *TEXT_KEY, "start")
    duplicates = lookup_join(
        units, units.groupBy("digest").agg(F.min(sort_key).alias("first")), ["digest"]
    ).filter(
        "doc_id != first.doc_id OR text_hash != first.text_hash OR start != first.start"
    )
    span = expr(
        "struct(start, end, first.doc_id AS first_doc_id, first.start AS first_start)"
    )
    return duplicates.groupBy(TEXT_KEY).agg(
        sort_array(collect_set(when(col("whole"), span))).alias("wholes"),
        sort_array(collect_set(when(~col("whole"), span))).alias("clauses"),
    )


def _resolve_overlaps(
    text: str, whole_spans: list[dict], clause_spans: list[dict]
) -> Iterator[dict]:
    """Yield non-overlapping spans in order, flagged ``whole`` if they equal or lie within one of ``whole_spans``.

    A line fully covered by duplicate clauses is reported as those clauses, because the line's own first occurrence
    may be removed as part of a duplicate passage.
    """
    clause_starts, next_idx = [span["start"] for span in clause_spans], 0
    for whole_span in whole_spans:
        lo, hi = bisect_left(clause_starts, whole_span["start"]), bisect_left(
            clause_starts, whole_span["end"]
        )
        yield from (span | {"whole": False} for span in clause_spans[next_idx:lo])
        subspans, next_idx = clause_spans[lo:hi], hi
        if _remaining_text(
            text, subspans, whole_span["start"], whole_span["end"]
        ).strip():
            subspans = [whole_span]
        subspans[-1]["end"] = whole_span["end"]
        yield from (span | {"whole": True} for span in subspans)
    yield from (span | {"whole": False} for span in clause_spans[next_idx:])


def _remove_duplicate_spans(
    text: str, whole_spans: list[dict], clause_spans: list[dict], min_chars: int
) -> tuple[str, list[dict]]:
    """Return the deduplicated text and the spans removed from it.

    Removes all ``whole_spans``, and those ``clause_spans`` in a contiguous run of at least ``min_chars`` characters.
    """
    runs: list[list[dict]] = []
    for span in _resolve_overlaps(text, whole_spans, clause_spans):
        if not runs or text[runs[-1][-1]["end"] : span["start"]].strip():
            runs.append([])
        runs[-1].append(span)
    removed_spans = []
    for run in runs:
        start, end = run[0]["start"], run[-1]["end"]
        # Preserve the newline of a line whose beginning is kept.
        newline_pos = (
            text.index("\n", start)
            if start > 0 and text[start - 1] != "\n" and text[end - 1] == "\n"
            else None
        )
        for span in run:
            if span.pop("whole") or end - start >= min_chars:
                span["end"] -= span["end"] - 1 == newline_pos
                removed_spans.append(span)
    return _remaining_text(text, removed_spans, 0, len(text)), removed_spans


def _remaining_text(text: str, spans: list[dict], start: int, end: int) -> str:
    """Return ``text[start:end]`` with the sorted ``spans`` removed."""
    gaps = zip(
        [start, *(span["end"] for span in spans)],
        [*(span["start"] for span in spans), end],
    )
    return "".join(text[left:right] for left, right in gaps)
