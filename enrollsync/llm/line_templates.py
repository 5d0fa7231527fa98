"""Dropping boilerplate lines by their templates, in built-in expressions only.

Lines are parsed with a tree of fixed depth, as log parsers do (He et al., ICWS 2017): the first level branches on
the number of tokens, the next ones on the leading tokens. Here a leaf is a grouping key, and its lines vote on
their constant tokens instead of being merged one after another, so the result does not depend on any order:

1. Tokens that look like values become ``<*>`` at once. Lines that are then equal have one *shape*.
2. A token's *support* is the number of documents that have it at that position, summed over the leaf's shapes.
3. A shape keeps its best supported tokens, a share of ``similarity`` and all that tie with them. The others are
   its variable fields and become ``<*>``, which yields its template.

All counts are reduced in each task before they are shuffled, and no step gathers the lines of a leaf.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    element_at,
    expr,
    greatest,
    inline,
    least,
    lit,
    md5,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from enrollsync.llm.frames import (
    TEXT_KEY,
    keyed_texts,
    settle,
    with_derived,
    join_text_results,
)
from enrollsync.operators.keyed import with_pushdown_barrier, lookup_join

WILDCARD = "<*>"

# What marks a token as a value: a digit, a mail address or a URL.
_VALUE_TOKEN = r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S+"


class MinedTemplates(NamedTuple):
    """The recurring templates of a corpus, and where they occur."""

    templates: DataFrame  # template_id, template, n_docs, first_doc_id
    lines: DataFrame  # doc_id, text_hash, line_no, template_id, first_doc_id


def mine_templates(
    docs: DataFrame, min_docs: int = 5, leading_tokens: int = 2, similarity: float = 0.7
) -> MinedTemplates:
    """The templates that lines of at least ``min_docs`` different ``doc_id`` values have.

    Lines end at line feeds and tokens at ASCII white space. A blank line has no template. A line of nothing but
    values keeps them, so that rows of numbers are not taken for each other. Rows without id or text are ignored.
    """
    if min_docs < 2 or leading_tokens < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "need min_docs of 2 or more, a leading token, and a similarity above 0 and at most 1"
        )
    texts = keyed_texts(docs)
    lines = _candidate_lines(texts, min_docs, leading_tokens)
    templates = settle(
        _cluster_into_templates(
            _distinct_patterns(texts, lines), leading_tokens, similarity
        ),
        "templates",
    )

    tagged = settle(
        lookup_join(lines, templates.drop("template"), ["leaf", "shape"]).drop(
            "leaf", "shape"
        ),
        "tagged-lines",
    )
    spread = tagged.groupBy("template_id").agg(
        count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("first_doc_id")
    )
    recurring = spread.filter(col("n_docs") >= min_docs)
    return MinedTemplates(
        templates.select("template_id", "template")
        .distinct()
        .join(recurring, "template_id"),
        lookup_join(tagged, recurring.drop("n_docs"), ["template_id"]),
    )


def exclude_copied_lines(docs: DataFrame, mined: MinedTemplates) -> MinedTemplates:
    """``mined`` without the lines that copies have from each other or from their original, which are no boilerplate.

    A document is a copy of the first holder of some templates if these are more than half of the lines of both, blank
    ones apart. Dropping them would leave scraps of a near copy, which no longer look like the original.
    """
    lines = size(F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")))
    sizes = settle(
        keyed_texts(docs).groupBy("doc_id").agg(F.max(lines).alias("own")),
        "line-counts",
    )
    later = mined.lines.filter("doc_id != first_doc_id")
    shared = later.groupBy("doc_id", "first_doc_id").agg(
        count_distinct("line_no").alias("shared")
    )
    copies = shared.join(sizes.hint("merge"), "doc_id").filter("2 * shared > own")
    copies = copies.join(
        sizes.toDF("first_doc_id", "other").hint("merge"), "first_doc_id"
    ).filter("2 * shared > other")
    copies = settle(copies.select("doc_id", "first_doc_id"), "copies")

    family = copies.selectExpr(
        "explode(array(doc_id, first_doc_id)) AS first_doc_id", "true AS in_family"
    ).distinct()
    marked = lookup_join(
        mined.lines,
        copies.selectExpr("doc_id", "true AS is_copy").distinct(),
        ["doc_id"],
        "left",
    )
    marked = lookup_join(marked, family, ["first_doc_id"], "left")
    return mined._replace(
        lines=marked.filter("is_copy IS NULL OR in_family IS NULL").select(
            mined.lines.columns
        )
    )


def drop_template_lines(
    docs: DataFrame, mined: MinedTemplates, keep_first: bool = False
) -> DataFrame:
    """Drop the lines from ``text`` that :func:`mine_templates` found in the same ``docs``.

    With ``keep_first``, the document with the smallest id keeps a template's lines, so that a much copied text
    survives once. Sets ``text``, ``n_lines`` (before; 0 for null), ``n_dropped`` and ``dropped_lines`` (numbered
    from 0). Other columns and all rows stay, also those whose text becomes empty. A row without id or text is left
    as it is. Rows that share an id count as one document, and each loses its own lines. Texts and lines may be of
    any length, and an empty table stays empty.
    """
    lines = mined.lines.filter("doc_id != first_doc_id") if keep_first else mined.lines
    drops = settle(
        lines.groupBy(TEXT_KEY).agg(sort_array(collect_set("line_no")).alias("lines")),
        "line-drops",
    )
    marked = join_text_results(
        docs, drops, lambda found: {"dropped_lines": coalesce(found.lines, array())}
    )

    def cleaned(all_lines: Column) -> dict[str, Column]:
        kept = array_except(
            sequence(lit(0), array_size(all_lines) - 1), "dropped_lines"
        )
        rest = array_join(transform(kept, lambda line_no: all_lines[line_no]), "\n")
        return {
            "text": when(size("dropped_lines") > 0, rest).otherwise(col("text")),
            "n_lines": coalesce(array_size(all_lines), lit(0)),
            "n_dropped": size("dropped_lines"),
        }

    return with_derived(marked, split("text", "\n"), cleaned)


def _mask_line(line: Column) -> Column:
    """The line's tokens, values masked, with one space between them. Most lines have that form already."""
    masked = regexp_replace(line, _VALUE_TOKEN, WILDCARD)
    spaced = regexp_replace(
        when(masked.rlike(r"[^\s<*>]"), masked).otherwise(line), r"\s+", " "
    )
    irregular = line.rlike(r"[0-9@\t-\r]") | line.contains("://") | line.contains("  ")
    return trim(when(irregular, spaced).otherwise(line))


def _candidate_lines(
    texts: DataFrame, min_lines: int, leading_tokens: int
) -> DataFrame:
    """The place, ``leaf`` and ``shape`` of each line whose leaf has enough lines to hold a recurring template."""
    lines = texts.select(
        *TEXT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    parsed = with_pushdown_barrier(lines, "shape", _mask_line(col("line"))).filter(
        "shape != ''"
    )
    token_count = expr("octet_length(shape) - octet_length(replace(shape, ' ')) + 1")
    leaf = xxhash64(token_count, substring_index("shape", " ", leading_tokens))
    hashes = [leaf.alias("leaf"), xxhash64("shape").alias("shape")]
    placed = settle(parsed.select(*TEXT_KEY, "line_no", *hashes), "lines")
    busy = placed.groupBy("leaf").count().filter(col("count") >= min_lines)
    return settle(lookup_join(placed, busy, ["leaf"], "left_semi"), "busy-lines")


def _distinct_patterns(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Each ``leaf`` and ``shape`` once, with ``n_docs`` and its ``tokens``, which are read from its first line."""
    shapes = lines.groupBy("leaf", "shape").agg(
        count_distinct("doc_id").alias("n_docs"),
        F.min(struct(*TEXT_KEY, "line_no")).alias("first"),
    )
    wanted = shapes.groupBy("first.doc_id", "first.text_hash").agg(
        collect_list(struct("leaf", "shape", "n_docs", "first.line_no")).alias("wanted")
    )
    holders = with_pushdown_barrier(
        texts.join(wanted, TEXT_KEY), "lines", split("text", "\n")
    )
    read = transform(
        "wanted", lambda shape: shape.withField("line", col("lines")[shape.line_no])
    )
    found = holders.select(inline(read)).dropDuplicates(["leaf", "shape"])
    tokens = split(_mask_line(col("line")), " ").alias("tokens")
    return settle(found.select("leaf", "shape", "n_docs", tokens), "shapes")


def _cluster_into_templates(
    shapes: DataFrame, leading_tokens: int, similarity: float
) -> DataFrame:
    """The ``template`` and ``template_id`` of each ``leaf`` and ``shape``."""
    votes = shapes.select(
        "leaf", "shape", "n_docs", posexplode("tokens").alias("position", "token")
    )
    support = votes.groupBy("leaf", "position", "token").agg(
        F.sum("n_docs").alias("support")
    )
    supported = lookup_join(
        votes.drop("n_docs"), support, ["leaf", "position", "token"]
    )
    fields = sort_array(collect_list(struct("position", "token", "support"))).alias(
        "fields"
    )

    constants = greatest(
        ceil(F.round(size("fields") * similarity, 9)), lit(leading_tokens)
    )
    needed = element_at(
        sort_array("fields.support", asc=False),
        least(constants, size("fields")).cast("int"),
    )
    judged = with_pushdown_barrier(
        supported.groupBy("leaf", "shape").agg(fields), "needed", needed
    )
    tokens = expr(
        f"transform(fields, field -> if(field.support >= needed, field.token, '{WILDCARD}'))"
    )
    named = judged.select("leaf", "shape", array_join(tokens, " ").alias("template"))
    return named.withColumn("template_id", unhex(md5("template")))
