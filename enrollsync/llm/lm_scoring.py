"""Score texts with a hashed maximum-entropy language model (see :mod:`enrollsync.llm.maxent`).

Training first computes exact token counts, in a table that grows with the corpus. It then makes one pass over the
texts, split into a few steps. In each step, map tasks compute partial gradients for their partitions, and reduce
tasks sum them and update the weights block by block. Partitioning affects only floating-point rounding.

Tasks receive the weights, whose size is configurable, and the *common* tokens, whose number is bounded by a
frequency threshold. The counts of all other tokens are looked up with a join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    rint,
    struct,
    xxhash64,
    zeroifnull,
)

from enrollsync.llm.arrays import lengths_to_offsets, batches_to_rows
from enrollsync.llm.frames import settle, tune_session, temp_column_name, utf8_bytes
from enrollsync.llm.maxent import (
    Weights,
    add_feature_counts,
    apply_gradient_step,
    assign_cells,
    context_log_ratios,
    num_dedicated_cells,
)
from enrollsync.operators.keyed import lookup_join, union_all

# Additive smoothing. Unknown tokens count as one token in the base score, and as one per shared cell in the model.
SMOOTHING = 0.5

_MAX_COMMON_TOKEN_LENGTH = 32

# Each task emits a full gradient, so it needs enough tokens to amortize that cost.
_TOKENS_PER_TASK = 1 << 22
_WEIGHTS_PER_BLOCK = 1 << 14
_BLOCK_SCHEMA = "start long, weights binary, curvature binary"

# Pseudo-count that regularizes each weight toward zero.
_PRIOR_COUNT = 1.5

# Logarithms are summed as integer multiples of this unit, so the sum is order-independent.
_LOG_UNIT = 2.0**-30


class CommonTokens(NamedTuple):
    """The most frequent tokens, in descending order of count."""

    tokens: pa.Array
    counts: np.ndarray

    def ranks(self, tokens: pa.Array) -> np.ndarray:
        """Return the frequency rank of each token, or -1 if it is not a common token."""
        return pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()


class TextModel(NamedTuple):
    counts: DataFrame  # token, n
    train_tokens: int
    distinct_tokens: int
    mass: float  # sum of the smoothed counts over all cells
    common: CommonTokens
    weights: Weights


def fit_text_model(
    docs: DataFrame,
    width: int = 32,
    table_rows: int = 33_827,
    steps: int = 4,
    learning_rate: float = 0.6,
    max_common: int = 1 << 21,
) -> TextModel:
    """Train a language model on the full ``text`` of every row; other columns are ignored.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. A null or empty text
    has only that token, duplicate rows are counted each time, and texts may be of any length. Frequency ties are broken
    by byte order. Empty input produces a model with an empty vocabulary.

    There are ``width`` classes, and each of the four features has ``table_rows * width`` weights. Increase both for a
    large corpus, with ``table_rows`` slightly above ``width ** 3``. A short token is common if its relative frequency
    exceeds ``1 / max_common``, so there are fewer than ``max_common`` common tokens. Once they fill the dedicated
    cells, that setting affects only performance.
    """
    if width < 2 or width % 2 or min(table_rows, max_common) < 1:
        raise ValueError("need an even width, a table row, and room for a common token")
    tune_session(docs.sparkSession)
    texts = docs.select(utf8_bytes().alias("text"))
    token_counts = (
        texts.mapInArrow(_count_tokens, "token binary, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    counts = settle(token_counts, "token-counts")
    n_tokens, vocab_size = counts.agg(
        coalesce(F.sum("n"), lit(0)), F.count("*")
    ).first()

    frequent = counts.filter(
        (col("n") > n_tokens / max_common)
        & (length("token") <= _MAX_COMMON_TOKEN_LENGTH)
    )
    ranked = frequent.toArrow().sort_by([("n", "descending"), ("token", "ascending")])
    common = CommonTokens(
        ranked["token"].combine_chunks().cast(pa.binary()), ranked["n"].to_numpy()
    )
    top_ranks = np.arange(min(num_dedicated_cells(width), len(ranked)))
    top_tokens = CommonTokens(common.tokens.take(top_ranks), common.counts[top_ranks])

    cell_counts = _smoothed_cell_counts(counts, top_tokens, width)
    weights = Weights.untrained(cell_counts, table_rows)
    blocks = docs.sparkSession.createDataFrame([], _BLOCK_SCHEMA).limit(0)
    for step in range(steps if n_tokens else 0):
        n_tasks = min(
            math.ceil(n_tokens / steps / _TOKENS_PER_TASK),
            4 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        step_texts = texts.filter(pmod(xxhash64("text"), lit(steps)) == step).coalesce(
            n_tasks
        )
        blocks = _run_training_step(
            step_texts, blocks, top_tokens, weights, learning_rate
        )
        for start, block in blocks.select("start", "weights").collect():
            weights.table.ravel()[start : start + _WEIGHTS_PER_BLOCK] = np.frombuffer(
                block, weights.table.dtype
            )
    return TextModel(
        counts, n_tokens, vocab_size, float(cell_counts.sum()), common, weights
    )


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """Replace each row's ``text`` with its ``score``, the log10 probability under the model.

    Also sets ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score`` (the smoothed unigram score). Other
    columns and all rows are preserved; join on the id to recover the texts. Null text is treated as empty, identical
    texts get the same score, texts are never truncated, and empty input produces empty output.
    """
    # Broadcasts pickle classes by reference rather than by value, so pass plain tuples.
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.common), tuple(model.weights))
    )

    @arrow_udf(
        "n_tokens long, n_common long, log_counts double, gain double, rare array<binary>"
    )
    def compute_text_stats(texts: pa.Array) -> pa.Array:
        common = CommonTokens(*model_broadcast.value[0])
        weights = Weights(*model_broadcast.value[1])
        tokens, offsets = _tokenize(texts)
        ranks = common.ranks(tokens)
        rare_offsets = lengths_to_offsets(ranks < 0)[offsets]
        log_counts = np.append(np.log10(common.counts + SMOOTHING), 0)[ranks]
        log_ratios = context_log_ratios(
            weights, assign_cells(tokens, ranks, weights.width), offsets
        )
        columns = {
            "n_tokens": np.diff(offsets),
            "n_common": np.diff(offsets - rare_offsets),
            "log_counts": np.add.reduceat(log_counts, offsets[:-1]),
            "gain": np.add.reduceat(log_ratios, offsets[:-1]),
            "rare": pa.ListArray.from_arrays(
                rare_offsets.astype(np.int32), tokens.filter(ranks < 0)
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    stats_name = temp_column_name(docs)
    stats = col(stats_name)
    rows = docs.withColumn(
        stats_name, compute_text_stats.asNondeterministic()(utf8_bytes())
    ).drop("text")
    # Materialize the row ids so that a task retry cannot change them.
    rows = settle(
        rows.withColumn(
            stats_name, stats.withField("row", monotonically_increasing_id())
        ),
        "measured-texts",
    )

    rare_tokens = rows.select(
        stats.row.alias("row"), explode(stats.rare).alias("token")
    )
    token_logs = model.counts.select(
        "token", rint(log10(col("n") + SMOOTHING) / _LOG_UNIT).cast("long").alias("log")
    )
    rare_sums = (
        lookup_join(rare_tokens, token_logs.hint("merge"), ["token"])
        .groupBy("row")
        .agg(F.count("*"), F.sum("log"))
    )
    rare_stats_name = temp_column_name(rows)
    rare_stats = col(rare_stats_name)
    rare_sums = (
        rare_sums.toDF("row", "n", "logs")
        .select(struct("*").alias(rare_stats_name))
        .hint("merge")
    )
    joined = rows.withColumn(stats_name, stats.dropFields("rare")).join(
        rare_sums, stats.row == rare_stats.row, "left"
    )

    n_known = stats.n_common + zeroifnull(rare_stats.n)
    unknown_log_counts = (stats.n_tokens - n_known) * math.log10(SMOOTHING)
    log_counts = (
        stats.log_counts + zeroifnull(rare_stats.logs) * _LOG_UNIT + unknown_log_counts
    )
    base_mass = model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
    score_columns = {
        "n_tokens": stats.n_tokens,
        "n_known": n_known,
        "base_score": log_counts - stats.n_tokens * math.log10(base_mass),
        "score": log_counts - stats.n_tokens * math.log10(model.mass) + stats.gain,
    }
    return joined.withColumns(score_columns).drop(stats_name, rare_stats_name)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split binary texts into a flat token array and per-text offsets. The empty token marks the end of a text."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    terminated = pc.binary_join_element_wise(
        trimmed, "", pc.if_else(pc.equal(trimmed, ""), "", " ")
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    return token_lists.values.view(pa.binary()), token_lists.offsets.to_numpy().astype(
        np.int64
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            pc.value_counts(_tokenize(batch["text"])[0]).flatten(), ["token", "n"]
        )


def _smoothed_cell_counts(
    counts: DataFrame, top_tokens: CommonTokens, width: int
) -> np.ndarray:
    """Sum the smoothed counts of the whole vocabulary by class and slot."""

    @arrow_udf("long")
    def get_cell_ids(tokens: pa.Array) -> pa.Array:
        return pa.array(
            assign_cells(tokens, top_tokens.ranks(tokens.cast(pa.binary())), width)
        )

    cell_counts = SMOOTHING * (np.arange(width * width) >= num_dedicated_cells(width))
    for cell_id, count in (
        counts.groupBy(get_cell_ids("token")).agg(F.sum(col("n") + SMOOTHING)).collect()
    ):
        cell_counts[cell_id] += count
    return cell_counts.reshape(width, width)


def _run_training_step(
    texts: DataFrame,
    previous_blocks: DataFrame,
    top_tokens: CommonTokens,
    weights: Weights,
    learning_rate: float,
) -> DataFrame:
    """Run one gradient step on ``texts``, returning ``weights`` and ``curvature`` per block of the flattened table.

    ``previous_blocks`` is the result of the previous step, and is empty for the first step.
    """
    weights_broadcast = texts.sparkSession.sparkContext.broadcast(tuple(weights))
    shape, width = weights.table.shape, weights.width

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*shape, 2), np.float32)
        current_weights = Weights(*weights_broadcast.value)
        for batch in batches:
            tokens, offsets = _tokenize(batch["text"])
            add_feature_counts(
                sums,
                current_weights,
                assign_cells(tokens, top_tokens.ranks(tokens), width),
                offsets,
            )
        sums = sums.reshape(-1, 2)
        for start in range(0, len(sums), _WEIGHTS_PER_BLOCK):
            yield pa.record_batch(
                {
                    "start": [start],
                    "counts": [sums[start : start + _WEIGHTS_PER_BLOCK].tobytes()],
                }
            )

    def update_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, curvatures = defaultdict(np.float64), {}
        for start, counts, curvature in batches_to_rows(batches):
            if curvature is None:
                sums[start] += np.frombuffer(counts, np.float32)
            else:
                curvatures[start] = np.frombuffer(curvature, np.float32)
        for start in sums.keys() | curvatures.keys():
            block = (
                Weights(*weights_broadcast.value)
                .table.ravel()[start : start + _WEIGHTS_PER_BLOCK]
                .copy()
            )
            curvature = np.full(
                len(block), curvatures.get(start, _PRIOR_COUNT), np.float32
            )
            if start in sums:
                apply_gradient_step(block, curvature, sums[start], learning_rate)
            yield pa.record_batch(
                {
                    "start": [start],
                    "weights": [block.tobytes()],
                    "curvature": [curvature.tobytes()],
                }
            )

    partial_counts = texts.mapInArrow(count_features, "start long, counts binary")
    by_block = union_all([partial_counts, previous_blocks.drop("weights")]).repartition(
        "start"
    )
    updated_blocks = settle(
        by_block.mapInArrow(update_blocks, _BLOCK_SCHEMA), "weights"
    )
    weights_broadcast.destroy()
    return updated_blocks
