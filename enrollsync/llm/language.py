"""Language identification with a recurrent network over bytes.

The network is fitted on a bounded sample. It then labels every byte of every text, with the state of both directions
carried through the whole text, and a document's probabilities are the mean over its bytes. Labelling shuffles nothing.

Only many sequences at once are fast, so the windows of a long text are read side by side. Each starts from a guess of
the states that its neighbors will hand over, and is read again for as long as they hand over others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from enrollsync.llm.arrays import (
    byte_view,
    cuts_by_size,
    offsets_of,
    ranges,
    run_starts,
    text_slices,
)
from enrollsync.llm.frames import settle, utf8, with_derived
from enrollsync.llm.gru import (
    Network,
    blank_states,
    new_network,
    padded_steps,
    position_probabilities,
    read_on,
    train,
)

UNDETERMINED = "und"

WINDOW_BYTES = 3072

_STEPS_AT_ONCE = 128
_VOTES_AT_ONCE = 1 << 23

# States that differ by no more than this count as equal. Single precision rounds each step by about a hundredth of it.
_SAME_STATE = 1e-5


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    network: Network


def fit_language_model(
    labelled: DataFrame,
    rows_per_language: int = 1000,
    max_rows: int = 50_000,
    units: int = 16,
    updates: int = 200,
    seed: int = 0,
    crops_per_row: int = 4,
    crop_bytes: int = 64,
) -> LanguageModel:
    """Learn from ``text`` and ``lang``. Rows without a label or without a letter teach nothing.

    The sample is drawn by a hash, at a rate for each language that yields about ``rows_per_language`` of its rows,
    and never has more than ``max_rows``. Gradients are propagated through ``crop_bytes`` steps, and each row gives
    ``crops_per_row`` such crops, each drawn evenly from its whole text. With no row to learn from, the model calls
    everything ``und``. Raise ``units`` and ``updates`` for more than a handful of languages.
    """
    usable = labelled.filter(isnotnull("lang") & _has_letter())
    sizes = settle(usable.groupBy("lang").count(), "language-sizes")
    quota = min(rows_per_language, max_rows / max(sizes.count(), 1))
    luck = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11)
    places = greatest(length("bytes") - crop_bytes, lit(0)) + 1
    starts = (
        pmod(xxhash64("luck", lit(crop)), places).cast("int")
        for crop in range(crops_per_row)
    )
    crops = array(
        *(substring("bytes", start + 1, crop_bytes) for start in starts)
    ).alias("crops")
    cropped = usable.select("lang", luck.alias("luck"), utf8().alias("bytes")).select(
        "lang", "luck", crops
    )
    drawn = cropped.join(sizes, "lang").filter(
        col("luck") / 2**53 * col("count") < quota
    )
    sample = drawn.orderBy("luck", "lang").limit(max_rows).collect()
    if not sample:
        return LanguageModel(
            (UNDETERMINED,), new_network(1, 1, np.random.default_rng(seed))
        )
    languages = tuple(sorted({row.lang for row in sample}))
    labels = np.repeat([languages.index(row.lang) for row in sample], crops_per_row)
    network = train(
        [crop for row in sample for crop in row.crops],
        labels,
        units,
        updates,
        seed,
        length=crop_bytes,
    )
    return LanguageModel(languages, network)


def identify_language(
    docs: DataFrame, model: LanguageModel, window_bytes: int = WINDOW_BYTES
) -> DataFrame:
    """Set ``lang_pred`` and its probability ``score`` from each row's whole ``text``; other columns stay.

    A text that is null or has no letter is ``und`` with score 0. Of equally likely languages the first by name
    wins. Equal texts get equal answers, a text of any length is read whole, and an empty table stays empty.
    ``window_bytes`` changes only the speed.
    """
    languages, network = model

    @arrow_udf("struct<best: int, score: double>")
    def pooled(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            sums = _read_texts(network, *byte_view(texts), window_bytes)
            scores = sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1e-9)
            yield pa.StructArray.from_arrays(
                [sums.argmax(axis=1).astype(np.int32), scores], ["best", "score"]
            )

    def prediction(found: Column) -> dict[str, Column]:
        known = _has_letter() & lit(languages != (UNDETERMINED,))
        return {
            "lang_pred": when(known, lit(list(languages))[found.best]).otherwise(
                UNDETERMINED
            ),
            "score": when(known, F.round(found.score, 6)).otherwise(0.0),
        }

    return with_derived(docs, pooled.asNondeterministic()(utf8()), prediction)


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Set ``lang_spans``: the runs of bytes with one label, as ``start``, ``end`` and ``lang``; none without text.

    Ties, repeated rows, long texts, other columns and empty tables are as for :func:`identify_language`.
    """
    languages, network = model
    span = pa.struct(
        [("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]
    )

    def spans_of(labels: np.ndarray) -> list[tuple[int, int, str]]:
        starts = np.flatnonzero(run_starts(labels)).tolist()
        return [
            (start, end, languages[labels[start]])
            for start, end in zip(starts, [*starts[1:], len(labels)])
        ]

    @arrow_udf("array<struct<start: long, end: long, lang: string>>")
    def spans(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(columns):
            data, offsets = byte_view(texts)
            labels = np.empty(len(data), np.int16)
            _read_texts(network, data, offsets, WINDOW_BYTES, labels)
            yield pa.array(
                map(spans_of, np.split(labels, offsets[1:-1])), pa.list_(span)
            )

    return docs.withColumn("lang_spans", spans(utf8()))


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _read_texts(
    net: Network,
    data: np.ndarray,
    offsets: np.ndarray,
    window_bytes: int,
    labels: np.ndarray | None = None,
) -> np.ndarray:
    """Each text's probabilities, summed over its bytes. ``labels`` is filled with the best class of each byte."""
    counts = -(-np.diff(offsets) // window_bytes)
    owners = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[owners] + window_bytes * ranges(np.zeros_like(counts), counts)
    ends = np.minimum(starts + window_bytes, offsets[owners + 1])
    after = np.flatnonzero(~run_starts(owners))
    handovers = ((after - 1, after), (after, after - 1))

    entries = blank_states(net, len(owners))
    exits = blank_states(net, len(owners))
    for done in range(
        window_bytes // 3 // _STEPS_AT_ONCE * _STEPS_AT_ONCE, 0, -_STEPS_AT_ONCE
    ):
        for direction, place in enumerate(
            (starts[after] - done, starts[after] + done - _STEPS_AT_ONCE)
        ):
            steps = padded_steps(data, place, ends[after], _STEPS_AT_ONCE)
            takers = handovers[direction][1]
            _, entries[direction, takers] = read_on(
                net, direction, steps, entries[direction, takers]
            )

    sums = np.zeros((len(owners), len(net.bias)))
    unread = np.argsort(starts - ends, kind="stable")
    while len(unread):
        for first, end in cuts_by_size(
            offsets_of((ends - starts)[unread]), _VOTES_AT_ONCE // len(net.bias)
        ):
            some = unread[first:end]
            sums[some], exits[:, some] = _read_windows(
                net, data, starts[some], ends[some], entries[:, some], labels
            )
        misled = []
        for direction, (givers, takers) in enumerate(handovers):
            differs = (
                abs(exits[direction, givers] - entries[direction, takers]).max(axis=1)
                > _SAME_STATE
            )
            entries[direction, takers[differs]] = exits[direction, givers[differs]]
            misled.append(takers[differs])
        unread = np.union1d(*misled)

    totals = np.zeros((len(counts), len(net.bias)))
    np.add.at(totals, owners, sums)
    return totals


def _read_windows(
    net: Network,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    states: np.ndarray,
    labels: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """The summed probabilities of windows that are entered with these ``states``, and the states that they leave."""
    sums = np.zeros((len(starts), len(net.bias)))
    forward = []
    for done in range(0, (ends - starts).max(), _STEPS_AT_ONCE):
        longer = np.flatnonzero(starts + done < ends)
        steps = padded_steps(data, starts[longer] + done, ends[longer], _STEPS_AT_ONCE)
        votes, states[0, longer] = read_on(net, 0, steps, states[0, longer])
        forward.append((done, longer, steps, votes))
    while forward:
        done, longer, steps, votes = forward.pop()
        backward_votes, states[1, longer] = read_on(net, 1, steps, states[1, longer])
        probabilities = position_probabilities(net, steps, votes + backward_votes)
        sums[longer] += probabilities.sum(axis=0).T
        if labels is not None:
            places = starts[longer] + done + np.arange(_STEPS_AT_ONCE)[:, None]
            labels[places[places < ends[longer]]] = probabilities.argmax(axis=1)[
                places < ends[longer]
            ]
    return sums, states
