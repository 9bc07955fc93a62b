"""Per-document text statistics: exact counts from one pass over the texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sieveline.llm import text as tx
from sieveline.session import checkpoint

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
COUNTS = (
    "n_chars",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_upper",
    "n_letters",
    "n_digits",
    "n_exclaim",
    "n_stops",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_SYMBOL, _EXCLAIM, _STOP = _table(SYMBOLS), _table(b"!"), _table(b".,;:")
_UPPER, _DIGIT = _table(bytes(range(65, 91))), _table(bytes(range(48, 58)))
_LETTER = _table(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Marks every element that equals an earlier one."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text of a slice."""
    data, bounds = tx.flat(texts)
    rows = len(texts)
    starts, ends, word_bounds = tx.word_spans(data, bounds)
    points = (data & 0xC0) != 0x80
    out = {"n_chars": _per_row(points, bounds), "n_words": np.diff(word_bounds), "word_chars": _per_row(points & ~tx.SPACE[data], bounds)}
    tables = {"n_symbols": _SYMBOL, "n_upper": _UPPER, "n_letters": _LETTER, "n_digits": _DIGIT, "n_exclaim": _EXCLAIM, "n_stops": _STOP}
    out |= {name: _per_row(table[data] & points, bounds) for name, table in tables.items()}

    # lines with a word; a line equals an earlier one of its text
    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([bounds[:-1][np.diff(bounds) > 0], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_starts = np.unique(line_starts)
    next_start = np.append(line_starts[1:], len(data))
    line_ends = np.where(data[next_start - 1] == 10, next_start - 1, next_start) if len(line_starts) else next_start[:0]
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    row = np.searchsorted(bounds, line_starts, "right") - 1
    keys = tx.span_hashes(data, line_starts, line_ends, tx.BASE_A) ^ tx.mix(row.astype(np.uint64) + np.uint64(1))
    out["n_lines"] = np.bincount(row, minlength=rows)
    out["n_dup_lines"] = np.bincount(row[_seen_before(keys)], minlength=rows)

    # words inside windows that stand twice or more in their text
    covered = np.zeros(len(starts) + 1, np.int64)
    if len(starts) >= REPEAT_WINDOW:
        words = tx.span_hashes(data, starts, ends, tx.BASE_B)
        first = np.arange(len(starts) - REPEAT_WINDOW + 1)
        row = np.searchsorted(word_bounds, first, "right") - 1
        first, row = (x[first + REPEAT_WINDOW <= word_bounds[row + 1]] for x in (first, row))
        keys = tx.span_hashes(words, first, first + REPEAT_WINDOW, tx.BASE_A) ^ tx.mix(row.astype(np.uint64) + np.uint64(1))
        repeated = first[_seen_before(keys) | _seen_before(keys[::-1])[::-1]]
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = _per_row(np.cumsum(covered[:-1]) > 0, word_bounds)
    return out


def statistics_table(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One small row per document: the ``keep`` columns, text_key and the counts; stored, as it is read often.

    Null texts count as empty. Repeated rows stay repeated.
    """
    from pyspark.sql import functions as F

    # not the column "text" itself is kept, but a key that tells apart texts under one id
    source = docs.select(*keep, F.xxhash64("text").alias("text_key"), "text")
    names = [*keep, "text_key"]
    schema = ", ".join([f"`{n}` {source.schema[n].dataType.simpleString()}" for n in names] + [f"{c} long" for c in COUNTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = tx.text_column(batch)
            for lo, hi in tx.row_slices(texts):
                counts = count_texts(texts[lo:hi])
                kept = [batch.column(i)[lo:hi] for i in range(len(names))]
                yield pa.RecordBatch.from_arrays([*kept, *[pa.array(counts[c], pa.int64()) for c in COUNTS]], names=[*names, *COUNTS])

    return checkpoint(source.mapInArrow(run, schema))
