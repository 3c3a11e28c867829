"""Quality rules by how far text can be compressed.

Repeated text compresses far better than prose, and keys, hashes or packed data far
worse.  How well prose compresses depends on its length, so each band of lengths has
limits of its own.  A document's fixed chunks are held to them too, so a repetitive
part isn't averaged away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.text import NOT_WHITE, Texts, mix, run_hashes, slices, window_hashes, windows_inside

#: From so many bytes on, the least and the greatest ratio of plain to compressed size.
BANDS = (
    (64, 0.75, 1.7),
    (128, 0.85, 2.2),
    (256, 1.0, 2.5),
    (512, 1.15, 2.8),
    (1 << 10, 1.25, 3.1),
    (1 << 12, 1.4, 3.5),
    (1 << 14, 1.5, 4.0),
    (1 << 17, 1.5, 5.0),
)
CHUNK = 1 << 12  # bytes
MOST_ODD_CHUNKS = 0.25  # share of a document's chunks that may be outside their limits
LEVEL = 3
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each entry is found again in its text, and whether an earlier one is equal."""
    _, first, entry, times = np.unique(mix(hashes + mix(texts.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
    return times[entry] > 1, first[entry] != np.arange(len(hashes))


def word_rules(part: Texts) -> list[np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines, and words in repeated windows."""
    data, n = part.data, len(part)
    starts, ends, firsts = part.words(NOT_WHITE)
    per_text = lambda marks: np.diff(np.concatenate(([0], np.cumsum(marks)))[part.offsets])

    cuts = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate((part.offsets[:-1], cuts + 1)))
    line_ends = np.sort(np.concatenate((cuts, part.offsets[1:])))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(part.offsets, line_starts, side="right") - 1
    _, again = _repeated(line_text, run_hashes(data, line_starts, line_ends))

    windows, begins = windows_inside(firsts, WINDOW)
    hashes = window_hashes(run_hashes(data, starts, ends), WINDOW)[windows]
    twice, _ = _repeated(np.repeat(np.arange(n), np.diff(begins)), hashes)
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, windows[twice], 1)
    np.add.at(edges, windows[twice] + WINDOW, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edges[:-1]) > 0)))
    return [
        np.diff(firsts),
        per_text(NOT_WHITE[data] & (data & 0xC0 != 0x80)),
        per_text(SYMBOLS[data]),
        np.bincount(line_text[again], minlength=n),
        np.diff(covered[firsts]),
    ]


def _within(size: int, ratio: float, bands: tuple) -> bool:
    """Whether text of ``size`` bytes keeps its band's limits; below the first band there are none."""
    limits = [band for band in bands if band[0] <= size]
    return not limits or limits[-1][1] <= ratio <= limits[-1][2]


def compression_rules(part: Texts, bands: tuple) -> Iterator[tuple[float | None, float, bool]]:
    """Per text: its ratio (null if empty), the share of its chunks outside their limits, and the verdict."""
    pack = zstandard.ZstdCompressor(level=LEVEL)
    ratio = lambda text: len(text) / len(pack.compress(text))
    for a, b in zip(part.offsets[:-1], part.offsets[1:]):
        text = part.data[a:b].tobytes()
        if not text:
            yield None, 0.0, True
            continue
        whole = ratio(text)
        chunks = [text[i : i + CHUNK] for i in range(0, len(text) - CHUNK + 1, CHUNK)] if len(text) >= 2 * CHUNK else []
        odd = sum(not _within(CHUNK, ratio(chunk), bands) for chunk in chunks) / max(1, len(chunks))
        yield whole, odd, _within(len(text), whole, bands) and odd <= MOST_ODD_CHUNKS


def judge_texts(docs: DataFrame, bands: tuple = BANDS) -> DataFrame:
    """Replace ``text`` by counts, compression figures and ``kept``.

    ``base_failed`` marks texts of under ten words, and those with over a fifth of their
    words in five-word windows found twice or more.  ``ratio`` is that of the whole text
    and ``odd_chunks`` the share of its 4 KiB chunks outside their limits, for texts of
    two chunks or more.  ``kept`` is false if the base rules or the limits reject a text.
    Null texts count as empty and are rejected; repeated rows each get their result.  Existing columns with the
    added names are replaced.
    """
    added = ("text", *_COUNTS, "ratio", "odd_chunks", "base_failed", "kept")
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), "text")
    found = T.StructType.fromDDL(", ".join(f"{c} long" for c in _COUNTS) + ", ratio double, odd_chunks double, within boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(word_rules(part), list(compression_rules(part, bands))) for part in slices(batch.column("text"))]
            counts = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*(counts for counts, _ in parts))]
            ratios = zip(*(row for _, rows in parts for row in rows))
            columns = [*counts, *(pa.array(c, kind) for c, kind in zip(ratios, (pa.float64(), pa.float64(), pa.bool_())))]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], names=["row", *found.names])

    judged = rows.mapInArrow(judge, T.StructType([*rows.drop("text").schema, *found]))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.select(
        *[F.col("row")[c].alias(c) for c in kept], *_COUNTS, "ratio", "odd_chunks", failed.alias("base_failed"), (~failed & F.col("within")).alias("kept")
    )
