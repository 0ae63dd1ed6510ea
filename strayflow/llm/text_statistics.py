"""Per-text counts and the derived statistics used for quality scoring."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    text_chunks,
    utf8_list,
)
from strayflow.llm.words import Words

REPEAT_WINDOW = 5

# The ASCII characters matched by each count column.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
_WORD_COUNTS = ("n_words", "n_short_words", "n_stutters", "n_repeat_words")
COUNTS = (*_WORD_COUNTS, "word_chars", *_CHARACTER_CLASSES, "n_lines", "n_dup_lines")

# Square root and log transforms stabilize the variance. The smoothing constants in the denominators keep a
# single unusual character or line from dominating a short text.
STATISTICS = {
    "length": "ln(1 + n_words)",
    "word_length": "ln((word_chars + 50) / (n_words + 10))",
    "short_words": "(n_short_words + 3) / (n_words + 10)",
    "symbols": "sqrt(n_symbols / (word_chars + 50))",
    "punctuation": "sqrt(n_punctuation / (word_chars + 50))",
    "capitals": "sqrt(n_capitals / (word_chars + 50))",
    "digits": "sqrt(n_digits / (word_chars + 50))",
    "stutters": "n_stutters / (n_words + 5)",
    "repeated_lines": "n_dup_lines / (n_lines + 2)",
    "repeated_words": "n_repeat_words / (n_words + 1)",
}


def with_counts(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the bigint columns listed in ``COUNTS``.

    ``word_chars`` counts the code points in words, and a short word has at most three bytes. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a 5-gram that occurs more than once in the text, and ``n_stutters`` counts words that equal the previous
    word.
    """

    def compute_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = Words(chunk["text"])
            counts = {
                **_character_counts(words),
                **_word_counts(words),
                **_line_counts(chunk["text"]),
            }
            passthrough = {
                name: chunk[name] for name in chunk.schema.names if name != "text"
            }
            yield pa.record_batch(
                {
                    **passthrough,
                    **{name: pa.array(counts[name], pa.int64()) for name in COUNTS},
                }
            )

    schema = ", ".join(
        [texts.drop("text").schema.toDDL(), *(f"{name} bigint" for name in COUNTS)]
    )
    return texts.mapInArrow(compute_counts, schema)


def statistic_vector(names: Sequence[str]) -> Column:
    """Return the named statistics as an array of doubles, computed from the :func:`with_counts` columns."""
    return F.array(*(F.expr(STATISTICS[name]) for name in names))


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    whitespace = list(string.whitespace.encode())
    class_masks = np.zeros((256, 1 + len(_CHARACTER_CLASSES)))
    # Every UTF-8 code point has exactly one non-continuation byte.
    class_masks[:, 0] = np.arange(256) >> 6 != 0b10
    class_masks[whitespace, 0] = 0
    for class_index, characters in enumerate(_CHARACTER_CLASSES.values(), start=1):
        class_masks[list(characters.encode()), class_index] = 1
    counts = [
        np.bincount(words.data[a:b], minlength=256) @ class_masks
        for a, b in pairwise(words.offsets.tolist())
    ]
    return dict(zip(["word_chars", *_CHARACTER_CLASSES], np.array(counts, np.int64).T))


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    n_words = np.diff(words.bounds)
    n_windows = np.maximum(n_words - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_windows)
    hashes = words.window_hashes(REPEAT_WINDOW)[starts] + np.repeat(
        np.arange(len(n_words), dtype="u8"), n_windows
    )
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    equals_previous = np.append(np.diff(words.hashes, prepend=np.uint64(0)) == 0, False)
    equals_previous[words.bounds] = False
    return {
        "n_words": n_words,
        "n_short_words": np.diff(
            lengths_to_bounds(words.ends - words.starts <= 3)[words.bounds]
        ),
        "n_stutters": np.diff(lengths_to_bounds(equals_previous)[words.bounds]),
        "n_repeat_words": np.diff(lengths_to_bounds(is_repeated)[words.bounds]),
    }


def _line_counts(texts: pa.Array) -> dict[str, list[int]]:
    docs = [list(filter(bytes.strip, text.split(b"\n"))) for text in utf8_list(texts)]
    return {
        "n_lines": list(map(len, docs)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in docs],
    }
