"""Words of many texts at once, as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

HELD_BYTES = 1 << 21

# Digits, letters and all bytes beyond ASCII stand for themselves, A-Z for a-z and the rest for a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def lower_words(texts: Sequence[str | None]) -> tuple[np.ndarray, pa.Array]:
    """Every word of ``texts`` in order, and which text each belongs to; a null text has none.

    Words are the longest runs of digits, letters and characters beyond ASCII.  Only A-Z are
    lower-cased.
    """
    encoded = [text.encode() if isinstance(text, str) else b"" for text in texts]
    offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int64)
    joined = pa.py_buffer(b"".join(encoded).translate(WORD_BYTES))
    lowered = pa.LargeStringArray.from_buffers(len(encoded), pa.py_buffer(offsets), joined)
    split = pc.ascii_split_whitespace(lowered)
    owner = np.repeat(np.arange(len(encoded)), np.diff(split.offsets.to_numpy()))
    words = split.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    return owner[filled.to_numpy(zero_copy_only=False)], words.filter(filled)


def batches_by_size(batches: Iterator[pd.DataFrame], text_column: str = "text") -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in pieces whose texts have about ``HELD_BYTES`` characters, or one longer text."""
    for batch in batches:
        size = np.cumsum(batch[text_column].str.len().fillna(0).to_numpy(dtype=np.int64))
        piece = size // HELD_BYTES
        for at in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(piece)) + 1):
            if len(at):
                yield batch.iloc[at].reset_index(drop=True)
