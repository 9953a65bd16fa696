"""Word hashing of very long texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tideline.llm.words import NOT_SPACE, WordHasher


def test_long_rows_hash_like_short_ones():
    rows = ["a bb  ccc", None, "Éa " * 50 + "x" * 90 + " end", "", " ", "a bb ccc"]
    whole = list(WordHasher(NOT_SPACE).slices(pa.array(rows)))
    pieces = list(WordHasher(NOT_SPACE).slices(pa.array(rows), slice_bytes=16))
    assert len(whole) == 1 < len(pieces)
    for name in ("hashes", "data"):
        assert (np.concatenate([getattr(s, name) for s in pieces]) == getattr(whole[0], name)).all()
    long = next(s for s in pieces if s.first == 2)
    words = [bytes(long.data[a:b]).decode() for a, b in zip(long.starts, long.ends)]
    assert words == rows[2].split() and long.bounds.tolist() == [0, len(words)]


def test_memory_for_a_long_text_follows_its_words():
    column = pa.array(["longish word " * 1_500_000])  # 20 MB
    tracemalloc.start()
    count = sum(len(s.hashes) for s in WordHasher(NOT_SPACE).slices(column))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 3_000_000 and peak < 250e6
