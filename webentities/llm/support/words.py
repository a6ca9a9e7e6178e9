"""Words, which here are runs of anything but ASCII white space: as a column, and as arrays in a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from webentities.llm.support.arrays import flatten_bytes
from webentities.llm.support.hashing import hash_ranges, mix64

WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The words of a text; none if it is null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


class WordBatch:
    """The words of a batch of texts, numbered through from the first text to the last.

    Word i is ``data[starts[i]:ends[i]]``. Text r has the bytes from ``borders[r]`` on, and
    ``counts[r]`` words from number ``firsts[r]`` on.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.borders = flatten_bytes(texts)
        blank = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        apart = np.ones(len(blank) + 1, bool)
        apart[1:-1] = blank[:-1] | blank[1:]
        apart[self.borders] = True
        self.starts = np.flatnonzero(apart[:-1] & ~blank)
        self.ends = np.flatnonzero(apart[1:] & ~blank) + 1
        self.firsts = np.searchsorted(self.starts, self.borders)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)


class RollingHasher:
    """Hashes any run of consecutive words in constant time, from the prefix sums of a polynomial.

    Hashers with different seeds are independent.
    """

    def __init__(self, word_hashes: np.ndarray, seed: int = 0):
        base = int(mix64(np.zeros(1, np.uint64), seed)[0]) >> 3 << 3 | 5
        powers = np.cumprod(np.full(len(word_hashes), base, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(word_hashes), pow(base, -1, 2**64), np.uint64)
        )
        self._sums = np.cumulative_sum(
            mix64(word_hashes, seed) * powers, include_initial=True
        )

    def hash(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """The hash of the run of ``lengths`` words at each of ``starts``."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )
