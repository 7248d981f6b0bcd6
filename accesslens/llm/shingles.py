"""Sets of word shingles, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from accesslens.llm.words import run_hashes, split_words

WORDS = 5


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct runs of five words, A-Z lower-cased.

    A text of one to four words has its whole sequence as its only shingle; a
    text without words, or null, has none.
    """
    words = split_words(texts, lower=True)
    first, grams = words.grams(WORDS)
    cuts = np.searchsorted(first, words.bounds)
    sets = [np.unique(grams[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    sizes = np.diff(words.bounds)
    for i in np.flatnonzero((sizes > 0) & (sizes < WORDS)):
        sets[i] = run_hashes(words.hashes, words.bounds[i:i + 1], int(sizes[i]))
    return sets
