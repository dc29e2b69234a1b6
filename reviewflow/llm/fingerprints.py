"""Small fingerprints of texts that tell how alike two texts are: one-permutation MinHash in a few bits.

Every 5-word shingle is hashed once. The hash picks one of 512 bins and a value, and a bin keeps its
smallest value. An empty bin copies the first filled one in an order of its own, the same for all texts.
Two texts agree in a bin as often as their shingle sets overlap (Jaccard similarity). Only the lowest
four bits of each bin are stored, so unlike texts agree in one bin of 16 by chance, which `likeness`
takes out again. Its standard error is about 0.02, and more for texts of a few words, whose shingles
count much and now and then share a bin.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewflow.llm.near_dedup import shingles
from reviewflow.llm.texts import Texts, mix, slices

BINS, BITS, WIDTH = 512, 4, 5
_EMPTY = np.uint64(2**64 - 1)
_CHANCE = 1 / 2**BITS
# Row k lists the bins in the order in which an empty bin k tries them.
_TRIES = np.random.default_rng(20240302).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def _densified(bins: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row that has a filled one."""
    filled = bins != _EMPTY
    out = bins.copy()
    row, place = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for turn in range(BINS):
        if not len(row):
            break
        source = _TRIES[place, turn]
        found = filled[row, source]
        out[row[found], place[found]] = bins[row[found], source[found]]
        row, place = row[~found], place[~found]
    return out


def packed_bins(texts: Texts) -> pa.Array:
    """One fingerprint of 256 bytes per text; empty for texts without words."""
    doc, code = shingles(texts, WIDTH)
    h = mix(code ^ np.uint64(0x3C6EF372FE94F82B))
    bins = np.full(len(texts) * BINS, _EMPTY, dtype=np.uint64)
    np.minimum.at(bins, doc * BINS + (h >> np.uint64(55)).astype(np.int64), h & np.uint64(2**55 - 1))
    low = (_densified(bins.reshape(-1, BINS)) & np.uint64(2**BITS - 1)).astype(np.uint8)
    packed = low[:, 0::2] << BITS | low[:, 1::2]
    some = np.bincount(doc, minlength=len(texts)) > 0
    return pa.array([row.tobytes() if words else b"" for row, words in zip(packed, some)], pa.binary())


@F.arrow_udf(T.BinaryType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text column, 256 bytes; equal texts have equal ones.

    Words are runs of anything but ASCII white space, A-Z count as lower case, and a text of fewer than
    five words is one shingle. Null texts and texts without words have an empty fingerprint.
    """
    batch = pa.RecordBatch.from_arrays([text], ["text"])
    return pa.concat_arrays([pa.array([], pa.binary()), *(packed_bins(Texts(part.column("text"), lower=True)) for part in slices(iter([batch])))])


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity of two fingerprinted texts, from 0 to 1.

    Two texts without words are alike, one without words is unlike any other. Null if either is null.
    """
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        if x is None or y is None:
            out.append(None)
        elif not x or not y:
            out.append(float(x == y))
        else:
            differ = np.frombuffer(x, np.uint8) ^ np.frombuffer(y, np.uint8)
            equal = (np.count_nonzero(differ < 16) + np.count_nonzero((differ & 15) == 0)) / BINS
            out.append(max(0.0, (equal - _CHANCE) / (1 - _CHANCE)))
    return pa.array(out, pa.float64())
