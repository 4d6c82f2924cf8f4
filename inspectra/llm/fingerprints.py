"""MinHash fingerprints of documents, and how alike two texts are by their fingerprints.

A fingerprint holds, for each of several universal hash functions, the least hash over a text's word shingles.
The share of functions on which two fingerprints agree estimates the Jaccard similarity of the texts.
Fingerprints that agree in a whole band of functions are candidates for near copies; their exact similarity is
then taken from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from inspectra.llm import words
from inspectra.llm.shared import prepare_python

#: Hash functions of a fingerprint, and how many of them form a band. Texts of similarity 0.75 share no band in one
#: of 200,000 cases.
FUNCTIONS, BAND = 128, 4
#: Two texts are near copies from this similarity on.
SIMILARITY = 0.75
DIGITS = 4
_BLOCK = 1 << 15


def _functions() -> tuple[np.ndarray, np.ndarray]:
    """Factors and summands of the hash functions ``x * a + b`` modulo 2**64."""
    seeds = words.mix(np.arange(1, 2 * FUNCTIONS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return seeds[:FUNCTIONS] | np.uint64(1), seeds[FUNCTIONS:]


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in order, and where each text's begin; a shorter text is one shingle."""
    hashes, first = words.hash_words(*words.text_bytes(column))
    size = words.SHINGLE_WORDS
    weights = words.mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        rolled[:len(hashes) - k] += np.where(left[:len(hashes) - k] > k, hashes[k:] * weights[k], np.uint64(0))
    whole = left >= size
    short = first[:-1][(np.diff(first) > 0) & (np.diff(first) < size)]
    whole[short] = True
    return words.mix(rolled[whole]), np.append(0, np.cumsum(whole))[first]


def signatures(column: pa.Array) -> np.ndarray:
    """One row of ``FUNCTIONS`` 16-bit values per text; those of texts without words are all ones."""
    shingles, first = _shingles(column)
    factors, summands = _functions()
    least = np.full((len(column), FUNCTIONS), np.iinfo(np.uint64).max, np.uint64)
    filled = np.flatnonzero(np.diff(first))
    at = 0
    while at < len(filled):
        begin = first[filled[at]]
        end = max(at + 1, int(np.searchsorted(first[filled + 1], begin + _BLOCK, "right")))
        rows = filled[at:end]
        block, starts = shingles[begin:first[rows[-1] + 1]], first[rows] - begin
        hashed = np.empty_like(block)
        for k in range(FUNCTIONS):
            np.multiply(block, factors[k], out=hashed)
            np.add(hashed, summands[k], out=hashed)
            least[rows, k] = np.minimum.reduceat(hashed, starts)
        at = end
    return (least >> np.uint64(24)).astype(np.uint16)


def _spelled(values: np.ndarray) -> pa.Array:
    text = values.astype(">u2").tobytes().hex()
    width = FUNCTIONS * DIGITS
    return pa.array([text[i:i + width] for i in range(0, len(text), width)], pa.string())


def _similarities(left: pa.Array, right: pa.Array) -> list[float]:
    """The exact similarity of the shingle sets of each pair of texts."""
    out = []
    for a, b in zip(words.shingle_sets(left), words.shingle_sets(right)):
        common = len(np.intersect1d(a, b, assume_unique=True))
        out.append(common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0)
    return out


def compared(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Add the fingerprint of ``text`` and, for each column in ``others``, its own and how alike the two are.

    ``text`` gives ``text_fingerprint``; another column ``x`` gives ``x_fingerprint``, ``x_likeness`` (0 to 1, the
    share of hash functions that agree) and ``x_similarity``, the exact Jaccard similarity of the word shingles
    where a band agrees and it is ``SIMILARITY`` or more, else NULL. NULL counts as an empty text; two texts without
    words are alike. The compared columns are dropped, all others stay.
    """
    prepare_python(rows.sparkSession)
    kept = [f for f in rows.schema if f.name not in (text, *others)]
    fields = [T.StructField(f"{text}_fingerprint", T.StringType())]
    for name in others:
        fields += [T.StructField(f"{name}_fingerprint", T.StringType()), T.StructField(f"{name}_likeness", T.DoubleType()),
                   T.StructField(f"{name}_similarity", T.DoubleType())]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = signatures(batch.column(text))
            columns = [batch.column(f.name) for f in kept] + [_spelled(own)]
            for name in others:
                other = signatures(batch.column(name))
                same = own == other
                columns += [_spelled(other), pa.array(same.mean(axis=1))]
                near = np.flatnonzero(same.reshape(len(own), -1, BAND).all(axis=2).any(axis=1))
                exact = np.full(len(own), np.nan)
                exact[near] = _similarities(batch.column(text).take(near), batch.column(name).take(near))
                columns.append(pa.array(exact, mask=~(exact >= SIMILARITY)))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept + fields])

    return rows.mapInArrow(compare, T.StructType(kept + fields))
