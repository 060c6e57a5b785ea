"""Fingerprints that can be added and subtracted like the texts they stand for.

A text is a multiset of paragraphs (long ones are cut into sentences). Each
paragraph is hashed to a vector of 256 entries of +1 or -1, and the text's
fingerprint is their sum modulo 65536. So the order of paragraphs does not
matter, inserting or deleting one adds or subtracts its vector, and the
squared distance of two fingerprints estimates how many paragraphs differ.

Defined results: NULL and empty texts have the zero fingerprint. Texts with the
same paragraphs in any order have equal fingerprints, so repeated rows do too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.llm.text_arrays import mix, sentences_of, slices

WIDTH = 256


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``WIDTH`` unsigned 16-bit sums for each text."""
    out = np.zeros((len(texts), WIDTH), np.uint16)
    for first, last, data, bounds in slices(texts, 1 << 20):
        found = sentences_of(data, bounds, exact=True)
        words = np.stack([mix(found.hashes + np.uint64(k * 0x632BE59BD9B4E019 % (1 << 64))) for k in range(WIDTH // 64)], axis=1)
        signs = np.unpackbits(words.view(np.uint8), axis=1).view(np.int8) * 2 - 1
        there, begins = np.unique(found.texts, return_index=True)
        if len(there):
            out[first + there] = np.add.reduceat(signs, begins, axis=0, dtype=np.int16).view(np.uint16)
        # A text of white space only is one paragraph of its own.
        blank = np.setdiff1d(np.flatnonzero(np.diff(bounds)), there)
        for i in blank:
            length = np.array([bounds[i + 1] - bounds[i]], np.uint64)
            seeds = length * np.uint64(257) + np.uint64(data[bounds[i] : bounds[i + 1]].sum())
            bits = np.concatenate([mix(seeds + np.uint64(k)) for k in range(WIDTH // 64)])
            out[first + i] = (np.unpackbits(bits.view(np.uint8)).astype(np.int16) * 2 - 1).view(np.uint16)
    return out


def pack(rows: np.ndarray) -> list[str]:
    """Fingerprints as lowercase hex."""
    return [row.astype("<u2").tobytes().hex() for row in rows]


def unpack(values) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(values)), "<u2").reshape(-1, WIDTH)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of paragraphs that two fingerprints have in common, estimated within about 0.1: 1 for equal ones."""
    square = lambda x: np.square(x.view(np.int16).astype(np.int64)).sum(axis=1)
    total = square(a) + square(b)
    return np.clip(1 - square(a - b) / np.maximum(total, 1), 0, 1)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column, as hex."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(pack(fingerprints(pa.array(texts, pa.string()))))

    return F.pandas_udf(of, "string")(text)


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """The likeness of two fingerprint columns, from 0 to 1."""

    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(likeness(unpack(x), unpack(y)))

    return F.pandas_udf(compare, "double")(a, b)
