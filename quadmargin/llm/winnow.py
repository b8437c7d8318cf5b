"""Document fingerprints by winnowing: the smallest rolling hash of every window of k-grams.

Each text is hashed at every run of ``k`` code points.  Of every ``window`` neighbouring hashes the smallest is
selected, the rightmost among equals.  Two texts that share a passage of at least ``window + k - 1`` code points
therefore share a selected hash, and its stored position says where the passage is.

A short text has a smaller window, an eighth of its length, so that half of it is enough to find it again.  What a
large window selects, a smaller one selects too, so texts of different lengths stay comparable.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quadmargin.llm.rolling import mix

K, WINDOW = 8, 53  # a shared passage of 60 code points is always found

_LOW = np.uint64(0xFFFFFFFF)


def _gram_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` codes, each from the hashes of two shorter runs."""
    hashes, span = codes.astype(np.uint64) + np.uint64(1), 1
    while span < k:
        step = min(span, k - span)
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + (hashes[step:] ^ (hashes[step:] >> np.uint64(31)))
        span += step
    return mix(hashes)


def winnow(text: str, k: int = K, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Selected 32-bit hashes and the code-point positions of their k-grams, in text order.

    ``window`` is at most an eighth of the text's length.  A text shorter than ``k`` counts as one k-gram; an empty
    text selects nothing.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int32)
    hashes = _gram_hashes(codes, min(k, len(codes)))
    starts = np.arange(len(hashes))
    # high half: the hash; low half: falls with the position, so the smallest key is the rightmost of equal hashes
    keys = (hashes & ~_LOW) | (_LOW - starts.astype(np.uint64))
    span, width = 1, min(window, max(1, len(codes) // 8), len(keys))
    while span < width:  # minimum over `width` neighbours by doubling the span
        step = min(span, width - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    return (keys >> np.uint64(32)).astype(np.uint32), (_LOW - (keys & _LOW)).astype(np.int32)


def hex_digits(hashes: np.ndarray) -> str:
    """A fingerprint as text, 8 hex digits for each hash."""
    return hashes.astype(">u4").tobytes().hex()


def shared(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct hashes of two fingerprints that both hold, 0 to 1 (two empty ones: 1)."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def fingerprints(text: Column, k: int = K, window: int = WINDOW) -> Column:
    """Struct (``hashes`` as hex text of 8 digits each, ``positions`` array) of each text.

    Null texts count as empty and give an empty fingerprint.  Equal texts give equal fingerprints.
    """
    kind = pa.struct([("hashes", pa.string()), ("positions", pa.list_(pa.int32()))])

    def run(texts: pa.Array) -> pa.Array:
        found = [winnow(t.as_py() or "", k, window) for t in texts]
        ends = np.cumsum([0] + [len(p) for _, p in found]).astype(np.int32)
        positions = np.concatenate([p for _, p in found] or [np.zeros(0, np.int32)])
        return pa.StructArray.from_arrays(
            [pa.array([hex_digits(h) for h, _ in found], pa.string()), pa.ListArray.from_arrays(ends, positions)],
            fields=list(kind),
        )

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "struct<hashes string, positions array<int>>")(text)


def likeness(left: Column, right: Column) -> Column:
    """``shared`` of two columns of fingerprints in hex digits; null counts as empty."""
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = ([np.frombuffer(bytes.fromhex(v.as_py() or ""), ">u4") for v in pair] for pair in zip(a, b, strict=True))
        return pa.array([shared(x, y) for x, y in pairs], pa.float64())

    run.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(left, right)
