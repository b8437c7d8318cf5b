"""Quality classifier by attention over the passages of a document.

Only whole documents are labelled, yet a bad document may have a few bad passages only.  Every passage is encoded on
its own; learned, gated attention weighs the passages of a document; and the weighted sum is classified
(attention-based multiple-instance learning).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadmargin.llm.sampling import sample_each, text_place

PASSAGE = 600  # bytes
_WIDTH = 256  # hashed counts of neighbouring bytes
_HIDDEN = 24
PLACE = "_text_place"


def _encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and where each text's passages begin.

    A passage is described by its hashed byte pairs, by the share of each kind of sign, and by how often a byte
    equals the one 4 to 24 places before it, which is high where words or lines repeat.  An empty text is one
    passage of zeros.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(r) for r in raw], np.int64)
    passages = np.maximum(1, -(-sizes // PASSAGE))
    begins = np.concatenate(([0], np.cumsum(passages)))[:-1]
    data = np.frombuffer(b"".join(raw), np.uint8)
    offset = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # a text is cut into equal passages, so that the last is not a scrap
    passage = np.repeat(begins, sizes) + offset * np.repeat(passages, sizes) // np.maximum(1, np.repeat(sizes, sizes))
    total = int(passages.sum())
    length = np.maximum(np.bincount(passage, minlength=total), 1)[:, None]
    code = data.astype(np.int64)
    pair = code[:-1] * 31 + code[1:] * 7 + (code[1:] >> 3)
    pairs = np.bincount(passage[:-1] * _WIDTH + pair % _WIDTH, minlength=total * _WIDTH).reshape(total, _WIDTH)
    kind = np.bincount(passage * 8 + _KIND[data], minlength=total * 8).reshape(total, 8)
    same = [np.bincount(passage[lag:][data[lag:] == data[:-lag]], minlength=total) for lag in range(4, 25)]
    same = np.sort(np.stack(same, 1), axis=1)[:, ::-1][:, :6]
    return np.concatenate([np.sqrt(pairs / length), kind / length, same / length], 1).astype(np.float32), begins


# Kinds of bytes: 0 other signs, 1 small letters, 2 capitals, 3 digits, 4 spaces, 5 line ends, 6 common punctuation, 7 non-ASCII
_KIND = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b" \t", b"\r\n", b".,;:'\"-()", bytes(range(128, 256)))):
    _KIND[list(_bytes)] = _kind


@dataclass
class QualityModel:
    """Weights by name, the features' mean and spread, and whether both labels were there to learn from."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray
    learned: bool = True

    def probability(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text."""
        x, begins = _encode_passages(texts)
        return _forward(self.weights, (x - self.mean) / self.spread, begins)["p"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
    """Encode passages, weigh them by gated attention inside each document, and classify the weighted sum."""
    sizes = np.diff(np.append(begins, len(x)))
    h = np.tanh(x @ w["encode"] + w["encode_0"])
    t, g = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
    s = (t * g) @ w["attend"]
    e = np.exp(s - np.repeat(np.maximum.reduceat(s, begins), sizes))
    a = e / np.repeat(np.add.reduceat(e, begins), sizes)
    z = np.add.reduceat(h * a[:, None], begins, axis=0)
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "sizes": sizes, "p": _sigmoid(z @ w["out"] + w["out_0"])}


def _gradient(w: dict[str, np.ndarray], x: np.ndarray, begins: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the weighted log loss."""
    f = _forward(w, x, begins)
    h, t, g, a, sizes = (f[k] for k in ("h", "t", "g", "a", "sizes"))
    d = (f["p"] - y) * weight / weight.sum()
    dz = np.repeat(d[:, None] * w["out"], sizes, axis=0)
    da = (dz * h).sum(axis=1)
    ds = a * (da - np.repeat(np.add.reduceat(a * da, begins), sizes))
    dt, dg = ds[:, None] * w["attend"] * g * (1 - t**2), ds[:, None] * w["attend"] * t * g * (1 - g)
    dh = (dz * a[:, None] + dt @ w["look"].T + dg @ w["gate"].T) * (1 - h**2)
    return {
        "encode": x.T @ dh, "encode_0": dh.sum(axis=0), "look": h.T @ dt, "gate": h.T @ dg,
        "attend": (t * g).T @ ds, "out": f["z"].T @ d, "out_0": d.sum(),
    }


def with_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with their labels, in a form from which ``fit`` takes its sample without moving all texts."""
    return docs.select(id_col, text_col, text_place(F.col(text_col)).alias(PLACE)).join(labels, id_col)


def fit(
    docs: DataFrame, text_col: str = "text", label_col: str = "quality", sample: int = 6000, longest: int = 20_000,
    steps: int = 600, seed: int = 5,
) -> QualityModel:
    """Learn from documents with a 0/1 label.

    About ``sample`` distinct texts are read, half of them for each label, chosen by a hash of the text, so that repeated
    rows and copies count once.  A text of more than ``longest`` characters is read in a stretch of that length.  Null
    texts and other labels are not used.  Without both labels the model gives the share of label 1 (or 0.5 without any)
    and says that it has not ``learned``.
    """
    place = F.col(PLACE) if PLACE in docs.columns else text_place(F.col(text_col))
    rows = docs.where(F.col(label_col).isin(0, 1)).select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), place.alias("place"))
    chosen = sample_each(rows, "label", sample // 2, longest, place=F.col("place")).toPandas().sort_values(["label", "text"])
    y = chosen["label"].to_numpy(np.float64)
    parts = [_encode_passages(part) for part in _by_size(list(chosen["text"]) or [""])]
    begins = np.concatenate([b + n for (_, b), n in zip(parts, np.cumsum([0] + [len(f) for f, _ in parts]), strict=False)])
    x = np.concatenate([f for f, _ in parts])
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-2
    x = (x - mean) / spread
    random = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], _HIDDEN), "encode_0": (_HIDDEN,), "look": (_HIDDEN, _HIDDEN), "gate": (_HIDDEN, _HIDDEN), "attend": (_HIDDEN,), "out": (_HIDDEN,), "out_0": ()}
    w = {k: np.asarray(random.normal(0, 0.5 / np.sqrt(max(s[0], 1)) if s else 0, s), np.float32) for k, s in shapes.items()}
    if len(set(y)) < 2:
        share = (y.sum() + 0.5) / (len(y) + 1)
        w = {k: np.zeros_like(v) for k, v in w.items()} | {"out_0": np.log(share / (1 - share))}
        return QualityModel(w, mean, spread, learned=False)
    ends = np.append(begins[1:], len(x))
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):  # Adam on small batches with weight decay
        batch = random.integers(0, len(y), min(256, len(y)))
        take = np.concatenate([np.arange(begins[i], ends[i]) for i in batch])
        starts = np.concatenate(([0], np.cumsum(ends[batch] - begins[batch])))[:-1]
        # both labels count alike
        weight = np.where(y[batch] == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        for k, g in _gradient(w, x[take], starts, y[batch], weight).items():
            g = g + 1e-3 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g**2
            rate = 0.005 * (1 - step / (steps + 1))
            w[k] = (w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return QualityModel(w, mean, spread)


def score(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that each text deserves label 1.

    Every passage is read, whatever the length.  A null text counts as empty.
    """
    def run(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in _by_size([t.as_py() or "" for t in texts]):
            out.append(model.probability(part))
        return pa.array(np.concatenate(out).astype(np.float64))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(text)


def _by_size(texts: list[str], size: int = 500_000) -> list[list[str]]:
    """Neighbouring texts together, up to about ``size`` characters."""
    parts, room = [], 0
    for text in texts:
        if not parts or len(text) > room:
            parts.append([])
            room = size
        parts[-1].append(text)
        room -= len(text)
    return parts
