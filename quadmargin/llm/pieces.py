"""SentencePiece BPE encoding by backtracking, and decoding.

A BPE text has exactly one encoding in which every two neighbouring pieces are *compatible*: merging their joined
text from single characters gives the same two pieces again.  So the encoder need not merge the text.  It takes
the longest piece at each position (found by an Aho-Corasick automaton), steps to shorter ones while the
neighbours do not fit, and steps back when none fits, marking the position as failed so that it is tried once.
"""

from __future__ import annotations

import functools
import os
import re
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from quadmargin.llm.memo import WordMemo

SPACE = "▁"  # the model's sign for a space
# Stretches that no piece crosses: a word with the spaces before it, the signs after a word, spaces, and line ends.
_SIGNS = ".,;:!?"
_STRETCH = re.compile(f"{SPACE}*[A-Za-zÀ-ÿ]+(?=[{_SIGNS}{SPACE}\\n]|$)|{SPACE}*[^{SPACE}\\n]+|{SPACE}+|\\n")


class PieceEncoder:
    """Encodes text with a SentencePiece BPE model, giving the ids that the library gives."""

    def __init__(self, model_path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_path)
        lib = self.library
        self._text = [lib.id_to_piece(i) for i in range(lib.get_piece_size())]
        self._bytes = {int(self._text[i][1:-1], 16): i for i in range(len(self._text)) if lib.is_byte(i)}
        plain = [i for i in range(len(self._text)) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self._id = {self._text[i]: i for i in plain}
        self._score = {self._text[i]: lib.get_score(i) for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}|\\n|[A-Za-zÀ-ÿ][{_SIGNS}]", p) for p in self._id):
            raise ValueError("this model has pieces that cross spaces, lines or the end of a word")
        self._automaton = ahocorasick.Automaton()
        for piece, i in self._id.items():
            self._automaton.add_word(piece, (i, len(piece) - 1))
        self._automaton.make_automaton()
        self._seams = functools.cache(self._replay)
        self._length = [len(p) for p in self._text]
        self._shorter = {i: self._longest_start(piece) for piece, i in self._id.items()}
        self._fits = functools.lru_cache(500_000)(self._compatible)
        self._words = WordMemo(lambda word: struct.pack(f"<{len(ids := self._encode_stretch(word))}i", *ids))

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` as int32, without begin or end ids."""
        words = _STRETCH.findall(self.library.normalize(text))
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<i4")

    def _replay(self, piece: str) -> tuple[bool, list, list]:
        """Merge ``piece`` from its characters and note what happens at its two ends.

        Returns whether it becomes one piece, then for its left and its right end the pieces that stood there in
        turn, each with the score at which it was merged on.  Merges wait for one another, so the score that counts
        is the lowest so far.
        """
        parts, level, left, right = list(piece), np.inf, [], []
        while len(parts) > 1:
            scores = [self._score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at, level = scores.index(best), min(level, best)
            if at == 0:
                left.append((parts[0], level))
            if at == len(parts) - 2:
                right.append((parts[-1], level))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        left.append((parts[0], -np.inf))
        right.append((parts[-1], -np.inf))
        return len(parts) == 1, left, right

    def _compatible(self, first: int, second: int) -> bool:
        """Whether merging the joined text of two pieces from its characters leaves them apart."""
        whole, left, _ = self._seams(self._text[second])
        if first < 0 or not whole:
            return whole
        _, _, right = self._seams(self._text[first])
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = right[i], left[j]
            across = self._score.get(a + b)
            # equal scores merge from the left: inside the first piece, then across, then inside the second
            if across is not None and across > a_until and across >= b_until:
                return False
            if a_until == b_until == -np.inf:
                return True
            if a_until >= b_until:
                i += 1
            else:
                j += 1

    def _longest_start(self, text: str) -> int | None:
        """The longest piece that this one starts with, itself left out."""
        return next((self._id[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self._id), None)

    def _encode_stretch(self, text: str) -> list[int]:
        # ends rise, so the longest piece from each start is written last
        longest = {end - before: piece for end, (piece, before) in self._automaton.iter(text)}
        if len(longest) == len(text):
            return self._backtrack(longest, 0, len(text))
        out, start = [], 0
        for i, char in enumerate(text):
            if i not in longest:  # no piece has this character: it is spelled in bytes, and nothing merges with it
                out += self._backtrack(longest, start, i)
                out += [self._bytes[b] for b in char.encode()]
                start = i + 1
        return out + self._backtrack(longest, start, len(text))

    def _backtrack(self, longest: dict[int, int], start: int, stop: int) -> list[int]:
        """Compatible pieces for the text from ``start`` to ``stop``, which has a piece for every character."""
        length, fits, shorter = self._length, self._fits, self._shorter
        out: list[int] = []
        failed = bytearray(stop - start + 1)  # positions from which no compatible piece leads to the end
        at, before = start, -1
        while at < stop:
            piece = longest[at]
            while piece is not None:
                end = at + length[piece]
                if end <= stop and not failed[end - start] and fits(before, piece):
                    break
                piece = shorter[piece]
            if piece is None:
                failed[at - start] = 1
                piece = out.pop()
                at -= length[piece]
                before = out[-1] if out else -1
            else:
                out.append(piece)
                before, at = piece, end
        return out


@functools.lru_cache(2)
def _encoder(model_path: str) -> PieceEncoder:
    return PieceEncoder(model_path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(text: Column, model_path: str | None = None, end_id: bool = True) -> Column:
    """Ids of each text as ``array<int>``, with the model's end id last unless switched off.

    A null text counts as empty.  Texts are encoded whole, whatever their length.  The model file must be
    readable on every executor.
    """
    path = model_path or default_model()

    def run(texts: pa.Array) -> pa.Array:
        return _ids_of(texts, _encoder(path), end_id)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<int>")(text)


def _ids_of(texts: pa.Array, encoder: PieceEncoder, end_id: bool) -> pa.ListArray:
    end = np.array([encoder.library.eos_id()] * end_id, "<i4")
    ids = [part for t in texts for part in (encoder.encode(t.as_py() or ""), end)]
    ends = np.cumsum([0] + [len(a) + len(b) for a, b in zip(ids[::2], ids[1::2])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(ids or [end]))


def encode_and_decode(text: Column, model_path: str | None = None, end_id: bool = True) -> Column:
    """Struct of each text's ``ids``, as ``encode`` gives them, and the text ``decoded`` from them again.

    Spark may work out a column once for every use; here a text is encoded only once.
    """
    path = model_path or default_model()

    def run(texts: pa.Array) -> pa.Array:
        encoder = _encoder(path)
        ids = _ids_of(texts, encoder, end_id)
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy().tolist()
        decoded = pa.array([encoder.library.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "struct<ids array<int>, decoded string>")(text)


def decode(ids: Column, model_path: str | None = None) -> Column:
    """Text of each array of ids; null gives an empty text."""
    path = model_path or default_model()

    def run(rows: pa.Array) -> pa.Array:
        library = _encoder(path).library
        return pa.array([library.decode(r.values.to_pylist() if r.is_valid else []) for r in rows], pa.string())

    run.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(ids)
