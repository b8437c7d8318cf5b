"""Language identification with unigram models over a fixed public vocabulary.

Every language has a probability for each piece of a SentencePiece vocabulary.  The probability of a word is
the sum over *all* ways to cut it into pieces, found by a forward pass; that of a text is the product over
its words.  Training counts the pieces that each way of cutting is expected to use (expectation maximisation).
"""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadmargin.llm.memo import use_only
from quadmargin.llm.pieces import SPACE, default_model
from quadmargin.llm.sampling import sample_each

UNKNOWN = "und"
PASSAGE = 8  # words that the score speaks about
_WORD = re.compile(r"[^\W\d_]{1,32}")  # longer runs of letters are read in stretches of 32
_SMOOTHING = 0.05


@functools.lru_cache(2)
def _vocabulary(model_path: str) -> tuple[ahocorasick.Automaton, np.ndarray]:
    """Automaton over the pieces made of letters, and the length of each."""
    lib = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = sorted({p for i in range(lib.get_piece_size()) if (p := lib.id_to_piece(i).lower()).lstrip(SPACE).isalpha()})
    automaton = ahocorasick.Automaton()
    for i, piece in enumerate(pieces):
        automaton.add_word(piece, i)
    automaton.make_automaton()
    return automaton, np.array([len(p) for p in pieces], np.int64)


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case; signs like ½, which Python counts among the letters of a word, are none."""
    found = _WORD.findall(text.lower())
    return found if "".join(found).isalpha() else [w for run in found if (w := "".join(filter(str.isalpha, run)))]


class Lattice:
    """All pieces inside a list of words, ordered so that every word can be summed at once.

    A letter without a piece of its own is an extra piece, the last id.
    """

    def __init__(self, words: list[str], model_path: str):
        automaton, piece_lengths = _vocabulary(model_path)
        self.unknown = len(piece_lengths)
        lengths = np.array([len(w) + 2 for w in words], np.int64)  # the space sign before, a line end after
        text = "".join(f"{SPACE}{w}\n" for w in words)
        found = np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64).reshape(-1, 2)
        ends, pieces = found[:, 0] + 1, found[:, 1]
        starts = ends - piece_lengths[pieces]
        begins = np.concatenate(([0], np.cumsum(lengths)))[:-1]
        covered = np.zeros(len(text) + 1, bool)
        covered[starts[ends - starts == 1]] = True
        covered[begins + lengths - 1] = True  # line ends are not read
        alone = np.flatnonzero(~covered[:-1])
        starts, ends = np.concatenate([starts, alone]), np.concatenate([ends, alone + 1])
        pieces = np.concatenate([pieces, np.full(len(alone), self.unknown)])
        depth = (ends - np.repeat(begins, lengths)[starts]).astype(np.uint8)  # a word has few letters
        order = np.argsort(ends, kind="stable")
        order = order[np.argsort(depth[order], kind="stable")]
        self.starts, self.ends, self.pieces = starts[order], ends[order], pieces[order]
        self.steps = np.concatenate(([0], np.cumsum(np.bincount(depth)))) if len(depth) else np.zeros(1, np.int64)
        self.begins, self.stops, self.size = begins, begins + lengths - 1, len(text) + 1

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """Summed probability of all ways to reach each position; columns are languages."""
        reach = np.zeros((self.size, probability.shape[1]))
        reach[self.begins] = 1
        for a, b in zip(self.steps, self.steps[1:]):
            if b > a:
                ends = self.ends[a:b]  # in order
                first = np.flatnonzero(np.diff(ends, prepend=-1))
                reach[ends[first]] = np.add.reduceat(reach[self.starts[a:b]] * probability[self.pieces[a:b]], first)
        return reach

    def expected(self, probability: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece when word ``i`` is seen ``counts[i]`` times."""
        reach = self.forward(probability)
        rest = np.zeros_like(reach)  # probability of all ways from a position to the end of its word
        rest[self.stops] = 1
        for a, b in zip(self.steps[-2::-1], self.steps[:0:-1]):
            np.add.at(rest, self.starts[a:b], rest[self.ends[a:b]] * probability[self.pieces[a:b]])
        weight = (counts / np.maximum(reach[self.stops], 1e-300)).repeat(self.stops - self.begins + 1, axis=0)
        uses = reach[self.starts] * probability[self.pieces] * rest[self.ends] * weight[self.starts]
        return np.stack([np.bincount(self.pieces, u, self.unknown + 1) for u in uses.T], 1)


@dataclass
class LanguageModel:
    """``probability[piece, language]`` over the pieces of ``model_path``; ``prior`` is each language's share."""

    languages: list[str]
    probability: np.ndarray
    model_path: str


def fit(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = 2000, longest: int = 20_000,
    rounds: int = 3, model_path: str | None = None,
) -> LanguageModel:
    """Learn a model from labelled texts.

    About ``sample`` distinct texts of every language are read, chosen by a hash of the text, so a rare language is
    learned from all it has.  Of a text of more than ``longest`` characters a stretch of that length is read.  Rows with
    a null text or language are not used.  Without any usable row, every text is ``und``.
    """
    path = model_path or default_model()
    rows = docs.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    chosen = sample_each(rows, "lang", sample, longest).toPandas()
    languages = sorted(chosen["lang"].unique())
    counts: dict[str, np.ndarray] = {}
    for lang, text in chosen.itertuples(index=False):
        for word in words_of(text):
            counts.setdefault(word, np.zeros(len(languages)))[languages.index(lang)] += 1
    size = len(_vocabulary(path)[1])
    probability = np.full((size + 1, len(languages)), 1 / (size + 1))
    words = sorted(counts)
    for _ in range(rounds if words else 0):
        uses = np.full_like(probability, _SMOOTHING)
        for part in _parts(words):
            uses += Lattice(part, path).expected(probability, np.stack([counts[w] for w in part]))
        probability = uses / uses.sum(axis=0)
    return LanguageModel(languages, probability, path)


def _parts(words: list[str], size: int = 10_000) -> Iterator[list[str]]:
    return (words[i : i + size] for i in range(0, len(words), size))


class _WordScores:
    """A worker's memory of log probabilities by word; it starts again when full."""

    def __init__(self, model: LanguageModel, size: int = 1_000_000):
        self.model, self.size = model, size
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((0, len(self.model.languages)))

    def learn(self, words: set[str]) -> None:
        use_only(self)
        if len(self.rows) > self.size:
            self.clear()
        new = list(words - self.rows.keys())
        tables = [self.table]
        for part in _parts(new):
            lattice = Lattice(part, self.model.model_path)
            tables.append(np.log(np.maximum(lattice.forward(self.model.probability)[lattice.stops], 1e-300)))
        self.rows.update(zip(new, range(len(self.table), len(self.table) + len(new)), strict=True))
        self.table = np.concatenate(tables)

    def total(self, words: list[str]) -> np.ndarray:
        return self.table[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0)


_memories: dict[str, _WordScores] = {}


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct (``lang``, ``score``) of each text.

    ``lang`` is the likeliest language of the whole text, or ``und`` if the text is null or has no letter.
    ``score`` (0 to 1) is the probability of that language for a typical passage of ``PASSAGE`` words of the text,
    so it is low for texts in several languages or in none of the model's; for ``und`` it is 0.
    """
    name = uuid.uuid4().hex  # the memory outlives a task, so it is kept by model

    def run(texts: pa.Array) -> pa.Array:
        if name not in _memories:
            _memories.clear()
            _memories[name] = _WordScores(model)
        memory, langs, scores = _memories[name], [], []
        for k in range(0, len(texts), 500):
            words_by_text = [words_of(t.as_py() or "") for t in texts[k : k + 500]]
            if model.languages:
                memory.learn(set().union(*words_by_text))
            for words in words_by_text:
                if not words or not model.languages:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = memory.total(words)
                share = np.exp((total - total.max()) * min(1, PASSAGE / len(words)))
                langs.append(model.languages[int(total.argmax())])
                scores.append(float(1 / share.sum()))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "struct<lang string, score double>")(text)
