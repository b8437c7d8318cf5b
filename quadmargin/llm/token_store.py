"""Token-id shards with a keyed index, for training loops that read documents in order or by key.

``write_tokens`` sorts documents by key over range partitions, and each partition writes one shard::

    ids of all documents, one after another (little-endian unsigned, 2 bytes if the vocabulary allows, else 4)
    slots: one (fingerprint, start, length) per document, in hash order
    seeds: the displacement of each hash bucket
    three 8-byte numbers: ids, slots, seeds

The slots are a minimal perfect hash table: a key's bucket gives a seed, and key and seed give the key's own
slot, so a document is found in constant time without storing keys.  The stored fingerprint tells keys that were
never written.  ``manifest.json`` lists the shards with their first keys.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadmargin.llm.memo import WordMemo
from quadmargin.llm.rolling import mix

_SLOT = np.dtype([("fingerprint", "<u4"), ("start", "<u8"), ("length", "<u4")])
_PER_BUCKET = 4
_FLUSH = 8_000_000  # ids held before they are written or handed on
_TOGETHER = 8_000_000  # characters of texts that are encoded together
_LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº")
_SIGNS = string.punctuation
_SMALL_LETTERS = re.compile(f"[{_LETTERS.lower()}]+")
_LETTERS_AND_SIGNS = f"^(?P<letters>[{_LETTERS}]+)(?P<signs>[{re.escape(_SIGNS)}]*)$"


def _hash(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    return mix(np.asarray(keys, np.int64).view(np.uint64) ^ mix(np.asarray(seed, np.uint64) + np.uint64(1)))


def _buckets(keys: np.ndarray, n: int) -> np.ndarray:
    return (_hash(keys, 0) % np.uint64(n)).astype(np.int64)


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of a minimal perfect hash over distinct ``keys``, and the slot of each key.

    Large buckets look for a seed that sends all their keys to free slots.  Buckets of one key come last and
    are given a free slot directly, stored as a negative number.
    """
    n = len(keys)
    bucket = _buckets(keys, max(1, n // _PER_BUCKET))
    seeds, slots, free = np.zeros(max(1, n // _PER_BUCKET), np.int64), np.zeros(n, np.int64), np.ones(n, bool)
    order = np.argsort(bucket, kind="stable")
    found, begins, sizes = np.unique(bucket[order], return_index=True, return_counts=True)
    for b in np.argsort(-sizes, kind="stable"):
        own = order[begins[b] : begins[b] + sizes[b]]
        if sizes[b] == 1:
            break
        first, tries = 1, 16
        while True:  # many seeds at a time, as the last buckets find few free slots
            places = (_hash(keys[own], np.arange(first, first + tries)[:, None]) % np.uint64(n)).astype(np.int64)
            fits = (k for k in np.flatnonzero(free[places].all(axis=1)).tolist() if len(set(places[k].tolist())) == len(own))
            k = next(fits, None)
            if k is not None:
                break
            first, tries = first + tries, min(2 * tries, 4096)
        seed, at = first + k, places[k]
        seeds[found[b]], slots[own], free[at] = seed, at, False
    single = sizes == 1
    seeds[found[single]] = -1 - np.flatnonzero(free)
    slots[order[begins[single]]] = np.flatnonzero(free)
    return seeds, slots


def find_slots(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    seed = seeds[_buckets(keys, len(seeds))]
    return np.where(seed < 0, -1 - seed, (_hash(keys, np.maximum(seed, 0)) % np.uint64(n)).astype(np.int64))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, 2**40) >> np.uint64(32)).astype(np.uint32)


class _WordTokenizer:
    """Ids by the tokenizers library.

    The tokenizer never joins text across white space, so words are encoded once and remembered.  If it also ignores case
    and sets signs apart from the letters before them, ``Word``, ``word,`` and ``WORD!`` share the ids of ``word``, and
    words of small letters go straight to the library's model.
    """

    def __init__(self, path: str):
        self._library = library = tokenizers.Tokenizer.from_file(path)
        self.type = np.dtype("<u2" if library.get_vocab_size() <= 2**16 else "<u4")
        self.words = WordMemo(self._encode_word)
        self.words[""] = b""
        self._spelling = self._find_spelling()
        self._tokenize = library.model.tokenize

    def _find_spelling(self) -> dict[int, str] | None:
        """How the model spells each small letter, or null if words cannot share their ids."""
        normalizer, splitter, low = self._library.normalizer, self._library.pre_tokenizer, _LETTERS.lower()
        if normalizer is None or splitter is None or normalizer.normalize_str(_LETTERS + _SIGNS) != low + _SIGNS:
            return None
        if any(re.fullmatch(f"[{_LETTERS}]*[{re.escape(_SIGNS)}]*", t.content) for t in self._library.get_added_tokens_decoder().values()):
            return None
        for signs in (*_SIGNS, _SIGNS):
            if [span for _, span in splitter.pre_tokenize_str(low + signs)] != [(0, len(low)), (len(low), len(low + signs))]:
                return None
        spelling = {ord(c): splitter.pre_tokenize_str(c)[0][0] for c in low}
        return spelling if splitter.pre_tokenize_str(low)[0][0] == low.translate(spelling) else None

    def _encode_word(self, word: str) -> bytes:
        if self._spelling and _SMALL_LETTERS.fullmatch(word):
            ids = [token.id for token in self._tokenize(word.translate(self._spelling))]
        else:
            ids = self._library.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{self.type.char}", *ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as bytes; each distinct word is looked up once."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        found = words.flatten().dictionary_encode()
        if self._spelling:
            parts = pc.extract_regex(found.dictionary, _LETTERS_AND_SIGNS)
            letters = pc.coalesce(pc.utf8_lower(pc.struct_field(parts, "letters")), found.dictionary)
            signs = pc.fill_null(pc.struct_field(parts, "signs"), "")
            distinct = pc.binary_join_element_wise(self._look_up(letters), self._look_up(signs), b"")
        else:
            distinct = self._look_up(found.dictionary)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, distinct.take(found.indices)), b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        found = words.dictionary_encode()
        return pa.array(map(self.words.__getitem__, found.dictionary.to_pylist()), pa.binary()).take(found.indices)


@functools.lru_cache(1)
def _tokenizer(path: str) -> _WordTokenizer:
    return _WordTokenizer(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` and the path there; Spark's names for S3 folders are understood."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_tokens(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1, tokenizer_path: str | None = None,
) -> None:
    """Encode every text and write shards and their manifest to ``folder``, a new folder all executors can reach.

    Documents follow each other in ascending key order; each ends with ``end_id``.  Null texts are empty.  Rows with
    the same key form one document, in text order.  Rows with a null key cannot be looked up and are not written.
    The tokenizer must split at white space.  Each try of a task writes files of its own, and the manifest lists
    those of the tries that counted.
    """
    path = tokenizer_path or default_tokenizer()
    files, root = _open(folder)
    files.create_dir(root)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, (files, root) = _tokenizer(path), _open(folder)
        end = np.array([end_id], encoder.type).tobytes()
        name, keys, lengths, held, size = f"shard-{uuid.uuid4().hex}.bin", [], [], [], 0
        with files.open_output_stream(f"{root}/{name}") as out:
            parts = (part for batch in batches for _, part in batch.groupby(batch["text"].str.len().fillna(0).cumsum() // _TOGETHER))
            for part in parts:
                for key, ids in zip(part["key"], encoder.encode(pa.array(part["text"], pa.string())), strict=True):
                    held.append(ids.as_py() + end)
                    keys.append(key)
                    lengths.append(len(held[-1]) // encoder.type.itemsize)
                    size += lengths[-1]
                    if size > _FLUSH:
                        out.write(b"".join(held))
                        held, size = [], 0
            out.write(b"".join(held))
            if not keys:
                return
            distinct, first = np.unique(np.array(keys, np.int64), return_index=True)
            length = np.add.reduceat(np.array(lengths, np.int64), first)
            seeds, slots = build_index(distinct)
            table = np.zeros(len(distinct), _SLOT)
            table["fingerprint"][slots], table["start"][slots], table["length"][slots] = _fingerprint(distinct), np.cumsum(length) - length, length
            out.write(table.tobytes() + seeds.astype("<i8").tobytes() + np.array([length.sum(), len(table), len(seeds)], "<u8").tobytes())
        yield pd.DataFrame({"name": [name], "first": [int(distinct[0])], "ids": [int(length.sum())], "bytes": [encoder.type.itemsize]})

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    ranged = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    shards = ranged.mapInPandas(run, "name string, first long, ids long, bytes int").toPandas().sort_values("first")  # one row per shard
    shards["start"] = shards["ids"].cumsum() - shards["ids"]
    with files.open_output_stream(f"{root}/manifest.json") as out:
        out.write(json.dumps(shards.to_dict("list")).encode())


class _Shard:
    """One open shard: its slots and seeds in memory, its ids on the store."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.file = files.open_input_file(path)
        size = self.file.size()
        self.ids, slots, seeds = np.frombuffer(self.file.read_at(24, size - 24), "<u8").tolist()
        tail = self.file.read_at(slots * _SLOT.itemsize + seeds * 8, size - 24 - slots * _SLOT.itemsize - seeds * 8)
        self.slots = np.frombuffer(tail, _SLOT, slots)
        self.seeds = np.frombuffer(tail, "<i8", seeds, slots * _SLOT.itemsize)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots of ``keys``, and which of the keys were written."""
        found = self.slots[find_slots(keys, self.seeds, len(self.slots))]
        return found, found["fingerprint"] == _fingerprint(keys)


def read_tokens(keys: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Look documents up by key: ``id_col``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit.  A key that was not written, or null, gives nulls.
    Sorting the keys first lets each task read neighbouring documents from few shards.
    """
    files, root = _open(folder)
    with files.open_input_file(f"{root}/manifest.json") as file:
        shards = pd.DataFrame(json.loads(file.read()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _open(folder)
        opened = functools.lru_cache(2)(lambda name: _Shard(files, f"{root}/{name}"))
        for batch in batches:
            rows = [(None, None, None, None)] * int(batch["key"].isna().sum())
            keys = batch["key"].dropna().to_numpy(np.int64)
            place = np.searchsorted(shards["first"].to_numpy(np.int64), keys, "right") - 1
            rows += [(key, None, None, None) for key in keys[place < 0].tolist()]
            held = 0
            for k in np.unique(place[place >= 0]):
                shard, own = opened(shards["name"][k]), keys[place == k]
                width, start = int(shards["bytes"][k]), int(shards["start"][k])
                found, written = shard.find(own)
                for key, at, length, good in zip(own.tolist(), found["start"].tolist(), found["length"].tolist(), written.tolist(), strict=True):
                    ids = np.frombuffer(shard.file.read_at(length * width, at * width), f"<u{width}").astype("<u4").tobytes() if good else None
                    rows.append((key, start + at, length, ids) if good else (key, None, None, None))
                    held += length
                    if held > _FLUSH:
                        yield _frame(rows)
                        rows, held = [], 0
            yield _frame(rows)

    # a task answers with about _FLUSH ids, so their number follows the store and not the size of the keys
    parts = max(1, -(-int(shards["ids"].sum()) // _FLUSH), keys.sparkSession.sparkContext.defaultParallelism)
    ordered = keys.select(F.col(id_col).cast("long").alias("key")).repartitionByRange(parts, "key").sortWithinPartitions("key")
    found = ordered.mapInPandas(run, "key long, start long, n_tokens long, ids binary")
    return found.withColumnRenamed("key", id_col)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["key", "start", "n_tokens", "ids"]).astype({"key": "Int64", "start": "Int64", "n_tokens": "Int64"})
