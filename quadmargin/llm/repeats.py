"""Runs of repeated words: stretches in which a phrase comes at least three times in a row.

A *run* with period ``q`` is a longest stretch whose words equal the words ``q`` places before them, ``q`` being the
smallest such number.  Runs are found from squares, which are phrases that directly follow themselves:

1. A suffix automaton of the words has a state for every group of phrases that end at the same places.  The states of
   all phrases that end at one word lie on a path to the root.
2. The words are taken in turn, and each *accesses* its path as in a link-cut tree: the path is coloured with the
   word's number.  The old colours on it say where its phrases ended last.  If a phrase of at least ``q`` words
   ended ``q`` words ago, the last ``q`` words follow themselves.
3. Squares with one period that end at neighbouring words form a run.

Only stretches where a run may stand are put into an automaton (see ``_candidates``), which leaves no run out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_REPEATS = 3


def _candidates(words: list[bytes], least: int) -> list[tuple[int, int]]:
    """Stretches (begin, end) of ``words`` that hold every run of at least ``least`` words.

    In a run of n words with period q, every k words, k being a third of ``least``, come again q places before or
    after, and q is at most n / 3.  So words whose nearest repetition is further away than a third of the stretch
    around them belong to no run and cut the stretch.
    """
    k, n = max(1, least // LEAST_REPEATS), len(words)
    if n < least:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    span = 1
    while span < k:  # hashes of k words from hashes of fewer; equal words always have equal hashes
        step = min(span, k - span)
        hashes = (hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[step:] + (hashes[:-step] >> np.uint64(29)))
        span += step
    mask = np.uint64((1 << n.bit_length()) - 1)
    keys = np.sort((hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64))
    same = (keys[1:] ^ keys[:-1]) <= mask
    if not same.any():
        return []
    places = (keys & mask).astype(np.int64)
    left, right = places[:-1][same], places[1:][same]
    near = np.full(len(hashes), n)
    near[right] = right - left
    near[left] = np.minimum(near[left], right - left)
    inside = near < n
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
        begins, ends = edges[::2], edges[1::2]
        length = ends - begins + k - 1
        allowed = np.where(length >= least, length // LEAST_REPEATS, 0)
        still = inside.copy()
        still[inside] = near[inside] <= np.repeat(allowed, ends - begins)
        if (still == inside).all():
            return list(zip(begins.tolist(), (ends + k - 1).tolist(), strict=True))
        inside = still


def _automaton(words: list[bytes]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest phrase of every state, and the state of each beginning of ``words``."""
    follow, link, longest, begun, last = [{}], [-1], [0], [], 0
    for i, word in enumerate(words):
        new = len(link)
        follow.append({})
        link.append(0)
        longest.append(i + 1)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at >= 0:
            old = follow[at][word]
            if longest[old] > longest[at] + 1:  # only the shorter phrases of this state also end here
                short = len(link)
                follow.append(follow[old].copy())
                link.append(link[old])
                longest.append(longest[at] + 1)
                link[old] = short
                while at >= 0 and follow[at].get(word) == old:
                    follow[at][word] = short
                    at = link[at]
                old = short
            link[new] = old
        begun.append(new)
        last = new
    return link, longest, begun


def _heavy_paths(link: list[int], longest: list[int]) -> list[int]:
    """The top state of each state's path, where a path goes on to the largest subtree."""
    order = np.argsort(np.array(longest), kind="stable").tolist()
    size, heavy, top = [1] * len(link), [0] * len(link), list(range(len(link)))
    for state in reversed(order[1:]):
        above = link[state]
        size[above] += size[state]
        if not heavy[above] or size[state] > size[heavy[above]]:
            heavy[above] = state
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def _runs_inside(words: list[bytes], least: int) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of one stretch."""
    link, longest, begun = _automaton(words)
    top = _heavy_paths(link, longest)
    colours: dict[int, list[tuple[int, int]]] = {}  # of each heavy path: (longest phrase, last end), shortest on top
    open_runs: dict[int, list[int]] = {}  # by period: the first and the last square's end
    found: list[tuple[int, int, int]] = []

    def close(period: int, first: int, last: int) -> None:
        length = last - first + 2 * period
        if length >= max(least, LEAST_REPEATS * period):
            found.append((first - 2 * period + 1, length, period))

    for i, state in enumerate(begun):
        while state > 0:
            depth, path = longest[state], top[state]
            parts = colours.get(path)
            if parts is None:
                parts = colours[path] = []
            while parts:
                reach, end = parts[-1]
                period = i - end
                if period <= reach and period <= depth:
                    run = open_runs.get(period)
                    if run is None:
                        open_runs[period] = [i, i]
                    elif run[1] >= i - 1:
                        run[1] = i
                    else:
                        close(period, *run)
                        run[:] = i, i
                if reach > depth:
                    break
                parts.pop()
            parts.append((depth, i))
            state = link[path]
    for period, run in open_runs.items():
        close(period, *run)
    return found


def runs_of(words: list[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``least`` words and three periods, by start, then period."""
    found = []
    for begin, end in _candidates(words, least):
        found += [(begin + start, length, period) for start, length, period in _runs_inside(words[begin:end], least)]
    return sorted(found)


def repeated_runs(text: Column, least: int = LEAST_WORDS) -> Column:
    """Struct (``runs``: array of (``start``, ``length``, ``period``), ``collapsed``: string) of each text.

    Words are runs without ASCII white space, numbered from 0.  ``collapsed`` has the text's words, joined by one
    space, with only the first period of every run left.  Runs have at least ``least`` words and three periods; they
    may overlap.  A null, empty or blank text has no runs and an empty ``collapsed``.
    """
    def run(texts: pa.Array) -> pa.Array:
        starts, lengths, periods, ends, collapsed = [], [], [], [0], []
        for value in texts:
            words = (value.as_py() or "").encode("utf-8", "surrogatepass").split()
            runs = runs_of(words, least)
            for start, length, period in runs:
                starts.append(start)
                lengths.append(length)
                periods.append(period)
            ends.append(len(starts))
            if runs:
                keep = np.ones(len(words), bool)
                for start, length, period in runs:
                    keep[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(keep).tolist()]
            collapsed.append(b" ".join(words))
        columns = [pa.array(v, pa.int64()) for v in (starts, lengths, periods)]
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
        return pa.StructArray.from_arrays([found, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "struct<runs array<struct<start bigint, length bigint, period bigint>>, collapsed string>")(text)
