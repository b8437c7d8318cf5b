"""Per-worker memory of what was worked out for a word."""

from __future__ import annotations

from collections.abc import Callable


_in_use = None


def use_only(memory) -> None:
    """Empty the memory that learned last, unless it is this one.

    Workers outlive their jobs, so without this the memories of all operators would add up.
    """
    global _in_use
    if _in_use is not memory:
        if _in_use is not None:
            _in_use.clear()
        _in_use = memory


class WordMemo(dict):
    """``memo[word]`` works a word out with ``make`` once and keeps it.

    At most ``size`` words are kept, none longer than ``longest``; when full, it starts again from empty, and
    frequent words come back at once.  It is also emptied when another memory learns (``use_only``).  Only speed depends
    on what is kept.
    """

    def __init__(self, make: Callable, size: int = 1_000_000, longest: int = 48):
        super().__init__()
        self._make, self._size, self._longest = make, size, longest

    def __missing__(self, word):
        use_only(self)
        value = self._make(word)
        if len(word) <= self._longest:
            if len(self) >= self._size:
                self.clear()
            self[word] = value
        return value
