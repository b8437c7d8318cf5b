"""Quasi-Newton minimisation as a sequence of separate evaluations, so that many models can be fitted side by side.

A ``Search`` says at which point it needs the objective next, and ``advance`` takes the answer.  The answer may come from
rows at hand or from a Spark job that evaluates thousands of searches at once.

Directions come from the last ``CORRECTIONS`` moves and gradient changes (L-BFGS).  Steps are found by bisection until the
value has fallen enough and the slope has flattened.  These weak Wolfe conditions can also be met where the hinge loss has
kinks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

CORRECTIONS = 10
TRIES = 40  # halvings of a step before its direction is given up
MEMORY = 5  # iterations over which the objective must still fall


def _none() -> np.ndarray:
    return np.zeros(0)


@dataclass
class Search:
    """Where a minimisation stands: the last accepted ``point`` and the ``step`` now tried along ``direction``."""

    point: np.ndarray
    direction: np.ndarray
    gradient: np.ndarray = field(default_factory=_none)
    values: np.ndarray = field(default_factory=_none)  # objective at the last accepted points
    moves: np.ndarray = field(default_factory=_none)  # end to end
    turns: np.ndarray = field(default_factory=_none)  # changes of the gradient along the moves
    step: float = 0.0
    low: float = 0.0
    high: float = np.inf
    tries: int = 0
    iterations: int = 0
    stop_reason: str | None = None

    @classmethod
    def start(cls, size: int) -> Search:
        return cls(np.zeros(size), np.zeros(size))

    def trial(self) -> np.ndarray:
        """The point at which the objective and its gradient are needed next; at the end, the best one."""
        return self.point + self.step * self.direction

    def _stop(self, reason: str) -> None:
        self.stop_reason, self.step = reason, 0.0

    def _aim(self) -> None:
        """Choose the next direction from the gradient and the stored moves."""
        moves, turns = (a.reshape(-1, len(self.point)) for a in (self.moves, self.turns))
        toward, shares = self.gradient.copy(), []
        for move, turn in zip(moves[::-1], turns[::-1], strict=True):
            shares.append(move @ toward / (move @ turn))
            toward -= shares[-1] * turn
        if len(moves):
            toward *= moves[-1] @ turns[-1] / (turns[-1] @ turns[-1])
        for move, turn, share in zip(moves, turns, reversed(shares), strict=True):
            toward += (share - turn @ toward / (move @ turn)) * move
        length = float(np.sqrt(self.gradient @ self.gradient))
        self.direction, self.low, self.high, self.tries = -toward, 0.0, np.inf, 0
        self.step = 1.0 if len(moves) else 1.0 / max(length, 1.0)
        if length <= 1e-12:
            self._stop("converged")

    def advance(self, value: float, gradient: np.ndarray, max_iter: int, tol: float) -> None:
        """Take the objective and its gradient at ``trial()`` and decide what to try next.

        ``stop_reason`` is set at the end: 'converged' when the objective fell by less than ``tol`` of itself over some
        iterations, 'max_iter', or 'no lower point' when not even the steepest direction leads lower.
        """
        if self.stop_reason:
            return
        if not len(self.values):
            self.values, self.gradient = np.array([value]), gradient
            self._aim()
            return
        fall = self.gradient @ self.direction
        if not value <= self.values[-1] + 1e-4 * self.step * fall:  # also when the value is not a number
            self.high = self.step
        elif gradient @ self.direction < 0.9 * fall:
            self.low = self.step
        else:
            self._accept(value, gradient, max_iter, tol)
            return
        self.step = 2 * self.low if np.isinf(self.high) else (self.low + self.high) / 2
        self.tries += 1
        if self.tries == TRIES and len(self.moves):
            self.moves = self.turns = _none()  # start again with the steepest direction
            self._aim()
        elif self.tries == TRIES:
            self._stop("no lower point")

    def _accept(self, value: float, gradient: np.ndarray, max_iter: int, tol: float) -> None:
        move, turn, kept = self.step * self.direction, gradient - self.gradient, CORRECTIONS * len(self.point)
        if move @ turn > 1e-14 * (turn @ turn):
            self.moves, self.turns = np.append(self.moves, move)[-kept:], np.append(self.turns, turn)[-kept:]
        self.point, self.gradient = self.point + move, gradient
        self.values = np.append(self.values, value)[-MEMORY - 1 :]
        self.iterations += 1
        if len(self.values) > MEMORY and self.values[0] - value <= tol * max(abs(value), 1e-12):
            self._stop("converged")
        elif self.iterations >= max_iter:
            self._stop("max_iter")
        else:
            self._aim()
