"""A gated recurrent language model in numpy with a class-factored output.

The probability of a word is that of its class times that of the word in its class.
Training cuts the texts into windows for back-propagation but carries the state from one
window to the next; scoring carries it too, so a text of any length is scored whole.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

HIDDEN = 32
WINDOW = 32
LANES = 64
EPOCHS = 3
LEARNING_RATE = 4e-3
SCORED_TOKENS = 1 << 21
MOST_LANES = 512
#: Tokens whose class shares are computed together, few enough for the processor's cache.
BLOCK = 512
FREQUENT_ROWS = 16


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Shares of the rows in each column, computed in place."""
    scores -= scores.max(0)
    np.exp(scores, out=scores)
    scores /= scores.sum(0)
    return scores


def _log_share(scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Natural log of one row's share in each column; overwrites ``scores``."""
    scores -= scores.max(0)
    chosen = scores[rows, np.arange(len(rows))]
    return chosen - np.log(np.exp(scores, out=scores).sum(0))


def _sums_by(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names and the sums of their rows; frequent names are summed one by one, which is faster."""
    order = np.argsort(names, kind="stable")
    names, rows = names[order], rows.take(order, axis=0)
    starts = np.flatnonzero(np.diff(names, prepend=-1))
    n = np.diff(starts, append=len(names))
    frequent, sums = n >= FREQUENT_ROWS, np.empty((len(starts), rows.shape[1]), rows.dtype)
    for k in np.flatnonzero(frequent):
        np.add.reduce(rows[starts[k]:starts[k] + n[k]], out=sums[k])
    if not frequent.all():
        few = n[~frequent]
        sums[~frequent] = np.add.reduceat(rows[np.repeat(~frequent, n)], np.cumsum(few) - few)
    return names[starts], sums


def _adam(part: np.ndarray, slope: np.ndarray, first: np.ndarray, second: np.ndarray, n: int) -> None:
    """Step ``n`` of Adam, all in place; overwrites ``slope``."""
    root = (1 - 0.99 ** n) ** 0.5
    first *= 0.9
    first += 0.1 * slope
    slope *= slope
    slope *= 0.01
    second *= 0.99
    second += slope
    np.sqrt(second, out=slope)
    slope += 1e-8 * root
    np.divide(first, slope, out=slope)
    slope *= LEARNING_RATE * root / (1 - 0.9 ** n)
    part -= slope


def _by_gate(weights: np.ndarray) -> np.ndarray:
    """Weights side by side for the two gates and the new state, as three matrices."""
    return np.ascontiguousarray(weights.reshape(len(weights), 3, HIDDEN).transpose(1, 0, 2))


def lanes(texts: list[np.ndarray], width: int) -> list[list[int]]:
    """Deal texts to ``width`` lanes of about equal length; longest lane first."""
    open_ = [(0, k) for k in range(width)]
    dealt = [[] for _ in range(width)]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        length, k = heapq.heappop(open_)
        dealt[k].append(i)
        heapq.heappush(open_, (length + len(texts[i]), k))
    return [dealt[k] for _, k in sorted(open_, key=lambda o: (-o[0], o[1])) if dealt[k]]


def _grid(texts: list[np.ndarray], width: int):
    """Tokens and text numbers by (step, lane), -1 where a lane has ended, and the lanes' lengths."""
    dealt = lanes(texts, width)
    lengths = np.array([sum(len(texts[i]) for i in lane) for lane in dealt])
    tokens = np.full((lengths[0], len(dealt)), -1, dtype=np.int32)
    owner = np.full((lengths[0], len(dealt)), -1, dtype=np.int32)
    for k, lane in enumerate(dealt):
        tokens[:lengths[k], k] = np.concatenate([texts[i] for i in lane])
        owner[:lengths[k], k] = np.repeat(lane, [len(texts[i]) for i in lane])
    return tokens, owner, lengths


@dataclass
class RecurrentModel:
    """``word_class`` and ``word_slot`` place every token; a slot of -1 has a class of its own kind."""

    word_class: np.ndarray
    word_slot: np.ndarray
    classes: int
    slots: int
    parts: dict = field(default_factory=dict)

    def __post_init__(self):
        if not self.parts:
            rng = np.random.default_rng(0)
            made = {"inputs": (len(self.word_class) + 1, 3 * HIDDEN), "carry": (HIDDEN, 3 * HIDDEN),
                    "class_out": (HIDDEN, self.classes), "slot_out": (self.classes, HIDDEN, self.slots)}
            self.parts = {k: rng.normal(0, 0.1, shape).astype(np.float32) for k, shape in made.items()}
            self.parts["class_bias"] = np.zeros(self.classes, np.float32)
            self.parts["slot_bias"] = np.zeros((self.classes, self.slots), np.float32)

    def _steps(self, entering: np.ndarray, fresh: np.ndarray, state: np.ndarray, keep: bool = False):
        """States after each step; ``entering`` are the tokens before, ``fresh`` marks text starts."""
        h, out, kept = state, np.empty((*entering.shape, HIDDEN), np.float32), []
        inputs, carry = _by_gate(self.parts["inputs"]), _by_gate(self.parts["carry"])
        starts = fresh.any(1)
        for t in range(len(entering)):
            if starts[t]:
                h = np.where(fresh[t][:, None], np.float32(0), h)
            x, a = inputs.take(entering[t], axis=1), h @ carry
            gates = x[:2]
            gates += a[:2]
            np.exp(np.negative(gates, out=gates), out=gates)
            gates += 1
            z, r = np.reciprocal(gates, out=gates)
            new = r * a[2]
            new += x[2]
            np.tanh(new, out=new)
            if keep:
                kept.append((h, a[2], z, r, new))
            h = np.subtract(h, new, out=out[t])
            h *= z
            h += new
        return out, h, kept

    def _by_class(self, tokens: np.ndarray):
        """(class, rows) of the tokens that have a slot in their class."""
        rows = np.flatnonzero(self.word_slot[tokens] >= 0)
        rows = rows[np.argsort(self.word_class[tokens[rows]], kind="stable")]
        cuts = np.flatnonzero(np.diff(self.word_class[tokens[rows]])) + 1
        return [(self.word_class[tokens[r[0]]], r) for r in np.split(rows, cuts) if len(r)]

    def log_chances(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Natural log probability of each token's class and slot after the given states."""
        p = self.parts
        logs = np.empty(len(tokens), np.float32)
        for at in range(0, len(tokens), BLOCK):
            cut = slice(at, at + BLOCK)
            logs[cut] = _log_share(p["class_out"].T @ states[cut].T + p["class_bias"][:, None], self.word_class[tokens[cut]])
        for c, rows in self._by_class(tokens):
            logs[rows] += _log_share(p["slot_out"][c].T @ states[rows].T + p["slot_bias"][c][:, None],
                                     self.word_slot[tokens[rows]])
        return logs

    def _gradients(self, entering, fresh, tokens, state):
        p = self.parts
        states, last, kept = self._steps(entering, fresh, state, keep=True)
        flat, seen = states.reshape(-1, HIDDEN), tokens.reshape(-1) >= 0
        rows = np.flatnonzero(seen)
        aims, given = tokens.reshape(-1)[rows], flat[rows]
        slopes = {k: np.zeros_like(v) for k, v in p.items()}
        to_given = np.empty_like(given)
        for at in range(0, len(rows), BLOCK):
            cut = slice(at, at + BLOCK)
            met, classes = given[cut], self.word_class[aims[cut]]
            error = _softmax(p["class_out"].T @ met.T + p["class_bias"][:, None])
            error[classes, np.arange(len(classes))] -= 1
            slopes["class_out"] += (error @ met).T
            slopes["class_bias"] += error.sum(1)
            to_given[cut] = error.T @ p["class_out"].T
        for c, r in self._by_class(aims):
            met = given[r]
            inner = _softmax(p["slot_out"][c].T @ met.T + p["slot_bias"][c][:, None])
            inner[self.word_slot[aims[r]], np.arange(len(r))] -= 1
            slopes["slot_out"][c], slopes["slot_bias"][c] = (inner @ met).T, inner.sum(1)
            to_given[r] += inner.T @ p["slot_out"][c].T
        back = np.zeros_like(flat)
        back[rows] = to_given
        back, carried, starts = back.reshape(states.shape), np.float32(0), fresh.any(1)
        into, over = np.empty((*entering.shape, 3, HIDDEN), np.float32), np.empty((3, len(state), HIDDEN), np.float32)
        carry = np.ascontiguousarray(_by_gate(p["carry"]).transpose(0, 2, 1))
        carry_slope = np.zeros_like(carry)
        for t in reversed(range(len(entering))):
            h, a, z, r, new = kept[t]
            d = back[t]
            d += carried
            dz = d * z
            dn = (d - dz) * (1 - new * new)
            over[0], over[2] = (h - new) * (dz - dz * z), dn
            dn *= r
            over[1] = dn * a * (1 - r)
            into[t] = over.transpose(1, 0, 2)
            over[2] = dn
            carry_slope += h.T @ over
            carried = dz
            for part in over @ carry:
                carried += part
            if starts[t]:
                carried[fresh[t]] = 0
        slopes["carry"] = np.hstack(list(carry_slope))
        names, sums = _sums_by(entering.reshape(-1), into.reshape(-1, 3 * HIDDEN))
        slopes["inputs"][names] = sums
        for slope in slopes.values():
            slope /= max(1, len(rows))
        return slopes, last

    def train(self, texts: list[np.ndarray], epochs: int = EPOCHS, width: int = LANES, so_far: tuple | None = None):
        """Truncated back-propagation through time with Adam over whole texts, ``width`` side by side.

        Returns Adam's steps and moments; given back as ``so_far``, further texts continue from them.
        """
        n, first, second = so_far or (0, *({k: np.zeros_like(v) for k, v in self.parts.items()} for _ in range(2)))
        texts = [t for t in texts if len(t)]
        if not texts:
            return n, first, second
        tokens, owner, lengths = _grid(texts, min(width, len(texts)))
        entering, fresh = self._entering(tokens, owner)
        for _ in range(epochs):
            state = np.zeros((tokens.shape[1], HIDDEN), np.float32)
            for at in range(0, len(tokens), WINDOW):
                # Lanes stand by length, so those that have ended are left out.
                open_ = int((lengths > at).sum())
                cut = (slice(at, at + WINDOW), slice(0, open_))
                slopes, state = self._gradients(entering[cut], fresh[cut], tokens[cut], state[:open_])
                n += 1
                size = np.sqrt(sum(float(np.vdot(s, s)) for s in slopes.values()))
                for k, s in slopes.items():
                    s *= min(1.0, 1.0 / (size + 1e-9))
                    _adam(self.parts[k], s, first[k], second[k], n)
        return n, first, second

    def _entering(self, tokens, owner):
        """The token before each one, or the start mark where a text begins."""
        before = np.vstack([np.full((1, owner.shape[1]), -2, np.int32), owner[:-1]])
        fresh = before != owner
        entering = np.vstack([np.zeros((1, tokens.shape[1]), np.int32), tokens[:-1]])
        return np.where(fresh | (entering < 0), len(self.word_class), entering), fresh

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each whole text."""
        totals, at = np.zeros(len(texts)), 0
        while at < len(texts):
            end, size = at + 1, len(texts[at])
            while end < len(texts) and size + len(texts[end]) <= SCORED_TOKENS:
                size += len(texts[end])
                end += 1
            totals[at:end] = self._score(texts[at:end], size)
            at = end
        return totals

    def _score(self, texts: list[np.ndarray], size: int) -> np.ndarray:
        longest = max(map(len, texts))
        if not longest:
            return np.zeros(len(texts))
        tokens, owner, lengths = _grid(texts, int(np.clip(-(-size // longest), min(LANES, len(texts)), MOST_LANES)))
        entering, fresh = self._entering(tokens, owner)
        totals, state = np.zeros(len(texts)), np.zeros((tokens.shape[1], HIDDEN), np.float32)
        for at in range(0, len(tokens), WINDOW):
            width = int((lengths > at).sum())
            cut = (slice(at, at + WINDOW), slice(0, width))
            states, state, _ = self._steps(entering[cut], fresh[cut], state[:width])
            rows = np.flatnonzero(tokens[cut].reshape(-1) >= 0)
            logs = self.log_chances(states.reshape(-1, HIDDEN)[rows], tokens[cut].reshape(-1)[rows])
            totals += np.bincount(owner[cut].reshape(-1)[rows], logs, minlength=len(texts))
        return totals
