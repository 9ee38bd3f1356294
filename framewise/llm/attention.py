"""A small causal self-attention model over classes of subwords, in numpy.

Frequent subwords are classes of their own; the others share classes with
subwords that keep similar company. The model predicts the next class from a
window of earlier ones; counts of subwords and of pairs over the whole corpus
then tell subwords of a class apart. One attention layer reads the window, and
a table of class pairs carries what the last class alone says. Many tasks can
train at once, each on its own texts; the mean of what they learn is the model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np

WINDOW = 32
FRESH = 24  # a full window scores this many tokens; the rest are context from the window before
WIDTH = 16
SINGLE, GROUPED = 32, 32  # classes of one subword, classes of many
MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)
SEEN = np.tril(np.ones((WINDOW, WINDOW), np.float32))
CHUNK = 64  # windows scored together, few enough to stay in the processor's cache
PAIR_SLOTS = 1 << 21
ALL = np.ones((WINDOW, WIDTH), np.float32)  # weights @ ALL: their sum, once for each value they mix
STEP = 48  # windows that one training step reads
SHUFFLED = 32 * STEP  # windows that are shuffled together before their steps


@lru_cache(maxsize=10_000)
def windows(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of overlapping windows over `length` tokens, and the first place each one scores."""
    starts = np.arange(0, max(length - WINDOW, 0) + FRESH, FRESH)
    starts = np.minimum(starts, max(length - WINDOW, 0))
    starts = np.unique(starts)
    fresh = np.r_[0, starts[:-1] + WINDOW]
    return starts, fresh - starts


def frequent_subwords(counts: np.ndarray) -> np.ndarray:
    """The subwords that are classes of their own."""
    return np.argsort(-counts, kind="stable")[:SINGLE]


def subword_classes(counts: np.ndarray, before: np.ndarray, after: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The class of each subword: the most frequent alone, the rest by the company they keep.

    `before`, `after` and `times` list the pairs that hold a frequent subword.
    """
    size, rng, top = len(counts), np.random.default_rng(0), frequent_subwords(counts)
    classes = np.full(size, SINGLE, np.int64)
    classes[top] = np.arange(len(top))
    company = rng.normal(size=(2, SINGLE, 24))
    profile = []
    for own, other, known in ((after, before, company[0]), (before, after, company[1])):
        met = classes[other] < SINGLE
        place = own[met] * SINGLE + classes[other[met]]
        profile.append(np.bincount(place, times[met], size * SINGLE).reshape(size, SINGLE) @ known)
    rest = np.flatnonzero((counts > 0) & (classes == SINGLE))
    if not len(rest):
        return classes
    points = np.concatenate(profile, 1)[rest]
    points /= np.linalg.norm(points, axis=1, keepdims=True) + 1e-9
    centres = points[np.argsort(-counts[rest], kind="stable")[: GROUPED - 1]]
    for _ in range(12):
        own = (points @ centres.T).argmax(1)
        centres = np.stack([np.bincount(own, points[:, j] * counts[rest], len(centres)) for j in range(points.shape[1])], 1)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
    classes[rest] = SINGLE + 1 + own  # class SINGLE keeps subwords that never occur
    return classes


def flat(a: np.ndarray) -> np.ndarray:
    return a.reshape(-1, a.shape[-1])


def turned(a: np.ndarray) -> np.ndarray:
    """Each matrix of a stack transposed, in an order of memory that multiplies fast."""
    return np.ascontiguousarray(a.swapaxes(1, 2))


def summed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a.T @ b for many rows, eight blocks of them apart, which the processor's cache holds."""
    return (a.reshape(8, -1, a.shape[-1]).swapaxes(1, 2) @ b.reshape(8, -1, b.shape[-1])).sum(0)


class Attention:
    """Predicts class t + 1 from classes up to t within a window.

    `weights` holds all that is learned, one parameter after the other; `p` names its parts.
    """

    def __init__(self, pairs: np.ndarray):
        """`pairs[a, b]` counts how often class b follows class a; attention learns what they leave open."""
        size = len(pairs)
        share = pairs.sum(0) + 1.0
        smooth = pairs + 5.0 * share / share.sum()
        self.pairs = np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32)
        self.shapes = {"embed": (size, WIDTH), "place": (WINDOW, WIDTH), "read": (WIDTH, 3 * WIDTH), "mix": (WIDTH, WIDTH), "out": (WIDTH, size)}
        self.weights = np.random.default_rng(0).normal(scale=0.1, size=sum(a * b for a, b in self.shapes.values())).astype(np.float32)
        self.p["out"][:] = 0

    @property
    def p(self) -> dict[str, np.ndarray]:
        return self.named(self.weights)

    def named(self, values: np.ndarray) -> dict[str, np.ndarray]:
        parts, at = {}, 0
        for name, (rows, columns) in self.shapes.items():
            parts[name] = values[at : at + rows * columns].reshape(rows, columns)
            at += rows * columns
        return parts

    def log_probabilities(self, classes: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> np.ndarray:
        """Natural log probability of each target that `scored` marks, in reading order.

        What a class gives at a place of the window does not depend on the text,
        so it is looked up.
        Windows that score none of their first places ask from the later ones only.
        """
        p = self.p
        x = (p["embed"][:, None] + p["place"]).reshape(-1, WIDTH)
        made = x @ p["read"]  # query, key and value
        alone = x @ p["out"] + np.repeat(self.pairs, WINDOW, axis=0)
        turn, ones = p["mix"] @ p["out"], np.ones(len(self.pairs), np.float32)
        found, late = np.empty(classes.shape, np.float32), WINDOW - FRESH
        whole = scored[:, :late].any(1)
        for first, rows in ((0, np.flatnonzero(whole)), (late, np.flatnonzero(~whole))):
            for at in range(0, len(rows), CHUNK):
                chosen = rows[at : at + CHUNK]
                looked_up = classes[chosen] * WINDOW + np.arange(WINDOW)
                part, asked = made.take(looked_up, axis=0), looked_up[:, first:]
                weights = part[:, first:, :WIDTH] @ turned(part[:, :, WIDTH : 2 * WIDTH])
                np.exp(weights, out=weights)
                weights *= SEEN[first:]
                read = weights @ part[:, :, 2 * WIDTH :]
                read /= weights @ ALL
                logits = flat(read @ turn)
                logits += alone.take(asked.ravel(), axis=0)
                hit = logits[np.arange(len(logits)), targets[chosen, first:].ravel()]
                found[chosen, first:] = (hit - np.log(np.exp(logits, out=logits) @ ones)).reshape(asked.shape)
        return found[scored]

    def gradient(self, classes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Slope of the mean loss for each weight; targets below zero do not count.

        Attention weights stay unscaled; what they mix is divided by their sum.
        """
        p, last, wanted = self.p, classes.ravel(), targets.ravel()
        x = flat(p["embed"].take(classes, axis=0) + p["place"])
        made = (p["embed"] @ p["read"]).take(classes, axis=0)
        made += p["place"] @ p["read"]
        query, key, value = made[:, :, :WIDTH], made[:, :, WIDTH : 2 * WIDTH], made[:, :, 2 * WIDTH :]
        weights = query @ turned(key)
        np.exp(weights, out=weights)
        weights *= SEEN
        total = weights @ ALL
        read = weights @ value
        read /= total
        state = flat(read) @ p["mix"]
        state += x
        slope = flat(state.reshape(read.shape) @ p["out"])
        slope += self.pairs.take(last, axis=0)
        np.exp(slope, out=slope)
        sums, counted = slope @ np.ones(len(self.pairs), np.float32), wanted >= 0
        slope.reshape(-1)[np.arange(len(last)) * len(self.pairs) + np.maximum(wanted, 0)] -= sums
        slope *= (counted / (sums * np.float32(counted.sum())))[:, None]

        g = {"out": summed(state, slope)}
        to_state = slope @ p["out"].T
        g["mix"] = summed(read, to_state)
        to_mixed = (to_state @ p["mix"].T).reshape(read.shape)
        to_mixed /= total
        to_weights = to_mixed @ turned(value)
        to_weights -= (to_mixed * read) @ ALL[:WIDTH, :1]
        to_weights *= weights
        to_made = np.empty((len(classes), WINDOW, 3 * WIDTH), np.float32)
        np.matmul(to_weights, key, out=to_made[:, :, :WIDTH])
        np.matmul(to_weights.swapaxes(1, 2), query, out=to_made[:, :, WIDTH : 2 * WIDTH])
        np.matmul(weights.swapaxes(1, 2), to_mixed, out=to_made[:, :, 2 * WIDTH :])
        g["read"] = summed(x, to_made)
        to_x = flat(to_made) @ p["read"].T
        to_x += to_state
        g["embed"] = summed(to_x, np.eye(len(self.pairs), dtype=np.float32).take(last, axis=0)).T
        g["place"] = to_x.reshape(len(classes), -1).sum(0)
        return np.concatenate([g[n].ravel() for n in self.shapes])

    def learn(self, texts: Iterable[np.ndarray], start: int, rate: float) -> int:
        """Predict every class of every text once, with Adam; returns how many there were."""
        mean, spread, step, seen = np.zeros_like(self.weights), np.zeros_like(self.weights), 0, 0
        for classes, targets in shuffled(lesson(ids, start) for ids in texts):
            step += 1
            slope = self.gradient(classes, targets)
            mean += np.float32(0.1) * (slope - mean)
            spread += np.float32(0.01) * (slope * slope - spread)
            now = rate * min(1, step / 10) / (1 + step / 300) ** 0.5 / (1 - 0.9**step)
            self.weights -= np.float32(now) * mean / (np.sqrt(spread / np.float32(1 - 0.99**step)) + np.float32(1e-8))
            seen += int((targets >= 0).sum())
        return seen


class SubwordShares:
    """Probability of a subword given its class and the subword before.

    What a frequent pair gives sits beside the pair in a table of fixed size, and
    in a short list where two pairs share a slot. Any other pair is scored as if
    it never occurred, and reported, so that its count can be added.
    """

    def __init__(self, classes: np.ndarray, counts: np.ndarray, after: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, weight: float = 4.0):
        """`after[a, c]` counts how often class c follows subword a."""
        self.classes, self.size, self.after = classes, len(classes), after.astype(np.float32)
        total = np.bincount(classes, counts + 0.5)
        self.weight, self.share = np.float32(weight), (weight * (counts + 0.5) / total[classes]).astype(np.float32)
        order = np.lexsort((pairs, pair_counts))  # of pairs that meet in a slot the most frequent stays
        pairs = pairs[order].astype(np.uint32)
        entries = self._entry(pairs, self._logs(pairs, pair_counts[order].astype(np.float32)))
        self.table = np.full(PAIR_SLOTS, 0xFFFFFFFF << 32, np.uint64)
        self.table[self._slot(pairs)] = entries
        self.spare = np.append(np.sort(entries[self.table[self._slot(pairs)] != entries]), np.uint64(0xFFFFFFFF << 32))

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs * np.uint32(2654435761)) >> np.uint32(32 - (PAIR_SLOTS.bit_length() - 1))

    @staticmethod
    def _entry(pairs: np.ndarray, logs: np.ndarray) -> np.ndarray:
        """A pair in the upper half of a number, and what it gives in the lower."""
        return pairs.astype(np.uint64) << np.uint64(32) | logs.view(np.uint32)

    def _logs(self, pairs: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Natural log of the probability that each pair has if it occurs `seen` times."""
        before, ids = np.divmod(pairs, np.uint32(self.size))
        return np.log((seen + self.share[ids]) / (self.after[before, self.classes[ids]] + self.weight))

    def log_probabilities(self, ids: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Natural log of each probability; places of the pairs without a count here, the pairs, and the share each has without it.

        A pair that occurs n times adds log(1 + n / share).
        """
        after_start = np.concatenate([[start], ids]).astype(np.uint32)
        pairs = after_start[:-1] * np.uint32(self.size) + after_start[1:]
        entries = self.table.take(self._slot(pairs))
        rare = np.flatnonzero((entries >> np.uint64(32)) != pairs)
        listed = self.spare[self.spare.searchsorted(pairs[rare].astype(np.uint64) << np.uint64(32))]
        entries[rare] = listed
        logs = entries.astype(np.uint32).view(np.float32)
        rare = rare[(listed >> np.uint64(32)) != pairs[rare]]
        logs[rare] = self._logs(pairs[rare], np.float32(0))
        return logs, rare, pairs[rare], self.share[ids[rare]]


def cut(ids: np.ndarray, start: int, lengths: Sequence[int] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts: inputs (from the start symbol on), targets, and which to score.

    `ids` is one text, or texts of the given lengths that each end in the start
    symbol. What follows a text in its last window is never scored.
    """
    lengths = [len(ids)] if lengths is None else lengths
    at, fresh = (np.concatenate(part) for part in zip(*map(windows, lengths)))
    each = [len(windows(n)[0]) for n in lengths]
    padded = np.full(len(ids) + 1 + WINDOW, start, np.int64)
    padded[1 : len(ids) + 1] = ids
    left = np.repeat(lengths, each) - at
    places = (at + np.repeat(np.cumsum(lengths) - lengths, each))[:, None] + np.arange(WINDOW)
    scored = (np.arange(WINDOW) >= fresh[:, None]) & (np.arange(WINDOW) < left[:, None])
    return padded[places], padded[places + 1], scored


def lesson(ids: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows side by side over one text: inputs (from the start symbol on) and targets, -1 past its end."""
    rows = -(-len(ids) // WINDOW)
    inputs, targets = np.full(rows * WINDOW, start, np.int64), np.full(rows * WINDOW, -1, np.int64)
    inputs[1 : len(ids)], targets[: len(ids)] = ids[:-1], ids
    return inputs.reshape(rows, WINDOW), targets.reshape(rows, WINDOW)


def shuffled(lessons: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Steps of at most STEP windows that mix the texts read shortly before; no window is left out."""
    rng, held, rows = np.random.default_rng(0), [], 0

    def steps() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        inputs, targets = (np.concatenate(part) for part in zip(*held))
        for chosen in np.array_split(rng.permutation(rows), -(-rows // STEP)):
            yield inputs[chosen], targets[chosen]

    for one in lessons:
        held.append(one)
        rows += len(one[0])
        if rows >= SHUFFLED:
            yield from steps()
            held, rows = [], 0
    if rows:
        yield from steps()
