"""Log-bilinear language model over word classes, in numpy.

The classes before a token predict a vector: the sum of their own vectors, each
weighed by its place.  A class scores by the product of that vector with its
own and a bias.  Training tells true tokens from noise drawn by frequency
(noise-contrastive estimation), which needs no sum over classes.  Scoring takes
that sum, by one matrix product for many contexts at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BilinearModel:
    """Vectors by class, at most 65,000; the last row of ``context`` stands for the start of a text."""

    context: np.ndarray  # classes + 1, size
    places: np.ndarray  # 2, size: weights of the last class but one, and of the last
    output: np.ndarray  # classes, size
    bias: np.ndarray  # classes

    @classmethod
    def from_frequencies(cls, share: np.ndarray, size: int) -> BilinearModel:
        """A model that knows the classes' shares but nothing of their contexts yet."""
        random = np.random.default_rng(3)
        vectors = lambda n: random.normal(0, 0.1, (n, size)).astype(np.float32)
        return cls(vectors(len(share) + 1), np.ones((2, size), np.float32), vectors(len(share)), np.log(share).astype(np.float32))

    @property
    def start(self) -> int:
        """The class that stands before the first token of a text, twice."""
        return len(self.bias)

    def tables(self) -> np.ndarray:
        """All parameters as rows of one matrix, a bias at the end of each."""
        rows = np.concatenate([self.context, self.places, self.output])
        return np.c_[rows, np.r_[np.zeros(len(rows) - len(self.bias), np.float32), self.bias]]

    @classmethod
    def from_tables(cls, rows: np.ndarray) -> BilinearModel:
        n = (len(rows) - 3) // 2
        rows = rows.astype(np.float32)
        return cls(rows[: n + 1, :-1], rows[n + 1 : n + 3, :-1], rows[n + 3 :, :-1], rows[n + 3 :, -1])

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        return Scorer(self).log_probabilities(stream)


class Scorer:
    """Scores streams by a model that no longer changes.

    The sum over all classes depends on the context alone, so it is kept for
    contexts that come again, in a table of at most ``slots`` places.
    """

    def __init__(self, model: BilinearModel, slots: int = 1 << 20):
        self.model = model
        self.codes = np.full(min(slots, (model.start + 1) ** 2), -1, np.int64)
        self.norms = np.zeros(len(self.codes), np.float32)

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Natural log-probability of every class from the third on, given the two before it.

        Places that hold the start of a text get 0.
        """
        model, classes = self.model, self.model.start
        codes, which = np.unique(stream[:-2].astype(np.int64) * (classes + 1) + stream[1:-1], return_inverse=True)
        hidden = model.context[codes // (classes + 1)] * model.places[0] + model.context[codes % (classes + 1)] * model.places[1]
        slots = codes % len(self.codes)
        norm = self.norms[slots]
        new = np.flatnonzero(self.codes[slots] != codes)
        norm[new] = self._norms(hidden[new])
        self.codes[slots[new]], self.norms[slots[new]] = codes[new], norm[new]
        target = stream[2:]
        real = target != model.start
        found = np.zeros(len(target))
        t, c = target[real], which[real]
        found[real] = np.einsum("ij,ij->i", hidden[c], model.output[t]) + model.bias[t] - norm[c]
        return found

    def _norms(self, hidden: np.ndarray, block: int = 256) -> np.ndarray:
        norm = np.empty(len(hidden), np.float32)
        for at in range(0, len(hidden), block):
            scores = hidden[at : at + block] @ self.model.output.T
            scores += self.model.bias
            top = scores.max(1, keepdims=True)
            scores -= top
            norm[at : at + block] = np.log(np.exp(scores, out=scores).sum(1)) + top[:, 0]
        return norm


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    """The logistic function, worked out in place."""
    np.clip(scores, -30, 30, out=scores)
    np.exp(np.negative(scores, out=scores), out=scores)
    scores += 1
    return np.reciprocal(scores, out=scores)


def _add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Adds each of ``values`` to its row of ``total``; rows may repeat."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")  # short keys sort in one pass a byte
    rows = rows[order]
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    total[rows[starts]] += np.add.reduceat(values[order], starts, axis=0)


class Trainer:
    """Noise-contrastive training of one copy of a model, by steps scaled to past gradients."""

    def __init__(self, model: BilinearModel, share: np.ndarray, noise: int = 64, rate: float = 0.1, batch: int = 2048):
        self.model = BilinearModel.from_tables(model.tables())
        self.params = [self.model.context, self.model.places, self.model.output, self.model.bias]
        self.past = [np.full_like(p, 1.0) for p in self.params]
        self.edges, self.noise, self.rate, self.batch = np.cumsum(share), noise, rate, batch
        self.log_noise = np.log(noise * share).astype(np.float32)
        self.random = np.random.default_rng(5)

    def learn(self, stream: np.ndarray) -> None:
        """One pass over the tokens of ``stream`` from the third on."""
        at = np.flatnonzero(stream[2:] != self.model.start)
        for i in range(0, len(at), self.batch):
            part = at[i : i + self.batch]
            self._step(stream[part], stream[part + 1], stream[part + 2])

    def _step(self, first: np.ndarray, second: np.ndarray, target: np.ndarray) -> None:
        context, places, output, bias = self.params
        a, b, q = context[first], context[second], output[target]
        hidden = a * places[0] + b * places[1]
        drawn = np.searchsorted(self.edges, self.random.random(self.noise) * self.edges[-1], side="right")
        drawn = np.minimum(drawn, len(bias) - 1)
        true = _sigmoid(np.einsum("ij,ij->i", hidden, q) + bias[target] - self.log_noise[target]) - 1.0
        false = hidden @ output[drawn].T
        false += bias[drawn]
        false -= self.log_noise[drawn]
        false = _sigmoid(false)

        back = true[:, None] * q + false @ output[drawn]
        grads = [np.zeros_like(p) for p in self.params]
        _add_rows(grads[0], np.r_[first, second], np.concatenate([back * places[0], back * places[1]]))
        grads[1][:] = np.einsum("ij,ij->j", back, a), np.einsum("ij,ij->j", back, b)
        _add_rows(grads[2], np.r_[target, drawn], np.concatenate([true[:, None] * hidden, false.T @ hidden]))
        grads[3][:] = np.bincount(target, true, len(bias)) + np.bincount(drawn, false.sum(0), len(bias))
        for p, g, past in zip(self.params, grads, self.past):
            past += g * g
            p -= self.rate * g / np.sqrt(past)
