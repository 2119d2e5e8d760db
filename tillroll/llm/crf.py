"""Linear-chain conditional random field over named features, trained and decoded with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Crf:
    """Weights by feature and label, and from each label to the next one."""

    rows: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, features: list[list[str]]) -> np.ndarray:
        """Label scores of each element; features that training never saw count nothing."""
        known = [[self.rows[f] for f in own if f in self.rows] for own in features]
        return np.array([self.weights[k].sum(axis=0) for k in known]).reshape(len(features), len(self.steps))

    def decode(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each sequence (Viterbi), all sequences stepping together."""
        lengths = np.array([len(s) for s in scores], int)
        if not lengths.sum():
            return [np.zeros(0, int) for _ in scores]
        return np.split(self.decode_joined(np.concatenate(scores), lengths), np.cumsum(lengths)[:-1])

    def decode_joined(self, flat: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """``decode`` for non-empty scores of sequences that follow each other in one array."""
        order = np.argsort(-lengths, kind="stable")  # those still running stay in front
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
        labels = self.steps.shape[0]
        best = np.zeros((len(lengths), labels))
        back = []
        starts = np.cumsum(lengths) - lengths
        for t, n in enumerate(running):
            own = flat[starts[order[:n]] + t]
            if t:
                paths = best[:n, :, None] + self.steps
                back.append(paths.argmax(axis=1))
                own = own + paths.max(axis=1)
            best[:n] = own
        result = np.zeros(len(flat), int)
        now = best.argmax(axis=1)
        for t in range(len(running) - 1, -1, -1):
            n = running[t]
            result[starts[order[:n]] + t] = now[:n]
            if t:
                now[:n] = back[t - 1][np.arange(n), now[:n]]
        return result

    def decode_mostly_first(self, scores: np.ndarray) -> np.ndarray:
        """The best labels of one long sequence that starts and ends with label 0.

        An element whose own score for label 0 leads by more than any steps can make up has
        label 0 in every best sequence. Only the stretches between such elements are decoded.
        """
        into, out = self.steps - self.steps[:, :1], self.steps - self.steps[:1]
        gain = into.max(axis=0) + out.max(axis=1)
        is_open = np.zeros(len(scores), bool)
        for label in range(1, len(gain)):
            is_open |= scores[:, label] + gain[label] >= scores[:, 0]
        is_open[[0, -1]] = False
        turns = np.flatnonzero(is_open[1:] != is_open[:-1]) + 1
        starts, ends = turns[::2], turns[1::2]
        scores = scores.astype(np.float64)
        scores[starts] += self.steps[0]
        scores[ends - 1] += self.steps[:, 0]
        labels = np.zeros(len(scores), int)
        if len(starts):
            alone = starts[ends - starts == 1]
            labels[alone] = scores[alone].argmax(axis=1)
            is_open[alone] = False
            if is_open.any():
                lengths = ends - starts
                labels[is_open] = self.decode_joined(scores[is_open], lengths[lengths > 1])
        return labels


def train(sequences: list[list[list[str]]], labels: list[list[int]], count: int, epochs: int = 25, rate: float = 0.5, l2: float = 1e-3) -> Crf:
    """Maximise the likelihood of the labels by AdaGrad, one sequence at a time."""
    rows: dict[str, int] = {}
    coded = [[np.array([rows.setdefault(f, len(rows)) for f in own], int) for own in s] for s in sequences]
    w, steps = np.zeros((len(rows), count)), np.zeros((count, count))
    seen_w, seen_steps = np.full_like(w, 1e-2), np.full_like(steps, 1e-2)
    rng = np.random.default_rng(5)
    for _ in range(epochs):
        for i in rng.permutation(len(coded)):
            own, truth = coded[i], labels[i]
            if not own:
                continue
            scores = np.array([w[f].sum(axis=0) for f in own])
            ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
            ahead[0] = scores[0]
            for t in range(1, len(own)):
                ahead[t] = scores[t] + log_sum(ahead[t - 1][:, None] + steps, 0)
            for t in range(len(own) - 2, -1, -1):
                behind[t] = log_sum(steps + scores[t + 1] + behind[t + 1], 1)
            total = log_sum(ahead[-1], 0)
            change = -np.exp(ahead + behind - total)
            change[np.arange(len(own)), truth] += 1
            move = np.zeros_like(steps)
            for t in range(1, len(own)):
                move -= np.exp(ahead[t - 1][:, None] + steps + scores[t] + behind[t] - total)
                move[truth[t - 1], truth[t]] += 1
            at = np.concatenate(own)
            pull = np.repeat(change, [len(f) for f in own], axis=0) - l2 * w[at]
            np.add.at(seen_w, at, pull**2)
            np.add.at(w, at, rate * pull / np.sqrt(seen_w[at]))
            seen_steps += move**2
            steps += rate * (move - l2 * steps) / np.sqrt(seen_steps)
    return Crf(rows, w, steps)
