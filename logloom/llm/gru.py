"""A small gated recurrent language model in numpy, with a class-factored output.

A token is a frequent word, or one of a few kinds of rarer words. Tokens are dealt into classes; the
model gives a class its probability, and a frequent word its probability within the class. Texts
are read side by side, one per lane, and a lane keeps its state from window to window until its
text ends, so a text is scored as a whole however long it is.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN, STEPS = 16, 32


def deal_lanes(lengths: list[int], lanes: int) -> list[list[int]]:
    """Texts (by number) for each lane, so that lanes get about as many tokens each."""
    lanes = max(min(lanes, len(lengths)), 1)
    load, dealt = [(0, lane) for lane in range(lanes)], [[] for _ in range(lanes)]
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        total, lane = heapq.heappop(load)
        dealt[lane].append(i)
        heapq.heappush(load, (total + lengths[i], lane))
    return dealt


def _softmax(scores, place, columns, all_shares):
    """Of each column the log of the share at ``place``, and if asked for, all shares less one there; ``scores`` is used up."""
    scores -= scores.max(axis=0)
    logs = scores[place, columns]
    shares = np.exp(scores, out=scores)
    total = shares.sum(axis=0)
    if not all_shares:
        return logs - np.log(total), None
    shares /= total
    shares[place, columns] -= 1
    return logs - np.log(total), shares


class GatedModel:
    """``class_of`` gives each token's class; words of one class have neighbouring numbers, and the
    ``words`` first tokens are frequent words. ``counts`` are the tokens' counts in the corpus."""

    def __init__(self, class_of: np.ndarray, words: int, counts: np.ndarray, seed: int = 7):
        rng, tokens, classes = np.random.default_rng(seed), len(class_of), int(class_of.max()) + 1
        self.class_of, self.words = class_of.astype(np.int32), words
        self.edges = np.searchsorted(class_of[:words], np.arange(classes + 1))
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        in_class = np.bincount(class_of, counts + 1.0, classes)
        self.weights = {
            "token": normal(tokens, 3 * HIDDEN, scale=0.3),
            "state": normal(HIDDEN, 3 * HIDDEN, scale=0.2),
            "class": normal(HIDDEN, classes, scale=0.01),
            "class_bias": np.log(in_class / in_class.sum()).astype(np.float32),
            "word": normal(HIDDEN, words, scale=0.01),
            "word_bias": np.log((counts[:words] + 1) / in_class[class_of[:words]]).astype(np.float32),
        }
        #: Sums of squared gradients, which set the size of the next steps.
        self.steps = {name: np.full_like(values, 1e-2) for name, values in self.weights.items()}

    def _read(self, h, tokens, first):
        """The states before each step of a window, what its gates did, and the state at its end.

        Lanes are columns here, so that each gate's values for all lanes lie side by side.
        """
        read, across = self.weights["token"][tokens].transpose(0, 2, 1), np.ascontiguousarray(self.weights["state"].T)
        states, news, recurrent = np.empty((3, STEPS, HIDDEN, tokens.shape[1]), read.dtype)
        gates, goes_on, h = np.ascontiguousarray(read[:, : 2 * HIDDEN]), ~first, h.T
        for t in range(STEPS):
            gate, new, state = gates[t], news[t], np.multiply(h, goes_on[t], out=states[t])
            u = across @ state
            gate += u[: 2 * HIDDEN]
            np.exp(np.negative(gate, out=gate), out=gate)
            gate += 1
            np.reciprocal(gate, out=gate)
            recurrent[t] = u[2 * HIDDEN :]
            np.multiply(gate[HIDDEN:], recurrent[t], out=new)
            new += read[t, 2 * HIDDEN :]
            np.tanh(new, out=new)
            h = state - new
            h *= gate[:HIDDEN]
            h += new
        return states, (gates[:, :HIDDEN], gates[:, HIDDEN:], news, recurrent), h.T

    def _output(self, h, token, gradients=None):
        """Log-probability of each token after state ``h``; with ``gradients``, also d(-sum)/dh.

        Tokens are ordered by class, and have a column each, so that sums over a class run along the rows.
        """
        w, kind = self.weights, self.class_of[token]
        order = np.argsort(kind, kind="stable")
        token, kind, h = token[order], kind[order], h[order]
        columns, across = np.arange(len(h)), np.ascontiguousarray(h.T)
        logs, shares = _softmax(w["class"].T @ across + w["class_bias"][:, None], kind, columns, gradients is not None)
        if gradients is not None:
            back = shares.T @ w["class"].T
            gradients["class"] += across @ shares.T
            gradients["class_bias"] += shares.sum(axis=1)
        cuts = np.searchsorted(kind, np.arange(len(self.edges))).tolist()
        for c, (low, high) in enumerate(zip(self.edges[:-1].tolist(), self.edges[1:].tolist())):
            start, end = cuts[c], cuts[c + 1]
            if start == end or high - low < 2:
                continue
            scores = w["word"][:, low:high].T @ across[:, start:end] + w["word_bias"][low:high, None]
            own, shares = _softmax(scores, token[start:end] - low, columns[: end - start], gradients is not None)
            logs[start:end] += own
            if gradients is not None:
                back[start:end] += shares.T @ w["word"][:, low:high].T
                gradients["word"][:, low:high] += across[:, start:end] @ shares.T
                gradients["word_bias"][low:high] += shares.sum(axis=1)
        result = np.empty_like(logs)
        result[order] = logs
        if gradients is None:
            return result, None
        placed = np.empty_like(back)
        placed[order] = back
        return result, placed

    def _windows(self, texts: list[np.ndarray], lanes: int):
        """(tokens, text number or -1, starts) of each window, steps by lanes; the longest lanes come first,
        and those that have ended are left out."""
        dealt = deal_lanes([len(t) for t in texts], lanes)
        load = np.array([sum(len(texts[i]) for i in lane) for lane in dealt])
        by_load = np.argsort(-load, kind="stable")
        dealt, load = [dealt[lane] for lane in by_load], load[by_load]
        order = [i for lane in dealt for i in lane]
        sizes = np.array([len(texts[i]) for i in order])
        token, owner = np.concatenate([texts[i] for i in order]).astype(np.int32), np.repeat(np.array(order, np.int32), sizes)
        first = np.zeros(len(token) + 1, bool)
        first[np.cumsum(sizes) - sizes] = True
        begin = np.cumsum(load) - load
        for at in range(0, int(load[0]), STEPS):
            still = int((load > at).sum())
            step = at + np.arange(STEPS)[:, None]
            real = step < load[:still]
            place = np.where(real, begin[:still] + step, 0)
            yield np.where(real, token[place], 0), np.where(real, owner[place], -1), real & first[place]

    def log_likelihood(self, texts: list[np.ndarray], lanes: int = 256) -> np.ndarray:
        """Natural log-probability of each text's tokens."""
        total = np.zeros(len(texts))
        h = None
        for tokens, owner, first in self._windows(texts, lanes) if texts else ():
            h = np.zeros((tokens.shape[1], HIDDEN), np.float32) if h is None else h[: tokens.shape[1]]
            states, _, h = self._read(h, tokens, first)
            real = owner >= 0
            found, _ = self._output(states.transpose(0, 2, 1)[real], tokens[real])
            total += np.bincount(owner[real], found, len(texts))
        return total

    def gradients(self, h, tokens, owner, first):
        """Gradients of a window's -log-probability, cut off at its start, and the state at its end."""
        w, grown = self.weights, {k: np.zeros_like(v) for k, v in self.weights.items()}
        states, (z, r, n, u), h = self._read(h, tokens, first)
        real, out = owner >= 0, np.zeros((*tokens.shape, HIDDEN), states.dtype)
        out[real] = self._output(states.transpose(0, 2, 1)[real], tokens[real], grown)[1]
        out, goes_on = np.ascontiguousarray(out.transpose(0, 2, 1)), ~first
        # What a change of the next state means for the sums in the gates: first as factors, then times that change.
        new = (1 - z) * (1 - n * n)
        sums = np.stack([(states - n) * z * (1 - z), new * u * r * (1 - r), new * r], axis=1)
        back = np.zeros_like(out[0])
        for t in reversed(range(STEPS)):
            sums[t] *= back
            new[t] *= back
            back *= z[t]
            back += w["state"] @ sums[t].reshape(3 * HIDDEN, -1)
            back += out[t]
            back *= goes_on[t]
        recurrent = sums.reshape(STEPS, 3 * HIDDEN, -1)
        grown["state"] += (states @ recurrent.transpose(0, 2, 1)).sum(axis=0)
        recurrent[:, 2 * HIDDEN :] = new  # the input's part is not gated
        inputs = recurrent.transpose(0, 2, 1)
        order = np.argsort(tokens, axis=None, kind="stable")
        met, starts = np.unique(tokens.ravel()[order], return_index=True)
        grown["token"][met] = np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN)[order], starts)
        return grown, h

    def train(self, texts: list[np.ndarray], lanes: int = 128, rate: float = 0.1) -> None:
        """One pass over ``texts`` by truncated backpropagation, with Adagrad steps."""
        h = None
        for tokens, owner, first in self._windows(texts, lanes) if texts else ():
            h = np.zeros((tokens.shape[1], HIDDEN), np.float32) if h is None else h[: tokens.shape[1]]
            grown, h = self.gradients(h, tokens, owner, first)
            for name, gradient in grown.items():
                gradient /= max(tokens.shape[1], 8)
                self.steps[name] += gradient * gradient
                self.weights[name] -= rate * gradient / np.sqrt(self.steps[name])

    def flat(self) -> np.ndarray:
        """All that training changes, in one row."""
        return np.concatenate([v.ravel() for part in (self.weights, self.steps) for v in part.values()])

    def set_flat(self, values: np.ndarray) -> None:
        at = 0
        for part in (self.weights, self.steps):
            for name, old in part.items():
                part[name] = values[at : at + old.size].astype(np.float32).reshape(old.shape)
                at += old.size
