"""A gated recurrent network over token ids with a class-factored softmax, in numpy.

Ids below ``classes * members`` are words: class ``id // members``, place
``id % members``.  Every id from there on is a class of its own.  Documents run
in parallel streams; the state is carried from window to window and reset where
a document starts, so a document's likelihood covers all of it.
"""

from __future__ import annotations

import heapq

import numpy as np

CLASSES, MEMBERS = 32, 32
WORDS = CLASSES * MEMBERS
#: exp() of this still leaves room to sum in single precision.
MOST_LOGIT = 60


def lay_out(ids: np.ndarray, lengths: np.ndarray, streams: int, start_id: int):
    """Deal documents to streams of similar length.

    Returns (previous ids, ids with -1 where a stream is done, document starts)
    as [step, stream], and the flat place of every token of ``ids``.
    """
    ends = [(0, i) for i in range(streams)]
    row, column = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for doc in np.argsort(-lengths, kind="stable"):
        row[doc], column[doc] = heapq.heappop(ends)
        heapq.heappush(ends, (int(row[doc] + lengths[doc]), int(column[doc])))
    steps = max(ends)[0]
    inside = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = (np.repeat(row, lengths) + inside) * streams + np.repeat(column, lengths)
    target = np.full(steps * streams, -1, np.int32)
    target[place] = ids
    target = target.reshape(steps, streams)
    starts = np.zeros((steps, streams), bool)
    starts[row, column] = True
    before = np.full((steps, streams), start_id, np.int32)
    before[1:] = np.where(starts[1:] | (target[:-1] < 0), start_id, target[:-1])
    return before, target, starts, place


class GatedNetwork:
    """Weights and Adam state; ``frequencies`` (tokens per id) set the output biases before any training."""

    def __init__(self, frequencies: np.ndarray, hidden: int = 16, seed: int = 7):
        random = np.random.Generator(np.random.PCG64(seed))
        self.hidden, self.ids = hidden, len(frequencies)
        f = np.maximum(frequencies, 0.5)
        grouped = np.append(f[:WORDS].reshape(CLASSES, MEMBERS).sum(axis=1), f[WORDS:])
        scale = 0.5 / np.sqrt(hidden)
        self.weights = {k: v.astype(np.float32) for k, v in {
            "input": random.normal(0, 0.3, (self.ids + 1, 3 * hidden)), "state": random.normal(0, scale, (hidden, 3 * hidden)),
            "class": np.zeros((hidden, len(grouped))), "class_bias": np.log(grouped / grouped.sum()),
            "word": np.zeros((WORDS, hidden)), "word_bias": np.log(f[:WORDS] / f.sum())}.items()}

    def packed(self) -> bytes:
        return b"".join(v.tobytes() for v in self.weights.values())

    def unpack(self, values: np.ndarray) -> None:
        at = 0
        for k, v in self.weights.items():
            self.weights[k] = values[at:at + v.size].reshape(v.shape).astype(np.float32)
            at += v.size

    def _window(self, before, starts, state, keep: list | None):
        """States after each step [step, stream, hidden]."""
        w, n = self.weights, self.hidden
        out = np.empty((len(before), n, before.shape[1]), np.float32)
        inputs = np.ascontiguousarray(w["input"][before].transpose(0, 2, 1))
        by_state, state = np.ascontiguousarray(w["state"].T), np.ascontiguousarray(state.T)
        for t in range(len(before)):
            state = state * ~starts[t]
            turn = by_state @ state
            gates = inputs[t, :2 * n] + turn[:2 * n]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            fresh = gates[:n] * turn[2 * n:]
            fresh += inputs[t, 2 * n:]
            np.tanh(fresh, out=fresh)
            after = state - fresh
            after *= gates[n:]
            after += fresh
            if keep is not None:
                keep.append((state, gates, fresh, turn[2 * n:]))
            out[t] = state = after
        return out.transpose(0, 2, 1), state.T

    def _output(self, states, targets, slopes: dict | None = None):
        """Natural-log chance of each target; with ``slopes`` also the gradient by the states."""
        w = self.weights
        words = targets < WORDS
        group = np.where(words, targets // MEMBERS, targets - WORDS + CLASSES)
        logits = states @ w["class"] + w["class_bias"]
        chances = np.exp(np.minimum(logits, MOST_LOGIT, out=logits))
        total = chances @ np.ones(chances.shape[1], np.float32)
        rows = np.arange(len(targets))
        logs = logits[rows, group] - np.log(total)
        back = None
        if slopes is not None:
            chances /= total[:, None]
            chances[rows, group] -= 1
            back = chances @ w["class"].T
            slopes["class"], slopes["class_bias"] = states.T @ chances, chances.sum(axis=0)
            slopes["word"], slopes["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for c in range(CLASSES):
            mine = order[cuts[c]:cuts[c + 1]]
            if not len(mine):
                continue
            some, part = states[mine], slice(c * MEMBERS, (c + 1) * MEMBERS)
            logits = some @ w["word"][part].T + w["word_bias"][part]
            chances = np.exp(np.minimum(logits, MOST_LOGIT, out=logits))
            total, inside = chances @ np.ones(MEMBERS, np.float32), (np.arange(len(mine)), targets[mine] % MEMBERS)
            logs[mine] += logits[inside] - np.log(total)
            if slopes is not None:
                chances /= total[:, None]
                chances[inside] -= 1
                back[mine] += chances @ w["word"][part]
                slopes["word"][part], slopes["word_bias"][part] = chances.T @ some, chances.sum(axis=0)
        return logs, back

    def score(self, ids: np.ndarray, lengths: np.ndarray, streams: int = 512, window: int = 64) -> np.ndarray:
        """Natural-log chance of every token of the documents in ``ids``."""
        before, target, starts, place = lay_out(ids, lengths, min(streams, len(lengths)), self.ids)
        logs = np.zeros(target.shape, np.float32)
        state = np.zeros((before.shape[1], self.hidden), np.float32)
        for at in range(0, len(before), window):
            part = slice(at, at + window)
            live = target[part] >= 0
            busy = live.any(axis=0)
            if not busy.all():          # drop streams that are done
                keep = np.flatnonzero(busy)
                states, state[keep] = self._window(before[part][:, keep], starts[part][:, keep], state[keep], None)
                live = live[:, keep]
                found = np.zeros(live.shape, np.float32)
                found[live] = self._output(states[live], target[part][:, keep][live])[0]
                logs[part, keep] = found
            else:
                states, state = self._window(before[part], starts[part], state, None)
                logs[part][live] = self._output(states[live], target[part][live])[0]
        return logs.ravel()[place]

    def train(self, ids: np.ndarray, lengths: np.ndarray, memory: dict, streams: int = 512, window: int = 32,
              rate: float = 0.01) -> None:
        """One pass of truncated backpropagation; ``memory`` keeps Adam's averages between calls."""
        before, target, starts, _ = lay_out(ids, lengths, min(streams, len(lengths)), self.ids)
        state = np.zeros((before.shape[1], self.hidden), np.float32)
        for at in range(0, len(before), window):
            part = slice(at, at + window)
            live = target[part] >= 0
            busy = np.flatnonzero(live.any(axis=0))
            live, kept, slopes = live[:, busy], [], {}
            states, state[busy] = self._window(before[part][:, busy], starts[part][:, busy], state[busy], kept)
            back = np.zeros_like(states)
            back[live] = self._output(states[live], target[part][:, busy][live], slopes)[1]
            self._through_time(before[part][:, busy], starts[part][:, busy], kept, back, slopes)
            self._step(slopes, memory, rate, int(live.sum()))

    def _through_time(self, before, starts, kept, back, slopes) -> None:
        w, n = self.weights, self.hidden
        by_input = np.empty((len(before), 3 * n, before.shape[1]), np.float32)
        by_turn = np.empty_like(by_input)
        back = np.ascontiguousarray(back.transpose(0, 2, 1))
        later = np.zeros_like(back[0])
        for t in range(len(before) - 1, -1, -1):
            state, gates, fresh, turn = kept[t]
            reset, stay = gates[:n], gates[n:]
            now = back[t] + later
            later = now * stay
            to_fresh = by_input[t, 2 * n:]
            np.multiply(now - later, 1 - fresh * fresh, out=to_fresh)
            to_gates = by_input[t, :2 * n]
            np.multiply(to_fresh, turn, out=to_gates[:n])
            np.multiply(now, state - fresh, out=to_gates[n:])
            to_gates *= gates * (1 - gates)
            by_turn[t, :2 * n] = to_gates
            np.multiply(to_fresh, reset, out=by_turn[t, 2 * n:])
            later += w["state"] @ by_turn[t]
            later *= ~starts[t]
        slopes["state"] = sum(k[0] @ turn.T for k, turn in zip(kept, by_turn))
        order = np.argsort(before.ravel(), kind="stable")
        ranked = before.ravel()[order]
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        slopes["input"] = np.zeros_like(w["input"])
        slopes["input"][ranked[first]] = np.add.reduceat(by_input.transpose(0, 2, 1).reshape(-1, 3 * n)[order], first, axis=0)

    def _step(self, slopes: dict, memory: dict, rate: float, tokens: int) -> None:
        turn = memory["turn"] = memory.get("turn", 0) + 1
        for k, slope in slopes.items():
            slope = slope / np.float32(tokens)
            mean, square = memory.get(k) or (np.zeros_like(slope), np.zeros_like(slope))
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope * slope
            memory[k] = mean, square
            self.weights[k] = self.weights[k] - np.float32(rate / (1 - 0.9 ** turn)) * mean / (
                np.sqrt(square / np.float32(1 - 0.99 ** turn)) + np.float32(1e-6))
