"""A character tagger: bidirectional LSTM with a conditional random field on top, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Character classes the network reads; every other character is the last class.
CLASSES = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
           "@", ".", "-", "+", " ", "(", ")", "_%", ",;:", "\n"]
PAD = len(CLASSES) + 1
HIDDEN = 8
WINDOW, MARGIN = 256, 32
#: Windows that go through the network together.
BATCH = 1024

_CLASS_OF = np.full(256, len(CLASSES), np.uint8)
for _k, _chars in enumerate(CLASSES):
    _CLASS_OF[np.frombuffer(_chars.encode(), np.uint8)] = _k


def classes_of(text: str) -> np.ndarray:
    """The class of each code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CLASS_OF[np.minimum(points, 255)]


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Tagger:
    """Weights by name. ``table*`` hold input gates per character class, ``loop*`` the recurrent ones."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, tags: int, seed: int = 0) -> Tagger:
        draw = np.random.default_rng(seed)
        weights = {"bias": np.zeros(tags), "steps": np.zeros((tags, tags))}
        for way in ("ahead", "back"):
            weights |= {f"table_{way}": draw.normal(0, 0.3, (PAD + 1, 4 * HIDDEN)),
                        f"loop_{way}": draw.normal(0, 0.3, (HIDDEN, 4 * HIDDEN)),
                        f"out_{way}": draw.normal(0, 0.3, (HIDDEN, tags))}
            weights[f"table_{way}"][:, HIDDEN:2 * HIDDEN] += 1
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def scores(self, codes: np.ndarray, tape: dict | None = None) -> np.ndarray:
        """Tag scores (time, window, tag) of character classes (time, window)."""
        w, n = self.weights, HIDDEN
        out = np.broadcast_to(w["bias"], (*codes.shape, len(w["bias"]))).copy()
        for way, order in (("ahead", range(len(codes))), ("back", range(len(codes) - 1, -1, -1))):
            h = c = np.zeros((codes.shape[1], n), np.float32)
            table, loop, last = w[f"table_{way}"].copy(), w[f"loop_{way}"].copy(), w[f"out_{way}"]
            table[:, :3 * n] *= 0.5  # a sigmoid is a tanh of half the input
            loop[:, :3 * n] *= 0.5
            for t in order:
                z = np.take(table, codes[t], axis=0)
                z += h @ loop
                np.tanh(z, out=z)
                z[:, :3 * n] *= 0.5
                z[:, :3 * n] += 0.5
                before, held = h, c
                c = z[:, n:2 * n] * c
                c += z[:, :n] * z[:, 3 * n:]
                high = np.tanh(c)
                h = z[:, 2 * n:3 * n] * high
                out[t] += h @ last
                if tape is not None:
                    tape[way, t] = (z, before, held, high, h)
        return out

    def loss_and_slopes(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the tags (time, window), and its gradient."""
        w, n, steps = self.weights, HIDDEN, self.weights["steps"]
        tape: dict = {}
        scores = self.scores(codes, tape)
        length, count, kinds = scores.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _logsum(ahead[t - 1][:, :, None] + steps, 1)
        for t in range(length - 2, -1, -1):
            back[t] = _logsum(steps + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _logsum(ahead[-1], 1)
        one = np.eye(kinds, dtype=np.float32)
        slope = np.exp(ahead + back - total[:, None]) - one[tags]
        pairs = np.exp(ahead[:-1, :, :, None] + steps + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None])
        slopes = {k: np.zeros_like(v) for k, v in w.items()}
        slopes["steps"] = pairs.sum((0, 1)) - np.einsum("twa,twb->ab", one[tags[:-1]], one[tags[1:]])
        slopes["bias"] = slope.sum((0, 1))
        right = (np.take_along_axis(scores, tags[:, :, None], 2)[:, :, 0].sum(0) + steps[tags[:-1], tags[1:]].sum(0))
        for way, order in (("ahead", range(length - 1, -1, -1)), ("back", range(length))):
            dh = dc = np.zeros((count, n), np.float32)
            for t in order:
                z, before, held, high, h = tape[way, t]
                i, f, o, g = z[:, :n], z[:, n:2 * n], z[:, 2 * n:3 * n], z[:, 3 * n:]
                slopes[f"out_{way}"] += h.T @ slope[t]
                dh = dh + slope[t] @ w[f"out_{way}"].T
                dc = dc + dh * o * (1 - high * high)
                dz = np.concatenate([dc * g * i * (1 - i), dc * held * f * (1 - f),
                                     dh * high * o * (1 - o), dc * i * (1 - g * g)], axis=1)
                slopes[f"loop_{way}"] += before.T @ dz
                np.add.at(slopes[f"table_{way}"], codes[t], dz)
                dh, dc = dz @ w[f"loop_{way}"].T, dc * f
        return float((total - right).mean()), {k: v / count for k, v in slopes.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, rounds: int = 240, batch: int = 128,
            rate: float = 0.03, seed: int = 0) -> None:
        """Adam over random batches of labelled windows (window, time); the rate falls to zero."""
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for k in range(1, rounds + 1):
            pick = draw.integers(0, len(codes), batch)
            _, slopes = self.loss_and_slopes(np.ascontiguousarray(codes[pick].T), np.ascontiguousarray(tags[pick].T))
            norm = max(1.0, float(np.sqrt(sum((s ** 2).sum() for s in slopes.values()))) / 5)
            for name, slope in slopes.items():
                slope = slope / norm
                mean[name] += 0.1 * (slope - mean[name])
                spread[name] += 0.01 * (slope ** 2 - spread[name])
                step = (mean[name] / (1 - 0.9 ** k)) / (np.sqrt(spread[name] / (1 - 0.99 ** k)) + 1e-8)
                self.weights[name] -= (rate * (1 - k / (rounds + 1)) * step).astype(np.float32)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window, (time, window).

        Tag 0 everywhere is the best sequence wherever its lead at each
        character exceeds all that other transitions could win back; only the
        other windows need the dynamic program.
        """
        scores, steps = self.scores(codes), self.weights["steps"]
        best = np.zeros(codes.shape, np.uint8)
        gain = 2 * max(0.0, float((steps - steps[0, 0]).max()))
        open_ = np.flatnonzero((scores[:, :, 0] - scores[:, :, 1:].max(2) <= gain).any(0))
        if not open_.size:
            return best
        scores = scores[:, open_]
        top, came = scores[0], np.zeros(scores.shape, np.uint8)
        for t in range(1, len(scores)):
            ways = top[:, :, None] + steps
            came[t] = ways.argmax(1)
            top = ways.max(1) + scores[t]
        at, rows = top.argmax(1), np.arange(len(open_))
        for t in range(len(scores) - 1, -1, -1):
            best[t, open_] = at
            at = came[t, rows, at]
        return best

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """The tag of every code point of each whole text.

        Texts are cut in windows that overlap by twice the margin.  Each
        character takes its tag from the window that holds it away from the
        margins, so spans run on across window borders.
        """
        codes = [classes_of(x) for x in texts]
        tags = [np.zeros(len(x), np.uint8) for x in codes]
        places = [(k, at) for k, x in enumerate(codes) for at in range(0, len(x), WINDOW)]
        for first in range(0, len(places), BATCH):
            group = places[first:first + BATCH]
            block = np.full((len(group), WINDOW + 2 * MARGIN), PAD, np.uint8)
            for row, (k, at) in enumerate(group):
                part = codes[k][max(0, at - MARGIN):at + WINDOW + MARGIN]
                begin = MARGIN - min(at, MARGIN)
                block[row, begin:begin + len(part)] = part
            found = self.decode(np.ascontiguousarray(block.T))
            for row in np.flatnonzero(found.any(0)).tolist():
                k, at = group[row]
                core = found[MARGIN:MARGIN + WINDOW, row]
                tags[k][at:at + WINDOW] = core[:len(tags[k]) - at]
        return tags
