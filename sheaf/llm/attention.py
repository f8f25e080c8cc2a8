"""A small causal self-attention model over subword ids, in numpy.

An id belongs to a class: the most frequent ids have one each, the rest share
classes by their first letters.  Attention over the ids before predicts the next
class in two steps, first its group of classes and then the member of that group.
Corpus counts give the id within its class, so the probabilities of all ids sum
to one.  Texts are cut into segments of ``STEP`` ids, each with the segment before
it as context: windows overlap, and every id is scored once.  Segments lie in a
row, so what an id contributes is worked out once for both windows that it is in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import as_strided

STEP = 8
WIDTH, HIDDEN = 16, 32
OWN_CLASS, SHARED = 224, 32
GROUPS, MEMBERS = 16, 16
INPUTS = 2048
RUN = 16
PART, BATCH = 128, 1024
LARGEST = np.float32(60)
SCALE = np.float32(WIDTH ** -0.5)
_ONES = np.ones((2 * STEP, 1), np.float32)
_HALVES = np.repeat(np.eye(2, dtype=np.float32), [GROUPS, MEMBERS], axis=0)


@dataclass
class Vocabulary:
    """Class, input row and log10 share within its class of every id; ``end`` starts and ends texts."""

    classes: np.ndarray
    inputs: np.ndarray
    within: np.ndarray
    end: int

    @classmethod
    def of(cls, counts: np.ndarray, first_letters: np.ndarray, end: int) -> Vocabulary:
        """From how often each id is in the corpus, and a number for how each id begins."""
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(counts), np.int64)
        rank[order] = np.arange(len(counts))
        classes = np.where(rank < OWN_CLASS, rank, OWN_CLASS + first_letters % SHARED)
        weights = counts + 0.1
        totals = np.bincount(classes, weights, OWN_CLASS + SHARED)
        inputs = np.where(rank < INPUTS, rank, INPUTS + classes)
        return cls(classes.astype(np.int32), inputs.astype(np.int32), np.log10(weights / totals[classes]), end)

    def classes_of(self, targets: np.ndarray) -> np.ndarray:
        """The class of each target id, -1 where there is none."""
        return np.where(targets >= 0, self.classes[np.maximum(targets, 0)], np.int32(-1))


def segments(ids: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and target ids (-1: none) of all texts, in rows of ``STEP``.

    A text's targets are its ids and the end; inputs lag behind by one.  A row of
    fillers lies before each text, and fillers complete its last row.
    """
    sizes = np.diff(starts) + 1
    rows = -(-sizes // STEP) + 1
    with_end = np.insert(ids.astype(np.int32), starts[1:], vocabulary.end)
    firsts = (np.cumsum(rows) - rows + 1) * STEP
    at = np.arange(len(with_end)) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)
    targets = np.full(rows.sum() * STEP, -1, np.int32)
    targets[at] = with_end
    inputs = np.full(len(targets), INPUTS + OWN_CLASS + SHARED, np.int32)
    # The end of a text is also what comes before the next one.
    inputs[at] = vocabulary.inputs[np.append(vocabulary.end, with_end[:-1])]
    return inputs.reshape(-1, STEP), targets.reshape(-1, STEP)


def runs(inputs: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``RUN`` segments, each after the one that is its context and has no targets here."""
    count = -(-(len(inputs) - 1) // RUN)
    rows = np.arange(count)[:, None] * RUN + np.arange(RUN + 1)
    beyond = rows >= len(inputs)
    inputs, targets = (x[np.minimum(rows, len(inputs) - 1)] for x in (inputs, targets))
    targets[beyond] = -1
    targets[:, 0] = -1
    return inputs, targets


class AttentionModel:
    """Masked attention with learned distances, a hidden layer, and outputs for groups and their members."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.weights = {
            "embed": (rng.standard_normal((INPUTS + OWN_CLASS + SHARED + 1, WIDTH)) * 0.3).astype(np.float32),
            # What an id contributes as one of the ids before (key, value), and as the latest one (query, hidden layer).
            "before": start(WIDTH, 2 * WIDTH), "latest": start(WIDTH, WIDTH + HIDDEN),
            # Attending to nearby ids is a good start.
            "distance": (-0.5 * np.arange(2 * STEP)).astype(np.float32),
            "hidden": start(WIDTH, HIDDEN), "hidden_bias": np.zeros(HIDDEN, np.float32),
            "group": start(HIDDEN, GROUPS), "group_bias": np.zeros(GROUPS, np.float32),
            "member": start(GROUPS, HIDDEN, MEMBERS), "member_bias": np.zeros((GROUPS, MEMBERS), np.float32)}
        self.apart = np.arange(STEP)[:, None] + STEP - np.arange(2 * STEP)[None, :]

    def products(self) -> dict[str, np.ndarray]:
        """What each input contributes as the latest one, and weights brought together.

        ``match`` compares the latest id with one before by their embeddings alone;
        ``carry`` takes mixed embeddings to the hidden layer; ``outputs`` and ``bias``
        give the groups and, behind them, the members of one group.
        """
        w = self.weights
        match = w["latest"][:, :WIDTH] @ w["before"][:, :WIDTH].T * SCALE
        return {"match": match, "carry": w["before"][:, WIDTH:] @ w["hidden"], "query": w["embed"] @ match,
                "own": w["embed"] @ w["latest"][:, WIDTH:] + w["hidden_bias"],
                "near": np.where(self.apart >= 0, np.exp(w["distance"])[np.maximum(self.apart, 0)], np.float32(0)),
                "outputs": np.concatenate([np.broadcast_to(w["group"], w["member"].shape), w["member"]], axis=2),
                "bias": np.concatenate([np.broadcast_to(w["group_bias"], w["member_bias"].shape), w["member_bias"]], axis=1)}

    def forward(self, inputs: np.ndarray, products: dict[str, np.ndarray], h: np.ndarray) -> tuple[np.ndarray, ...]:
        """Put the hidden layer at each place of all segments but the first into ``h``; returns what led to it.

        Exponents stop at ``LARGEST``, so that none overflows.
        """
        flat = inputs.ravel()
        seen, latest = self.weights["embed"].take(flat, 0), flat[STEP:]
        across = np.ascontiguousarray(seen.T)
        query = products["query"].take(latest, 0).reshape(-1, STEP, WIDTH)
        a = query @ _windows(across.T).transpose(0, 2, 1)
        np.exp(np.minimum(a, LARGEST, out=a), out=a)
        a *= products["near"]
        a /= a @ _ONES
        mixed = (a @ _windows(seen)).reshape(-1, WIDTH)
        np.matmul(mixed, products["carry"], out=h)
        h += products["own"].take(latest, 0)
        np.maximum(h, 0, out=h)
        return seen, across, query, a, mixed

    def log_probabilities(self, inputs: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """log10 probability of the class at each place of all segments but the first; 0 where it is -1."""
        products, found = self.products(), np.zeros(classes.size, np.float32)
        h = np.empty((BATCH * STEP, HIDDEN), np.float32)
        for first in range(STEP, classes.size, len(h)):
            part = classes.ravel()[first:first + len(h)]
            for k in range(0, len(part), PART * STEP):
                at = (first + k) // STEP
                end = min(at + PART, (first + len(part)) // STEP)
                self.forward(inputs[at - 1:end], products, h[k:k + (end - at) * STEP])
            for group, rows in _by_group(part):
                x, picked = _outputs(h.take(rows, 0), products, group, part[rows] % MEMBERS)[:2]
                found[first + rows] = picked - np.log(x @ _HALVES).sum(1)
        return found.reshape(classes.shape).astype(np.float64) / np.log(10)

    def gradients(self, inputs: np.ndarray, classes: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy in runs of segments, over the places whose class is not -1.

        The first segment of a run is context.
        """
        w, products = self.weights, self.products()
        g = {name: np.zeros_like(x) for name, x in w.items() if name != "embed"}
        size = inputs[0].size
        h = np.zeros((inputs.size, HIDDEN), np.float32)
        parts = [slice(k, min(k + PART // RUN, len(inputs))) for k in range(0, len(inputs), PART // RUN)]
        led = [self.forward(inputs[p].reshape(-1, STEP), products, h[p.start * size + STEP:p.stop * size]) for p in parts]
        classes = classes.ravel()
        weight = np.float32(1 / max(1, np.count_nonzero(classes >= 0)))
        dh = np.zeros_like(h)
        for group, rows in _by_group(classes):
            here = h.take(rows, 0)
            d, _, at = _outputs(here, products, group, classes[rows] % MEMBERS)
            d *= (weight / (d @ _HALVES)) @ _HALVES.T
            d[:, group] -= weight
            d.ravel()[at] -= weight
            change, bias = here.T @ d, _sum(d)
            g["group"] += change[:, :GROUPS]
            g["group_bias"] += bias[:GROUPS]
            g["member"][group], g["member_bias"][group] = change[:, GROUPS:], bias[GROUPS:]
            back = d @ products["outputs"][group].T
            back *= here > 0
            dh[rows] = back
        de = np.empty((WIDTH, inputs.size))
        match, carry, near = np.zeros_like(products["match"]), np.zeros_like(products["carry"]), np.zeros(self.apart.size, np.float32)
        for p, (seen, across, query, a, mixed) in zip(parts, led):
            dh_here = dh[p.start * size + STEP:p.stop * size]
            dm = (dh_here @ products["carry"].T).reshape(-1, STEP, WIDTH)
            da = dm @ _windows(across.T).transpose(0, 2, 1)
            da *= a
            da -= a * (da @ _ONES)
            near += _sum(da.reshape(len(da), -1))
            dq = (da @ _windows(seen)).reshape(-1, WIDTH)
            # Each id is in two windows, and the latest one of a place in the second.
            both = da.transpose(0, 2, 1) @ query
            both += a.transpose(0, 2, 1) @ dm
            back = np.zeros_like(seen)
            back[STEP:] = dh_here @ w["latest"][:, WIDTH:].T
            back[STEP:] += dq @ products["match"].T
            blocks = back.reshape(-1, STEP, WIDTH)
            blocks[1:] += both[:, STEP:]
            blocks[:-1] += both[:, :STEP]
            de[:, p.start * size:p.stop * size] = back.T
            match += seen[STEP:].T @ dq
            carry += mixed.T @ dh_here
            g["latest"][:, WIDTH:] += seen[STEP:].T @ dh_here
            g["hidden_bias"] += _sum(dh_here)
        match *= SCALE
        g["latest"][:, :WIDTH] = match @ w["before"][:, :WIDTH]
        g["before"] = np.concatenate([match.T @ w["latest"][:, :WIDTH], carry @ w["hidden"].T], axis=1)
        g["hidden"] = w["before"][:, WIDTH:].T @ carry
        apart = self.apart.ravel()
        g["distance"] = np.bincount(apart[apart >= 0], near[apart >= 0], 2 * STEP).astype(np.float32)
        flat = inputs.ravel().astype(np.int64)
        g["embed"] = np.array([np.bincount(flat, x, len(w["embed"])) for x in de], np.float32).T
        return g

    def train(self, inputs: np.ndarray, targets: np.ndarray, vocabulary: Vocabulary, steps: int = 1000,
              size: int = 256, rate: float = 0.01) -> AttentionModel:
        """Adam on random runs of ``size`` segments in all; no segments leave the model as it is."""
        if not len(inputs):
            return self
        rng, adam = np.random.default_rng(11), Adam(self)
        inputs, targets = runs(inputs, targets)
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(inputs), size // RUN)
            adam.step(inputs[rows], targets[rows], vocabulary, rate * min(1.0, step / 20) * (1 - 0.95 * step / steps))
        return self

    def each(self, ids: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
        """log10 probability of every id of every text, each text followed by its end."""
        if len(starts) < 2:
            return np.zeros(0)
        inputs, targets = segments(ids, starts, vocabulary)
        real = targets[targets >= 0]
        return self.log_probabilities(inputs, vocabulary.classes_of(targets))[targets >= 0] + vocabulary.within[real]


def _windows(rows: np.ndarray) -> np.ndarray:
    """The rows of each segment and of the one before it, as a view."""
    size, step = rows.strides
    return as_strided(rows, (len(rows) // STEP - 1, 2 * STEP, rows.shape[1]), (STEP * size, size, step), writeable=False)


def _sum(x: np.ndarray) -> np.ndarray:
    return np.ones(len(x), x.dtype) @ x


def _outputs(h: np.ndarray, products: dict[str, np.ndarray], group: int, member: np.ndarray) -> tuple[np.ndarray, ...]:
    """Exponentials of the outputs for groups and members of ``group``, ln of the right two, and the places of the members."""
    x = h @ products["outputs"][group]
    x += products["bias"][group]
    np.minimum(x, LARGEST, out=x)
    at = np.arange(GROUPS, x.size, GROUPS + MEMBERS) + member
    picked = x[:, group] + x.ravel()[at]
    return np.exp(x, out=x), picked, at


def _by_group(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group that occurs, and its places; -1 is no class."""
    group = classes // MEMBERS
    order = np.argsort(group.astype(np.int8), kind="stable")
    ends = np.cumsum(np.bincount(group + 1, minlength=GROUPS + 1)).tolist()
    for k in range(GROUPS):
        if ends[k] < ends[k + 1]:
            yield k, order[ends[k]:ends[k + 1]]


class Adam:
    """Adam steps on the weights of a model."""

    def __init__(self, model: AttentionModel):
        self.model, self.steps = model, 0
        self.mean, self.square, self.change = ({name: np.zeros_like(x) for name, x in model.weights.items()} for _ in range(3))

    def step(self, inputs: np.ndarray, targets: np.ndarray, vocabulary: Vocabulary, rate: float) -> None:
        self.steps += 1
        rate *= (1 - 0.99 ** self.steps) ** 0.5 / (1 - 0.9 ** self.steps)
        gradients = self.model.gradients(inputs, vocabulary.classes_of(targets))
        for name, g in gradients.items():
            mean, square, change = self.mean[name], self.square[name], self.change[name]
            # In place: new arrays of this size would cost more than the sums.
            mean *= np.float32(0.9)
            mean += np.multiply(g, np.float32(0.1), out=change)
            square *= np.float32(0.99)
            square += np.multiply(np.multiply(g, g, out=change), np.float32(0.01), out=change)
            np.sqrt(square, out=change)
            change += np.float32(1e-7)
            np.divide(mean, change, out=change)
            change *= np.float32(rate)
            self.model.weights[name] -= change
