"""A small causal self-attention model over subword ids, trained and run in numpy.

The output layer mixes a few distributions over the vocabulary: what follows each of some
classes of subwords, and what follows the subword itself. All are counted, the attention
decides on the mixture. A token's probability then costs a few multiplications instead of a
softmax over the whole vocabulary, and still sums to one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np

VOCABULARY = 50257
BOUNDARY = 50256       # stands before every text and ends it
STRIDE = 32            # ids that a window scores
CONTEXT = 2 * STRIDE   # ids that a window sees
WIDTH = 16
MIXTURE = 16           # all but the last belong to a class; the last follows single subwords
SLOT_BITS = 21         # pairs of subwords with a probability of their own: one for each slot
OUTSIDE = 65535        # fills windows before and after a text
SLOT_FACTOR = 2654435769
BACKING = 20           # how many observations the distribution of its class weighs after a subword

# Rows of each parameter; all have WIDTH columns.
PARAMETERS = {"embed": VOCABULARY, "place": CONTEXT, "query": WIDTH, "key": WIDTH, "value": WIDTH, "gate": WIDTH}

# Which of the places in a window each scored one may draw on: itself and those before it.
_VISIBLE = (np.arange(CONTEXT) <= np.arange(STRIDE, CONTEXT)[:, None]).astype(np.float32)
# Sums of powers stay within the range of 32-bit floats if no exponent is larger or smaller than this.
_SAFE = 60


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts laid end to end; `bounds` are their first places and the end.

    Returns each window's first scored place and its text. A text's windows score every
    place once; what a window sees reaches STRIDE places further back.
    """
    number = -(-np.diff(bounds) // STRIDE)
    text = np.repeat(np.arange(len(number)), number)
    order = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    return bounds[text] + order * STRIDE, text


def powers(x: np.ndarray) -> np.ndarray:
    """exp(x), in place; where that could leave the range of floats, each row has a factor of its own."""
    if max(x.max(), -x.min()) > _SAFE:
        x -= x.max(axis=-1, keepdims=True)
    return np.exp(x, out=x)


def total(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays; for short rows a product is several times faster than sum()."""
    return x @ np.ones((x.shape[-1], 1), dtype=x.dtype)


def turned(x: np.ndarray) -> np.ndarray:
    """The last two axes exchanged, laid out anew: products of small matrices are faster so."""
    return np.ascontiguousarray(x.swapaxes(-1, -2))


def attention(queries: np.ndarray, keys: np.ndarray, opening: np.ndarray) -> np.ndarray:
    """How much every scored place draws on each that its window sees, up to a factor for each scored place.

    `opening` are the windows that begin a text, so that nothing stands in their first STRIDE places.
    """
    weight = queries @ turned(keys)
    if max(weight.max(), -weight.min()) > _SAFE:
        weight -= (1 - _VISIBLE) * np.float32(1e9)
        weight[opening, :, :STRIDE] = -1e9
    weight = powers(weight)
    weight *= _VISIBLE
    weight[opening, :, :STRIDE] = 0
    return weight


def slot_of(pairs: np.ndarray) -> np.ndarray:
    """The slot of each pair, from 0; a pair is its first id times VOCABULARY plus its second."""
    return pairs.astype(np.uint32) * np.uint32(SLOT_FACTOR) >> np.uint32(32 - SLOT_BITS)


@dataclass
class CausalModel:
    """Parameters by name; the mixture's distributions as one row per subword; pairs by slot.

    A pair's chance is its own share, if its slot holds it, and what `rest` leaves to the
    distribution after its first subword's class; `unit` is one observation's share.
    """

    weights: dict[str, np.ndarray]
    outputs: np.ndarray
    pairs: np.ndarray
    shares: np.ndarray
    rest: np.ndarray
    unit: np.ndarray
    of: np.ndarray
    tables: dict[str, np.ndarray] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tables": {}}

    def _table(self, name: str, make: Callable[[], np.ndarray]) -> np.ndarray:
        """What `make` returns, computed once. Values that are looked up together lie side by side."""
        if name not in self.tables:
            self.tables[name] = make()
        return self.tables[name]

    def _projected(self, *names: str) -> tuple[np.ndarray, np.ndarray]:
        """Every subword's and every place's share of some projections; without a name, of none."""
        matrix = np.hstack([self.weights[name] if name else np.eye(WIDTH, dtype=np.float32) for name in names])
        return self._table(" ".join(names), lambda: self.weights["embed"] @ matrix), self.weights["place"] @ matrix

    def chances(self, before: np.ndarray, after: np.ndarray, known: bool = False) -> np.ndarray:
        """The chance of `after` in each distribution of the mixture.

        `known` leaves one observation of each pair out, for texts that were counted themselves.
        """
        chance = self.outputs.take(after, axis=0)
        pairs = (before * VOCABULARY + after).astype(np.uint32)
        slots = slot_of(pairs).astype(np.int64)
        backing = self.outputs.ravel().take(after * MIXTURE + self.of.take(before))
        held = self._table("slots", lambda: np.stack((self.pairs, self.shares.view(np.uint32)), axis=1)).take(slots, axis=0)
        share, rest = held[..., 1].view(np.float32) * (held[..., 0] == pairs), self.rest.take(before)
        if known:
            unit = self.unit.take(before)
            share, rest = np.maximum(share - unit, 0), rest + unit
        chance[..., -1] = rest * backing + share
        return chance

    def log_probabilities(self, ids: np.ndarray, bounds: np.ndarray, batch: int = 128) -> np.ndarray:
        """Log probability of each id after those before it in its text, closing BOUNDARY included.

        `ids` holds texts end to end, each opened by BOUNDARY; `bounds` are their places.
        """
        after = np.append(ids[1:], BOUNDARY)
        after[bounds[1:] - 1] = BOUNDARY
        first, text = windows(bounds)
        out = np.zeros(len(ids), dtype=np.float64)
        (drawn, drawn_place), (asking, asking_place) = self._projected("key", "value"), self._projected("query", "")
        for k in range(0, len(first), batch):
            scored = first[k:k + batch, None] + np.arange(STRIDE)
            seen = first[k:k + batch, None] + np.arange(-STRIDE, STRIDE)
            own = text[k:k + batch, None]
            inside = scored < bounds[own + 1]
            tokens = ids[np.clip(seen, 0, len(ids) - 1)]
            both = drawn.take(tokens, axis=0)
            both += drawn_place
            late = asking.take(tokens[:, STRIDE:], axis=0)
            late += asking_place[STRIDE:]
            weight = attention(late[..., :WIDTH], both[..., :WIDTH], np.flatnonzero(seen[:, 0] < bounds[own[:, 0]]))
            hidden = weight @ both[..., WIDTH:]
            hidden /= total(weight)
            hidden += late[..., WIDTH:]
            mixture = powers(hidden @ self.weights["gate"])
            chance = np.einsum("btc,btc->bt", mixture, self.chances(tokens[:, STRIDE:], after[np.minimum(scored, len(ids) - 1)]))
            chance /= total(mixture)[..., 0]
            out[scored[inside]] = np.log(chance[inside])
        return out


def observe(ids: np.ndarray, bounds: np.ndarray, rng: np.random.Generator, every: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """What texts teach: each pair of neighbouring ids, and the windows to train on (one in `every`).

    A window holds the CONTEXT ids that it sees and the one after them.
    """
    after = np.append(ids[1:], BOUNDARY)
    after[bounds[1:] - 1] = BOUNDARY
    first, text = windows(bounds)
    pick = np.flatnonzero(rng.random(len(first)) * every < 1)
    place = first[pick, None] + np.arange(-STRIDE, STRIDE + 1)
    begin, end = bounds[text[pick], None], bounds[text[pick] + 1, None]
    seen = np.where((place >= begin) & (place < end), ids[np.clip(place, 0, len(ids) - 1)], OUTSIDE)
    return ids * VOCABULARY + after, np.where(place == end, BOUNDARY, seen).astype(np.uint16)


def classes(pairs: np.ndarray, n: np.ndarray, seed: int = 1) -> np.ndarray:
    """Every subword's class: k-means on what follows it, hashed to 64 bins, from pairs seen `n` times."""
    before, after = np.divmod(pairs, VOCABULARY)
    follow = np.bincount(before * 64 + after * 40503 % 65537 % 64, weights=n, minlength=VOCABULARY * 64).reshape(-1, 64).astype(np.float32)
    total = follow.sum(axis=1)
    follow = np.sqrt((follow + follow.sum(axis=0) / max(total.sum(), 1) * 4) / (total[:, None] + 4))
    frequent = np.argsort(-total, kind="stable")[:512]
    centres = follow[np.random.default_rng(seed).choice(frequent, MIXTURE - 1, replace=False)]
    for _ in range(12):
        of = np.argmax(follow @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
        for c in range(MIXTURE - 1):
            if (mass := total[of == c]).sum():
                centres[c] = mass @ follow[of == c] / mass.sum()
    return of


def initial_model(of: np.ndarray, after_class: np.ndarray, after_id: np.ndarray, pairs: np.ndarray, n: np.ndarray,
                  seed: int = 1) -> CausalModel:
    """The model before its attention is trained.

    `after_class` counts each subword after each class of `of`, `after_id` all subwords after
    each one; `pairs`, at most one for each slot, were seen `n` times.
    """
    overall = (after_class.sum(axis=0) + 0.5) / (after_class.sum() + 0.5 * VOCABULARY)
    outputs = np.vstack(((after_class + 500 * overall) / (after_class.sum(axis=1, keepdims=True) + 500), overall)).T.astype(np.float32, order="C")
    before, slots = pairs // VOCABULARY, slot_of(pairs)
    held, shares = np.zeros(1 << SLOT_BITS, dtype=np.uint32), np.zeros(1 << SLOT_BITS, dtype=np.float32)
    held[slots], shares[slots] = pairs, n / (after_id[before] + BACKING)
    rest = 1 - np.bincount(before, weights=n, minlength=VOCABULARY) / (after_id + BACKING)

    rng = np.random.default_rng(seed)
    w = {name: rng.normal(0, 0.1, (rows, WIDTH)).astype(np.float32) for name, rows in PARAMETERS.items()}
    w["embed"][np.arange(VOCABULARY), of] += 2
    w["gate"] += np.eye(WIDTH, MIXTURE, dtype=np.float32)
    w["place"][:, -1] += 2      # the last distribution is the best one to begin with
    w["gate"][-1, -1] += 1
    return CausalModel(w, outputs, held, shares, rest.astype(np.float32), (1 / (after_id + BACKING)).astype(np.float32), of)


def _gradients(w: dict[str, np.ndarray], chances: np.ndarray, seen: np.ndarray, opening: np.ndarray,
               inside: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean loss over the scored ids `inside` their texts, for every parameter.

    `seen` holds rows of the parameter ``embed``, each of which it names at least once.
    """
    both = np.hstack((w["key"], w["value"]))
    x = w["embed"].take(seen, axis=0)
    x += w["place"]
    late = x[:, STRIDE:].copy()
    q, kv = late @ w["query"], x @ both
    k, v = kv[..., :WIDTH], kv[..., WIDTH:]
    a = attention(q, k, opening)
    every = total(a)
    found = a @ v
    found /= every
    h = late + found
    g = powers(h @ w["gate"])
    share = g * chances
    g /= total(g)
    share /= total(share)
    dz = g - share
    dz *= (inside / np.float32(inside.sum()))[..., None]
    dh = dz @ turned(w["gate"])
    # Dividing these few columns by the sums of `a` spares dividing all of `a`.
    part = dh / every
    # A last column, against ones, takes off what the mean of the values has.
    values = np.ones((len(v), WIDTH + 1, CONTEXT), dtype=np.float32)
    values[:, :WIDTH] = v.transpose(0, 2, 1)
    ds = np.concatenate((part, -total(part * found)), axis=-1) @ values
    ds *= a
    dq, dkv = ds @ k, np.empty_like(kv)
    np.matmul(ds.transpose(0, 2, 1), q, out=dkv[..., :WIDTH])
    np.matmul(a.transpose(0, 2, 1), part, out=dkv[..., WIDTH:])
    dx = dkv @ turned(both)
    dh += dq @ turned(w["query"])
    dx[:, STRIDE:] += dh

    def summed(one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return (one.transpose(0, 2, 1) @ two).sum(axis=0)

    order = np.argsort(seen.ravel(), kind="stable")
    first = np.cumsum(np.bincount(seen.ravel())[:-1])
    embed = np.add.reduceat(dx.reshape(-1, WIDTH).take(order, axis=0), np.append(0, first), axis=0)
    key, value = np.hsplit(summed(x, dkv), 2)
    return {"embed": embed, "place": dx.sum(axis=0), "query": summed(late, dq), "key": key, "value": value, "gate": summed(h, dz)}


def keep_freed_memory() -> None:
    """Let this process reuse the memory of large arrays, where it would return it to the system after each step.

    The C library's allocator does so once it has seen an array of this size freed. Nothing is written to it.
    """
    np.empty(31 << 20, dtype=np.uint8)


class _Rows:
    """A parameter under Adam, of which each step needs some rows.

    A row without a gradient still moves on, ever more slowly. It makes up for the steps it
    missed when it is next needed, so that a step costs no more than its own rows.
    """

    FADING = 0.9 / 0.99 ** 0.5

    def __init__(self, values: np.ndarray, rate: float, steps: int):
        self.values, self.rate, self.steps = values.copy(), rate, steps
        self.mean, self.square = np.zeros_like(values), np.zeros_like(values)
        self.last = np.zeros(len(values), dtype=np.int64)

    def pace(self, step: np.ndarray) -> np.ndarray:
        """How far a step goes, with what makes up for means that begin at zero."""
        fall = self.rate * np.maximum(1 - step / (self.steps + 1), 0.1)
        return (fall * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)).astype(np.float32)

    def upto(self, step: int, rows: np.ndarray) -> np.ndarray:
        """The values of `rows` after `step`."""
        last = self.last.take(rows)
        late = rows[(last < step) & (last > 0)]
        if not len(late):
            return self.values.take(rows, axis=0)
        last = self.last.take(late)
        missed = step - last
        # Most of the way lies in the first steps, so their pace stands for all.
        way = self.pace(last + np.minimum(missed, 16) // 2) * (self.FADING * (1 - self.FADING ** missed) / (1 - self.FADING)).astype(np.float32)
        mean, square = self.mean.take(late, axis=0), self.square.take(late, axis=0)
        self.values[late] = self.values.take(late, axis=0) - way[:, None] * mean / (np.sqrt(square) + np.float32(1e-9))
        self.mean[late] = mean * (0.9 ** missed).astype(np.float32)[:, None]
        self.square[late] = square * (0.99 ** missed).astype(np.float32)[:, None]
        self.last[late] = step
        return self.values.take(rows, axis=0)

    def move(self, step: int, rows: np.ndarray, slope: np.ndarray) -> None:
        """Take `step` on `rows`, which are up to the one before."""
        mean, square = self.mean.take(rows, axis=0), self.square.take(rows, axis=0)
        mean += np.float32(0.1) * (slope - mean)
        square += np.float32(0.01) * (slope * slope - square)
        self.mean[rows], self.square[rows], self.last[rows] = mean, square, step
        self.values[rows] = self.values.take(rows, axis=0) - self.pace(np.array(step)) * mean / (np.sqrt(square) + np.float32(1e-9))


def fit(model: CausalModel, chunks: Iterable[np.ndarray], steps: int, batch: int = 128, rate: float = 0.01, seed: int = 1) -> dict[str, np.ndarray]:
    """New parameters after training on chunks of windows from :func:`observe`.

    `steps` is about how many batches there are; the rate falls to a tenth over them.
    """
    rng, step = np.random.default_rng(seed), 0
    parameters = {name: _Rows(x, rate, steps) for name, x in model.weights.items()}
    every = {name: np.arange(len(x)) for name, x in model.weights.items()}
    number = np.zeros(VOCABULARY, dtype=np.uint16)
    for chunk in chunks:
        order = rng.permutation(len(chunk))
        for k in range(0, len(order), batch):
            window = chunk[order[k:k + batch]].astype(np.int64)
            inside = window[:, STRIDE + 1:] != OUTSIDE
            opening = np.flatnonzero(window[:, 0] == OUTSIDE)
            window[window == OUTSIDE] = BOUNDARY
            seen = window[:, :-1]
            own = np.flatnonzero(np.bincount(seen.ravel(), minlength=VOCABULARY))
            number[own] = np.arange(len(own))
            rows = every | {"embed": own}
            w = {name: one.upto(step, rows[name]) for name, one in parameters.items()}
            gradient = _gradients(w, model.chances(seen[:, STRIDE:], window[:, STRIDE + 1:], known=True), number[seen], opening, inside)
            step += 1
            for name, slope in gradient.items():
                parameters[name].move(step, rows[name], slope)
    return {name: one.upto(step, every[name]) for name, one in parameters.items()}
