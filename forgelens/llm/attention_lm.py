"""A small causal self-attention language model over subword ids, in numpy.

Each token looks back over itself and the 16 to 31 tokens before it. Its next token is
predicted in two steps: first one of ``GROUPS`` groups of frequent tokens, or the
group of all others; then the token within the group. Tokens outside the frequent
groups share one embedding, and have fixed probabilities within theirs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPAN = 16                   # tokens scored by one window; it also sees the SPAN tokens before them
WIDTH = 48
GROUPS = 24
MEMBERS = 24                # tokens in each group
FREQUENT = GROUPS * MEMBERS
OTHER, END, NONE = FREQUENT, FREQUENT + 1, FREQUENT + 2  # rows of a rare token, of a text's start, of nothing
CAP = 40                    # no score or logit counts for more, so that its exponential stays finite
CHUNK = 256                 # windows handled at a time, so that their numbers stay in the processor's cache


@dataclass
class Model:
    """``row`` maps a token id to its row in the tables, ``other`` to its log probability among rare tokens."""
    row: np.ndarray
    other: np.ndarray
    tables: dict[str, np.ndarray]


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of inputs, targets and the text each row belongs to; texts are rows of tokens, and end with ``END``.

    Each row holds SPAN tokens; texts are filled up with ``NONE``.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    rows = -(-sizes // SPAN)
    starts = (np.cumsum(rows) - rows) * SPAN
    targets = np.full(rows.sum() * SPAN, NONE)
    inputs = targets.copy()
    places = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    joined = np.concatenate([x for t in texts for x in (t, [END])]).astype(np.int64)
    targets[places] = joined
    inputs[places[1:]] = joined[:-1]
    inputs[starts] = END
    return inputs.reshape(-1, SPAN), targets.reshape(-1, SPAN), np.repeat(np.arange(len(texts)), rows)


def _earlier(inputs: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each row behind the row before it, which is ``NONE`` at the start of a text."""
    before = np.full_like(inputs, NONE)
    same = np.flatnonzero(text[1:] == text[:-1]) + 1
    before[same] = inputs[same - 1]
    return np.concatenate([before, inputs], axis=1)


DISTANCE = SPAN + np.arange(SPAN)[:, None] - np.arange(2 * SPAN)[None, :]


def _shares(tables: dict[str, np.ndarray], scores: np.ndarray) -> np.ndarray:
    """How much each token of a window looks at each one it may see; changes ``scores``."""
    scores += np.where(DISTANCE >= 0, tables["distance"][np.maximum(DISTANCE, 0)], np.float32(-1e9))
    np.exp(np.minimum(scores, CAP, out=scores), out=scores)
    scores /= (scores @ np.ones(2 * SPAN, dtype=np.float32))[..., None]
    return scores


def _groups_of(targets: np.ndarray) -> np.ndarray:
    """The end of a text is a group of its own, behind that of rare tokens; so is nothing."""
    return np.where(targets < FREQUENT, targets // MEMBERS, targets - FREQUENT + GROUPS)


def _chances(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of the logits, which are capped in place, and their sum in each row."""
    powers = np.exp(np.minimum(logits, CAP, out=logits))
    return powers, powers @ np.ones(logits.shape[1], dtype=np.float32)


@dataclass
class _Guess:
    """What the model expects at each place, ordered by the group of the true token.

    ``order`` gives the places; the first ``ends[-1]`` of them have frequent tokens, and
    ``inner`` concerns only these.
    """
    order: np.ndarray
    ends: np.ndarray
    groups: np.ndarray
    state: np.ndarray
    outer: tuple[np.ndarray, np.ndarray]
    inner: tuple[np.ndarray, np.ndarray]
    log: np.ndarray


def _guess(tables: dict[str, np.ndarray], state: np.ndarray, targets: np.ndarray) -> _Guess:
    """Expectations where there is a target, with its log probability."""
    groups = _groups_of(targets).astype(np.uint8)
    order = np.argsort(groups, kind="stable")
    ends = np.searchsorted(groups[order], np.arange(GROUPS + 3))
    order = order[:ends[-1]]
    state, groups, within = state.take(order, 0), groups[order].astype(np.int64), targets[order] % MEMBERS
    logits = state @ tables["group"] + tables["group_bias"]
    outer = _chances(logits)
    log = logits[np.arange(len(order)), groups] - np.log(outer[1])
    frequent = ends[GROUPS]
    logits = np.empty((frequent, MEMBERS), dtype=np.float32)
    for g in range(GROUPS):
        part = slice(ends[g], ends[g + 1])
        np.matmul(state[part], tables["member"][g], out=logits[part])
    logits += tables["member_bias"].take(groups[:frequent], 0)
    inner = _chances(logits)
    log[:frequent] += logits[np.arange(frequent), within[:frequent]] - np.log(inner[1])
    return _Guess(order, ends, groups, state, outer, inner, log)


def log_probabilities(tables: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Natural log probability of each target; 0 where there is none."""
    seen, out = _earlier(inputs, text), np.zeros(targets.size)
    # Queries and keys depend on the token alone, so all their products fit in one table.
    scores = (tables["query"] @ tables["key"].T).ravel()
    for at in range(0, len(inputs), CHUNK):
        part = slice(at, at + CHUNK)
        own, before = inputs[part], seen[part]
        shares = _shares(tables, scores.take(own[:, :, None] * (NONE + 1) + before[:, None, :], mode="clip"))
        state = tables["token"].take(own, 0) + shares @ tables["value"].take(before, 0)
        found = _guess(tables, state.reshape(-1, WIDTH), targets[part].ravel())
        out[at * SPAN + found.order] = found.log
    return out


def _add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each value to its row of ``total``; rows may repeat."""
    rows, values = rows.ravel(), values.reshape(-1, values.shape[-1])
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    first = np.flatnonzero(np.diff(rows[order], prepend=-1))
    total[rows[order][first]] += np.add.reduceat(values[order], first)


def gradients(tables: dict[str, np.ndarray], inputs: np.ndarray, seen: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Slope of the mean log probability of the targets for every table."""
    slopes = {name: np.zeros_like(t) for name, t in tables.items()}
    v, pairs = tables["value"].take(seen, 0), inputs[:, :, None] * (NONE + 1) + seen[:, None, :]
    weights = _shares(tables, (tables["query"] @ tables["key"].T).ravel().take(pairs))
    state = tables["token"].take(inputs, 0) + weights @ v
    wanted = targets.ravel()
    found = _guess(tables, state.reshape(-1, WIDTH), wanted)
    count, ends = np.float32(max(1, len(found.order))), found.ends
    miss = found.outer[0] / -found.outer[1][:, None]
    miss[np.arange(len(miss)), found.groups] += 1
    miss /= count
    slopes["group"], slopes["group_bias"] = found.state.T @ miss, miss.sum(axis=0)
    push = miss @ tables["group"].T
    miss = found.inner[0] / -found.inner[1][:, None]
    miss[np.arange(len(miss)), wanted[found.order[:len(miss)]] % MEMBERS] += 1
    miss /= count
    for g in range(GROUPS):
        part = slice(ends[g], ends[g + 1])
        slopes["member"][g], slopes["member_bias"][g] = found.state[part].T @ miss[part], miss[part].sum(axis=0)
        push[part] += miss[part] @ tables["member"][g].T
    back = np.zeros((state.size // WIDTH, WIDTH), dtype=np.float32)
    back[found.order] = push
    back = back.reshape(state.shape)
    _add_rows(slopes["token"], inputs, back)
    _add_rows(slopes["value"], seen, weights.transpose(0, 2, 1) @ back)
    pull = back @ v.transpose(0, 2, 1)
    pull = weights * (pull - (pull * weights).sum(axis=2, keepdims=True))
    # As in the scores, queries and keys only matter by their products.
    products = np.bincount(pairs.ravel(), weights=pull.ravel(), minlength=(NONE + 1) ** 2).astype(pull.dtype).reshape(NONE + 1, -1)
    slopes["query"], slopes["key"] = products @ tables["key"], products.T @ tables["query"]
    past = DISTANCE >= 0
    slopes["distance"] += np.bincount(DISTANCE[past], weights=pull.sum(axis=0)[past], minlength=2 * SPAN).astype(np.float32)
    return slopes


def new_tables(rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {"token": (NONE + 1, WIDTH), "query": (NONE + 1, WIDTH), "key": (NONE + 1, WIDTH), "value": (NONE + 1, WIDTH),
              "distance": (2 * SPAN,), "group": (WIDTH, GROUPS + 2), "group_bias": (GROUPS + 2,),
              "member": (GROUPS, WIDTH, MEMBERS), "member_bias": (GROUPS, MEMBERS)}
    return {name: rng.normal(0, 0.0 if "bias" in name or name == "distance" else 0.15, shape).astype(np.float32)
            for name, shape in shapes.items()}


class Learner:
    """Improves a model's tables by Adam; the same texts in the same order give the same tables."""

    def __init__(self, tables: dict[str, np.ndarray], seed: int = 1):
        self.tables = {name: t.copy() for name, t in tables.items()}
        self.mean, self.square = ({name: np.zeros_like(t) for name, t in tables.items()} for _ in range(2))
        self.rng, self.steps = np.random.default_rng(seed), 0

    def step(self, inputs: np.ndarray, seen: np.ndarray, targets: np.ndarray, pace: float) -> None:
        self.steps += 1
        for name, slope in gradients(self.tables, inputs, seen, targets).items():
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            self.tables[name] += np.float32(pace) * (mean / (1 - 0.9 ** self.steps)) / (
                np.sqrt(square / (1 - 0.99 ** self.steps)) + np.float32(1e-6))

    def read(self, texts: list[np.ndarray], batch: int = 256, rate: float = 0.005) -> None:
        """Learn once from every window of the texts, which are rows of tokens, in random order."""
        inputs, targets, text = windows(texts)
        seen, order = _earlier(inputs, text), self.rng.permutation(len(inputs))
        for pick in np.array_split(order, -(-len(order) // batch)):
            self.step(inputs[pick], seen[pick], targets[pick], rate * min(1, (self.steps + 1) / 30) * len(pick) / batch)


def train(texts: list[np.ndarray], counts: np.ndarray, steps: int = 400, batch: int = 256, rate: float = 0.02, seed: int = 1) -> Model:
    """Fit a model to texts of token ids on random windows; ``counts`` tells how often each id occurs.

    The most frequent ids get embeddings of their own. Without any text all
    tokens stay equally likely.
    """
    row = np.full(len(counts), OTHER)
    row[np.argsort(-counts, kind="stable")[:FREQUENT]] = np.arange(FREQUENT)
    left = np.where(row == OTHER, counts + 0.5, 0.0)
    other = np.log(np.maximum(left, 0.5) / left.sum())
    learner = Learner(new_tables(np.random.default_rng(seed)), seed)
    if texts:
        inputs, targets, text = windows([row[t] for t in texts])
        seen = _earlier(inputs, text)
        for step in range(1, steps + 1):
            pick = learner.rng.integers(0, len(inputs), batch)
            learner.step(inputs[pick], seen[pick], targets[pick], rate * min(1, step / 30, 2 * (1 - step / (steps + 1))))
    return Model(row, other, learner.tables)


def score(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each text of token ids, its end included."""
    if not texts:
        return np.zeros(0)
    inputs, targets, text = windows([model.row[t] for t in texts])
    found = log_probabilities(model.tables, inputs, targets, text)
    totals = np.bincount(np.repeat(text, SPAN), weights=found, minlength=len(texts))
    ids = np.concatenate([np.empty(0, dtype=np.int64), *texts]).astype(np.int64)
    rare = np.where(model.row[ids] == OTHER, model.other[ids], 0.0)
    return totals + np.bincount(np.repeat(np.arange(len(texts)), [len(t) for t in texts]), weights=rare, minlength=len(texts))
