"""Personal data in texts: fixed patterns plus a semi-Markov random field.

E-mail addresses, IP addresses, card and phone numbers that match their fixed
pattern are always found. Around digits and at signs, a semi-Markov conditional
random field scores whole candidate spans (digit count, separators, checksum,
neighbours) and dynamic programming over spans of bounded length picks the best
boundaries and kinds together; spans it adds never touch a pattern's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:bigint,end:bigint,fixed:boolean>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't start inside a digit run: it would have matched from the run's start.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Where the random field looks: runs with seven digits or more, and words with an at sign.
NUMBERS = re.compile(r"[+(]*[0-9](?:[ ().+-]{0,3}[0-9]){6,}")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|[\W_]")
MAX_TOKENS = 16  # longest span the random field considers
CONTEXT = 12     # characters on either side of a region that features may see


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Left-most, non-overlapping; walks from each at sign, so long runs stay linear."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            yield start, m.end()
            free = m.end()
        at = text.find("@", max(at + 1, free))


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every pattern match that passes its check, by start, then kind."""
    found = [(s, KINDS.index("email"), e) for s, e in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), KINDS.index("ip"), m.end()))
    for m in CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((m.start(), KINDS.index("card"), m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), KINDS.index("phone"), m.end()))
    return [(s, e, KINDS[k]) for s, k, e in sorted(found)]


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches of text that may hold personal data, in order."""
    found = [m.span() for m in NUMBERS.finditer(text)]
    at = text.find("@")
    while at >= 0:
        start, end = at, at + 1
        while start and at - start < 64 and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and end - at < 255 and not text[end].isspace():
            end += 1
        found.append((start, end))
        at = text.find("@", end)
    return sorted(found)


class Lattice:
    """Candidate spans of one region with a feature row each."""

    def __init__(self, text: str, start: int, end: int):
        tokens = [m.span() for m in TOKEN.finditer(text, start, end)]
        self.ends = [0, *(e for _, e in tokens)]
        self.starts = [s for s, _ in tokens]
        digits = [0, *accumulate(len(_digits(text[s:e])) for s, e in tokens)]
        before = text[max(0, start - CONTEXT):start].lower()
        named = bool(re.search(r"tel|phone|call|mobile|fon|fax", before)), bool(re.search(r"card|visa|konto", before))
        rows, self.spans = [], []
        for i, (s, _) in enumerate(tokens):
            if text[s] not in "+(" and not text[s].isalnum() or s and text[s - 1].isalnum():
                continue  # personal data never starts or ends inside a word
            for j in range(i + 1, min(len(tokens), i + MAX_TOKENS) + 1):
                e = tokens[j - 1][1]
                if not text[e - 1].isalnum() or e < len(text) and text[e].isalnum():
                    continue
                part, n = text[s:e], digits[j] - digits[i]
                octets = part.split(".")
                rows.append((
                    1, n < 7, 7 <= n < 10, 10 <= n <= 13, 14 <= n <= 19, n > 19, part[0] == "+", part[0] == "(",
                    "@" in part, part.count("@") == 1 and "." in part[part.find("@"):],
                    len(octets) == 4 and all(o.isdigit() and len(o) < 4 and int(o) < 256 for o in octets),
                    14 <= n <= 19 and luhn(_digits(part)), any(c.isalpha() for c in part), " " in part,
                    s > 0 and text[s - 1] in "+.-_%=\"/", e < len(text) and text[e] in "-_%=\"/",
                    i == 0, j == len(tokens), *named))
                self.spans.append((i, j))
        self.features = np.array(rows, dtype=float).reshape(len(rows), FEATURES)
        self.size = len(tokens)

    def forward(self, scores: np.ndarray) -> np.ndarray:
        """Log sums over all segmentations up to each token; tokens outside spans score 0."""
        alpha = np.zeros(self.size + 1)
        by_end: dict[int, list] = {}
        for (i, j), row in zip(self.spans, scores, strict=True):
            by_end.setdefault(j, []).append((i, row))
        for j in range(1, self.size + 1):
            terms = [alpha[j - 1], *(alpha[i] + s for i, row in by_end.get(j, ()) for s in row)]
            top = max(terms)
            alpha[j] = top + np.log(np.exp(np.array(terms) - top).sum())
        return alpha

    def backward(self, scores: np.ndarray) -> np.ndarray:
        beta = np.zeros(self.size + 1)
        by_start: dict[int, list] = {}
        for (i, j), row in zip(self.spans, scores, strict=True):
            by_start.setdefault(i, []).append((j, row))
        for i in range(self.size - 1, -1, -1):
            terms = [beta[i + 1], *(beta[j] + s for j, row in by_start.get(i, ()) for s in row)]
            top = max(terms)
            beta[i] = top + np.log(np.exp(np.array(terms) - top).sum())
        return beta

    def best(self, weights: np.ndarray) -> list[tuple[int, int, str]]:
        """The segmentation with the highest score, as text offsets and kinds."""
        scores = self.features @ weights.T
        kinds = scores.argmax(axis=1) if len(scores) else []
        by_end: dict[int, list] = {}
        for (i, j), k, row in zip(self.spans, kinds, scores, strict=True):
            by_end.setdefault(j, []).append((i, int(k), row[k]))
        value, back = [0.0], [None]
        for j in range(1, self.size + 1):
            top, how = value[j - 1], None
            for i, k, s in by_end.get(j, ()):
                if value[i] + s > top:
                    top, how = value[i] + s, (i, k)
            value.append(top)
            back.append(how)
        found, j = [], self.size
        while j > 0:
            if back[j] is None:
                j -= 1
            else:
                i, k = back[j]
                found.append((self.starts[i], self.ends[j], KINDS[k]))
                j = i
        return found[::-1]


FEATURES = 20


def train(examples: list[str], steps: int = 40, rate: float = 0.5, decay: float = 0.01) -> np.ndarray:
    """Fit span weights by gradient ascent on the conditional log-likelihood.

    Each example is a short stretch of text; the fixed patterns label it.
    """
    lattices = []
    for text in examples:
        gold = {(s, e): KINDS.index(k) for s, e, k in fixed_spans(text)}
        for start, end in regions(text):
            lattice = Lattice(text, start, end)
            marks, free = np.zeros((len(lattice.spans), len(KINDS))), 0
            for row, (i, j) in enumerate(lattice.spans):
                kind = gold.get((lattice.starts[i], lattice.ends[j]))
                if kind is not None and i >= free:
                    marks[row, kind], free = 1, j
            if lattice.spans:
                lattices.append((lattice, marks))
    weights = np.zeros((len(KINDS), FEATURES))
    weights[:, 0] = -2.0
    for _ in range(steps if lattices else 0):
        slope = np.zeros_like(weights)
        for lattice, marks in lattices:
            scores = lattice.features @ weights.T
            alpha, beta = lattice.forward(scores), lattice.backward(scores)
            i, j = np.array(lattice.spans).T
            likely = np.exp(alpha[i][:, None] + scores + beta[j][:, None] - alpha[-1])
            slope += (marks - likely).T @ lattice.features
        weights += rate * (slope / len(lattices) - decay * weights)
    return weights


def fit_span_weights(df: DataFrame, text: str = "text", max_examples: int = 300) -> np.ndarray:
    """Learn the random field's weights from at most ``max_examples`` stretches of the texts.

    The stretches are the first by hash of their content, so the choice is the
    same on every run. A table without any leaves the fixed patterns alone.
    """
    @F.pandas_udf("array<string>")
    def stretches(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [t[max(0, s - CONTEXT):e + CONTEXT] for s, e in regions(t or "") if e - s < 200],
                         na_action=None)

    near = df.where(F.col(text).rlike("[0-9@]")).select(F.explode(stretches(text)).alias("near")).distinct()
    return train([r["near"] for r in near.orderBy(F.xxhash64("near"), "near").limit(max_examples).collect()])


def find(text: str | None, weights: np.ndarray) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, fixed)`` of all spans by start, then kind as in ``KINDS``."""
    if not text:
        return []
    spans = fixed_spans(text)
    taken: list[tuple[int, int]] = []  # stretches that the patterns cover, in order and apart
    for s, e in sorted((s, e) for s, e, _ in spans):
        if taken and s < taken[-1][1]:
            taken[-1] = taken[-1][0], max(e, taken[-1][1])
        else:
            taken.append((s, e))
    found = [(s, KINDS.index(k), e, True) for s, e, k in spans]
    if weights.any():
        at = 0
        for start, end in regions(text):
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at < len(taken) and taken[at][0] <= start and taken[at][1] >= end:
                continue  # a fixed span covers the region
            for s, e, k in Lattice(text, start, end).best(weights):
                while at < len(taken) and taken[at][1] <= s:
                    at += 1
                if at == len(taken) or taken[at][0] >= e:
                    found.append((s, KINDS.index(k), e, False))
    return [(KINDS[k], s, e, fixed) for s, k, e, fixed in sorted(set(found))]


def personal_data_in(weights: np.ndarray, text: Column | str = "text") -> Column:
    """An array column with the spans of personal data in each whole text.

    Offsets count code points, ends are exclusive, ``fixed`` tells pattern
    matches from spans that only the random field found. NULL and empty texts
    have no spans. Equal texts have equal spans.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end", "fixed"), x, strict=True))
                                    for x in find(t if isinstance(t, str) else None, weights)], na_action=None)

    return spans(text)


def redacted(text: str, weights: np.ndarray) -> str:
    """The text with each stretch of personal data replaced by its kind in brackets."""
    parts, at = [], 0
    for kind, start, end, _ in find(text, weights):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_personal_data(weights: np.ndarray, text: Column | str = "text") -> Column:
    """Each text with its personal data replaced by ``[EMAIL]``, ``[PHONE]`` and so on; NULL stays NULL."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redacted(t, weights) if isinstance(t, str) else None, na_action=None)

    return redact(text)
