"""Find personal data: fixed formats, plus number-like strings that a learned model takes for them.

Generators of high recall propose spans, which may overlap. Gradient-boosted trees rate
each by its format and the word before it. They learn from the corpus itself: what the
fixed formats confirm is an example for, what they refuse an example against, with the
deciding mark (a leading plus) hidden, so numbers written without it are found too. The
threshold is the lowest one at which examples of held-out documents keep the wanted
precision.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveline.llm import text as tx
from sieveline.session import read_table

KINDS = ("email", "ip", "card", "phone", "number")
USER = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# a match that ends a run of digits can't start inside one
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
GROUPED = re.compile(r"(?<![A-Za-z0-9])\+?\(?[0-9]{1,4}\)?([\x20.-]\(?[0-9]{2,5}\)?){2,5}(?![A-Za-z0-9])")
PLAIN = re.compile(r"(?<![A-Za-z0-9])[0-9]{9,19}(?![A-Za-z0-9])")

TRAINING_DOCS = 5_000  # documents whose candidates the model learns from
TRAINING_ROWS = 50_000  # different examples among them that it learns from at most, each with its count
PRECISION = 0.98

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards: every second digit from the right counts double."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; each ``@`` is looked at once, so long texts take linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(USER))
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            yield "email", start, m.end()
        done = m.end() if m else at + 1
        at = text.find("@", done)


def fixed_spans(text: str) -> list[Span]:
    found = list(emails(text))
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that could be phone, card or account numbers; they may overlap."""
    return sorted({m.span() for pattern in (GROUPED, PLAIN, PHONE) for m in pattern.finditer(text)}) if DIGIT.search(text) else []


def apart_from(spans: list[tuple[int, int]], taken: list[Span]) -> list[tuple[int, int]]:
    """The spans that overlap none of ``taken``."""
    starts, ends = [], []  # taken spans by start, and how far they and all earlier ones reach
    for _, a, b in sorted(taken, key=lambda s: s[1]):
        starts.append(a)
        ends.append(max(b, ends[-1] if ends else 0))
    before = [(a, b, bisect_left(starts, b)) for a, b in spans]
    return [(a, b) for a, b, n in before if n == 0 or ends[n - 1] <= a]


def describe(text: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate, without a leading plus."""
    span = text[start:end].lstrip("+")
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    before = text[max(0, start - 20) : start].split()
    word = before[-1].strip(".,:=(").lower() if before else ""
    return [
        len(digits),
        len(groups),
        max(map(len, groups)),
        min(map(len, groups)),
        len(groups[0]),
        len(groups[-1]),
        span.count("("),
        span.count("-"),
        span.count("."),
        span.count(" "),
        float(13 <= len(digits) <= 19 and passes_luhn(digits)),
        len(set(digits)),
        zlib.crc32(word.encode()) % 64,
    ]


@dataclass
class BoostedTrees:
    """Small regression trees fitted one after another to what is left of the log loss."""

    rounds: int = 40
    depth: int = 3
    rate: float = 0.3
    trees: list = field(default_factory=list)
    threshold: float = 1.0

    def fit(self, x: np.ndarray, y: np.ndarray, count: np.ndarray) -> BoostedTrees:
        score = np.zeros(len(y))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(x, count * (y - p), count * p * (1 - p), self.depth)
            self.trees.append(tree)
            score += self.rate * self._follow(tree, x)
        return self

    def _grow(self, x: np.ndarray, grad: np.ndarray, curve: np.ndarray, depth: int):
        gain = lambda g, h: g**2 / (h + 1)
        best = (1e-3, None, None)
        for j in range(x.shape[1]) if depth and len(x) > 1 else ():
            values, at = np.unique(x[:, j], return_inverse=True)
            g, h = (np.cumsum(np.bincount(at, v))[:-1] for v in (grad, curve))
            if len(g):
                won = gain(g, h) + gain(grad.sum() - g, curve.sum() - h) - gain(grad.sum(), curve.sum())
                k = int(won.argmax())
                best = max(best, (float(won[k]), j, float(values[k])), key=lambda b: b[0])
        if best[1] is None:
            return float(grad.sum() / (curve.sum() + 1))
        low = x[:, best[1]] <= best[2]
        return (*best[1:], self._grow(x[low], grad[low], curve[low], depth - 1), self._grow(x[~low], grad[~low], curve[~low], depth - 1))

    def _follow(self, tree, x: np.ndarray) -> np.ndarray:
        if isinstance(tree, float):
            return np.full(len(x), tree)
        j, value, low, high = tree
        return np.where(x[:, j] <= value, self._follow(low, x), self._follow(high, x))

    def rate_rows(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.rate * sum(self._follow(t, x) for t in self.trees)))


def training_examples(docs: DataFrame, training_docs: int) -> DataFrame:
    """Candidates of at most ``training_docs`` documents, chosen by hash: x, y, held_out, count.

    Equal ones are counted together. A third of the texts is held out, with all its candidates.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in (value.as_py() for value in tx.text_column(batch)):
                known = {(a, b) for k, a, b in fixed_spans(text) if k in ("phone", "card")}
                found = candidates(text)
                if found:
                    held_out = zlib.crc32(text.encode()) % 3 == 0
                    x = pa.array([describe(text, a, b) for a, b in found], pa.list_(pa.float64()))
                    y = pa.array([int(span in known) for span in found])
                    yield pa.RecordBatch.from_arrays([x, y, pa.array([held_out] * len(found))], names=["x", "y", "held_out"])

    keyed = docs.select("text", F.xxhash64("doc_id", "text").alias("key"))
    chosen = keyed.select("key").distinct().orderBy("key").limit(training_docs)
    texts = keyed.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("text")
    found = texts.mapInArrow(examples, "x array<double>, y long, held_out boolean")
    return found.groupBy("x", "y", "held_out").agg(F.count("*").alias("count"))


def fit_candidates(docs: DataFrame, training_docs: int = TRAINING_DOCS, training_rows: int = TRAINING_ROWS) -> BoostedTrees | None:
    """Learn from a sample bounded in documents and in rows; None unless it holds both kinds of examples to learn from."""
    sample = training_examples(docs, training_docs).orderBy(F.xxhash64("x", "y", "held_out"), "x", "y", "held_out").limit(training_rows)
    rows = sample.collect()
    x, y = np.array([r["x"] for r in rows]), np.array([r["y"] for r in rows], float)
    test, count = np.array([r["held_out"] for r in rows], bool), np.array([r["count"] for r in rows], float)
    if len(set(y[~test])) < 2:
        return None
    model = BoostedTrees().fit(x[~test], y[~test], count[~test])
    if not test.any():
        return model
    rated, right, weight = model.rate_rows(x[test]), y[test], count[test]
    steps = [t for t in np.unique(np.floor(rated * 1000) / 1000) if t >= 0.5]
    model.threshold = min((t for t in steps if np.average(right[rated >= t], weights=weight[rated >= t]) >= PRECISION), default=1.0)
    return model


def digest_order(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the number of spans of each fixed kind, base_sha256, spans.

    A span is kind:start:end in code points, end exclusive. ``number`` marks what the
    model adds. Null texts count as empty, and repeated rows get equal results.
    """
    model = fit_candidates(docs)
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

    def added(text: str, base: list[Span]) -> list[Span]:
        fresh = apart_from(candidates(text), base) if model else []
        if not fresh:
            return []
        rated = model.rate_rows(np.array([describe(text, a, b) for a, b in fresh]))
        return [("number", a, b) for (a, b), p in zip(fresh, rated) if p >= model.threshold]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in (value.as_py() for value in tx.text_column(batch)):
                base = fixed_spans(text)
                counts = [sum(s[0] == k for s in base) for k in KINDS[:4]]
                rows.append([*counts, hashlib.sha256(digest_order(base).encode()).hexdigest(), digest_order(base + added(text, base))])
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2)]
                names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def personal_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where do documents hold e-mail and network addresses, card and phone numbers?"""
    return find_personal_data(read_table(spark, sf_dir, "documents"))
