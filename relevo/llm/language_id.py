"""Language of a text: first its family, then the language within the family.

Letter trigrams of the whole text are hashed into a fixed number of buckets.  A
linear support vector machine for each family picks the family; within it,
one-versus-one machines vote between the closely related languages.

Training reads a seeded sample of about ``TRAINING_PER_LANGUAGE`` labelled
documents for each language.  The languages themselves are collected: their
number must fit the driver, the documents' need not.

Defined cases: a null text or one without a letter is ``und`` with score 0; if
no document has a label, every text is ``und``; repeated rows are predicted alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm import arrays, tables

TRAINING_PER_LANGUAGE = 400
BUCKETS = 4096
UNKNOWN = "und"

# Families of common ISO 639-1 codes; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("ar", "he", "mt"),
}


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


def _alphabet() -> np.ndarray:
    """A number for each byte: the same for both cases of a letter, 0 for what is no letter."""
    table = np.zeros(256, np.uint32)
    table[97:123] = table[65:91] = np.arange(1, 27)
    table[128:] = np.arange(27, 155)
    return table


_CODE = _alphabet()


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all trigrams around a letter, and the range of each text's trigrams."""
    if len(data):
        # capital Latin letters with accents (C3 80 to C3 9E) count as the small ones
        capital = np.concatenate(([False], data[:-1] == 0xC3)) & (data >= 0x80) & (data <= 0x9E)
        data = data + np.where(capital, 32, 0).astype(np.uint8)
    code = _CODE[data]
    before, after = np.zeros_like(code), np.zeros_like(code)
    before[1:], after[:-1] = code[:-1], code[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = 0, 0
    at = np.flatnonzero(code)
    key = (before[at] * 155 + code[at]) * 155 + after[at]
    return (key * np.uint32(2654435761)) >> np.uint32(32 - 12), np.searchsorted(at, offsets)


def _frequencies(buckets: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    sizes = np.diff(ranges)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(owner * BUCKETS + buckets, minlength=len(sizes) * BUCKETS).reshape(-1, BUCKETS)
    return (counts / np.maximum(sizes, 1)[:, None]).astype(np.float32)


def _machine(x: np.ndarray, positive: np.ndarray, steps: int = 80) -> tuple[np.ndarray, float]:
    """A linear SVM (squared hinge loss, both classes weighing the same) by gradient descent."""
    scale = 1 / max(float(np.sqrt((x ** 2).sum(1).mean())), 1e-9)
    x = x * scale
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    speed, speed_b = np.zeros_like(w), 0.0
    for _ in range(steps):
        slack = share * y * np.maximum(1 - y * (x @ w + b), 0)
        speed, speed_b = 0.9 * speed + slack @ x - 1e-4 * w, 0.9 * speed_b + slack.sum()
        w, b = w + 0.3 * speed, b + 0.3 * speed_b
    return w * scale, float(b)


@dataclass
class LanguageModel:
    """Weights of one machine a row: the families, then the pairs of related languages."""

    families: list[str]
    languages: dict[str, list[str]]
    pairs: dict[str, list[tuple[int, int, int]]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, buckets: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text; the score is the weakest logistic margin on its way."""
        sizes = np.maximum(np.diff(ranges), 1)
        margins = np.stack([np.diff(np.concatenate(([0.0], np.cumsum(w[buckets], dtype=float)))[ranges]) / sizes + b
                            for w, b in zip(self.weights, self.bias)])
        top = margins[:len(self.families)]
        chosen = top.argmax(0)
        sure = 1 / (1 + np.exp(-np.clip(top.max(0), -30, 30)))
        names = np.empty(len(sizes), object)
        for k, name in enumerate(self.families):
            rows = np.flatnonzero(chosen == k)
            votes = np.zeros((len(self.languages[name]), len(rows)))
            for machine, i, j in self.pairs[name]:
                part = 1 / (1 + np.exp(-np.clip(margins[machine, rows], -30, 30)))
                votes[i] += part
                votes[j] += 1 - part
            best = votes.argmax(0) if len(rows) else np.zeros(0, int)
            names[rows] = np.array(self.languages[name], object)[best]
            if len(self.languages[name]) > 1 and len(rows):
                sure[rows] = np.minimum(sure[rows], votes.max(0) / (len(votes) - 1))
        return names, sure


def train(x: np.ndarray, labels: np.ndarray) -> LanguageModel:
    """Fit all machines on trigram frequencies and language labels."""
    groups: dict[str, list[str]] = {}
    for language in sorted(set(labels)):
        groups.setdefault(family(language), []).append(language)
    names = sorted(groups)
    of = np.array([family(v) for v in labels], object)
    machines = [_machine(x, of == name) for name in names] if len(names) > 1 else [(np.zeros(BUCKETS, np.float32), 30.0)]
    pairs: dict[str, list[tuple[int, int, int]]] = {name: [] for name in names}
    for name in names:
        for (i, a), (j, b) in combinations(enumerate(groups[name]), 2):
            rows = (labels == a) | (labels == b)
            pairs[name].append((len(machines), i, j))
            machines.append(_machine(x[rows], labels[rows] == a))
    return LanguageModel(names, groups, pairs, np.stack([w for w, _ in machines]), np.array([b for _, b in machines]))


def fit_languages(documents: DataFrame, learn: Column) -> LanguageModel | None:
    """Train on a bounded sample of the documents that ``learn`` allows; None if none has a label."""
    known = documents.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.col("lang") != UNKNOWN))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, TRAINING_PER_LANGUAGE / n)])
    picked = known.where(tables.uniform(9, F.col("doc_id"), F.col("lang")) < share[F.col("lang")])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in arrays.blocks(batch.column("text"), 200_000):
                x = _frequencies(*trigrams(data, offsets))
                yield pa.record_batch({"lang": batch.column("lang").slice(a, b - a),
                                       "x": pa.array([row.tobytes() for row in x], pa.binary())})

    rows = picked.select("lang", "text").mapInArrow(frequencies, "lang string, x binary").toPandas()
    if not len(rows):
        return None
    return train(np.frombuffer(b"".join(rows.x), np.float32).reshape(-1, BUCKETS), rows.lang.to_numpy(object))


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score of every document; only the text is looked at."""
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for a, b, data, offsets in arrays.blocks(texts):
                buckets, ranges = trigrams(data, offsets)
                names, score = model.predict(buckets, ranges) if model else (np.full(b - a, UNKNOWN, object), np.zeros(b - a))
                plain = np.concatenate(([0], np.cumsum((data | 32) - 97 < 26)))[offsets]
                for k in np.flatnonzero(np.diff(plain) == 0):  # no letter of ASCII: look at each character
                    if not any(c.isalpha() for c in texts[a + int(k)].as_py() or ""):
                        names[k], score[k] = UNKNOWN, 0.0
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(a, b - a),
                                       "lang_pred": pa.array(names, pa.string()), "score": pa.array(score, pa.float64())})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predicted, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from training."""
    documents = tables.read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(documents, F.coalesce(~held_out, F.lit(False)))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
