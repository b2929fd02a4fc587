"""Document quality from the labels of its line sequence.

A linear-chain conditional random field reads a document line by line and marks
each line as content or boilerplate; the share of words in content lines decides
whether the document stays.  Simple counts (words, symbols, repeated lines and
word triples) reject documents that need no model.

The field is trained on documents with a quality label: the lines of a good
document count as content, those of a bad one as boilerplate.  Training reads at
most about ``TRAINING_DOCUMENTS`` labelled documents of each kind.

Defined cases: a null text is empty, an empty text fails the base rules, repeated
rows are judged alike, and without labels of both kinds only the base rules apply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm import arrays, tables

TRAINING_DOCUMENTS = 500
TRAINING_LINES = 48  # longest line sequence used in training; longer texts give several
BLOCK_BYTES = 500_000  # of text described at once; each byte takes about fifty in memory
MIN_WORDS = 50
MAX_REPEATED = 0.5
MIN_CONTENT_SHARE = 0.5

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
N_FEATURES = 9


def _kinds(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL = _kinds(SYMBOLS)
_UPPER = _kinds(bytes(range(65, 91)))
_LOWER = _kinds(bytes(range(97, 123)))
_SHOUT = _kinds(b"!?")
_DIGIT = _kinds(b"0123456789")


def _between(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many marked positions lie in each range."""
    sums = np.concatenate(([0], np.cumsum(mask)))
    return sums[ends] - sums[starts]


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each item: whether an equal one comes before it, and whether there is any other, in its text."""
    keys = arrays.mix(hashes + arrays.mix(owner.astype(np.uint64) + np.uint64(1)))
    _, first, which, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first[which] != np.arange(len(keys)), counts[which] > 1


def describe(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each text; the range of its lines; words and features of each line.

    Lines without a word are left out of the sequence.
    """
    n = len(offsets) - 1
    starts, ends, ranges = arrays.word_bounds(data, offsets)
    words = arrays.span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(n), np.diff(ranges))

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    texts_at = np.searchsorted(offsets, line_starts, "right")
    line_ends = np.concatenate((line_starts[1:], [len(data)])).astype(np.int64)[:len(line_starts)]
    at_break = (line_ends > line_starts) & (data[np.maximum(line_ends - 1, 0)] == 10) if len(data) else np.zeros(0, bool)
    line_ends = line_ends - at_break
    first_word, last_word = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = last_word > first_word
    line_starts, line_ends, first_word, last_word = (x[full] for x in (line_starts, line_ends, first_word, last_word))
    line_owner = texts_at[full] - 1
    dup_line, _ = _repeats(line_owner, arrays.span_hashes(data, line_starts, line_ends))

    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) > 2:
        triple = arrays.mix(arrays.mix(words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(3) + words[2:])
        inside = np.flatnonzero(owner[:-2] == owner[2:])
        _, again = _repeats(owner[inside], triple[inside])
        np.add.at(covered, inside[again], 1)
        np.add.at(covered, np.minimum(inside[again] + 3, len(words)), -1)
    repeated = np.cumsum(covered)[:-1] > 0

    points = (data & 0xC0) != 0x80
    counts = {
        "n_words": np.diff(ranges),
        "word_chars": _between(points & ~arrays.SEPARATOR[data], offsets[:-1], offsets[1:]),
        "n_symbols": _between(_SYMBOL[data], offsets[:-1], offsets[1:]),
        "n_dup_lines": np.bincount(line_owner[dup_line], minlength=n),
        "n_repeat_words": np.bincount(owner[repeated], minlength=n),
    }
    line_words = last_word - first_word
    size = np.maximum(line_ends - line_starts, 1)
    upper = _between(_UPPER[data], line_starts, line_ends)
    letters = np.maximum(upper + _between(_LOWER[data], line_starts, line_ends), 1)
    same = np.concatenate(([False], words[1:] == words[:-1])) if len(words) else np.zeros(0, bool)
    features = np.stack([
        np.ones(len(size)),
        np.minimum(np.log2(line_words + 1) / 6, 2),
        np.minimum(size / line_words / 12, 2),
        np.minimum(_between(_SYMBOL[data], line_starts, line_ends) / line_words, 2),
        np.minimum(_between(_SHOUT[data], line_starts, line_ends) / line_words, 2),
        upper / letters,
        _between(_DIGIT[data], line_starts, line_ends) / size,
        _between(same, first_word, last_word) / line_words,
        _between(repeated, first_word, last_word) / line_words,
    ], axis=1).astype(np.float32)
    return counts, np.searchsorted(line_owner, np.arange(n + 1)), line_words, features


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train_field(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, steps: int = 80,
                penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the line features for both labels, and of label pairs, by gradient ascent on the likelihood.

    ``features`` is sequences x lines x features, ``labels`` the true label (0 is
    boilerplate, 1 content) of each line, ``lengths`` how many lines are real.
    """
    n, longest, width = features.shape
    emit, move = np.zeros((width, 2)), np.zeros((2, 2))
    real = np.arange(longest) < lengths[:, None]
    truth = np.eye(2)[labels] * real[..., None]
    pairs = truth[:, :-1, :, None] * truth[:, 1:, None, :]
    weight = 1 / real.sum()
    moments = [np.zeros_like(emit), np.zeros_like(move), np.zeros_like(emit), np.zeros_like(move)]
    for step in range(1, steps + 1):
        scores = features @ emit
        forward, backward = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            forward[:, t] = _log_sum(forward[:, t - 1, :, None] + move, 1) + scores[:, t]
        for t in range(longest - 2, -1, -1):
            after = _log_sum(move + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], after, 0)
        total = _log_sum(forward[np.arange(n), lengths - 1], 1)[:, None, None]
        expected = np.exp(np.minimum(forward + backward - total, 0)) * real[..., None]
        joint = forward[:, :-1, :, None] + move + (scores + backward)[:, 1:, None, :] - total[..., None]
        joint = np.exp(np.minimum(joint, 0)) * real[:, 1:, None, None]
        gradients = (np.einsum("nlf,nlk->fk", features, truth - expected) * weight - penalty * emit,
                     (pairs - joint).sum((0, 1)) * weight - penalty * move)
        for k, (value, gradient) in enumerate(zip((emit, move), gradients)):
            moments[k] = 0.9 * moments[k] + 0.1 * gradient
            moments[k + 2] = 0.99 * moments[k + 2] + 0.01 * gradient ** 2
            value += 0.3 * (moments[k] / (1 - 0.9 ** step)) / (np.sqrt(moments[k + 2] / (1 - 0.99 ** step)) + 1e-8)
    return emit, move


def best_labels(features: np.ndarray, ranges: np.ndarray, emit: np.ndarray, move: np.ndarray) -> np.ndarray:
    """The most likely label sequence of every text (Viterbi), all texts a line at a time."""
    scores = features @ emit
    lengths = np.diff(ranges)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = ranges[:-1][order], lengths[order]
    came = np.zeros((len(scores), 2), np.int8)
    alive = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right") if len(lengths) else []
    best = np.zeros((len(lengths), 2))
    for t, k in enumerate(alive):
        rows = first[:k] + t
        if t:
            options = best[:k, :, None] + move
            came[rows] = options.argmax(1)
            best[:k] = options.max(1)
        best[:k] += scores[rows]
    labels = np.zeros(len(scores), np.int8)
    now = best.argmax(1)
    for t in range(len(alive) - 1, -1, -1):
        k = alive[t]
        rows = first[:k] + t
        labels[rows] = now[:k]
        now[:k] = came[rows, now[:k]]
    return labels


def _training_lines(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, ...] | None:
    """Line sequences of a bounded, seeded sample of labelled documents; None if a kind is missing."""
    known = (labels.where("doc_id is not null and quality in (0, 1)")
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    sizes = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("quality") == 1, TRAINING_DOCUMENTS / sizes[1]).otherwise(TRAINING_DOCUMENTS / sizes[0])
    sample = F.broadcast(known.where(tables.uniform(4, F.col("doc_id")) < share))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in arrays.blocks(batch.column("text"), BLOCK_BYTES):
                _, ranges, _, features = describe(data, offsets)
                cut = [features[x:min(x + TRAINING_LINES, e)] for s, e in zip(ranges, ranges[1:])
                       for x in range(s, e, TRAINING_LINES)]
                kinds = np.repeat(batch.column("quality").to_numpy()[a:b], -(-np.diff(ranges) // TRAINING_LINES))
                yield pa.record_batch({"quality": pa.array(kinds, pa.int32()),
                                       "features": pa.array([x.tobytes() for x in cut], pa.binary())})

    rows = (documents.select("doc_id", "text").join(sample, "doc_id")
            .select(F.col("quality").cast("int"), "text")
            .mapInArrow(lines, "quality int, features binary").toPandas())
    if rows.quality.nunique() < 2:
        return None
    rows = rows.groupby("quality").head(4 * TRAINING_DOCUMENTS)
    lengths = np.array([len(x) // (4 * N_FEATURES) for x in rows.features])
    features = np.zeros((len(rows), lengths.max(), N_FEATURES), np.float32)
    for k, x in enumerate(rows.features):
        features[k, :lengths[k]] = np.frombuffer(x, np.float32).reshape(-1, N_FEATURES)
    return features, np.repeat(rows.quality.to_numpy()[:, None], lengths.max(), 1), lengths


def _verdicts(column: pa.Array, field: tuple[np.ndarray, np.ndarray] | None) -> Iterator[tuple[int, int, dict[str, np.ndarray]]]:
    """First row, end row and all judged columns for blocks of texts."""
    for a, b, data, offsets in arrays.blocks(column, BLOCK_BYTES):
        counts, ranges, line_words, features = describe(data, offsets)
        content = best_labels(features, ranges, *field) if field else np.ones(len(features))
        share = _between(line_words * content, ranges[:-1], ranges[1:]) / np.maximum(counts["n_words"], 1)
        failed = (counts["n_words"] < MIN_WORDS) | (counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])
        yield a, b, {**{k: counts[k].astype(np.int64) for k in COUNTS}, "base_failed": failed,
                     "content_share": share.astype(float), "kept": ~failed & (share >= MIN_CONTENT_SHARE)}


def judge_lines(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the counts, base_failed, content_share and kept of every document."""
    sample = _training_lines(documents, labels)
    field = train_field(*sample) if sample else None

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, columns in _verdicts(batch.column("text"), field):
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(a, b - a), **{k: pa.array(v) for k, v in columns.items()}})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judged, "doc_id long, " + "".join(f"{k} long, " for k in COUNTS)
        + "base_failed boolean, content_share double, kept boolean")


def content_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns."""
    sample = _training_lines(documents, labels)
    field = train_field(*sample) if sample else None

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, columns in _verdicts(batch.column("text"), field):
                yield batch.slice(a, b - a).filter(pa.array(columns["kept"]))

    return documents.mapInArrow(kept, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document of the folder."""
    return judge_lines(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "labels"))
