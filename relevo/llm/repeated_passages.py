"""Passages that an earlier document has, found by sorting suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with
a smaller id.  Sorting every suffix of a corpus would move far more data than the corpus
has, so the suffixes are sampled without losing a match: of the ``GRAM``-byte runs in a
string the one with the smallest hash is its anchor, and equal strings have equal anchors.

1. Anchors that only one document has are dropped; the others are told to their documents.
2. What stands around the remaining anchors goes to the tasks that own the anchors.  There
   all strings are sorted deep-shallow: eight bytes at a time to a depth of ``SHALLOW`` bytes,
   and by blind tries where longer prefixes are shared.  Equal strings become neighbours, and
   the smallest id among them decides.
3. Each document gets its spans, which are cut out together.

What many documents share is merged in each task before it is sent, so a passage of a
third of the corpus does not gather in one place.

Defined cases: a null text is empty; texts shorter than ``LENGTH`` keep every byte; repeats
inside one document, or between rows with the same id, stay; a null id counts as the largest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm import arrays, tables

LENGTH = 50
GRAM = 20
SHALLOW = 16
CONTEXT_BLOCK = 6_000_000  # bytes of text whose contexts are merged and packed together
_STRINGS = LENGTH - GRAM + 1  # most strings in a row with the same anchor
_CONTEXT = _STRINGS - 1 + LENGTH

_ZSTD = pa.Codec("zstd", compression_level=6)
_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)
# The bytes around an anchor, after one byte that says how many strings start in them.
CONTEXT = np.dtype([("text", f"S{_CONTEXT + 1}"), ("owner", "i8"), ("key", "u8"), ("start", "u4")])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every anchor, and the first and last start of the strings that it stands for."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = arrays.window_hashes(data, GRAM)
    value, place, width = grams, np.arange(len(grams)), 1
    while width < _STRINGS:  # place of the smallest hash among the next 1, 2, 4, ... grams
        step = min(width, _STRINGS - width)
        later = value[step:] < value[:-step]
        value = np.where(later, value[step:], value[:-step])
        place = np.where(later, place[step:], place[:-step])
        width += step
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(place)]
    inside = np.flatnonzero(np.arange(len(place)) + LENGTH <= ends)
    place = place[inside]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(place)])) - 1
    last = last[:len(first)]
    return grams[place[first]], inside[first], inside[last]


def _squeeze(values: np.ndarray) -> bytes:
    """Compressed values.  Anchors (hash and document in one number) go in the order of their documents,
    so that equal bytes stand near each other."""
    data = (np.sort(_turned(values)) if values.dtype == np.uint64 and values.ndim == 1 else values).tobytes()
    return len(data).to_bytes(8, "big") + _ZSTD.compress(data, asbytes=True)


def _unsqueeze(data: bytes, kind: np.dtype | type) -> np.ndarray:
    return np.frombuffer(_ZSTD.decompress(data[8:], int.from_bytes(data[:8], "big"), asbytes=True), kind)


def _turned(anchors: np.ndarray) -> np.ndarray:
    """Hash and document, the halves of each number, in the other order."""
    return (anchors << _32) | (anchors >> _32)


def _packets(buckets: np.ndarray, values: np.ndarray, make=_squeeze) -> Iterator[tuple[int, bytes]]:
    """The values of each bucket as bytes."""
    order = np.argsort(buckets, kind="stable")
    buckets, values = buckets[order], values[order]
    cuts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1]))) if len(buckets) else []
    for a, b in zip(cuts, [*cuts[1:], len(buckets)]):
        yield int(buckets[a]), make(values[a:b])


def _batch(asked: list[tuple[int, bytes]], settled: list[tuple[int, bytes]]) -> pa.RecordBatch:
    rows = [*asked, *settled]
    return pa.record_batch({"bucket": pa.array([r[0] for r in rows], pa.int32()),
                            "settled": pa.array([False] * len(asked) + [True] * len(settled), pa.bool_()),
                            "data": pa.array([r[1] for r in rows], pa.binary())})


PACKET = "bucket int, settled boolean, data binary"


def _joined(table: pa.Table, settled: bool, kind: np.dtype | type) -> np.ndarray:
    """All values of the packets that are ``settled`` or not."""
    parts = [_unsqueeze(d.as_py(), kind) for s, d in zip(table["settled"].to_pylist(), table["data"]) if s == settled]
    return np.concatenate([np.zeros(0, kind), *parts])


def _to_documents(pairs: np.ndarray, groups: int) -> list[tuple[int, bytes]]:
    """Pairs (document, value), routed by document."""
    return list(_packets(((pairs[:, 0] >> _32) % np.uint64(groups)).astype(np.int64), pairs))


def _ask_anchors(buckets: int, groups: int):
    """Which anchors the documents have: hash and document in one number, routed by hash."""
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().astype(np.uint64)
            for a, b, data, offsets in arrays.blocks(batch.column("text")):
                hashes, first, _ = anchors(data, offsets)
                key = keys[a:b][np.searchsorted(offsets, first, "right") - 1]
                order = np.lexsort((key, hashes))
                hashes, key = hashes[order], key[order]
                new = np.ones(len(hashes), bool)
                new[1:] = hashes[1:] != hashes[:-1]
                group = np.cumsum(new) - 1
                lowest, highest = key[new], key[np.concatenate((new[1:], [True]))[:len(key)]]
                shared = (lowest != highest)[group]
                bucket, low = (hashes >> _32) % np.uint64(buckets), hashes & _LOW
                # one task knows already what is shared in it: two documents of each such anchor tell the others
                ask = ~shared | new | np.concatenate((new[1:], [True]))[:len(new)]
                known = np.stack((key << _32, (bucket << _32) | low), 1)[shared]
                yield _batch(list(_packets(bucket[ask].astype(np.int64), (low[ask] << _32) | key[ask])), _to_documents(known, groups))
    return asked


def _answer_anchors(groups: int):
    """Tell the documents which of their anchors another document has."""
    def answered(key: tuple, table: pa.Table) -> pa.Table:
        seen = np.unique(_turned(_joined(table, False, np.uint64)))
        hashes, documents = seen >> _32, seen & _LOW
        new = np.ones(len(seen), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        shared = (np.diff(np.concatenate((np.flatnonzero(new), [len(seen)]))) > 1)[np.cumsum(new) - 1] if len(seen) else new
        pairs = np.stack((documents << _32, (np.uint64(key[0].as_py()) << _32) | hashes), 1)[shared]
        known = _joined(table, True, np.uint64).reshape(-1, 2)
        return pa.Table.from_batches([_batch([], _to_documents(np.concatenate((pairs, known)), groups))])
    return answered


def _by_document(key: tuple, table: pa.Table) -> pa.Table:
    """One row for each document with all its pairs."""
    pairs = _joined(table, True, np.uint64).reshape(-1, 2)
    rows = list(_packets((pairs[:, 0] >> _32).astype(np.int64), pairs, np.ndarray.tobytes))
    return pa.table({"key": pa.array([r[0] for r in rows], pa.int64()), "found": pa.array([r[1] for r in rows], pa.binary())})


def _letters(contexts: np.ndarray) -> np.ndarray:
    """The texts of contexts as a matrix of bytes."""
    return np.ascontiguousarray(contexts["text"]).view(np.uint8).reshape(-1, _CONTEXT + 1)


def _spans(contexts: np.ndarray, first: np.ndarray | int, strings: np.ndarray) -> np.ndarray:
    """Pairs (document, span): the bytes of ``strings`` strings in a row from the ``first`` of a context."""
    start = contexts["start"].astype(np.uint64) + np.asarray(first).astype(np.uint64)
    return np.stack((contexts["key"], (start << _32) | (start + strings.astype(np.uint64) + np.uint64(LENGTH - 1))), 1)


def _merge(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by text and owner; where a new text starts in it; whether an earlier document has the same text."""
    _, text = np.unique(contexts["text"], return_inverse=True)
    order = np.lexsort((contexts["owner"], text))
    text, owner = text[order], contexts["owner"][order]
    new = np.ones(len(text), bool)
    new[1:] = text[1:] != text[:-1]
    return order, new, owner > owner[new][np.cumsum(new) - 1] if len(text) else new


def _send_contexts(buckets: int, groups: int):
    """The bytes around each shared anchor, routed by anchor."""
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("found").is_valid())
            keys = (batch.column("key").to_numpy().astype(np.uint64) << _32) | batch.column("rest").to_numpy().astype(np.uint64)
            owners, found = batch.column("owner").to_numpy(), batch.column("found")
            for a, b, data, offsets in arrays.blocks(batch.column("text"), CONTEXT_BLOCK):
                hashes, first, last = anchors(data, offsets)
                text = np.searchsorted(offsets, first, "right") - 1
                bucket = (hashes >> _32) % np.uint64(buckets)
                shared = [np.frombuffer(found[k].as_buffer(), np.uint64)[1::2] for k in range(a, b)]
                row = np.repeat(np.arange(b - a, dtype=np.uint64), [len(x) for x in shared])
                kept = np.isin(arrays.mix((bucket << _32 | hashes & _LOW) ^ arrays.mix(text.astype(np.uint64))),
                               arrays.mix(np.concatenate(shared) ^ arrays.mix(row)))
                bucket, first, last, text = bucket[kept], first[kept], last[kept], text[kept]
                contexts = np.zeros(len(first), CONTEXT)
                letters = np.zeros((len(first), _CONTEXT + 1), np.uint8)
                letters[:, 0] = last - first + 1
                padded = np.concatenate((data, np.zeros(_CONTEXT, np.uint8)))
                letters[:, 1:] = np.lib.stride_tricks.sliding_window_view(padded, _CONTEXT)[first]
                letters[:, 1:] *= np.arange(_CONTEXT) < (last + LENGTH - first)[:, None]
                contexts["text"] = letters.view(f"S{_CONTEXT + 1}").ravel()
                contexts["owner"], contexts["key"] = owners[a:b][text], keys[a:b][text]
                contexts["start"] = first - offsets[text]
                order, _, whole = _merge(contexts)  # what an earlier document of this task has needs no other task
                contexts, bucket = contexts[order], bucket[order].astype(np.int64)
                known = _spans(contexts[whole], 0, _letters(contexts[whole])[:, 0])
                # neighbours in this order share most of their bytes: compressed, they take a fraction of the space
                yield _batch(list(_packets(bucket[~whole], contexts[~whole])), _to_documents(known, groups))
    return sent


class BlindTrie:
    """Orders strings that share a long prefix by looking only at the bytes in which they differ.

    An inner node is [depth, children by byte], a leaf the number of its string.
    """

    def __init__(self) -> None:
        self.root: list | int | None = None
        self.strings: list[bytes] = []

    def add(self, string: bytes) -> int:
        """The number of the string; equal strings get the same."""
        node = self.root
        if node is None:
            self.root, self.strings = 0, [string]
            return 0
        while type(node) is list:  # blind: bytes between the branches are skipped
            node = node[1].get(string[node[0]], next(iter(node[1].values())))
        other = self.strings[node]
        if other == string:
            return node
        depth = next(k for k, (x, y) in enumerate(zip(other, string)) if x != y)
        self.strings.append(string)
        leaf, above, node = len(self.strings) - 1, None, self.root
        while type(node) is list and node[0] < depth:
            above, node = node, node[1][string[node[0]]]
        if type(node) is list and node[0] == depth:
            node[1][string[depth]] = leaf
            return leaf
        branch = [depth, {other[depth]: node, string[depth]: leaf}]
        if above is None:
            self.root = branch
        else:
            above[1][string[above[0]]] = branch
        return leaf

    def ordered(self) -> list[int]:
        """Numbers of all strings in ascending order."""
        found, left = [], [self.root]
        while left:
            node = left.pop()
            if type(node) is list:
                left += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                found.append(node)
        return found


def deep_shallow(strings: np.ndarray) -> np.ndarray:
    """Rank of each row of a byte matrix in lexicographic order; equal rows have equal ranks."""
    count, length = strings.shape
    order, group = np.arange(count), np.zeros(count, np.int64)
    for depth in range(0, SHALLOW, 8):  # all groups of equal beginnings are sorted at once by their next eight bytes
        character = np.ascontiguousarray(strings[:, depth:depth + 8]).view(">u8").ravel().astype(np.uint64)[order]
        turn = np.lexsort((character, group))
        order, character, group = order[turn], character[turn], group[turn]
        new = np.ones(count, bool)
        new[1:] = (character[1:] != character[:-1]) | (group[1:] != group[:-1])
        group = np.flatnonzero(new)[np.cumsum(new) - 1] if count else group
    rank = np.empty(count, np.int64)
    rank[order] = group
    starts = np.unique(group)
    sizes = np.diff(np.concatenate((starts, [count])))
    for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
        rows, trie = order[start:start + size], BlindTrie()
        text = strings[rows].tobytes()
        leaf = [trie.add(text[k:k + length]) for k in range(0, len(text), length)]
        if len(trie.strings) > 1:
            place = np.empty(len(trie.strings), np.int64)
            place[trie.ordered()] = np.arange(len(trie.strings))
            rank[rows] += place[leaf]
    return rank


def _sort_contexts(groups: int):
    """Which strings an earlier document has, for all anchors of a bucket."""
    def sorted_(key: tuple, table: pa.Table) -> pa.Table:
        contexts = _joined(table, False, CONTEXT)
        order, new, whole = _merge(contexts)
        contexts, text = contexts[order], np.cumsum(new) - 1
        pairs = [_joined(table, True, np.uint64).reshape(-1, 2), _spans(contexts[whole], 0, _letters(contexts[whole])[:, 0])]
        if len(contexts):
            letters, owner = _letters(contexts[new]), contexts["owner"][new]
            counts = letters[:, 0].astype(np.int64)
            begin = np.cumsum(counts) - counts
            source = np.repeat(np.arange(len(counts)), counts)
            offset = np.arange(counts.sum()) - begin[source]
            strings = np.lib.stride_tricks.sliding_window_view(letters, LENGTH, 1)[source, offset + 1]
            _, same = np.unique(deep_shallow(strings), return_inverse=True)
            lowest = np.full(same.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(lowest, same, owner[source])
            earlier = lowest[same] < owner[source]
            # runs of such strings in a text are spans of all its holders that have no earlier one for all of it
            edge = np.flatnonzero(earlier & ~(np.concatenate(([False], earlier[:-1])) & (offset > 0)))
            stop = np.flatnonzero(earlier & ~(np.concatenate((earlier[1:], [False])) & np.concatenate((offset[1:] > 0, [False]))))
            holders = np.flatnonzero(~whole)
            low, high = np.searchsorted(text[holders], source[edge]), np.searchsorted(text[holders], source[edge], "right")
            run = np.repeat(np.arange(len(edge)), high - low)
            at = holders[np.arange(len(run)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[run]]
            pairs.append(_spans(contexts[at], offset[edge][run], (stop - edge + 1)[run]))
        return pa.Table.from_batches([_batch([], _to_documents(np.concatenate(pairs), groups))])
    return sorted_


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the spans of every document."""
    for batch in batches:
        rows = []
        for text, found, rest in zip(batch.column("text"), batch.column("found"), batch.column("rest").to_pylist()):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            removed, runs, kept, at = 0, 0, [], 0
            if found.is_valid:
                pairs = np.frombuffer(found.as_buffer(), np.uint64).reshape(-1, 2)
                spans = np.unique(pairs[(pairs[:, 0] & _LOW) == rest, 1])
                start, end = (spans >> _32).astype(np.int64), np.maximum.accumulate((spans & _LOW).astype(np.int64))
                new = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1]))) if len(spans) else []
                for a, b in zip(new, [*new[1:], len(spans)]):
                    kept.append(data[at:start[a]])
                    at = int(end[b - 1])
                    removed, runs = removed + at - int(start[a]), runs + 1
            kept.append(data[at:])
            rows.append((len(data), removed, runs, b"".join(kept)))
        size, removed, runs, kept = zip(*rows) if rows else ([],) * 4
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                               "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every document."""
    # anchors go to a few buckets for each shuffle partition, so that tasks stay even; documents to one
    # group each, as every bucket sends a packet to every group
    groups = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * groups
    name = F.xxhash64("doc_id", "text")
    keyed = documents.select(
        F.col("doc_id").cast("long"), "text", F.shiftrightunsigned(name, 32).alias("key"), name.bitwiseAND(0xFFFFFFFF).alias("rest"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("owner"))

    def told(packets: DataFrame) -> DataFrame:
        return packets.groupBy("bucket").applyInArrow(_by_document, "key long, found binary")

    shared = told(keyed.select("key", "text").mapInArrow(_ask_anchors(buckets, groups), PACKET)
                  .groupBy("bucket").applyInArrow(_answer_anchors(groups), PACKET))
    spans = told(keyed.join(shared, "key", "left").mapInArrow(_send_contexts(buckets, groups), PACKET)
                 .groupBy("bucket").applyInArrow(_sort_contexts(groups), PACKET))
    return keyed.join(spans, "key", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages that earlier documents have."""
    found = remove_repeats(tables.read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
