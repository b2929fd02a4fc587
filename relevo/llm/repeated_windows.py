"""Runs of words that an earlier document has, found by rolling hashes of all word windows.

A word goes if it lies in a window of ``SIZE`` words that also starts in a document with a
smaller id.  Every window of every document has a Rabin-Karp hash, and Spark counts in which
documents each hash occurs:

1. Documents are dealt into chunks of about ``CHUNK_BYTES`` of text.  Chunks follow each
   other like the ids, so an earlier chunk has only smaller ids.
2. Each chunk sends the distinct hashes of its windows, sorted and packed, to buckets of the
   hash range.  A window that a third of all documents share is one entry for each chunk.
3. A bucket answers each chunk with one bit for each hash: whether an earlier chunk has it.
4. The chunk adds what its own documents repeat of each other.  Windows that overlap or touch
   merge into maximal runs of words, which are cut out.

Defined cases: words are compared unchanged; a null text has no words; a text shorter than a
window stays; repeats inside one document or between rows with equal ids stay; a row without
an id counts as later than all rows with one, and not as later than others without.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm import arrays, tables

SIZE = 13
CHUNK_BYTES = 4_000_000
BUCKET_BYTES = 12_000_000  # of text whose window hashes share a bucket

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_LAST_ID = (1 << 63) - 1
PACKED = "bucket int, chunk int, n int, hashes binary"
SEEN = "chunk int, bucket int, seen binary"


def window_hashes(words: np.ndarray, ranges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash and first word of every window that lies in one text."""
    count = max(len(words) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for k in range(size):
        hashes = hashes * _BASE + words[k:k + count]
    ends = np.repeat(ranges[1:], np.diff(ranges))[:count]
    first = np.flatnonzero(np.arange(count) + size <= ends)
    return arrays.mix(hashes[first]), first


def _in_order(table: pa.Table) -> pa.Table:
    """The documents of a chunk by id, those without one last."""
    return table.take(pc.sort_indices(table, [("doc_id", "ascending")])).combine_chunks()


def _all_windows(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every window of the texts, in order."""
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    for a, _, data, offsets in arrays.blocks(texts):
        starts, ends, ranges = arrays.word_bounds(data, offsets)
        found, first = window_hashes(arrays.span_hashes(data, starts, ends), ranges, size)
        hashes.append(found)
        owners.append((np.searchsorted(ranges, first, "right") - 1 + a).astype(np.int32))
    return np.concatenate(hashes), np.concatenate(owners)


def _slices(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's part of the sorted hashes starts, and the end."""
    width = (1 << 64) // buckets + 1
    return np.searchsorted(hashes, np.array([b * width for b in range(buckets)], np.uint64)).tolist() + [len(hashes)]


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted numbers as the bytes of their differences, like bytes together."""
    steps = np.diff(hashes, prepend=np.uint64(0))
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel(), dtype=np.uint64)


def _send(size: int, buckets: int):
    def sent(key: tuple, table: pa.Table) -> pa.Table:
        hashes = np.unique(_all_windows(table["text"], size)[0])
        cuts = _slices(hashes, buckets)
        parts = [(b, y - x, _pack(hashes[x:y])) for b, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x]
        return pa.table({"bucket": pa.array([p[0] for p in parts], pa.int32()), "chunk": pa.array([key[0].as_py()] * len(parts), pa.int32()),
                         "n": pa.array([p[1] for p in parts], pa.int32()), "hashes": pa.array([p[2] for p in parts], pa.binary())})
    return sent


def _answer(without_id: int):
    """``without_id`` and later chunks hold rows without an id; none of them is earlier than another."""
    def answered(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        chunks, sizes = table["chunk"].to_numpy(), table["n"].to_numpy()
        hashes = np.concatenate([_unpack(d.as_py(), n) for d, n in zip(table["hashes"], sizes)])
        place = np.repeat(np.minimum(chunks, without_id), sizes)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        new = np.concatenate(([True], hashes[1:] != hashes[:-1]))
        first = place[order[new]][np.cumsum(new) - 1]
        seen = np.zeros(len(order), bool)
        seen[order] = first < place[order]
        ends = np.cumsum(sizes)
        rows = [(int(c), np.packbits(seen[e - n:e]).tobytes()) for c, n, e in zip(chunks, sizes, ends) if seen[e - n:e].any()]
        return pa.table({"chunk": pa.array([r[0] for r in rows], pa.int32()), "bucket": pa.array([key[0].as_py()] * len(rows), pa.int32()),
                         "seen": pa.array([r[1] for r in rows], pa.binary())})
    return answered


def _repeated(hashes: np.ndarray, owners: np.ndarray, ids: np.ndarray, seen: pa.Table, buckets: int) -> np.ndarray:
    """Of each window: whether a document with a smaller id has it, in an earlier chunk or in this one."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    group = np.cumsum(new) - 1
    cuts, earlier = _slices(ordered[new], buckets), np.zeros(int(new.sum()), bool)
    for bucket, bits in zip(seen["bucket"].to_pylist(), seen["seen"]):
        x, y = cuts[bucket], cuts[bucket + 1]
        earlier[x:y] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=y - x)
    mine = ids[owners[order]]
    out = np.zeros(len(order), bool)
    out[order] = earlier[group] | (mine[new][group] < mine)
    return out


def kept_words(data: np.ndarray, offsets: np.ndarray, bounds: tuple[np.ndarray, ...], removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of texts of the words that are not removed, joined by one space."""
    starts, ends, ranges = bounds
    kept = np.flatnonzero(~removed)
    owner = np.searchsorted(ranges, kept, "right") - 1
    followed = np.concatenate((owner[1:] == owner[:-1], [False]))[:len(kept)]  # by another kept word of its text
    edge = np.zeros(len(data) + 2, np.int8)
    edge[starts[kept]] += 1
    edge[ends[kept] + followed] -= 1
    inside = np.cumsum(edge[:len(data)], dtype=np.int8) > 0
    sums = np.concatenate(([0], np.cumsum(inside)))
    return np.where(arrays.SEPARATOR[data], np.uint8(32), data)[inside], sums[offsets]


def _cut(size: int, buckets: int):
    def cut(key: tuple, documents: pa.Table, seen: pa.Table) -> Iterator[pa.RecordBatch]:
        documents = _in_order(documents)
        ids = documents["doc_id"].fill_null(_LAST_ID).to_numpy()
        repeated, at = _repeated(*_all_windows(documents["text"], size), ids, seen, buckets), 0
        for a, b, data, offsets in arrays.blocks(documents["text"]):
            bounds = arrays.word_bounds(data, offsets)
            ranges = bounds[2]
            inside = np.maximum(np.diff(ranges) - size + 1, 0)  # windows of each text
            first = np.repeat(ranges[:-1] - np.cumsum(inside) + inside, inside) + np.arange(inside.sum())
            first = first[repeated[at:at + len(first)]]
            at += int(inside.sum())
            edge = np.zeros(len(bounds[0]) + 1, np.int64)
            edge[first] += 1
            edge[first + size] -= 1
            removed = np.cumsum(edge)[:-1] > 0
            text, cuts = kept_words(data, offsets, bounds, removed)
            gone = np.concatenate(([0], np.cumsum(removed)))[ranges]
            yield pa.record_batch({
                "doc_id": documents["doc_id"].slice(a, b - a).combine_chunks(), "n_words": pa.array(np.diff(ranges), pa.int64()),
                "n_removed": pa.array(np.diff(gone), pa.int64()),
                "kept": pa.StringArray.from_buffers(b - a, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(text))})
    return cut


def _chunked(documents: DataFrame, size_bytes: int) -> tuple[DataFrame, int]:
    """doc_id, text and chunk, and the number of chunks of rows with an id; as many again hold those without."""
    wanted = size_bytes // CHUNK_BYTES + 1
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.col("doc_id").cast("double").alias("_id"))
    cuts = rows.approxQuantile("_id", [k / wanted for k in range(1, wanted)], 0.2 / wanted) if wanted > 1 else []
    splits = [float("-inf"), *sorted(set(cuts or [0.0])), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_id", outputCol="_at", handleInvalid="keep").transform(rows)
    chunks = len(splits) - 1
    chunk = F.when(F.col("doc_id").isNull(), chunks + F.pmod(F.xxhash64("text"), F.lit(wanted))).otherwise(F.col("_at"))
    return placed.select("doc_id", "text", chunk.cast("int").alias("chunk")), chunks


def remove_repeated_windows(documents: DataFrame, size: int = SIZE) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the remaining words) of every document."""
    size_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size_bytes // BUCKET_BYTES + 1
    chunked, chunks = _chunked(documents, size_bytes)
    by_chunk = chunked.groupBy("chunk")
    seen = (by_chunk.applyInArrow(_send(size, buckets), PACKED)
            .groupBy("bucket").applyInArrow(_answer(chunks), SEEN))
    return by_chunk.cogroup(seen.groupBy("chunk")).applyInArrow(
        lambda key, left, right: pa.Table.from_batches(_cut(size, buckets)(key, left, right), _KEPT), "doc_id long, n_words long, n_removed long, kept string")


_KEPT = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()})


def document_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the word windows that earlier documents have."""
    found = remove_repeated_windows(tables.read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
