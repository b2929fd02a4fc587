"""Removal of repeated word windows against brute force, on small made-up documents."""

import random
import re

import pytest

from relevo.llm import repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, chunk string, bucket int"  # the last two clash with inner names


def plain(rows, size):
    first = {}
    words = [WORD.findall(r[1] or "") for r in rows]
    rank = [float("inf") if r[0] is None else r[0] for r in rows]
    for r, w in zip(rank, words):
        for i in range(len(w) - size + 1):
            window = tuple(w[i:i + size])
            first[window] = min(first.get(window, r), r)
    out = []
    for (doc_id, *_), r, w in zip(rows, rank, words):
        gone = {j for i in range(len(w) - size + 1) if first[tuple(w[i:i + size])] < r for j in range(i, i + size)}
        out.append((doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def made_up():
    rng = random.Random(3)
    prose = lambda n: [rng.choice(["stone", "élan", "of", "river", "the"]) + str(rng.randrange(60)) for _ in range(n)]
    shared = [prose(n) for n in (4, 5, 6, 30)]
    texts = [None, "", " \n\t", "one", "  a b c d e  ", "a b c d e", "\ta  b c\nd e f ", " ".join(["x"] * 40)]
    for _ in range(60):
        parts = [prose(rng.randrange(1, 20)), rng.choice(shared), prose(rng.randrange(0, 9)), rng.choice(shared)]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    rows = [(i * 7 % 97, t, "z", 0) for i, t in enumerate(texts)]
    return [*rows, rows[20], (rows[21][0], rows[22][1], "z", 0), (None, rows[23][1], "z", 0), (None, rows[23][1], "z", 0),
            (None, " ".join(prose(12)), "z", 0), (500, " ".join(prose(4000)) + " " + rows[30][1], "z", 0)]


@pytest.mark.parametrize("chunk_bytes", [4_000_000, 900])
def test_removes_the_same_words_as_brute_force(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(repeated_windows, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(repeated_windows, "BUCKET_BYTES", 2 * chunk_bytes)
    rows = made_up()
    found = repeated_windows.remove_repeated_windows(spark.createDataFrame(rows, SCHEMA).repartition(4), size=5)
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain(rows, 5), key=key)


def test_empty_tables_and_texts(spark):
    assert repeated_windows.remove_repeated_windows(spark.createDataFrame([], SCHEMA)).count() == 0
    only = spark.createDataFrame([(None, None, None, None)], SCHEMA)
    assert [tuple(r) for r in repeated_windows.remove_repeated_windows(only).collect()] == [(None, 0, 0, "")]
