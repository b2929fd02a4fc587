import math
from pathlib import Path

from relevo.operators import sketches as SK


def _check_top(got, counts, sizes):
    for cid, terms in counts.items():
        n = sizes[cid]
        ranked = sorted(terms.items(), key=lambda kv: (-kv[1], kv[0]))
        kth = ranked[min(20, len(ranked)) - 1][1]
        mine = {r["term"]: r["est_posts"] for r in got if r["collection_id"] == cid}
        assert len(mine) == min(20, len(ranked))
        for term, est in mine.items():
            assert abs(est - terms[term]) <= 0.005 * n
            assert terms[term] >= kth - 0.01 * n
        for term, c in terms.items():
            if c > kth + 0.01 * n:
                assert term in mine


def test_sampled_itemsets_from_a_real_sample(spark):
    """With room for about 500 of 4,000 posts, estimates come from a sample and stay close."""
    posts = [("c", str(i), ["a", "b"] if i % 2 else ["a"]) for i in range(4000)]
    df = spark.createDataFrame(posts, "collection_id string, id string, basket array<string>")
    assert 300 < SK.bernoulli_sample(df, 500).count() < 700
    got = {tuple(r["items"]): r["est_support"]
           for r in SK.sampled_itemsets(df, epsilon=0.06, delta=0.05, candidates=1).collect()}
    assert got[("a",)] == 1 and abs(got[("b",)] - 0.5) < 0.12
