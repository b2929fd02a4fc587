import pytest
from pyspark.sql import functions as F

from relevo.operators import scores as S
from relevo.plans import scores as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.read_predictions, Q.READ_PREDICTIONS_SQL),
    (Q.score_runs, Q.SCORE_RUNS_SQL),
    (Q.latest_scores, Q.LATEST_SCORES_SQL),
    (Q.probability_histogram, Q.PROBABILITY_HISTOGRAM_SQL),
    (Q.score_histograms, Q.SCORE_HISTOGRAMS_SQL),
    (Q.collection_precision, Q.COLLECTION_PRECISION_SQL),
    (Q.combine_scores, Q.COMBINE_SCORES_SQL),
    (Q.score_drift, Q.SCORE_DRIFT_SQL),
    (Q.unscored_posts, Q.UNSCORED_POSTS_SQL),
    (Q.publish_relevance, Q.PUBLISH_RELEVANCE_SQL),
    (Q.store_coverage, Q.STORE_COVERAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def _hist(spark, values):
    df = spark.createDataFrame([("c", float(v)) for v in values], "collection_id string, probability double")
    return [r["count"] for r in S.equal_bins(df, ["collection_id"]).orderBy("bin").collect()]


def test_histogram_cases(spark):
    assert _hist(spark, [0, 0.05, 0.25, 0.55, 0.95, 1]) == [2, 0, 1, 0, 0, 1, 0, 0, 0, 2]
    assert _hist(spark, [0.5, 0.5]) == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]


def test_file_name_without_a_run_time(spark):
    lines = spark.createDataFrame([("predictions/20161399-000000_7_x", "7-1\t0.5"), ("notes.txt", "a")], "path string, value string")
    assert {(r.run_stamp, r.run_time) for r in S.score_runs(lines).collect()} == {("20161399-000000", None), ("notes.txt", None)}


def test_publish_example_and_idempotence(spark):
    store = spark.createDataFrame(
        [("a", "c", "tweet", 0.1, "20260101-000000", None, None),
         ("b", "c", "tweet", 0.2, "20260101-000000", None, ["x"])],
        "row_key string, collection_id string, doc_kind string, relevance double, "
        "relevance_run string, updated_at timestamp, tags array<string>")
    new = spark.createDataFrame([("b", "20260102-000000", 0.9, "c"), ("c", "20260102-000000", 0.3, "c")],
                                "row_key string, run_stamp string, probability double, score_collection string")
    once = S.publish(store, new)
    got = {r["row_key"]: r["relevance"] for r in once.collect()}
    assert got == {"a": 0.1, "b": 0.9, "c": 0.3}
    twice = S.publish(once, new)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_quantiles_within_rank_bounds(spark, sf001):
    got = Q.approx_score_quantiles(spark, sf001).collect()
    values = {}
    for r in Q.latest_scores(spark, sf001).collect():
        values.setdefault(r["collection_id"], []).append(r["probability"])
    import math
    for r in got:
        vals = values[r["collection_id"]]
        n = len(vals)
        below = sum(v <= r["value"] for v in vals)
        assert math.floor((r["q"] - 0.01) * n) <= below <= math.ceil((r["q"] + 0.01) * n)
        assert r["value"] in vals
