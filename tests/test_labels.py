import pytest

from relevo.plans import labels as Q
from relevo.plans import runs
from tests.oracle import assert_same, duck

CASES = [
    (Q.positive_examples, Q.POSITIVE_EXAMPLES_SQL),
    (Q.negative_candidates, Q.NEGATIVE_CANDIDATES_SQL),
    (Q.positive_fraction, Q.POSITIVE_FRACTION_SQL),
    (Q.sample_negatives, Q.SAMPLE_NEGATIVES_SQL),
    (Q.balanced_negatives, Q.BALANCED_NEGATIVES_SQL),
    (runs.label_collections, Q.LABEL_COLLECTIONS_SQL),
    (Q.scoring_input, Q.SCORING_INPUT_SQL),
    (Q.untrainable_collections, Q.UNTRAINABLE_COLLECTIONS_SQL),
    (Q.pattern_word_check, Q.PATTERN_WORD_CHECK_SQL),
    (Q.audit_sample, Q.AUDIT_SAMPLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_classes_are_disjoint_and_cover_posts(spark, sf001):
    pos = Q.positive_examples(spark, sf001).count()
    neg = Q.negative_candidates(spark, sf001).count()
    total = Q.positive_fraction(spark, sf001).groupBy().sum("posts").first()[0]
    assert pos + neg == total


def test_sample_does_not_depend_on_partitioning(spark, sf001):
    a = Q.sample_negatives(spark, sf001)
    b = a.repartition(13)
    key = ["collection_id", "id", "text"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))
