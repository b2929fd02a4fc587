import pytest

from relevo.operators import reviews as R


def test_auc_example(spark):
    df = spark.createDataFrame([("c", 0.9, True), ("c", 0.6, True), ("c", 0.6, False), ("c", 0.2, False)],
                               "collection_id string, probability double, verdict boolean")
    row = R.exact_auc(df).first()
    assert row["auc"] == pytest.approx(0.875)
