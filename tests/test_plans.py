"""The physical plans stay in the JVM and broadcast the catalog."""

import pytest

from relevo.plans import labels, posts, scores

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [posts.load_posts, posts.collection_summary,
                                   labels.training_set, labels.audit_sample,
                                   scores.publish_relevance])
def test_no_python_in_plan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_catalog_join_is_broadcast(spark, sf001):
    plan = _plan(labels.training_set(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_training_sets_read_the_lines_twice(spark, sf001):
    """Once for the share of positives of each collection, once for the rows of both classes."""
    assert _plan(labels.training_set(spark, sf001)).count("FileScan parquet [path") == 2


def test_scan_prunes_columns(spark, sf001):
    df = scores.store_coverage(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "tags" not in plan and "doc_kind" not in plan
