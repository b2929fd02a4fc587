import pytest
from pyspark.sql import functions as F

from relevo.functions.text import ENGLISH_STOP_WORDS
from relevo.plans import posts as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.collection_catalog, Q.COLLECTION_CATALOG_SQL),
    (Q.scan_collections, Q.SCAN_COLLECTIONS_SQL),
    (Q.parse_records, Q.PARSE_RECORDS_SQL),
    (Q.line_rejects, Q.LINE_REJECTS_SQL),
    (Q.missing_collections, Q.MISSING_COLLECTIONS_SQL),
    (Q.misfiled_lines, Q.MISFILED_LINES_SQL),
    (Q.duplicate_posts, Q.DUPLICATE_POSTS_SQL),
    (Q.collection_summary, Q.COLLECTION_SUMMARY_SQL),
    (Q.clean_text, Q.CLEAN_TEXT_SQL),
    (Q.drop_short_terms, Q.DROP_SHORT_TERMS_SQL),
    (Q.tokenize, Q.TOKENIZE_SQL),
    (Q.remove_stop_words, Q.REMOVE_STOP_WORDS_SQL),
    (Q.unique_tokens, Q.UNIQUE_TOKENS_SQL),
    (Q.load_posts, Q.LOAD_POSTS_SQL),
    (Q.cleaning_loss, Q.CLEANING_LOSS_SQL),
    (Q.retweet_share, Q.RETWEET_SHARE_SQL),
    (Q.viral_texts, Q.VIRAL_TEXTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_stop_words_are_sparks_default():
    from pyspark.ml.feature import StopWordsRemover
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def _post(spark, line):
    from relevo.operators.posts import build_posts
    from relevo.sources.lines import parse_records
    df = spark.createDataFrame([("602", line)], "collection_id string, value string")
    return build_posts(parse_records(df)).collect()


@pytest.mark.parametrize("line,text", [
    ("602-1\tRT @news_desk: Plane crash in the #Alps http://t.co/x1", "desk Plane crash the Alps"),
    ("602-2\tDüsseldorf café don't &amp; 4U9525", "sseldorf caf don amp 4U9525"),
    ("602-3\tmail bob@example.com", "mail bob com"),
    ("602-4\tseehttp://a.b/c next www.site.org", "next www site org"),
    ("602-5\t@abchttp://t.co/xyz", "xyz"),
    ("602-6\ta an :) !!", ""),
    ("\t602-8\t_://abc\t", "abc"),
])
def test_cleaning_cases(spark, line, text):
    rows = _post(spark, line)
    assert len(rows) == 1 and rows[0]["text"] == text


@pytest.mark.parametrize("line", ["602-9", "602-10\t", "602-11\tone\ttwo", "", "   "])
def test_malformed_lines_are_dropped(spark, line):
    assert _post(spark, line) == []


def test_empty_text_gives_empty_lists(spark):
    rows = _post(spark, "602-6\ta an :) !!")
    assert rows[0]["words"] == [] and rows[0]["filtered"] == []
