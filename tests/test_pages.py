import html
import re

import pytest

from relevo.plans import pages as Q
from tests.oracle import assert_same, duck

WS = re.compile("[\t\n\x0b\x0c\r \x85\xa0  -     　]+")


def _plain_python_text(body, ctype):
    ctype = (ctype or "").lower()
    if ctype.startswith("text/html"):
        body = re.sub(r"(?s)<!--.*?-->", "", body)
        body = re.sub(r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", "", body)
        body = re.sub(r"(?s)<[^>]*>", " ", body)
        body = html.unescape(body)
    elif not ctype.startswith("text/plain"):
        return None
    return WS.sub(" ", body).strip(" ")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_page_text_matches_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = Q.web_pages(spark, data_dir).where("html IS NOT NULL").collect()
    expected = {r["page_id"]: _plain_python_text(r["html"], r["content_type"]) for r in rows}
    got = {r["page_id"]: r["text"] for r in Q.page_text(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("query,sql", [(Q.page_fetch_summary, Q.PAGE_FETCH_SUMMARY_SQL),
                                       (Q.latest_pages, Q.LATEST_PAGES_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_mine_pages_is_bounded_and_closed(spark, sf001):
    rows = Q.mine_pages(spark, sf001).collect()
    freq = {(r["collection_id"], tuple(r["items"])): r["freq"] for r in rows}
    assert all(1 <= len(k[1]) <= 3 for k in freq)
    for (cid, items), f in freq.items():
        assert f >= 2
        for i in range(len(items)):
            sub = items[:i] + items[i + 1:]
            if sub:
                assert freq[(cid, sub)] >= f


def test_classify_pages_scores_trainable_pages(spark, sf001):
    rows = Q.classify_pages(spark, sf001).collect()
    assert rows and all(0 <= r["probability"] <= 1 for r in rows)
    assert len({r["page_id"] for r in rows}) == len(rows)
