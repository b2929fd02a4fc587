import json

import pytest
from pyspark.sql import functions as F

from relevo.operators import itemsets as IS
from relevo.operators import labeling as LB
from relevo.operators import relevance as RV
from relevo.operators import scores as S
from relevo.operators.posts import with_basket
from relevo.plans import jobs, posts, scores
from relevo.sinks import files, versions
from relevo.sources.catalog import read_catalog
from relevo.sources.lines import read_collection_folders
from relevo.sources.tables import read_table


def test_catalog_json(spark, tmp_path):
    # A made-up catalog in the configuration file's layout.
    doc = {"collections": [{"Id": "017", "name": "Plane crash ", "type": "binary", "FP": ["crash", "plane"]},
                           {"Id": "602", "name": "x", "type": "binary", "FP": []}]}
    path = tmp_path / "catalog.json"
    path.write_text(json.dumps(doc, indent=2))
    rows = read_catalog(spark, str(path)).collect()
    assert [(r["collection_id"], r["name"], r["pattern"]) for r in rows] == [
        ("017", "Plane crash ", ["crash", "plane"]), ("602", "x", [])]


def test_collection_folders(spark, tmp_path):
    (tmp_path / "z_017").mkdir()
    (tmp_path / "z_017" / "a.txt").write_text("017-1\tone two three\n017-2\tfour\n")
    rows = read_collection_folders(spark, str(tmp_path)).collect()
    assert sorted((r["path"], r["value"]) for r in rows) == [
        ("z_017/a.txt", "017-1\tone two three"), ("z_017/a.txt", "017-2\tfour")]


class Stop(Exception):
    """Stands for a job that is stopped from outside."""


@pytest.fixture
def stopping(monkeypatch):
    """Stop the job when it has put ``n`` finished outputs of ``kind`` in place."""
    def begin(kind, n):
        moved, move = [], files._move_if_new

        def stops(spark, source, target):
            if f"/{kind}/" in target:
                if len(moved) == n:
                    monkeypatch.setattr(files, "_move_if_new", move)
                    raise Stop
                moved.append(target)
            move(spark, source, target)
        monkeypatch.setattr(files, "_move_if_new", stops)
    return begin


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Made-up posts of three collections as text folders, with a catalog in the layout of the configuration file."""
    data = tmp_path_factory.mktemp("data")
    for cid, n in (("017", 60), ("602", 60), ("9", 3)):
        (data / f"z_{cid}").mkdir()
        words = ["storm", "river", "bridge", "street", "water", "night"]
        lines = [f"{cid}-{i}\t{'crash plane' if i % 3 == 0 else 'game'} {words[i % 6]} {words[i * 7 % 5]} @you" for i in range(n)]
        (data / f"z_{cid}" / "a.txt").write_text("\n".join([*lines, "no tab", ""]))
    entries = [("017", "Plane crash ", ["crash", "plane"]), ("602", "a/b #1", ["crash"]), ("9", "few", ["crash"]), ("5", "absent", ["x"])]
    path = data / "catalog.json"
    path.write_text(json.dumps({"collections": [{"Id": i, "name": n, "type": "binary", "FP": p} for i, n, p in entries]}))
    return str(data), read_catalog(spark, str(path))


def test_mining_stopped_and_started_again_writes_each_line_once(spark, small, tmp_path, stopping):
    data, catalog = small
    out = str(tmp_path)
    stopping("patterns", 1)
    with pytest.raises(Stop):
        jobs.run(spark, "FPM", "r1", catalog, data, out, stamp="20260101-000000")
    jobs.run(spark, "FPM", "r1", catalog, data, out, stamp="20260102-000000")
    folder = jobs.run(spark, "FPM", "r1", catalog, data, out)
    assert files.names(spark, folder) == [f"20260101-000000_{n}.txt" for n in ("017_Plane crash ", "602_a_b #1", "9_few")]
    baskets = with_basket(jobs.collection_posts(catalog, jobs.read_lines(spark, data)))
    expected = IS.rank(IS.mine(baskets)).select("collection_id", "rank", F.concat_ws(" ", "freq", "items")).collect()
    assert sorted(map(tuple, jobs.pattern_lines(jobs.open_run(spark, out, "r1")).collect())) == sorted(map(tuple, expected))
    reasons = spark.read.parquet(f"{out}/reports/run_id=r1/missing_collections").collect()
    assert [(r["collection_id"], r["reason"]) for r in reasons] == [("5", "no_data")]


def test_a_run_keeps_its_state_for_all_modes(spark, small, tmp_path, stopping):
    data, catalog = small
    out = str(tmp_path)
    jobs.run(spark, "FPM", "r2", catalog, data, out)
    stopping("training", 1)
    with pytest.raises(Stop):
        jobs.run(spark, "training", "r2", catalog, data, out)
    training = jobs.run(spark, "training", "r2", catalog, data, out)
    stopping("predictions", 1)
    with pytest.raises(Stop):
        jobs.run(spark, "predict", "r2", catalog, data, out)
    jobs.run(spark, "predict", "r2", catalog, data, out)

    run = jobs.open_run(spark, out, "r2")
    expected = LB.training_set(jobs.collection_posts(catalog, jobs.read_lines(spark, data)), catalog).select("id", "label")
    assert sorted(map(tuple, spark.read.parquet(training).select("id", "label").collect())) == sorted(map(tuple, expected.collect()))
    ledger = {(r["mode"], r["collection_id"]): (r["reason"], r["rows"]) for r in jobs.ledger(run, catalog).collect()}
    assert len(ledger) == 12
    assert [ledger["predict", c] for c in ("017", "602", "9", "5")] == [(None, 60), (None, 60), ("too_few", 0), ("no_data", 0)]
    assert ledger["training", "9"][0] is None and ledger["training", "5"] == ("no_data", 0) and ledger["FPM", "9"][1] > 0

    # the written values are those of the saved models, and other runs do not show
    models = RV.load(spark, run.folder("models"))
    posts = jobs.collection_posts(catalog, jobs.read_lines(spark, data)).select("collection_id", "id", "words")
    given = sorted((r["id"], r["probability"]) for r in RV.score(models, posts).collect())
    assert given == sorted((r["id"], r["probability"]) for r in S.parse_scores(jobs.score_lines(run)).collect())
    assert jobs.score_lines(jobs.open_run(spark, out, "other")).count() == 0


def test_publishing_again_changes_nothing(spark, sf0001, tmp_path):
    catalog = read_table(spark, sf0001, "collections")
    root = jobs.run(spark, "publish", "p1", catalog, sf0001, str(tmp_path))
    known = versions.versions(spark, root)
    jobs.run(spark, "publish", "p2", catalog, sf0001, str(tmp_path))
    assert versions.versions(spark, root) == known and len(known) == 4
    key = ["row_key", "relevance", "relevance_run"]
    assert sorted(map(tuple, versions.read(spark, root).select(key).collect()), key=str) == \
        sorted(map(tuple, scores.publish_relevance(spark, sf0001).select(key).collect()), key=str)


def test_posts_audit_and_histogram_jobs(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    catalog = read_table(spark, sf0001, "collections")
    for _ in range(2):
        root = jobs.run(spark, "posts", "r3", catalog, sf0001, out)
        assert spark.read.parquet(root).count() == posts.load_posts(spark, sf0001).count()
    assert spark.read.parquet(f"{out}/reports/run_id=r3/quarantine").count() == posts.line_rejects(spark, sf0001).count()
    one = catalog.where("collection_id = '728'")
    audit = jobs.run(spark, "audit", "r3", one, sf0001, out)
    for name in ("training_sample", "prediction_sample"):
        assert {r[0] for r in spark.read.parquet(f"{audit}/{name}").select("collection_id").distinct().collect()} == {"728"}
    table = jobs.run(spark, "histograms", "r3", catalog, sf0001, out)
    assert sorted(map(tuple, spark.read.parquet(table).collect())) == sorted(map(tuple, scores.score_histograms(spark, sf0001).collect()))
