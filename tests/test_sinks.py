"""Files and versioned tables after stops and restarts, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from relevo.sinks import files, versions

ROWS = [("run_017_Plane #1 ", "b", 2), ("run_017_Plane #1 ", "a", 1), ("run_9_été {x}", "only", 1)]


def test_text_files_are_whole_named_and_written_once(spark, tmp_path):
    folder = str(tmp_path / "out")
    files.write_text_files(spark.createDataFrame(ROWS, "file string, line string, at int").repartition(3), folder, ["at"])
    assert {p.name: p.read_text() for p in (tmp_path / "out").iterdir() if p.name[0] not in "_."} == {
        "run_017_Plane #1 ": "a\nb\n", "run_9_été {x}": "only\n"}
    # a second run with other lines changes no finished file
    files.write_text_files(spark.createDataFrame([(*ROWS[0][:1], "other", 1)], "file string, line string, at int"), folder, ["at"])
    read = files.read_text_files(spark, folder).orderBy("file", "place").collect()
    assert [(r.file, r.line) for r in read] == [("run_017_Plane #1 ", "a"), ("run_017_Plane #1 ", "b"), ("run_9_été {x}", "only")]


def test_a_stop_before_the_rename_leaves_nothing_behind_for_readers(spark, tmp_path, monkeypatch):
    folder, rows = str(tmp_path / "out"), spark.createDataFrame(ROWS, "file string, line string, at int")
    moved = []

    def stops(spark_, source, target, move=files._move_if_new):
        if moved:
            raise KeyboardInterrupt
        moved.append(target)
        move(spark_, source, target)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(files, "_move_if_new", stops)
        files.write_text_files(rows, folder, ["at"])
    assert len(files.names(spark, folder)) == 1
    files.write_text_files(rows, folder, ["at"])
    assert files.read_text_files(spark, folder).count() == 3


def test_missing_folders_are_empty(spark, tmp_path):
    assert files.names(spark, str(tmp_path / "none")) == []
    assert files.read_text_files(spark, str(tmp_path / "none")).count() == 0


def test_versions_build_on_each_other_and_stay_readable(spark, tmp_path):
    root = str(tmp_path / "table")
    versions.add(spark, root, None, lambda last: spark.range(2))
    versions.add(spark, root, "r1", lambda last: last.unionByName(spark.range(10, 12)))
    versions.add(spark, root, "r1", lambda last: spark.range(99))
    versions.add(spark, root, "r2", lambda last: last.where(F.col("id") > 0))
    assert [(v.number, v.run) for v in versions.versions(spark, root)] == [(0, None), (1, "r1"), (2, "r2")]
    assert [sorted(r.id for r in versions.read(spark, root, n).collect()) for n in (0, 1, None)] == [[0, 1], [0, 1, 10, 11], [1, 10, 11]]


def test_a_version_that_was_not_finished_is_written_again(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "table")
    versions.add(spark, root, None, lambda last: spark.range(2))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(files, "write_note_once", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        versions.add(spark, root, "r1", lambda last: last.unionByName(spark.range(5, 6)))
    assert versions.read(spark, root).count() == 2
    versions.add(spark, root, "r1", lambda last: last.unionByName(spark.range(5, 6)))
    assert versions.read(spark, root).count() == 3
