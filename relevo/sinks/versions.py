"""A table kept in versions, each built on the one before and readable for good.

A version is a folder of Parquet files and an entry in the list of versions.  The entry is a
small file that appears at once, after the folder is complete: readers see the old version or
the new one.  Every version names the run that made it, and a run makes one version only, so
that a job started again changes nothing.  Two writers at the same time are not supported.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from relevo.sinks import files


@dataclass(frozen=True)
class Version:
    number: int
    run: str | None
    folder: str


def versions(spark: SparkSession, root: str) -> list[Version]:
    """All versions of the table at ``root``, oldest first."""
    entries = [json.loads(files.read_note(spark, f"{root}/versions/{n}")) for n in files.names(spark, f"{root}/versions")]
    return sorted((Version(e["number"], e["run"], e["folder"]) for e in entries), key=lambda v: v.number)


def read(spark: SparkSession, root: str, number: int | None = None) -> DataFrame:
    """One version of the table, by default the last."""
    known = versions(spark, root)
    version = known[-1] if number is None else next(v for v in known if v.number == number)
    return spark.read.parquet(f"{root}/{version.folder}")


def add(spark: SparkSession, root: str, run: str | None, rows) -> Version:
    """The version that ``run`` made; if there is none, one of ``rows(last version)`` is written.

    ``rows`` takes the last version as a DataFrame (None for the first version) and returns the next.
    """
    known = versions(spark, root)
    for version in known:
        if version.run == run:
            return version
    number = known[-1].number + 1 if known else 0
    folder = f"data/{number}-{uuid.uuid4().hex}"
    rows(read(spark, root) if known else None).write.parquet(f"{root}/{folder}")
    entry = json.dumps({"number": number, "run": run, "folder": folder})
    written = json.loads(files.write_note_once(spark, f"{root}/versions/{number:08d}.json", entry))
    if written["folder"] != folder:
        raise RuntimeError(f"another writer made version {number} of {root}")
    return Version(number, run, folder)
