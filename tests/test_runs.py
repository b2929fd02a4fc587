import pytest
from relevo.plans import runs as Q
from relevo.sources.lines import parse_records, read_collection_folders, scan_collections
from relevo.sources.tables import read_table


def test_the_relevant_subset_loads_as_collections(spark, sf0001, tmp_path):
    rows = Q.relevant_subset(spark, sf0001, str(tmp_path)).select("collection_id", "id", "raw_text").collect()
    loaded = parse_records(scan_collections(read_collection_folders(spark, str(tmp_path)), read_table(spark, sf0001, "collections")))
    assert rows and sorted(map(tuple, rows)) == sorted(map(tuple, loaded.collect()))


# Made-up reviewed posts (id, words, verdict); the second row of "a" has a word the first lacks.
REVIEWED = [("a", ["crash"], True), ("a", ["crash", "plane"], True), ("b", ["plane", "toy"], False), ("c", ["crash", "road"], True)]
