"""Missing source files, long chains of links, and values that only their column tells apart."""

from __future__ import annotations

import pytest

from lakeward.operators.graph import connected_components
from lakeward.plans import jobs
from lakeward.sources.database import FolderSource


def test_missing_file_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderSource(spark, str(tmp_path)).read("apolice")


def test_long_chain_with_its_smallest_ids_at_both_ends(spark):
    chain = [1, *range(3, 151), 2]
    links = [(x, i + j) for i, x in enumerate(chain) for j in (0, 1)]
    found = connected_components(spark.createDataFrame(links, "id long, key long")).collect()
    assert {r["id"] for r in found} == set(chain)
    assert {r["component"] for r in found} == {1}


def test_fingerprint_sees_a_value_that_moves_to_the_next_column(spark):
    rows = spark.createDataFrame([(1, "x", None), (2, None, "x")], "id int, a string, b string")
    a, b = (r["h"] for r in jobs._fingerprints(rows, "id").orderBy("id").collect())
    same = jobs._fingerprints(spark.createDataFrame([(1, None, "x")], rows.schema), "id").first()["h"]
    assert a != same
    assert a != b
