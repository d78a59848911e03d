"""Manifest and staging-folder planning jobs against reference SQL and hand-built rows."""

from __future__ import annotations

import pytest

from aetriage.plans import manifest_jobs as M
from aetriage.sources import manifest as mf
from tests.duckdb_check import assert_same


@pytest.mark.parametrize("job, sql", [
    (M.read_manifest, M.READ_MANIFEST_SQL),
    (M.select_partitions, M.SELECT_PARTITIONS_SQL),
    (M.select_manifest_partitions, M.SELECT_MANIFEST_PARTITIONS_SQL),
    (M.manifest_totals, M.MANIFEST_TOTALS_SQL),
    (M.pending_partitions, M.PENDING_PARTITIONS_SQL),
    (M.plan_pending_downloads, M.PLAN_PENDING_DOWNLOADS_SQL),
    (M.staged_size, M.STAGED_SIZE_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_matches_sql(spark, data_root, scale, job, sql):
    d = f"{data_root}/{scale}"
    assert_same(job(spark, d), d, sql)


def test_partition_selection_edges(spark):
    rows = [("https://example.org/2015q4/part-1.json.zip", "2015 Q4 (all)", "100"),
            ("https://example.org/2016q1/part-1.json.zip", "2016 Q1 (all)", "512"),
            ("https://example.org/2025q2/part-1.json.zip", "2025 Q2 (all)", None),
            ("https://example.org/other/part-1.json.zip", None, "7")]
    man = spark.createDataFrame(rows, "file string, display_name string, size_mb string")
    tot = mf.manifest_totals(mf.select_partitions(man)).collect()[0]
    assert (tot.partitions, tot.total_gb) == (2, 0.5)
    assert mf.select_partitions(man, []).count() == 0
    staged = spark.createDataFrame(
        [("file:/raw/2016q1/part-1.json",), ("file:/raw/2015q4/part-1.json",),
         ("file:/raw/2025q2/part-1.json.zip",)], "path string")
    states = {r.relative_path: r.state for r in mf.pending_partitions(man, staged).collect()}
    assert states == {"2016q1/part-1.json": "extracted", "2025q2/part-1.json": "archived"}
    todo = [r.relative_path for r in mf.plan_pending_downloads(man, staged).collect()]
    assert todo == ["2025q2/part-1.json"]


def test_selection_reports_its_size(spark, sf001, caplog):
    with caplog.at_level("INFO"):
        selected = M.select_manifest_partitions(spark, sf001).count()
    assert f"{selected} partitions selected" in caplog.text
