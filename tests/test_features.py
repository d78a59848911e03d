"""Feature operators against reference SQL over the loaded tables, and hand-built edge rows."""

from __future__ import annotations

import pytest
from aetriage.operators.reactions import REACTION_SUMMARY_SQL
from aetriage.plans import feature_jobs as jobs
from tests.duckdb_check import assert_same


@pytest.mark.parametrize("job, sql", [
    (jobs.reaction_summary, REACTION_SUMMARY_SQL),
])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_feature_matrix_written(spark, sf001, scratch):
    summaries = {}
    df = jobs.build_feature_matrix(spark, sf001, scratch, summaries)
    assert df.count() == jobs.feature_row_count(spark, sf001) > 0
    assert summaries["positive_rates"].count() == 2


def _tables(spark, patients=(), drugs=(), outcomes=(), reports=None):
    ids = reports if reports is not None else sorted(
        {p[0] for p in patients} | {d[0] for d in drugs} | {o[0] for o in outcomes})
    return {
        "reports": spark.createDataFrame(
            [(i, None, "1", "1", "US") for i in ids],
            "report_id string, receive_date date, serious string, reporter_type string, "
            "reporter_country string"),
        "patients": spark.createDataFrame(list(patients),
                                          "report_id string, patient_sex string, patient_age float"),
        "drugs": spark.createDataFrame(list(drugs),
                                       "report_id string, drug_name string, role_cod string"),
        "outcomes": spark.createDataFrame(list(outcomes), "report_id string, outcome_code string"),
    }


def test_approx_burden_within_bound(spark, sf001):
    exact = {r.report_id: tuple(r)[1:] for r in jobs.drug_burden(spark, sf001).collect()}
    approx = {r.report_id: tuple(r)[1:] for r in jobs.approx_drug_burden(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, (n, ps, hr) in exact.items():
        an, aps, ahr = approx[k]
        assert abs(an - n) <= -(-5 * n // 100) and (aps, ahr) == (ps, hr)


def test_drug_signal_ranks_every_name(spark):
    from aetriage.operators.drug_signals import rank_drug_signals
    tables = _tables(
        spark, reports=["a", "b", "c"],
        drugs=[("a", "Velomab ", "PS"), ("a", "VELOMAB", "C"), ("b", "velomab\u00a0", "PS"),
               ("c", "B", "PS"), ("b", "A", "C"), ("x", "A", "PS"), ("c", " ", "C"), ("c", None, "C")],
        outcomes=[("b", "DE"), ("b", "LT"), ("c", "OT"), ("x", "DE")])
    got = rank_drug_signals(tables["reports"], tables["drugs"], tables["outcomes"])
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A", 1, 1, 1.0, 1), ("B", 1, 0, 0.0, 3), ("VELOMAB", 2, 1, 0.5, 2)]


def test_empty_matrix_leaves_earlier_one(spark, scratch):
    from aetriage.sources.tables import (MissingTable, matching_paths, path_exists, read_tables,
                                         write_features)
    rows, target = spark.range(3), f"{scratch}/model_features.parquet"
    assert write_features(rows.limit(0), scratch) == 0 and not path_exists(spark, target)
    assert write_features(rows, scratch) == 3 and write_features(rows.limit(0), scratch) == 0
    assert spark.read.parquet(target).count() == 3
    assert write_features(spark.range(5), scratch) == 5
    assert spark.read.parquet(target).count() == 5
    assert len(matching_paths(spark, f"{scratch}/*")) == 1
    with pytest.raises(MissingTable, match="reports, drugs"):
        read_tables(spark, scratch, ("reports", "drugs"))
