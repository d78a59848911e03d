"""Physical-plan checks: filters reach the scans, the feature joins share one
partitioning, and no Python runs in the relational jobs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from aetriage.operators.reactions import reaction_summary
from aetriage.plans import feature_jobs, ingest_jobs


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df: DataFrame) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_feature_plan_shuffles_each_input_once(spark, sf001, no_broadcast):
    plan = _plan(feature_jobs.feature_rows(spark, sf001))
    exchanges = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    # reports, patients, outcomes once each; drugs twice (name, then report).
    assert len(exchanges) == 5
    assert plan.count("SortMergeJoin") == 3
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    text = _formatted(feature_jobs.feature_rows(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(outcome_code", text)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(patient_age,120", text)


def test_feature_scans_read_only_needed_columns(spark, sf001, no_broadcast):
    plan = _plan(feature_jobs.feature_rows(spark, sf001))
    reports_scan = re.search(r"ReadSchema: (struct<report_id:string,receive_date[^>]*>)", plan)
    assert reports_scan and "serious" not in reports_scan.group(1)


@pytest.mark.parametrize("job", [ingest_jobs.flatten_drugs, ingest_jobs.latest_report_versions,
                                 ingest_jobs.quarantine_bad_records])
def test_document_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_versions_shuffle_only_their_order(spark, sf001, no_broadcast):
    plan = _plan(ingest_jobs.latest_report_versions(spark, sf001))
    assert "Exchange" in plan and "drugs" not in plan and "reactions" not in plan


def test_tasks_of_reaction_terms_follow_the_rows(spark, no_broadcast):
    reports = spark.range(40).selectExpr("cast(id as string) as report_id")
    reactions = reports.selectExpr("report_id", "explode(array('a', 'a', 'b')) as pt")
    outcomes = reports.where("report_id < 10").selectExpr("report_id", "'DE' as outcome_code")
    got = reaction_summary(reports, reactions, outcomes, rows_per_task=5)
    joins = re.findall(r"Exchange hashpartitioning\(report_id#\d+, (\d+)\), REPARTITION", _plan(got))
    assert joins == ["24"] * 3  # 120 reactions
    assert sorted(map(tuple, got.collect())) == [("a", 40, 10, 0.25), ("b", 40, 10, 0.25)]
