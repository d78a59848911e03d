"""Staged-document jobs against reference SQL that re-derives elements with DuckDB's
JSON functions, plus hand-built documents for the edge cases."""

from __future__ import annotations

import json

import pytest
from aetriage.plans import ingest_jobs as J
from aetriage.plans import ingest_sql as Q
from aetriage.plans import table_jobs as T
from aetriage.sources import documents as docs_src
from aetriage.operators import flatten
from tests.duckdb_check import assert_same, rows_of, sql_rows


@pytest.mark.parametrize("job, sql", [
    (J.ingest_status, Q.INGEST_STATUS_SQL),
    (J.read_raw_reports, Q.READ_RAW_REPORTS_SQL),
    (J.flatten_reports, Q.FLATTEN_REPORTS_SQL),
    (J.flatten_patients, Q.FLATTEN_PATIENTS_SQL),
    (J.flatten_drugs, Q.FLATTEN_DRUGS_SQL),
    (J.flatten_reactions, Q.FLATTEN_REACTIONS_SQL),
    (J.unpivot_outcomes, Q.UNPIVOT_OUTCOMES_SQL),
    (J.normalize_repeated, Q.NORMALIZE_REPEATED_SQL),
    (J.parse_receive_date, Q.PARSE_RECEIVE_DATE_SQL),
    (J.parse_patient_age, Q.PARSE_PATIENT_AGE_SQL),
    (J.quarantine_bad_records, Q.QUARANTINE_SQL),
    (J.check_primary_key, Q.CHECK_PRIMARY_KEY_SQL),
    (J.latest_report_versions, Q.LATEST_REPORT_VERSIONS_SQL),
    (T.upsert_staged_reports, Q.UPSERT_STAGED_REPORTS_SQL),
    (T.refresh_after_merge, Q.REFRESH_AFTER_MERGE_SQL),
    (T.write_tables, T.TABLE_COUNTS_SQL),
    (T.ndjson_round_trip, T.TABLE_COUNTS_SQL),
    (T.read_tables_job, T.READ_TABLES_SQL),
    (T.check_foreign_keys, T.CHECK_FOREIGN_KEYS_SQL),
])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_full_ingest_and_resume_agree(spark, sf001, scratch):
    want = sql_rows(sf001, Q.INGEST_STAGED_REPORTS_SQL)
    assert rows_of(J.ingest_staged_reports(spark, sf001, scratch + "/full")) == want
    assert rows_of(T.incremental_ingest_restart(spark, sf001, scratch + "/inc")) == want
    quarantined = T.quarantine_of_state(spark, scratch + "/inc")
    assert rows_of(quarantined.select("path", "safetyreportid", "reason")) == \
        sql_rows(sf001, Q.QUARANTINE_SQL)
    # Rerunning the full ingestion gives identical tables.
    assert rows_of(J.ingest_staged_reports(spark, sf001, scratch + "/full")) == want


def test_export_ndjson_keeps_repeats(spark, sf001, scratch):
    assert_same(J.export_staging_ndjson(spark, sf001, scratch), sf001,
                Q.EXPORT_STAGING_NDJSON_SQL)
    line = open(next(__import__("glob").iglob(scratch + "/patients.json/part-*"))).readline()
    assert set(json.loads(line)) == {"report_id", "patient_sex", "patient_age"}


def _staged(spark, docs: dict[str, str]):
    from datetime import datetime
    rows = [(p, datetime(2026, 1, 1), len(t.encode()), bytearray(t.encode()))
            for p, t in docs.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, "
                                       "length bigint, content binary")


# Invented documents covering the dirty shapes a report element can take.
_DOC = {"results": [
    {"safetyreportid": "r1", "receivedate": "20231118", "serious": "1",
     "seriousnessdeath": "1", "seriousnesshospitalization": 1, "seriousnessother": "2",
     "primarysource": {"qualification": "1", "reportercountry": "US"},
     "patient": {"patientsex": "1", "patientonsetage": "67",
                 "drug": [{"medicinalproduct": "Aspirin 81mg", "drugcharacterization": "1"},
                          {"medicinalproduct": "Aspirin 81mg", "drugcharacterization": 1},
                          {"medicinalproduct": "METFORMIN", "drugcharacterization": "3"}, None],
                 "reaction": [{"reactionmeddrapt": "Nausea"}, {}]}},
    {"safetyreportid": "r2", "receivedate": "20160229", "seriousnessdisabling": "1",
     "primarysource": None,
     "patient": {"patientsex": "2", "patientonsetage": "0.5",
                 "drug": {"medicinalproduct": "INSULIN GLARGINE"},
                 "reaction": {"reactionmeddrapt": "Rash"}}},
    {"safetyreportid": "r3", "receivedate": "20230230", "seriousnesslifethreatening": 1,
     "patient": {"patientsex": "0", "patientonsetage": "67f", "drug": None, "reaction": [None]}},
    {"safetyreportid": "r4", "receivedate": "UNK", "patient": None},
    {"safetyreportid": "UNKNOWN", "seriousnessdeath": "1"},
    {"safetyreportid": None},
    {"receivedate": "20200101"},
    {"safetyreportid": "r1", "safetyreportversion": "2", "patient": {"patientsex": "2"}},
    7,
]}


def test_lone_object_equals_one_element_list(spark):
    one = {"results": [{"safetyreportid": "x", "patient": {"drug": {"medicinalproduct": "A"}}}]}
    lst = {"results": [{"safetyreportid": "x", "patient": {"drug": [{"medicinalproduct": "A"}]}}]}
    a = flatten.flatten_drugs(docs_src.kept_reports(docs_src.raw_reports(
        _staged(spark, {"f:/q/a.json": json.dumps(one)})))).collect()
    b = flatten.flatten_drugs(docs_src.kept_reports(docs_src.raw_reports(
        _staged(spark, {"f:/q/a.json": json.dumps(lst)})))).collect()
    assert a == b and len(a) == 1


def _zip(members: dict[str, str]) -> bytes:
    import io
    import zipfile
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_archives_match_extracted_documents(spark):
    from datetime import datetime

    from aetriage.sources.archives import archive_elements, archive_report_ids, archived_reports
    good = _zip({"a.json": json.dumps(_DOC)})
    rows = [
        ("file:/raw/2023q1/a.json.zip", good),
        ("file:/raw/2023q1/cut.json.zip", good[: len(good) // 2]),
        ("file:/raw/2023q1/bad.json.zip", _zip({"x.json": "not json", "e.json": '{"results": []}'})),
        ("file:/raw/2023q1/junk.zip", b"\x00\x01 made-up bytes, not an archive"),
    ]
    staged = spark.createDataFrame(
        [(p, datetime(2026, 1, 1), len(c), bytearray(c)) for p, c in rows],
        "path string, modification_time timestamp, length bigint, content binary")
    ids = archive_report_ids(staged).collect()
    good_ids = sorted((r.safetyreportid or "") for r in ids
                      if r.path.endswith("/a.json.zip"))
    assert good_ids == sorted((e.get("safetyreportid") or "") if isinstance(e, dict) else ""
                              for e in _DOC["results"])
    errors = {(r.path.split("/")[-1], r.member) for r in ids if r.error is not None}
    assert ("cut.json.zip", None) in errors and ("junk.zip", None) in errors
    assert ("bad.json.zip", "x.json") in errors and ("bad.json.zip", "e.json") not in errors
    zipped = rows_of(archived_reports(archive_elements(staged)))
    extracted = rows_of(flatten.type_tables({"reports": flatten.flatten_reports(
        docs_src.kept_reports(docs_src.raw_reports(_staged(
            spark, {"file:/raw/2023q1/a.json": json.dumps(_DOC)}))))})["reports"])
    assert zipped == extracted and len(zipped) == 5


def test_ndjson_round_trip_restores_rows(spark, sf001, scratch):
    from aetriage.sources.tables import as_staging_text, read_ndjson, read_tables, write_ndjson
    loaded = read_tables(spark, sf001)
    write_ndjson(as_staging_text(loaded), scratch)
    back = flatten.type_tables(read_ndjson(spark, scratch))
    for name in ("reports", "patients", "drugs"):
        want = loaded[name]
        if name == "patients":
            from pyspark.sql import functions as F
            want = want.withColumn("patient_age", F.when(~F.isnan("patient_age"), F.col("patient_age")))
        assert rows_of(back[name]) == rows_of(want)


def test_dominant_document_is_spread_with_same_rows(spark):
    # Invented documents: one large file and two small ones.
    big = {"results": [{"safetyreportid": f"b{i}", "safetyreportversion": str(i % 3),
                        "patient": {"drug": [{"medicinalproduct": f"D{i % 7}"}]}}
                       for i in range(400)]}
    small = {"results": [{"safetyreportid": "s1"}]}
    staged = _staged(spark, {"file:/raw/2024q1/big.json": json.dumps(big),
                             "file:/raw/2024q1/s1.json": json.dumps(small),
                             "file:/raw/2024q2/s2.json": json.dumps(small)})
    parsed = docs_src.parse_documents(docs_src.json_documents(staged))
    cols = ["path", "pos", "safetyreportid", "safetyreportversion", "status"]
    with_spread = docs_src.document_elements(parsed, spread=16)
    without = docs_src.document_elements(parsed)
    assert rows_of(with_spread.select(*cols)) == rows_of(without.select(*cols))


def test_documents_must_be_one_object(spark):
    # Invented documents, some deliberately malformed.
    texts = {"junk": '{"results": [{"safetyreportid": "1"}]} junk', "two": '{"results": []}{}',
             "listed": '{"results": []},{}', "object": '{"results": {"safetyreportid": "1"}}',
             "null": '{"results": null}', "none": "{}", "blank": "",
             "good": '{"results": [{"safetyreportid": "1"}, 5]}'}
    staged = _staged(spark, {f"file:/raw/{k}.json": v for k, v in texts.items()})
    got = {r["path"][10:-5]: (r["status"], r["n_reports"])
           for r in docs_src.ingest_status(staged).collect()}
    assert got == {"junk": ("corrupt", 0), "two": ("corrupt", 0), "listed": ("corrupt", 0),
                   "object": ("ok", 0), "null": ("empty", 0), "none": ("empty", 0),
                   "blank": ("corrupt", 0), "good": ("ok", 2)}


def test_odd_list_element_spares_its_neighbours(spark):
    # An invented report whose drug list holds a number and a null.
    text = ('{"results": [{"safetyreportid": "1", "patient": {"drug": '
            '[{"medicinalproduct": "A"}, 5, null], "reaction": {"reactionmeddrapt": "R"}}}]}')
    row = docs_src.raw_reports(_staged(spark, {"file:/raw/x.json": text})).collect()[0]
    assert [d["medicinalproduct"] for d in row["drugs"]] == ["A", None]
    assert [r["reactionmeddrapt"] for r in row["reactions"]] == ["R"]


def test_damaged_member_leaves_the_rest():
    import io
    import zipfile

    from aetriage.sources.archives import _members
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.json", "".join(str(i * i) for i in range(3000)))
        archive.writestr("b.json", "{}")
    data = bytearray(buffer.getvalue())
    for k in range(200, 260):  # deliberately corrupted compressed bytes
        data[k] ^= 0xFF
    rows = {name: (text, error) for name, text, error in _members(bytes(data))}
    assert rows["a.json"][0] is None and "unreadable" in rows["a.json"][1]
    assert rows["b.json"] == ("{}", None)


def test_completed_file_is_read_again(spark, scratch):
    # Invented: the second listing has the whole file that was cut short in the first.
    whole = '{"results": [{"safetyreportid": "1"}]}'
    T.ingest_increment(_staged(spark, {"file:/raw/x.json": whole[:20]}), scratch)
    assert T.tables_of_state(spark, scratch)["reports"].count() == 0
    T.ingest_increment(_staged(spark, {"file:/raw/x.json": whole}), scratch)
    assert T.tables_of_state(spark, scratch)["reports"].count() == 1


def test_damaged_archives_are_reported_beside_the_reports(spark, scratch):
    good = _zip({"a.json": json.dumps(_DOC)})
    spark.createDataFrame(
        [("file:/raw/2023q1/a.json.zip", None, len(good), good),
         ("file:/raw/2023q1/cut.json.zip", None, 9, good[:9])],  # made-up damage
        "path string, modification_time timestamp, length long, content binary"
    ).write.parquet(f"{scratch}/in/staged_files.parquet")
    reports = J.ingest_archived_reports(spark, f"{scratch}/in", f"{scratch}/out")
    errors = spark.read.parquet(f"{scratch}/out/archive_errors.parquet").collect()
    assert reports.count() == 5
    assert [r.path for r in errors] == ["file:/raw/2023q1/cut.json.zip"] and errors[0].error


def test_committed_files_are_not_read_again(spark, scratch, monkeypatch):
    import os
    os.mkdir(f"{scratch}/raw")
    read, seen = T.read_staged_paths, []

    def watched(spark, paths):
        seen.append(sorted(os.path.basename(p) for p in paths))
        return read(spark, paths)
    monkeypatch.setattr(T, "read_staged_paths", watched)
    for name in ("a", "b {1}*"):  # invented reports
        with open(f"{scratch}/raw/{name}.json", "w") as f:
            f.write(json.dumps({"results": [{"safetyreportid": name}]}))
        T.ingest_folder(spark, f"{scratch}/raw", f"{scratch}/state")
    T.ingest_folder(spark, f"{scratch}/raw", f"{scratch}/state")
    assert seen == [["a.json"], ["b {1}*.json"]]
    reports = T.tables_of_state(spark, f"{scratch}/state")["reports"].collect()
    assert sorted(r.report_id for r in reports) == ["a", "b {1}*"]


def test_compaction_changes_no_table(spark, scratch):
    # Invented documents: the last one, read after compaction, holds an older version of r1.
    docs = [{"file:/raw/1/a.json": json.dumps(_DOC), "file:/raw/1/cut.json": '{"results": ['},
            {"file:/raw/2/b.json": json.dumps({"results": [
                {"safetyreportid": "r1", "safetyreportversion": "7", "receivedate": "soon"},
                {"safetyreportid": "r1", "safetyreportversion": "8", "patient": {
                    "patientsex": "1", "patientonsetage": "40"}}]})},
            {"file:/raw/3/c.json": json.dumps({"results": [
                {"safetyreportid": "r1", "safetyreportversion": "5"}, {"safetyreportid": "new"}]})}]

    def found(root):
        tables = T.tables_of_state(spark, root) | {
            "features": T.features_of_state(spark, root), "aside": T.quarantine_of_state(spark, root)}
        return {name: rows_of(rows) for name, rows in tables.items()}
    for k, own in enumerate(docs):
        for root in (f"{scratch}/plain", f"{scratch}/compacted"):
            T.ingest_increment(_staged(spark, own), root, ("features",))
        if k == 1:
            for _ in range(2):
                run = T.compact_runs(spark, f"{scratch}/compacted", ("features",))
                assert found(f"{scratch}/compacted") == found(f"{scratch}/plain")
            left = spark.read.parquet(f"{scratch}/compacted/runs/{run}/elements.parquet")
            assert left.where("safetyreportid = 'r1'").count() == 2  # current, and one set aside
    assert found(f"{scratch}/compacted") == found(f"{scratch}/plain")


def test_compacted_tables_equal_a_full_ingestion(spark, sf0001):
    got = {r.table_name: r for r in T.compact_ingest_runs(spark, sf0001).collect()}
    assert {k: r.row_count for k, r in got.items()} == dict(sql_rows(sf0001, Q.INGEST_STAGED_REPORTS_SQL))
    lines = dict(sql_rows(sf0001, Q.EXPORT_STAGING_NDJSON_SQL))
    assert {k: r.stored_rows for k, r in got.items()} == lines
