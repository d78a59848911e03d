"""Signals, ranks, missing values and drift on hand-made rows and against brute force."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pytest

from aetriage.operators import drift, missingness, pair_signals
from aetriage.plans import feature_jobs
from aetriage.schemas import TABLES

SEVERE = {"DE", "LT", "HO"}


def _tables(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in TABLES.items()}


def _named(rows, loaded):
    """Report IDs by bare upper-case name."""
    found = defaultdict(set)
    for report, name in rows:
        if report in loaded and name and name.strip():
            found[name.upper().strip()].add(report)
    return found


def _interactions(reports, drugs, outcomes):
    named = _named(drugs, reports)
    severe = {r for r, code in outcomes if code in SEVERE}

    def share(ids):
        return len(ids & severe) / len(ids) if ids else None
    return {(a, b, len(x & y), len(x & y & severe), share(x & y), share(x - y), share(y - x))
            for (a, x), (b, y) in itertools.combinations(sorted(named.items()), 2) if x & y}


def _reactions(reports, suspects, terms):
    found = set()
    terms = _named(terms, reports)
    for drug, x in _named(suspects, reports).items():
        for term, y in terms.items():
            if x & y:
                other = len(reports) - len(x)
                prr = len(x & y) / len(x) / (len(y - x) / other) if y - x else None
                found.add((drug, term, len(x & y), len(x), len(y), prr))
    return found


def _same(got, want):
    got = {tuple(r) for r in got.collect()}
    assert len(got) == len(want)
    def key(row):
        return row[:2]
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert g == pytest.approx(w)


@pytest.mark.parametrize("frequent", [1, 1000])
def test_signals_of_hand_made_reports(spark, monkeypatch, frequent):
    monkeypatch.setattr(pair_signals, "FREQUENT", frequent)
    reports = [(str(k), None, None, None, None) for k in range(8)]
    # COMMON is named in every report.
    drugs = [(str(k), "Common ", "PS") for k in range(8)] + [
        ("0", "rare", "PS"), ("0", "RARE ", "C"), ("1", "rare", "C"), ("1", "x", "PS"),
        ("2", None, "PS"), ("2", " ", "PS"), ("9", "rare", "PS"), ("9", "common", "PS")]
    reactions = [("0", "Rash"), ("0", " rash"), ("1", "rash"), ("3", "Pain"), ("9", "Rash"), ("4", None)]
    outcomes = [("0", "DE"), ("0", "DE"), ("1", "OT"), ("5", "HO"), ("9", "LT")]
    t = _tables(spark, reports=reports, drugs=drugs, reactions=reactions, outcomes=outcomes)
    got = pair_signals.drug_interactions(t["reports"], t["drugs"], t["outcomes"])
    _same(got, {("COMMON", "RARE", 2, 1, 0.5, 1 / 6, None), ("COMMON", "X", 1, 0, 0.0, 2 / 7, None),
                ("RARE", "X", 1, 0, 0.0, 1.0, None)})
    got = pair_signals.drug_reactions(t["reports"], t["drugs"], t["reactions"])
    _same(got, {("COMMON", "RASH", 2, 8, 2, None), ("COMMON", "PAIN", 1, 8, 1, None),
                ("RARE", "RASH", 1, 1, 2, 7.0), ("X", "RASH", 1, 1, 2, 7.0)})


def test_signals_equal_brute_force(spark, sf0001):
    def rows(name, *columns):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        return [tuple(r) for r in table.select(*columns).collect()]
    reports = {r for r, in rows("reports", "report_id")}
    drugs = rows("drugs", "report_id", "drug_name", "role_cod")
    _same(feature_jobs.drug_interaction_signals(spark, sf0001),
          _interactions(reports, [d[:2] for d in drugs], rows("outcomes", "report_id", "outcome_code")))
    _same(feature_jobs.drug_reaction_signals(spark, sf0001),
          _reactions(reports, [d[:2] for d in drugs if d[2] == "PS"], rows("reactions", "report_id", "pt")))


def test_missing_values_by_severity(spark):
    patients = [("a", None, 1.0), ("a", "1", float("nan")), ("b", "1", None), ("b", "", 2.0), ("z", None, None)]
    outcomes = [("a", "DE"), ("b", "OT"), ("z", "HO"), ("y", None)]
    reports = [("a", None, "1", None, "X"), ("b", None, "1", "1", None)]
    got = {}
    for repeats in (1, 2):
        t = _tables(spark, patients=patients, reports=reports, outcomes=outcomes + outcomes[:1] * (repeats - 1))
        got[repeats] = {(r.table_name, r.column_name): tuple(r)[2:] for r in missingness.profile(t).collect()}
    one = got[1]
    assert len(one) == 15
    assert one["patients", "patient_age"] == (5, 3, 60.0, pytest.approx(200 / 3), 50.0)
    assert one["patients", "patient_sex"] == (5, 2, 40.0, pytest.approx(200 / 3), 0.0)
    assert one["reports", "receive_date"] == (2, 2, 100.0, 100.0, 100.0)
    assert one["outcomes", "outcome_code"] == (4, 1, 25.0, 0.0, 50.0)
    assert one["drugs", "drug_name"] == (0, 0, None, None, None)
    assert {k for k in one if got[2][k] != one[k]} <= {("outcomes", "report_id"), ("outcomes", "outcome_code")}


def test_drift_of_hand_made_inputs(spark):
    def rows(*values):
        return spark.createDataFrame([tuple(map(float, v)) for v in values], "a double, b double, c double")
    names = ("a", "b", "c")
    loaded, new = rows((1, 1, 1), (2, 2, 2)), rows((1, 5, 2), (2, 6, 2), (1, 5, 2), (2, 9, 3))
    got = {r.feature: tuple(r)[1:] for r in drift.drift_of(loaded, new, names).collect()}
    assert got == {"a": (1.5, 1.5, 0.0), "b": (1.5, 6.25, 1.0), "c": (1.5, 2.25, 0.5)}
    got = {r.feature: tuple(r)[1:] for r in drift.drift_of(loaded, new.limit(0), names).collect()}
    assert got == {name: (1.5, None, None) for name in names}
    assert drift.drift_of(loaded.limit(0), new.limit(0), names).count() == 3
