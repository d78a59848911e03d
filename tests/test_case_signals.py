"""Case matching, name forms, adjusted risk and spikes against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from aetriage.operators.adjusted_risk import adjusted_drug_risk
from aetriage.operators.drug_names import normalize_names
from aetriage.operators.duplicate_cases import same_cases
from aetriage.operators.spikes import reaction_spikes
from aetriage.schemas import TABLES


def _tables(spark, **rows):
    """Tables with the given columns of made-up rows; all other columns are null."""
    return {name: spark.createDataFrame(
        [tuple(row.get(c) for c in schema.fieldNames()) for row in rows.get(name, [])], schema)
        for name, schema in TABLES.items()}


def _bare(text):
    return text.upper().strip() if text else ""


def _check(got, want):
    got = {tuple(r[:-1]): r[-1] for r in got.collect()}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == (value if value is None else pytest.approx(value)), key


def test_names_go_under_the_shortest_form_in_use(spark):
    names = ["Aspirin", " aspirin  81 mg", "ASPIRINA", "Aspirin 81\tmg EC", "Zinc oxide",
             "zinc oxide cream", "Zinc", None, " ", "Ibuprofen 200", "Ibuprofen 400"]
    rows = [{"report_id": str(k % 5), "drug_name": n, "role_cod": "C"}
            for k, n in enumerate(names * 3) if n != "Zinc" or k > 15]
    found = defaultdict(set)
    for row in rows:
        name = " ".join(_bare(row["drug_name"]).split())
        if name:
            found[name].add(row["report_id"])
    base = {n: next(b for b in sorted(found, key=len) if (n + " ").startswith(b + " "))
            for n in found}
    of_base = defaultdict(set)
    for name, ids in found.items():
        of_base[base[name]] |= ids
    _check(normalize_names(_tables(spark, drugs=rows)["drugs"]),
           {(n, base[n], len(ids)): len(of_base[base[n]]) for n, ids in found.items()})
    assert base["ASPIRIN 81 MG EC"] == "ASPIRIN" and base["ASPIRINA"] == "ASPIRINA"


def test_reports_of_one_case_agree_in_everything(spark):
    draw = random.Random(3)
    reports, patients, drugs, reactions, cases = [], [], [], [], defaultdict(list)
    for k in range(300):
        report, age, sex = f"r{k}", draw.choice([0.0, -0.0, 30.0]), draw.choice(["1", "2", None])
        country = draw.choice(["US", " us", None, "DE"])
        taken = [draw.choice(["A", "a ", "B", None]) for _ in range(draw.randrange(4))]
        terms = [draw.choice(["X", "x", "Y", ""]) for _ in range(draw.randrange(4))]
        reports.append({"report_id": report, "reporter_country": country})
        patients.append({"report_id": report, "patient_age": age, "patient_sex": sex})
        drugs += [{"report_id": report, "drug_name": n, "role_cod": "C"} for n in taken]
        reactions += [{"report_id": report, "pt": n} for n in terms]
        names, found = ({_bare(n) for n in some} - {""} for some in (taken, terms))
        if sex and country and names and found:
            cases[age, sex, _bare(country), frozenset(names), frozenset(found)].append(report)
    drugs.append({"report_id": "not loaded", "drug_name": "A", "role_cod": "C"})
    t = _tables(spark, reports=reports, patients=patients, drugs=drugs, reactions=reactions)
    _check(same_cases(t["reports"], t["patients"], t["drugs"], t["reactions"]),
           {(r, min(ids)): len(ids) for ids in cases.values() if len(ids) > 1 for r in ids})


def test_expected_severe_reports_come_from_like_patients(spark):
    draw = random.Random(5)
    rows, drugs = [], []
    for k in range(200):
        taken = {"EVERYWHERE", draw.choice("ABC"), draw.choice("ABC")}
        drugs += [{"report_id": f"r{k}", "drug_name": n.lower(), "role_cod": "C"}
                  for n in taken for _ in range(2)]
        rows.append((f"r{k}", draw.choice([0, 1]), draw.choice([9.5, 10.0, 41.0]), len(taken),
                     draw.choice([0, 0, 1]), taken))
    groups = defaultdict(list)
    for _, male, age, n, severe, _ in rows:
        groups[male, age // 10, n].append(severe)
    want = {}
    for name in ("EVERYWHERE", "A", "B", "C"):
        own = [r for r in rows if name in r[5]]
        expected = sum(sum(g) / len(g) for g in (groups[r[1], r[2] // 10, r[3]] for r in own))
        want[name] = (len(own), sum(r[4] for r in own), expected, sum(r[4] for r in own) / expected)
    features = spark.createDataFrame([r[:5] for r in rows], (
        "report_id string, is_male int, patient_age float, polypharmacy_count long, "
        "severe_outcome int"))
    got = {r[0]: tuple(r[1:]) for r in adjusted_drug_risk(
        features, _tables(spark, drugs=drugs)["drugs"]).collect()}
    assert got.keys() == want.keys()
    for name in want:
        assert got[name] == pytest.approx(want[name])
    assert got["EVERYWHERE"][3] == pytest.approx(1.0)


def test_rise_compares_with_the_four_quarters_before(spark):
    draw = random.Random(7)
    reports, drugs, reactions, both, dated = [], [], [], Counter(), Counter()
    for k in range(400):
        day = draw.choice([None, dt.date(2019 + draw.randrange(4), draw.randrange(1, 13), 28)])
        drug, term = draw.choice(["A", "B", None]), draw.choice(["X", "Y"])
        role = draw.choice(["PS", "C"])
        reports.append({"report_id": f"r{k}", "receive_date": day})
        drugs += [{"report_id": f"r{k}", "drug_name": drug, "role_cod": role}] * 2
        reactions.append({"report_id": f"r{k}", "pt": f" {term.lower()}"})
        if day:
            quarter = day.year * 4 + (day.month - 1) // 3
            dated[quarter] += 1
            both[drug, term, quarter] += bool(drug) and role == "PS"
    want = {}
    for (drug, term, q), n in both.items():
        if n:
            before = sum(both[drug, term, q - k] for k in range(1, 5))
            total = sum(dated[q - k] for k in range(1, 5))
            want[drug, term, dt.date(q // 4, q % 4 * 3 + 1, 1), n, before] = (
                n / dated[q] / (before / total) if before else None)
    t = _tables(spark, reports=reports, drugs=drugs, reactions=reactions)
    _check(reaction_spikes(t["reports"], t["drugs"], t["reactions"]), want)
