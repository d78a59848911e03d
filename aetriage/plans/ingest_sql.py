"""Reference SQL (DuckDB) for the staged-document jobs, used to test them.

Tables are registered as views under their names (``staged_files``, ``reports``
...).  ``STAGED_ELEMENTS`` re-derives the raw report elements with DuckDB's JSON
functions, independently of Spark's JSON reader; each query's SQL builds on it.
"""

from __future__ import annotations


# Raw elements of staged documents: per-file status, then one row per results
# element with the header fields as text and normalized drug / reaction lists.
STAGED_ELEMENTS = r"""
WITH docs AS (
  SELECT path, try(decode(content)) AS t FROM staged_files WHERE suffix(path, '.json')
),
status AS (
  SELECT path,
    CASE WHEN t IS NULL OR NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'corrupt'
         WHEN json_type(t, '$.results') = 'ARRAY'
              AND json_array_length(t, '$.results') > 0 THEN 'ok'
         ELSE 'empty' END AS status, t
  FROM docs
),
arrs AS (
  SELECT path, CAST(json_extract(t, '$.results') AS JSON[]) AS arr FROM status
  WHERE status = 'ok'
),
els AS (
  SELECT path, unnest(arr) AS e, unnest(generate_series(0, len(arr) - 1)) AS pos FROM arrs
),
raw AS (
  SELECT path, CAST(pos AS INTEGER) AS pos,
    CASE WHEN e->>'$.safetyreportid' IS NOT NULL THEN 'present'
         WHEN json_type(e, '$.safetyreportid') = 'NULL' THEN 'null' ELSE 'absent' END AS id_state,
    e->>'$.safetyreportid' AS safetyreportid,
    e->>'$.safetyreportversion' AS safetyreportversion,
    e->>'$.receivedate' AS receivedate,
    e->>'$.serious' AS serious,
    e->>'$.seriousnessdeath' AS seriousnessdeath,
    e->>'$.seriousnesslifethreatening' AS seriousnesslifethreatening,
    e->>'$.seriousnesshospitalization' AS seriousnesshospitalization,
    e->>'$.seriousnessdisabling' AS seriousnessdisabling,
    e->>'$.seriousnesscongenitalanomali' AS seriousnesscongenitalanomali,
    e->>'$.seriousnessother' AS seriousnessother,
    e->>'$.primarysource.qualification' AS qualification,
    e->>'$.primarysource.reportercountry' AS reportercountry,
    e->>'$.patient.patientsex' AS patientsex,
    e->>'$.patient.patientonsetage' AS patientonsetage,
    list_filter(CASE json_type(e, '$.patient.drug')
        WHEN 'ARRAY' THEN CAST(json_extract(e, '$.patient.drug') AS JSON[])
        WHEN 'OBJECT' THEN [json_extract(e, '$.patient.drug')] ELSE [] END,
      lambda x: json_type(x) <> 'NULL') AS drugs,
    list_filter(CASE json_type(e, '$.patient.reaction')
        WHEN 'ARRAY' THEN CAST(json_extract(e, '$.patient.reaction') AS JSON[])
        WHEN 'OBJECT' THEN [json_extract(e, '$.patient.reaction')] ELSE [] END,
      lambda x: json_type(x) <> 'NULL') AS reactions
  FROM els
),
kept AS (
  SELECT * FROM raw WHERE safetyreportid IS NOT NULL AND safetyreportid <> 'UNKNOWN'
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, coalesce(TRY_CAST(trim(safetyreportversion) AS INTEGER), 0) AS version,
           count(*) OVER (PARTITION BY safetyreportid) AS n_elements,
           row_number() OVER (PARTITION BY safetyreportid ORDER BY
             coalesce(TRY_CAST(trim(safetyreportversion) AS INTEGER), 0) DESC,
             path DESC, pos DESC) AS rn
    FROM kept) WHERE rn = 1
)
"""

_AGE = (r"CASE WHEN regexp_full_match({c}, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*') "
        r"THEN CAST(trim({c}) AS FLOAT) END")
_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') "
         "THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END")


def _outcomes(src: str) -> str:
    flags = [("seriousnessdeath", "DE"), ("seriousnesslifethreatening", "LT"),
             ("seriousnesshospitalization", "HO"), ("seriousnessdisabling", "DS"),
             ("seriousnesscongenitalanomali", "CA"), ("seriousnessother", "OT")]
    return "\nUNION ALL\n".join(
        f"SELECT safetyreportid AS report_id, '{code}' AS outcome_code FROM {src} "
        f"WHERE {flag} = '1'" for flag, code in flags)


def _tables_from(src: str, prefix: str = "") -> str:
    """CTEs named ``prefix`` + each typed table, built from element set ``src``."""
    return f""",
{prefix}reports AS (
  SELECT safetyreportid AS report_id, {_DATE.format(c='receivedate')} AS receive_date,
         serious, qualification AS reporter_type, reportercountry AS reporter_country
  FROM {src}),
{prefix}patients AS (
  SELECT safetyreportid AS report_id, patientsex AS patient_sex,
         {_AGE.format(c='patientonsetage')} AS patient_age FROM {src}),
{prefix}drugs AS (
  SELECT safetyreportid AS report_id, d->>'$.medicinalproduct' AS drug_name,
         CASE WHEN d->>'$.drugcharacterization' = '1' THEN 'PS' ELSE 'C' END AS role_cod
  FROM {src}, unnest(drugs) AS u(d)),
{prefix}reactions AS (
  SELECT safetyreportid AS report_id, r->>'$.reactionmeddrapt' AS pt
  FROM {src}, unnest(reactions) AS u(r)),
{prefix}outcomes AS ({_outcomes(src)})
"""


def _counts() -> str:
    return """
SELECT 'reports' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM reports
UNION ALL SELECT 'patients', CAST(count(*) AS BIGINT) FROM patients
UNION ALL SELECT 'drugs', CAST(count(*) AS BIGINT) FROM drugs
UNION ALL SELECT 'reactions', CAST(count(*) AS BIGINT) FROM reactions
UNION ALL SELECT 'outcomes', CAST(count(*) AS BIGINT) FROM outcomes
"""


INGEST_STATUS_SQL = STAGED_ELEMENTS + """
SELECT path, status,
       CAST(CASE WHEN status = 'ok' THEN json_array_length(t, '$.results') ELSE 0 END AS BIGINT)
         AS n_reports
FROM status
"""

READ_RAW_REPORTS_SQL = STAGED_ELEMENTS + """
SELECT path, safetyreportid, safetyreportversion, receivedate, serious,
       CAST(len(drugs) AS INTEGER) AS n_drugs, CAST(len(reactions) AS INTEGER) AS n_reactions
FROM raw
"""

FLATTEN_REPORTS_SQL = STAGED_ELEMENTS + """
SELECT safetyreportid AS report_id, receivedate AS receive_date, serious,
       qualification AS reporter_type, reportercountry AS reporter_country
FROM kept
"""

FLATTEN_PATIENTS_SQL = STAGED_ELEMENTS + """
SELECT safetyreportid AS report_id, patientsex AS patient_sex, patientonsetage AS patient_age
FROM kept
"""

FLATTEN_DRUGS_SQL = STAGED_ELEMENTS + """
SELECT safetyreportid AS report_id, d->>'$.medicinalproduct' AS drug_name,
       CASE WHEN d->>'$.drugcharacterization' = '1' THEN 'PS' ELSE 'C' END AS role_cod
FROM kept, unnest(drugs) AS u(d)
"""

FLATTEN_REACTIONS_SQL = STAGED_ELEMENTS + """
SELECT safetyreportid AS report_id, r->>'$.reactionmeddrapt' AS pt
FROM kept, unnest(reactions) AS u(r)
"""

UNPIVOT_OUTCOMES_SQL = STAGED_ELEMENTS + _outcomes("kept")

NORMALIZE_REPEATED_SQL = STAGED_ELEMENTS + """
SELECT safetyreportid AS report_id, CAST(len(drugs) AS INTEGER) AS drug_count,
       CAST(len(reactions) AS INTEGER) AS reaction_count
FROM kept
"""

PARSE_RECEIVE_DATE_SQL = STAGED_ELEMENTS + f"""
SELECT safetyreportid AS report_id, {_DATE.format(c='receivedate')} AS receive_date FROM kept
"""

PARSE_PATIENT_AGE_SQL = STAGED_ELEMENTS + f"""
SELECT safetyreportid AS report_id, {_AGE.format(c='patientonsetage')} AS patient_age FROM kept
"""

QUARANTINE_SQL = STAGED_ELEMENTS + f"""
SELECT path, safetyreportid,
  CASE WHEN id_state = 'absent' THEN 'missing_id' WHEN id_state = 'null' THEN 'null_id'
       WHEN safetyreportid = 'UNKNOWN' THEN 'unknown_id'
       WHEN receivedate IS NOT NULL AND ({_DATE.format(c='receivedate')}) IS NULL
         THEN 'bad_date' END AS reason
FROM raw
WHERE id_state <> 'present' OR safetyreportid = 'UNKNOWN'
   OR (receivedate IS NOT NULL AND ({_DATE.format(c='receivedate')}) IS NULL)
UNION ALL
SELECT path, NULL, 'corrupt_file' FROM status WHERE status = 'corrupt'
"""

CHECK_PRIMARY_KEY_SQL = STAGED_ELEMENTS + """
SELECT safetyreportid AS report_id, CAST(count(*) AS BIGINT) AS n
FROM raw WHERE id_state <> 'absent' AND coalesce(safetyreportid, '') <> 'UNKNOWN'
GROUP BY safetyreportid
HAVING safetyreportid IS NULL OR count(*) > 1
"""

LATEST_REPORT_VERSIONS_SQL = STAGED_ELEMENTS + """
SELECT safetyreportid AS report_id, CAST(version AS INTEGER) AS version, path,
       CAST(n_elements AS BIGINT) AS n_elements
FROM latest
"""

INGEST_STAGED_REPORTS_SQL = STAGED_ELEMENTS.rstrip() + _tables_from("latest") + _counts()

EXPORT_STAGING_NDJSON_SQL = STAGED_ELEMENTS.rstrip() + _tables_from("kept") + _counts()


UPSERT_STAGED_REPORTS_SQL = STAGED_ELEMENTS.rstrip() + f""",
staged AS (
  SELECT safetyreportid AS report_id, {_DATE.format(c='receivedate')} AS receive_date,
         serious, qualification AS reporter_type, reportercountry AS reporter_country
  FROM latest)
SELECT * FROM reports r WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.report_id = r.report_id)
UNION ALL SELECT * FROM staged
"""

# Every row of a staged report in the five loaded tables replaced by its staged rows.
REFRESH_AFTER_MERGE_SQL = STAGED_ELEMENTS.rstrip() + """,
ids AS (SELECT safetyreportid AS report_id FROM latest)""" + _tables_from("latest", "s_") + """
SELECT 'reports' AS table_name, CAST(
  (SELECT count(*) FROM reports WHERE report_id NOT IN (SELECT report_id FROM ids))
  + (SELECT count(*) FROM s_reports) AS BIGINT) AS row_count
UNION ALL SELECT 'patients', CAST(
  (SELECT count(*) FROM patients p WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.report_id = p.report_id))
  + (SELECT count(*) FROM s_patients) AS BIGINT)
UNION ALL SELECT 'drugs', CAST(
  (SELECT count(*) FROM drugs p WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.report_id = p.report_id))
  + (SELECT count(*) FROM s_drugs) AS BIGINT)
UNION ALL SELECT 'reactions', CAST(
  (SELECT count(*) FROM reactions p WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.report_id = p.report_id))
  + (SELECT count(*) FROM s_reactions) AS BIGINT)
UNION ALL SELECT 'outcomes', CAST(
  (SELECT count(*) FROM outcomes p WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.report_id = p.report_id))
  + (SELECT count(*) FROM s_outcomes) AS BIGINT)
"""
