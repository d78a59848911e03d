"""Feature jobs over the loaded tables in ``data_dir`` (``<data_dir>/<table>.parquet``).

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; writing jobs
take an output folder and default to a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from aetriage.operators.drug_signals import rank_drug_signals
from aetriage.operators import features as feat
from aetriage.operators import adjusted_risk, drug_names, duplicate_cases as cases
from aetriage.operators import missingness, pair_signals, spikes
from aetriage.operators.reactions import reaction_summary as summarize_reactions
from aetriage.session import work_dir
from aetriage.sources.tables import read_tables, table_path, write_tables
from aetriage.sources.tables import write_features as write_matrix

log = logging.getLogger(__name__)

FEATURE_INPUTS = ("reports", "patients", "drugs", "outcomes")


def load_feature_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four tables the feature matrix needs; fails early if one is missing."""
    return read_tables(spark, data_dir, FEATURE_INPUTS)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix of the loaded tables, not written."""
    return feat.feature_matrix(load_feature_inputs(spark, data_dir))


def model_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's view of the feature matrix (no country, with ``is_male``)."""
    return feat.model_feature_matrix(feature_rows(spark, data_dir))


def build_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         summaries: dict | None = None) -> DataFrame:
    """Flagship job: build the feature matrix, write it as ``model_features``
    Parquet (nothing when empty), and return the written rows.

    Beside the matrix it writes ``feature_summary`` (mean, standard deviation
    and percent missing of age and the drug counts) and ``positive_rates``
    (severe outcome and watchlist exposure), computed from the written matrix,
    and logs both.  When ``summaries`` is a dict it receives them as DataFrames.
    """
    out_dir = out_dir or work_dir(spark, "features")
    features = feature_rows(spark, data_dir)
    n = write_matrix(features, out_dir)
    if n == 0:
        return spark.createDataFrame([], features.schema)
    written = spark.read.parquet(table_path(out_dir, "model_features"))
    tables = {"feature_summary": feat.numeric_summary(written),
              "positive_rates": feat.positive_rates(written)}
    write_tables(tables, out_dir)
    for name in tables:
        tables[name] = spark.read.parquet(table_path(out_dir, name))
        for row in tables[name].collect():
            log.info("%s: %s", name, row.asDict())
    if summaries is not None:
        summaries["numeric_summary"] = tables["feature_summary"]
        summaries["positive_rates"] = tables["positive_rates"]
    return written


def write_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature matrix and return one row with the number of rows written."""
    out_dir = out_dir or work_dir(spark, "features")
    n = write_matrix(feature_rows(spark, data_dir), out_dir)
    return spark.createDataFrame([(n,)], "row_count bigint")


def notebook_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_feature_rows(spark, data_dir)


def valid_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.valid_demographics(read_tables(spark, data_dir, ("patients",))["patients"])


def flag_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.flag_watchlist(read_tables(spark, data_dir, ("drugs",))["drugs"])


def encode_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_tables(spark, data_dir, ("patients",))["patients"]
    return feat.encode_patient_sex(p).select("report_id", "patient_sex", "is_male")


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.clean_patients(read_tables(spark, data_dir, ("patients",))["patients"])


def drug_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.drug_burden(read_tables(spark, data_dir, ("drugs",))["drugs"])


def approx_drug_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.approx_drug_burden(read_tables(spark, data_dir, ("drugs",))["drugs"])


def join_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("reports", "patients"))
    return feat.join_cohort(t["reports"], feat.clean_patients(t["patients"]))


def join_drug_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("reports", "drugs"))
    return feat.join_drug_burden(t["reports"], feat.drug_burden(t["drugs"]))


def label_severe(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("reports", "outcomes"))
    return feat.label_severe(t["reports"], t["outcomes"])


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.numeric_summary(feature_rows(spark, data_dir))


def positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.positive_rates(feature_rows(spark, data_dir))


def reaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reaction term: reports carrying it and the share of them that are severe."""
    t = read_tables(spark, data_dir, ("reports", "reactions", "outcomes"))
    return summarize_reactions(t["reports"], t["reactions"], t["outcomes"])


def drug_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by the share of their loaded reports that are severe."""
    t = read_tables(spark, data_dir, ("reports", "drugs", "outcomes"))
    return rank_drug_signals(t["reports"], t["drugs"], t["outcomes"])


def drug_interaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe share of every two drugs named in one report, together and apart."""
    t = read_tables(spark, data_dir, ("reports", "drugs", "outcomes"))
    return pair_signals.drug_interactions(t["reports"], t["drugs"], t["outcomes"])


def drug_reaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often a reaction comes with a suspect drug than without it."""
    t = read_tables(spark, data_dir, ("reports", "drugs", "reactions"))
    return pair_signals.drug_reactions(t["reports"], t["drugs"], t["reactions"])


def drug_reaction_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rise of each suspect drug's reactions in a quarter over the four quarters before."""
    t = read_tables(spark, data_dir, ("reports", "drugs", "reactions"))
    return spikes.reaction_spikes(t["reports"], t["drugs"], t["reactions"])


def adjusted_drug_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe reports of each drug against those expected for its patients."""
    return adjusted_risk.adjusted_drug_risk(
        model_feature_rows(spark, data_dir), read_tables(spark, data_dir, ("drugs",))["drugs"])


def duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that describe the same case as another one."""
    t = read_tables(spark, data_dir, ("reports", "patients", "drugs", "reactions"))
    return cases.same_cases(t["reports"], t["patients"], t["drugs"], t["reactions"])


def normalize_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drug name with the shortest name in use that begins it."""
    return drug_names.normalize_names(read_tables(spark, data_dir, ("drugs",))["drugs"])


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in every column of the loaded tables, by severity."""
    return missingness.profile(read_tables(spark, data_dir))


def feature_row_count(spark: SparkSession, data_dir: str) -> int:
    return feature_rows(spark, data_dir).count()
