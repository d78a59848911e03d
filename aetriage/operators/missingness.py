"""Share of missing values in every column of the loaded tables, by severe outcome."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from aetriage.operators.features import severe_reports


def _profile(name: str, table: DataFrame, severe: DataFrame) -> DataFrame:
    """Rows are counted per report first, so a report with very many rows is one row when
    its outcome is looked up."""
    missing = {f.name: F.col(f.name).isNull() | F.isnan(f.name)
               if isinstance(f.dataType, (FloatType, DoubleType)) else F.col(f.name).isNull()
               for f in table.schema}
    counts = table.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(gone).alias(f"_{column}") for column, gone in missing.items()])
    is_severe = F.col("severe_outcome").isNotNull()
    sums = [F.struct(F.coalesce(F.sum(c), F.lit(0)).alias("all"),
                     F.coalesce(F.sum(F.when(is_severe, F.col(c))), F.lit(0)).alias("severe"))
            .alias(c) for c in counts.columns if c != "report_id"]
    wide = counts.join(severe, "report_id", "left").agg(*sums)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{c}").alias("n"))
                               for c in missing]))

    def percent(part, whole):
        return F.try_divide(100.0 * part, whole)
    n, total = F.col("row.n"), F.col("_rows")
    return wide.select("_rows", rows.alias("row")).select(
        F.lit(name).alias("table_name"), "row.column_name", total["all"].alias("row_count"),
        n["all"].alias("missing_count"), percent(n["all"], total["all"]).alias("pct_missing"),
        percent(n["severe"], total["severe"]).alias("pct_missing_severe"),
        percent(n["all"] - n["severe"], total["all"] - total["severe"]).alias("pct_missing_other"))


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every table, which needs a ``report_id``.

    Null and NaN are missing, any text is not.  A row is severe if its report has a severe
    outcome in ``tables["outcomes"]``, whether or not the report is loaded.  Repeated rows
    count each time; a percentage over no rows is null.
    """
    severe = severe_reports(tables["outcomes"])
    return reduce(DataFrame.union, (_profile(*item, severe) for item in tables.items()))
