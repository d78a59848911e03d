"""Column expressions shared by the operators.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from aetriage.functions.columns import (
    bare_upper,
    encode_sex,
    normalize_repeated,
    parse_age,
    parse_yyyymmdd,
    report_version,
    role_code,
    single_spaced_upper,
    watchlist_flag,
    year_of,
)

__all__ = [
    "bare_upper", "encode_sex", "normalize_repeated", "parse_age", "parse_yyyymmdd",
    "report_version", "role_code", "single_spaced_upper", "watchlist_flag", "year_of",
]
