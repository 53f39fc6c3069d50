"""Column expressions shared by the operators."""

from apportion.functions.aggregates import count_where, sum0, sum_strict, total_strict
from apportion.functions.labels import (
    AGE_BANDS,
    AGE_CODES,
    SEX_CODES,
    bracket_uid,
    clean_unit_label,
    decode_age,
    decode_sex,
    has_inner_keyword,
    strip_bracket_suffix,
    trim_right,
)
from apportion.functions.numeric import ratio

__all__ = [
    "AGE_BANDS",
    "AGE_CODES",
    "SEX_CODES",
    "bracket_uid",
    "clean_unit_label",
    "count_where",
    "decode_age",
    "decode_sex",
    "has_inner_keyword",
    "ratio",
    "strip_bracket_suffix",
    "sum0",
    "sum_strict",
    "total_strict",
    "trim_right",
]
