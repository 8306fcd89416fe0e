"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from telestrata.functions.core import (
    DEFAULT_UPDATE_TS, ORDER_COLUMNS, charge, conformed_bigint, conformed_timestamp, desc_nulls_last,
    asc_nulls_first, is_no_plan_text, month_start, norm_text, null_safe_differs, open_status,
    effective_time, ts_literal, whole_days_between, hours_between, blank_to_null,
)

__all__ = [
    "DEFAULT_UPDATE_TS", "ORDER_COLUMNS", "charge", "conformed_bigint", "conformed_timestamp",
    "desc_nulls_last", "asc_nulls_first", "is_no_plan_text", "month_start", "norm_text",
    "null_safe_differs", "open_status", "effective_time", "ts_literal", "whole_days_between",
    "hours_between", "blank_to_null",
]
