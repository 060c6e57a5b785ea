"""Cleaning recipes for the four credit tables, built from the generic operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from scrubline.functions.columns import ROW_ORDER
from scrubline.operators import clean
from scrubline.plans import recipes as R


def fit_amount_caps(raw_train: DataFrame, method: str = "exact") -> dict[str, float]:
    """Caps of the amount columns, fitted on raw training rows, repeats included."""
    return clean.fit_quantile_caps(raw_train, R.AMOUNT_CAP_COLUMNS, R.AMOUNT_CAP_QUANTILE, method=method)


def prepare_application(raw: DataFrame) -> DataFrame:
    """Gender level, then the sentinel flag (from raw values) and its replacement."""
    df = clean.fill_category(raw, R.GENDER, R.GENDER_MISSING_LEVEL)
    return clean.flag_and_replace_sentinel(df, R.DAYS_EMPLOYED, R.NOT_EMPLOYED_SENTINEL, R.NOT_EMPLOYED_FLAG, 0)


def _finish_application(df: DataFrame, caps: Mapping[str, float], keep_missing: tuple[str, ...]) -> DataFrame:
    df = clean.apply_caps(df, caps)
    df = clean.dedup_keep_first(df, [R.APPLICANT_KEY], ROW_ORDER)
    return clean.fill_numeric(df, 0, exclude=keep_missing)


def _flag_last(df: DataFrame) -> DataFrame:
    """Raw columns in their order, the row order next, the new flag last."""
    if R.NOT_EMPLOYED_FLAG not in df.columns:
        return df
    others = [c for c in df.columns if c != R.NOT_EMPLOYED_FLAG]
    return df.select(*others, R.NOT_EMPLOYED_FLAG)


def clean_application_train(raw: DataFrame, caps: Mapping[str, float] | None = None) -> tuple[DataFrame, dict]:
    """Clean raw training rows; returns the cleaned rows (with ``_row_order``) and the caps.

    Order matters: caps are learned on all raw rows before deduplication and
    before zero-filling, so repeats count and filled zeros do not. The label
    keeps its gaps.
    """
    if caps is None:
        caps = fit_amount_caps(raw)
    df = _finish_application(prepare_application(raw), caps, keep_missing=(R.LABEL,))
    return _flag_last(df), dict(caps)


def clean_application_test(raw: DataFrame, train_caps: Mapping[str, float]) -> DataFrame:
    """Clean raw test rows with caps learned on training rows; no column is spared from filling."""
    df = _finish_application(prepare_application(raw), train_caps, keep_missing=())
    return _flag_last(df)


def clean_bureau(raw: DataFrame) -> DataFrame:
    """Every missing value filled: numbers with 0, text with '0'. No row is removed."""
    return clean.fill_all(raw, 0)


def clean_bureau_balance(raw: DataFrame) -> DataFrame:
    """STATUS outside the allowed codes, missing included, becomes 'X'."""
    return clean.coerce_to_domain(raw, R.STATUS_COLUMN, R.VALID_STATUS_CODES, R.STATUS_DEFAULT)
