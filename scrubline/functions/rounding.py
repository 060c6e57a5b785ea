"""Rounding that matches the reports' stated rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, decimals: int = 2) -> Column:
    """Round a double to ``decimals`` places, halves to even on the scaled value.

    ``rint`` rounds the scaled double half-to-even, so 1 missing in 32 rows
    (3.125 %) reports 3.12. ``round``/``bround`` first convert to decimal and
    disagree with this rule on some inputs.
    """
    scale = float(10**decimals)
    return F.rint(col * F.lit(scale)) / F.lit(scale)
