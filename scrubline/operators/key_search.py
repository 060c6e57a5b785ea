"""Find the smallest sets of columns that tell all different rows of a table apart.

Sets are tried by size. Most are refuted by a few rows at hand: two different
rows that agree in all columns of a set show that it is no key. Only sets that
these rows leave open are grouped over the whole table. If that finds two rows
that agree, they join the rows at hand and refute other sets as well, so few
sets need a pass over the table. Every key is confirmed on all rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.scratch import scratch_root

#: Rows at hand to begin with. Their number changes how many passes are made, never the result.
AT_HAND = 5_000


def _codes(rows: list[tuple]) -> np.ndarray:
    """Each column's values as numbers that are equal where the values are; missing values are equal."""
    columns = []
    for values in zip(*rows, strict=True):
        known: dict = {}
        columns.append([known.setdefault(v if v == v else "NaN", len(known)) for v in values])
    return np.array(columns, np.int64)


def _difference(codes: np.ndarray, places: tuple[int, ...]) -> int | None:
    """The columns, as bits, in which two rows differ that agree at ``places``; as few as the rows at hand show."""
    n, joined = codes.shape[1], codes[places[0]]
    for place in places[1:]:
        joined = np.unique(joined * n + codes[place], return_inverse=True)[1]
    order = np.argsort(joined, kind="stable")
    same = np.flatnonzero(joined[order[1:]] == joined[order[:-1]])
    if not len(same):
        return None
    differ = codes[:, order[same]] != codes[:, order[same + 1]]
    return sum(1 << int(k) for k in np.flatnonzero(differ[:, differ.sum(axis=0).argmin()]))


def smallest_keys(df: DataFrame, at_hand: int = AT_HAND) -> list[tuple[str, ...]]:
    """All keys with the fewest columns, each in table order; none for a table with fewer than two different rows.

    Equal rows count once, and missing values are equal to each other.
    """
    scratch_root(df.sparkSession)
    rows = df.distinct().checkpoint()
    known = [tuple(row) for row in rows.limit(max(at_hand, 2)).collect()]
    if len(known) < 2:
        return []
    codes = _codes(known)
    # A key holds at least one column of every difference between two rows.
    differences: list[int] = []
    for size in range(1, len(df.columns) + 1):
        keys = []
        for places in combinations(range(len(df.columns)), size):
            chosen = sum(1 << k for k in places)
            if not all(chosen & d for d in differences):
                continue
            if (found := _difference(codes, places)) is not None:
                differences.append(found)
                continue
            names = [df.columns[k] for k in places]
            # All rows differ, so two in one group are a clash; only the chosen columns are shuffled to find it.
            clash = rows.groupBy(*names).agg(F.count("*").alias("__rows")).where(F.col("__rows") > 1).first()
            if clash is None:
                keys.append(tuple(names))
            else:
                same = reduce(and_, (F.col(c).eqNullSafe(F.lit(clash[k]).cast(df.schema[c].dataType)) for k, c in enumerate(names)))
                known = list(dict.fromkeys([*known, *map(tuple, rows.where(same).limit(2).collect())]))
                codes = _codes(known)
        if keys:
            return keys
    return []
