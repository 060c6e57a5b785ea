"""Run independent Spark actions side by side.

Fitting statistics for several tables is a handful of small jobs per table.
Submitting them from separate driver threads lets Spark schedule their tasks
together, so small tables do not leave most executor slots idle while they
run one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")

MAX_THREADS = 8


def concurrent_map(fn: Callable[[T], R], items: Iterable[T], max_threads: int = MAX_THREADS) -> list[R]:
    """``[fn(x) for x in items]``, with the calls running in parallel threads; order is kept."""
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(max_threads, len(items))) as pool:
        return list(pool.map(fn, items))
