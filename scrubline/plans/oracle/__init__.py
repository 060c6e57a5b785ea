"""Reference SQL (DuckDB dialect) stating what each report or cleaned table holds.

Each ``<name>.sql`` computes the same result as the job of that name in
:mod:`scrubline.plans.jobs`, over views named after the source tables. They
are independent statements of the rules, used to check the Spark jobs. A
statement may stand on another one's result: ``{name}`` is that one's text.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda other: f"(\n{load(other[1])}\n)", text)
