"""The credit-application recipes: which operator runs on which table.

Only this module knows the table and column names. The values below must stay
as they are for results to agree with the established cleaning rules.
"""

from __future__ import annotations

from dataclasses import dataclass

# The four source tables, parents before children (the load order; drops run
# in reverse).
TRAIN = "application_train"
TEST = "application_test"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
SOURCE_TABLES = (TRAIN, TEST, BUREAU, BUREAU_BALANCE)

# Allow-list table used by the category checks.
CATEGORY_RULES = "category_rules"

# Applicant id, the label, and the gender column with its level for "missing".
APPLICANT_KEY = "SK_ID_CURR"
LABEL = "TARGET"
GENDER = "CODE_GENDER"
GENDER_MISSING_LEVEL = "XNA"

# Employment days: 365243 means "not employed"; it is flagged, then set to 0.
DAYS_EMPLOYED = "DAYS_EMPLOYED"
NOT_EMPLOYED_SENTINEL = 365243
NOT_EMPLOYED_FLAG = "FLAG_UNEMPLOYED"

# Amount columns capped at their 99th percentile, fitted on raw training rows.
AMOUNT_CAP_COLUMNS = ("AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY")
AMOUNT_CAP_QUANTILE = 0.99

# bureau_balance STATUS codes: C closed, X unknown, 0 to 5 days-past-due bands.
# Anything else, missing included, becomes X.
STATUS_COLUMN = "STATUS"
VALID_STATUS_CODES = ("C", "X", "0", "1", "2", "3", "4", "5")
STATUS_DEFAULT = "X"

# Insert batch size of warehouse loads.
LOAD_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class KeySpec:
    """A table's primary key; ``columns`` has one or two parts."""

    table: str
    columns: tuple[str, ...]


# Primary keys the warehouse declares.
PRIMARY_KEYS = (
    KeySpec(TRAIN, ("SK_ID_CURR",)),
    KeySpec(TEST, ("SK_ID_CURR",)),
    KeySpec(BUREAU, ("SK_ID_BUREAU",)),
    KeySpec(BUREAU_BALANCE, ("SK_ID_BUREAU", "MONTHS_BALANCE")),
)


@dataclass(frozen=True)
class Relation:
    """A child column that should refer to a parent key (never enforced)."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child_table}.{self.child_column} -> {self.parent_table}.{self.parent_column}"


FOREIGN_KEYS = (
    Relation(BUREAU, "SK_ID_CURR", TRAIN, "SK_ID_CURR"),
    Relation(BUREAU_BALANCE, "SK_ID_BUREAU", BUREAU, "SK_ID_BUREAU"),
)
