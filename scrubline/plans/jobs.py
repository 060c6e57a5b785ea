"""Batch jobs over the credit tables, one per report or cleaned output.

Every job takes a Spark session and the folder that holds the source tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that fit
statistics (caps, fences) run those small aggregates when called; everything
else stays lazy until the caller acts on the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.concurrent import concurrent_map
from scrubline.functions.columns import ROW_ORDER, missing_value_free
from scrubline.operators import clean, discovery, distributions, key_search, keys, ledger, months, quality
from scrubline.operators.quantiles import quantile_rows
from scrubline.plans import cleaning
from scrubline.plans import recipes as R
from scrubline.scratch import scratch_root
from scrubline.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def raw_tables(spark: SparkSession, source_dir: str, names=R.SOURCE_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in names}


def cleaned_tables(
    spark: SparkSession, source_dir: str, keep_row_order: bool = False, amounts: bool = True
) -> dict[str, DataFrame]:
    """The four cleaned tables; the training caps are fitted once and reused for test.

    Without ``amounts`` no caps are fitted or applied, for jobs that look at keys or counts only.
    """
    raw = raw_tables(spark, source_dir)
    train, caps = cleaning.clean_application_train(raw[R.TRAIN], None if amounts else {})
    test = cleaning.clean_application_test(raw[R.TEST], caps)
    out = {
        R.TRAIN: train,
        R.TEST: test,
        R.BUREAU: cleaning.clean_bureau(raw[R.BUREAU]),
        R.BUREAU_BALANCE: cleaning.clean_bureau_balance(raw[R.BUREAU_BALANCE]),
    }
    if not keep_row_order:
        out = {name: clean.without_row_order(df) for name, df in out.items()}
    return out


def category_rules(spark: SparkSession, source_dir: str) -> dict[str, dict[str, list[str]]]:
    return quality.rules_from_table(read_table(spark, source_dir, R.CATEGORY_RULES))


# ---------------------------------------------------------------- cleaning


def clean_application_train(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned training applications: one row per applicant, the label's gaps kept."""
    train, _caps = cleaning.clean_application_train(read_table(spark, source_dir, R.TRAIN))
    return clean.without_row_order(train)


def clean_application_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned test applications, capped with the caps fitted on raw training rows."""
    caps = cleaning.fit_amount_caps(read_table(spark, source_dir, R.TRAIN))
    test = cleaning.clean_application_test(read_table(spark, source_dir, R.TEST), caps)
    return clean.without_row_order(test)


def clean_bureau(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bureau credits with every gap filled (0 for numbers, '0' for text)."""
    return cleaning.clean_bureau(read_table(spark, source_dir, R.BUREAU))


def clean_bureau_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly balances with every status outside the allowed codes set to 'X'."""
    return cleaning.clean_bureau_balance(read_table(spark, source_dir, R.BUREAU_BALANCE))


def _per_application_table(spark: SparkSession, source_dir: str, build) -> DataFrame:
    frames = []
    for name in (R.TRAIN, R.TEST):
        df = read_table(spark, source_dir, name)
        frames.append(build(df).select(F.lit(name).alias("table_name"), "*"))
    return _union(frames)


def fill_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender with its missing level, per application row."""
    return _per_application_table(
        spark,
        source_dir,
        lambda df: clean.fill_category(df, R.GENDER, R.GENDER_MISSING_LEVEL).select(ROW_ORDER, R.GENDER),
    )


def flag_unemployed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 0/1 not-employed flag taken from raw employment days, per application row."""
    return _per_application_table(
        spark,
        source_dir,
        lambda df: clean.flag_sentinel(df, R.DAYS_EMPLOYED, R.NOT_EMPLOYED_SENTINEL, R.NOT_EMPLOYED_FLAG).select(
            ROW_ORDER, R.NOT_EMPLOYED_FLAG
        ),
    )


def replace_days_employed_sentinel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employment days with the not-employed sentinel set to 0, per application row."""
    return _per_application_table(
        spark,
        source_dir,
        lambda df: clean.replace_sentinel(df, R.DAYS_EMPLOYED, R.NOT_EMPLOYED_SENTINEL, 0).select(
            ROW_ORDER, R.DAYS_EMPLOYED
        ),
    )


def fit_amount_caps(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(column_name, cap)``: 99th percentiles of the amounts on raw training rows."""
    caps = cleaning.fit_amount_caps(read_table(spark, source_dir, R.TRAIN))
    return clean.caps_frame(spark, caps)


def winsorize_train_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw training amounts capped at the training caps, per row."""
    train = read_table(spark, source_dir, R.TRAIN)
    capped, _caps = clean.winsorize_upper(train, R.AMOUNT_CAP_COLUMNS, R.AMOUNT_CAP_QUANTILE)
    return capped.select(ROW_ORDER, *[c for c in R.AMOUNT_CAP_COLUMNS if c in capped.columns])


def apply_train_caps_to_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw test amounts capped with caps learned on training rows, per row."""
    caps = cleaning.fit_amount_caps(read_table(spark, source_dir, R.TRAIN))
    test = clean.apply_caps(read_table(spark, source_dir, R.TEST), caps)
    return test.select(ROW_ORDER, *[c for c in R.AMOUNT_CAP_COLUMNS if c in test.columns])


def dedup_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earliest row per applicant id in each application table."""
    return _per_application_table(
        spark,
        source_dir,
        lambda df: clean.dedup_keep_first(df, [R.APPLICANT_KEY]).select(ROW_ORDER, R.APPLICANT_KEY),
    )


def duplicate_drop_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after deduplication on applicant id, per application table."""
    return _per_application_table(spark, source_dir, lambda df: clean.duplicate_drop_count(df, [R.APPLICANT_KEY]))


def fill_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw training rows with numeric gaps set to 0, the label excepted."""
    return clean.fill_numeric(read_table(spark, source_dir, R.TRAIN), 0, exclude=(R.LABEL,))


def fill_numeric_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw test rows with every numeric gap set to 0."""
    return clean.fill_numeric(read_table(spark, source_dir, R.TEST), 0)


def coerced_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many balance statuses the cleaning replaces: missing ones and invalid present ones."""
    bb = read_table(spark, source_dir, R.BUREAU_BALANCE)
    status = F.col(R.STATUS_COLUMN).cast("string")
    counts = bb.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(status.isNull()).cast("long").alias("n_missing"),
        F.count_if(status.isNotNull() & ~status.isin(list(R.VALID_STATUS_CODES))).cast("long").alias(
            "n_invalid_present"
        ),
    )
    return counts.withColumn("n_replaced", F.col("n_missing") + F.col("n_invalid_present"))


def sentinel_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, sentinel rows and missing employment days per application table."""

    def build(df: DataFrame) -> DataFrame:
        days = F.col(R.DAYS_EMPLOYED)
        return df.agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.count_if(days == F.lit(R.NOT_EMPLOYED_SENTINEL)).cast("long").alias("n_sentinel"),
            F.count_if(days.isNull()).cast("long").alias("n_missing"),
        )

    return _per_application_table(spark, source_dir, build)


def values_above_train_caps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per application table and amount column: the training cap and how many raw values exceed it."""
    caps = cleaning.fit_amount_caps(read_table(spark, source_dir, R.TRAIN))
    frames = []
    for name in (R.TRAIN, R.TEST):
        df = read_table(spark, source_dir, name)
        capped = [(c, cap) for c, cap in caps.items() if c in df.columns]
        if not capped:
            continue
        aggs = []
        for i, (c, cap) in enumerate(capped):
            v = missing_value_free(df, c).cast("double")
            aggs += [F.count(v).alias(f"p{i}"), F.count_if(v > F.lit(cap)).alias(f"a{i}")]
        one = df.agg(*aggs)
        structs = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(cap).alias("cap"),
                F.col(f"p{i}").cast("long").alias("n_present"),
                F.col(f"a{i}").cast("long").alias("n_above"),
            )
            for i, (c, cap) in enumerate(capped)
        ]
        frames.append(one.select(F.lit(name).alias("table_name"), F.inline(F.array(*structs))))
    if not frames:
        return spark.createDataFrame(
            [], "table_name string, column_name string, cap double, n_present bigint, n_above bigint"
        )
    return _union(frames)


def numeric_columns_with_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric columns that need filling, per application table (the label never)."""
    train = read_table(spark, source_dir, R.TRAIN)
    test = read_table(spark, source_dir, R.TEST)
    return quality.numeric_columns_with_missing(train, R.TRAIN, exclude=(R.LABEL,)).unionByName(
        quality.numeric_columns_with_missing(test, R.TEST)
    )


# ---------------------------------------------------------------- shapes and previews


def table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and data columns of the four raw tables."""
    return quality.table_shapes(raw_tables(spark, source_dir))


def table_shapes_after_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of the four cleaned tables."""
    return quality.table_shapes(cleaned_tables(spark, source_dir, amounts=False))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first two raw training rows in file order."""
    return quality.preview_rows(read_table(spark, source_dir, R.TRAIN), 2)


def preview_cleaned_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first two cleaned training rows, ordered by the kept raw rows."""
    train, _caps = cleaning.clean_application_train(read_table(spark, source_dir, R.TRAIN))
    return clean.without_row_order(quality.preview_rows(train, 2))


# ---------------------------------------------------------------- quality


def missing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing counts and shares per raw table and column with gaps."""
    return _union([quality.missing_report(df, name) for name, df in raw_tables(spark, source_dir).items()])


def high_missing_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw columns missing in at least half of the rows (rounded share)."""
    return quality.high_missing_alerts(missing_report(spark, source_dir), 50.0)


def top_missing_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most incomplete columns of each raw table."""
    return quality.top_missing_columns(missing_report(spark, source_dir), 10)


def invalid_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present values off each checked column's allow-list, per raw table."""
    rules = category_rules(spark, source_dir)
    frames = []
    for name, df in raw_tables(spark, source_dir).items():
        checked = {c: a for c, a in rules.get(name, {}).items() if a}
        frames.append(quality.invalid_categories(df, name, checked))
    return _union(frames)


def table_fences(tables: dict[str, DataFrame], method: str = "exact", accuracy: int = 10_000) -> dict:
    """Tukey fences of every table, fitted concurrently (the tables are independent)."""
    fitted = concurrent_map(
        lambda item: quality.iqr_fence_rows(item[1], method=method, accuracy=accuracy), list(tables.items())
    )
    return dict(zip(tables, fitted))


def _fence_frame(spark: SparkSession, fences: dict) -> DataFrame:
    rows = [(name, *f) for name, table in fences.items() for f in table]
    return spark.createDataFrame(rows, quality.FENCE_SCHEMA)


def iqr_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles and Tukey fences of every numeric raw column."""
    return _fence_frame(spark, table_fences(raw_tables(spark, source_dir)))


def iqr_outlier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values strictly outside the Tukey fences, per raw table and numeric column."""
    tables = raw_tables(spark, source_dir)
    fences = table_fences(tables)
    return _union([quality.iqr_outlier_counts(df, name, fences=fences[name]) for name, df in tables.items()])


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values, invalid categories and outliers of the raw tables, with severities."""
    tables = raw_tables(spark, source_dir)
    return quality.quality_suite(tables, category_rules(spark, source_dir), fences=table_fences(tables))


def quality_suite_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality suite run on the cleaned tables.

    The suite reads each table several times (row count, quantiles, counts),
    so the cleaned tables are checkpointed once into the session's shared
    checkpoint folder instead of re-running the cleaning for every pass.
    """
    scratch_root(spark)
    tables = {name: df.checkpoint(eager=True) for name, df in cleaned_tables(spark, source_dir).items()}
    return quality.quality_suite(tables, category_rules(spark, source_dir), fences=table_fences(tables))


# ---------------------------------------------------------------- approximate statistics


def approx_amount_caps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate amount caps (rank error at most 0.1 % of the rows) from one sketch."""
    train = read_table(spark, source_dir, R.TRAIN)
    present = [c for c in R.AMOUNT_CAP_COLUMNS if c in train.columns]
    rows = quantile_rows(train, present, [R.AMOUNT_CAP_QUANTILE], method="approx", accuracy=10_000)
    return clean.caps_frame(spark, {name: v for name, _p, v, n in rows if n > 0 and v is not None})


def approx_iqr_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and fences (rank error at most 1 % of the rows) from one sketch per table."""
    return _fence_frame(spark, table_fences(raw_tables(spark, source_dir), method="approx", accuracy=1_000))


def approx_duplicate_drop_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows deduplication would remove, from a HyperLogLog estimate of distinct applicants."""

    def build(df: DataFrame) -> DataFrame:
        key = F.col(R.APPLICANT_KEY)
        counts = df.agg(
            F.count(F.lit(1)).cast("long").alias("rows_before"),
            (
                F.approx_count_distinct(key, 0.005)
                + F.when(F.count_if(key.isNull()) > 0, F.lit(1)).otherwise(F.lit(0))
            )
            .cast("long")
            .alias("rows_after"),
        )
        return counts.withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))

    return _per_application_table(spark, source_dir, build)


# ---------------------------------------------------------------- keys


def _key_report(tables: dict[str, DataFrame], build) -> DataFrame:
    return _union([build(tables[spec.table], spec.table, list(spec.columns)) for spec in R.PRIMARY_KEYS])


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repeated or missing primary key in the raw tables."""
    return _key_report(raw_tables(spark, source_dir), keys.primary_key_violations)


def primary_key_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct, repeated and missing key counts per raw table."""
    return _key_report(raw_tables(spark, source_dir), keys.primary_key_summary)


def cleaned_primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key violations in the four cleaned tables."""
    return _key_report(cleaned_tables(spark, source_dir, amounts=False), keys.primary_key_violations)


def _relation_report(spark: SparkSession, source_dir: str, build) -> DataFrame:
    tables = raw_tables(spark, source_dir)
    return _union(
        [
            build(tables[r.child_table], r.child_column, tables[r.parent_table], r.parent_column, r.name)
            for r in R.FOREIGN_KEYS
        ]
    )


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child keys with no parent, per relation, with their row counts."""
    return _relation_report(spark, source_dir, keys.foreign_key_orphans)


def foreign_key_orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows, orphan rows and orphan keys per relation."""
    return _relation_report(spark, source_dir, keys.foreign_key_orphan_counts)


def candidate_key_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The smallest column sets that identify the rows of each cleaned table, and whether the warehouse declares them."""
    tables = cleaned_tables(spark, source_dir)
    declared = {spec.table: set(spec.columns) for spec in R.PRIMARY_KEYS}
    found = zip(tables, concurrent_map(key_search.smallest_keys, tables.values()), strict=True)
    rows = [(name, ", ".join(key), len(key), set(key) == declared[name]) for name, keys_found in found for key in keys_found]
    return spark.createDataFrame(rows, "table_name string, key_columns string, n_columns bigint, declared boolean")


def reference_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns of the raw tables refer to which, found from their values."""
    return discovery.references({name: clean.without_row_order(df) for name, df in raw_tables(spark, source_dir).items()})


# ---------------------------------------------------------------- loading


def load_batch_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-batch and running row counts of loading each cleaned table in 10,000-row batches."""
    tables = cleaned_tables(spark, source_dir, amounts=False)
    return _union([ledger.load_batch_ledger(df, name, R.LOAD_BATCH_ROWS) for name, df in tables.items()])



# ---------------------------------------------------------------- modelling


def default_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of payment difficulty for every cleaned test applicant, from a model fitted on cleaned training rows."""
    from scrubline.operators import model

    tables = cleaned_tables(spark, source_dir)
    scratch_root(spark)
    # Fitting reads the training rows many times; clean them once.
    train = tables[R.TRAIN].checkpoint(eager=True)
    fitted = model.fit_binary_classifier(train, R.LABEL, exclude=(R.APPLICANT_KEY,))
    return model.score(fitted, tables[R.TEST], R.APPLICANT_KEY)


def _holdout(spark: SparkSession, source_dir: str) -> tuple[float, int, int, int]:
    from scrubline.operators import model

    scratch_root(spark)
    train = cleaned_tables(spark, source_dir)[R.TRAIN].checkpoint(eager=True)
    even = train.filter(F.col(R.APPLICANT_KEY) % 2 == 0)
    odd = train.filter((F.col(R.APPLICANT_KEY) % 2 == 1) & F.col(R.LABEL).isNotNull())
    fitted = model.fit_binary_classifier(even, R.LABEL, exclude=(R.APPLICANT_KEY,))
    auc = model.area_under_roc(model.score(fitted, odd, R.APPLICANT_KEY), odd, R.APPLICANT_KEY, R.LABEL)
    sizes = odd.agg(F.count(F.lit(1)), F.count_if(F.col(R.LABEL) == 1)).first()
    n_train = even.filter(F.col(R.LABEL).isNotNull()).count()
    return auc, int(n_train), int(sizes[0]), int(sizes[1])


def default_risk_holdout_auc(spark: SparkSession, source_dir: str) -> float:
    """Area under ROC of the same procedure trained on even applicant ids and scored on odd ones."""
    return _holdout(spark, source_dir)[0]


def risk_model_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out quality of the risk model: trained on even ids, scored on labelled odd ids.

    One row: ``(n_train, n_scored, n_scored_positive, auc)``.
    """
    auc, n_train, n_scored, n_pos = _holdout(spark, source_dir)
    return spark.createDataFrame(
        [(n_train, n_scored, n_pos, auc)], "n_train bigint, n_scored bigint, n_scored_positive bigint, auc double"
    )


# ---------------------------------------------------------------- applicant history

LATE_STATUS_CODES = ("1", "2", "3", "4", "5")


def applicant_credit_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per training applicant: the credits that other lenders reported, and their monthly history.

    ``(SK_ID_CURR, n_credits, n_active, credit_sum, debt_sum, max_days_overdue,
    n_balance_months, n_late_months)``; applicants without bureau records get zeros.
    A credit counts once, as last reported. A month counts once per credit, and
    is late if any report of it has a status band from 1 to 5 (days past due).
    Raw ids are joined, so rows without an id match nothing.
    """
    raw, key, credit = raw_tables(spark, source_dir), R.APPLICANT_KEY, "SK_ID_BUREAU"
    facts = ["CREDIT_ACTIVE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "CREDIT_DAY_OVERDUE"]
    latest = Window.partitionBy(credit).orderBy(
        F.desc_nulls_last("DAYS_CREDIT_UPDATE"), *(F.desc_nulls_last(c) for c in (key, *facts))
    )
    credits = (
        raw[R.BUREAU]
        .where(F.col(credit).isNotNull())
        .select(credit, key, *facts, F.row_number().over(latest).alias("report"))
        .where("report = 1")
    )
    month = F.col("MONTHS_BALANCE")
    # One bit per month: a credit is a few numbers per 64 months, however many reports it has.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), month.bitwiseAND(F.lit(63)).cast("int"))
    late = F.col(R.STATUS_COLUMN).isin(list(LATE_STATUS_CODES))
    months = (
        raw[R.BUREAU_BALANCE]
        .where(F.col(credit).isNotNull() & month.isNotNull())
        .groupBy(credit, F.shiftright(month.cast("long"), 6).alias("span"))
        .agg(F.bit_or(bit).alias("months"), F.bit_or(F.when(late, bit).otherwise(0)).alias("late"))
        .groupBy(credit)
        .agg(
            F.sum(F.bit_count("months").cast("long")).alias("months"),
            F.sum(F.bit_count("late").cast("long")).alias("late_months"),
        )
    )
    history = (
        credits.join(months, credit, "left")
        .groupBy(key)
        .agg(
            F.count("*").alias("n_credits"),
            F.count_if(F.col("CREDIT_ACTIVE") == "Active").alias("n_active"),
            F.sum("AMT_CREDIT_SUM").alias("credit_sum"),
            F.sum("AMT_CREDIT_SUM_DEBT").alias("debt_sum"),
            F.max("CREDIT_DAY_OVERDUE").alias("max_days_overdue"),
            F.sum("months").alias("n_balance_months"),
            F.sum("late_months").alias("n_late_months"),
        )
    )
    applicants = raw[R.TRAIN].select(key).where(F.col(key).isNotNull()).distinct()
    joined = applicants.join(history, key, "left")
    return joined.select(key, *(F.coalesce(F.col(c), F.lit(0).cast(joined.schema[c].dataType)).alias(c) for c in joined.columns[1:]))


# ---------------------------------------------------------------- distributions and histories


def train_test_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the cleaned test applications differ from the training ones, per column that both have."""
    tables = cleaned_tables(spark, source_dir)
    return distributions.drift(tables[R.TRAIN], tables[R.TEST], exclude=(R.APPLICANT_KEY,))


def risk_driver_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each cleaned training column alone separates applicants with payment difficulties from the others."""
    return distributions.separation(clean_application_train(spark, source_dir), R.LABEL, exclude=(R.APPLICANT_KEY,))


def bureau_balance_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates at which credits move from one payment status to another between consecutive months."""
    balances = clean_bureau_balance(spark, source_dir)
    return months.roll_rates(balances, "SK_ID_BUREAU", "MONTHS_BALANCE", R.STATUS_COLUMN, R.VALID_STATUS_CODES)


def bureau_balance_status_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months spent in each payment status, per credit."""
    balances = clean_bureau_balance(spark, source_dir)
    return months.status_profile(balances, "SK_ID_BUREAU", "MONTHS_BALANCE", R.STATUS_COLUMN, R.VALID_STATUS_CODES)
