"""Staging, warehouse loads and the refresh pipeline, on data the tests build."""

import os

import pytest
from pyspark.sql import functions as F

from scrubline.plans import loading_jobs, refresh
from scrubline.plans import recipes as R
from scrubline.sources import staging, warehouse
from scrubline.sources.tables import TableSpec, missing_paths, specs_in
from tests.conftest import data_dir


def _target(spark, scratch, name="wh"):
    target = warehouse.CatalogTarget(f"{name}_{abs(hash(scratch)) % 10**8}", os.path.join(scratch, "warehouse"))
    warehouse.ensure_namespace(spark, target)
    return target


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_replace_removes_earlier_rows(spark, scratch):
    target = _target(spark, scratch)
    old = spark.createDataFrame([(9, 9, "old")], "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string")
    warehouse.load_replace(old, target, "bb")
    new = spark.createDataFrame([(1, 0, "C"), (1, 0, "C"), (2, -1, "X")], old.schema)
    warehouse.load_replace(new, target, "bb", batch_rows=1)
    warehouse.load_replace(new, target, "bb", batch_rows=1)
    assert _multiset(warehouse.read_table(spark, target, "bb")) == _multiset(new)


def test_append_creates_table_and_keeps_repeats(spark, scratch):
    target = _target(spark, scratch, "app")
    df = spark.range(25_000).select((F.col("id") % 7).alias("k"), F.lit("v").alias("s")).repartition(5)
    warehouse.load_append_batched(df, target, "t", batch_rows=10_000, max_writers=2)
    back = warehouse.read_table(spark, target, "t")
    assert back.count() == 25_000
    assert _multiset(back.groupBy("k").count()) == _multiset(df.groupBy("k").count())
    files = back.inputFiles()
    assert len(files) >= 3


def test_empty_table_is_created(spark, scratch):
    target = _target(spark, scratch, "empty")
    df = spark.createDataFrame([], "a bigint, b string, _row_order bigint")
    loaded = warehouse.warehouse_reload(spark, {"t": df}, target).collect()
    assert [tuple(r) for r in loaded] == [("t", 0)]
    assert warehouse.read_table(spark, target, "t").columns == ["a", "b"]


def test_missing_input_fails_before_any_write(spark, scratch):
    specs = specs_in(data_dir("odd"), R.SOURCE_TABLES[:2]) + [TableSpec("bureau", os.path.join(scratch, "nope.parquet"))]
    with pytest.raises(FileNotFoundError):
        staging.extract_to_staging(spark, specs, os.path.join(scratch, "run"))
    assert not os.path.exists(os.path.join(scratch, "run"))


def test_refresh_twice_gives_identical_tables(spark, scratch):
    specs = specs_in(data_dir("odd"), R.SOURCE_TABLES)
    target = warehouse.CatalogTarget("twice_refresh", os.path.join(scratch, "wh"))
    first = _multiset(refresh.full_refresh(spark, specs, os.path.join(scratch, "run1"), target))
    snap = {t: _multiset(warehouse.read_table(spark, target, t)) for t in R.SOURCE_TABLES}
    second = _multiset(refresh.full_refresh(spark, specs, os.path.join(scratch, "run2"), target))
    assert first == second
    for t in R.SOURCE_TABLES:
        assert _multiset(warehouse.read_table(spark, target, t)) == snap[t]
        assert "_row_order" not in warehouse.read_table(spark, target, t).columns
    counts = {r[0]: r[1:] for r in first}
    assert counts["bureau"][0] == counts["bureau"][1] == counts["bureau"][2]


def test_csv_roundtrip_job_equals_cleaned_table(spark):
    folder = data_dir("odd")
    cleaned = loading_jobs.jobs.clean_application_train(spark, folder)
    back = loading_jobs.csv_sink_roundtrip(spark, folder)
    assert back.columns == cleaned.columns
    assert back.subtract(cleaned).count() == 0 and cleaned.subtract(back).count() == 0
    assert back.count() == cleaned.count()


def test_files_of_one_table_with_different_types_combine(spark, scratch):
    from scrubline.sources.staging import CsvFile

    os.makedirs(os.path.join(scratch, "in"))
    first = os.path.join(scratch, "in", "a.csv")
    second = os.path.join(scratch, "in", "b.csv")
    with open(first, "w") as fh:
        fh.write("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n1,0,5\n1,-1,0\n")
    with open(second, "w") as fh:
        fh.write("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n2,0,X\n2,-1,c\n")
    files = [CsvFile(1, "bureau_balance.csv", first), CsvFile(2, "bureau_balance.csv", second)]
    manifest, staged = staging.extract_csv_files(spark, files, os.path.join(scratch, "run"))
    counts = {r["file_id"]: r["n_records"] for r in manifest.collect()}
    raw = spark.read.parquet(os.path.join(scratch, "run", "raw", "1"))
    assert raw.columns == ["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"] and _multiset(raw) == [("1", "-1", "0"), ("1", "0", "5")]
    table = staging.combine_files_by_table(spark, files, staged, counts)["bureau_balance"]
    assert dict(table.dtypes)["STATUS"] == "string"
    from scrubline.plans import cleaning

    rows = sorted(tuple(r) for r in cleaning.clean_bureau_balance(table).collect())
    assert rows == [(1, -1, "0", 2), (1, 0, "5", 1), (2, -1, "X", 4), (2, 0, "X", 3)]


def test_leftovers_of_a_killed_load_do_not_matter(spark, scratch):
    target = warehouse.CatalogTarget("killed_load", os.path.join(scratch, "wh"))
    first = spark.createDataFrame([(1, "a")], "id long, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "id long, v string")
    # An unregistered folder with the table's name, half-written, as a kill during a write leaves it.
    first.write.parquet(os.path.join(scratch, "wh", "t"))
    os.makedirs(os.path.join(scratch, "wh", "t", "_temporary", "0"))
    for tables in (first, second):
        assert warehouse.warehouse_reload(spark, {"t": tables}, target).first().n_rows == tables.count()
    # The table was dropped and nothing loaded after that.
    spark.sql("DROP TABLE killed_load.t")
    warehouse.load_append_batched(second, target, "t", batch_rows=1, max_writers=2)
    assert warehouse.read_table(spark, target, "t").orderBy("id").collect() == second.collect()


def test_a_replaced_table_has_normal_files(spark, scratch):
    target = warehouse.CatalogTarget("normal_files", os.path.join(scratch, "wh"))
    warehouse.ensure_namespace(spark, target)
    warehouse.load_replace(spark.range(50_000).coalesce(1), target, "t")
    assert len(warehouse.read_table(spark, target, "t").inputFiles()) == 1


def test_types_come_from_all_files_of_a_table(spark, scratch):
    # Made-up files: one holds its header only, one has a letter among the codes, ids have 19 and 20 digits.
    texts = ["id,code,long_id,other\n", "id,code,long_id,other\n1234567890123456789,05,12345678901234567890,1\n", "id,code,long_id,other\n7,X,1,2.5\n"]
    files = []
    for number, text in enumerate(texts):
        path = os.path.join(scratch, f"{number}.csv")
        with open(path, "w") as out:
            out.write(text)
        files.append(staging.CsvFile(number, "t.csv", path))
    manifest, staged = staging.extract_csv_files(spark, files, os.path.join(scratch, "run"))
    counts = {r["file_id"]: r["n_records"] for r in manifest.collect()}
    table = staging.combine_files_by_table(spark, files, staged, counts)["t"]
    assert dict(table.dtypes) == {"id": "bigint", "code": "string", "long_id": "string", "other": "double", "_row_order": "bigint"}
    assert [tuple(r)[:4] for r in table.orderBy("_row_order").collect()] == [
        (1234567890123456789, "05", "12345678901234567890", 1.0), (7, "X", "1", 2.5)
    ]


def test_tables_are_dropped_children_first_and_loaded_parents_first(spark, scratch, monkeypatch):
    target, steps = _target(spark, scratch, "order"), []
    drop, register = warehouse._drop, warehouse._register
    monkeypatch.setattr(warehouse, "_drop", lambda s, t, name: (steps.append(f"drop {name}"), drop(s, t, name)))
    monkeypatch.setattr(warehouse, "_register", lambda s, t, name, folder: (steps.append(f"load {name}"), register(s, t, name, folder)))
    tables = {"parent": spark.range(2), "child": spark.range(3)}
    for _ in range(2):
        warehouse.warehouse_reload(spark, tables, target)
    assert steps == ["drop child", "drop parent", "load parent", "load child"] * 2


def test_failed_load_leaves_the_old_tables(spark, scratch):
    target = _target(spark, scratch, "failed")
    warehouse.warehouse_reload(spark, {"parent": spark.range(2), "child": spark.range(3)}, target)
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        warehouse.warehouse_reload(spark, {"parent": spark.range(9), "child": broken}, target)
    assert [warehouse.read_table(spark, target, t).count() for t in ("parent", "child")] == [2, 3]


def test_keyed_load_sets_aside_rows_that_break_keys(spark, scratch):
    target = warehouse.CatalogTarget("keyed_test", os.path.join(scratch, "wh"))
    # Made-up balances: a repeat, two statuses for one month, a missing key part, and a key that very many rows share.
    rows = [(1, 0, "C"), (1, 0, "C"), (1, -1, "C"), (2, 0, "C"), (2, 0, "X"), (None, 0, "C"), (3, None, "0"), (3, None, "0")]
    rows += [(7, 0, str(k)) for k in range(500)]
    balances = spark.createDataFrame(rows, "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string")
    out = refresh.keyed_load(spark, {"bureau_balance": balances}, scratch, target).collect()
    assert [tuple(r) for r in out] == [("bureau_balance", 508, 2, 504, 2)]
    assert _multiset(warehouse.read_table(spark, target, "bureau_balance")) == [(1, -1, "C"), (1, 0, "C")]
    aside = warehouse.read_table(spark, target, "bureau_balance_quarantine")
    assert aside.columns == balances.columns and aside.where("SK_ID_BUREAU IS NULL OR MONTHS_BALANCE IS NULL").count() == 2


def test_keyed_load_compares_only_rows_that_share_a_key(spark, scratch):
    target = warehouse.CatalogTarget("keyed_alone", os.path.join(scratch, "wh"))
    credits = spark.range(1000).selectExpr("id AS SK_ID_BUREAU", "'Active' AS CREDIT_ACTIVE")
    # Made up: a repeat of credit 5 and a second version of credit 6.
    credits = credits.unionByName(spark.createDataFrame([(5, "Active"), (6, "Closed")], credits.schema))
    out = refresh.keyed_load(spark, {"bureau": credits}, scratch, target).collect()
    assert [tuple(r) for r in out] == [("bureau", 1002, 1, 2, 999)]
    assert spark.read.parquet(f"{scratch}/distinct/bureau").count() == 3


def test_every_missing_path_is_named(spark, scratch):
    paths = [scratch, f"{scratch}/none", f"{scratch}/b", scratch, f"{scratch}/a"]
    assert missing_paths(spark, paths) == [f"{scratch}/none", f"{scratch}/b", f"{scratch}/a"]
