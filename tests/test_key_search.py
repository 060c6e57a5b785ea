import random
from itertools import combinations

from scrubline.operators.key_search import smallest_keys


def brute_force(rows, names):
    rows = set(rows)
    for size in range(1, len(names) + 1):
        keys = [c for c in combinations(range(len(names)), size) if len({tuple(r[k] for k in c) for r in rows}) == len(rows)]
        if keys and len(rows) > 1:
            return [tuple(names[k] for k in c) for c in keys]
    return []


def test_keys_equal_brute_force_however_few_rows_are_at_hand(spark):
    chance, names = random.Random(5), ["a", "b", "c", "d", "e"]
    for spread in ((3, 4, 5, 6, 9), (40, 7, 7, 3, 2)):
        rows = [tuple(chance.choice([None, *range(n)]) for n in spread) for _ in range(60)]
        df = spark.createDataFrame(rows + rows[:9], ", ".join(f"{c} long" for c in names))
        assert smallest_keys(df, 2) == smallest_keys(df) == brute_force(rows, names)


def test_tables_without_two_different_rows_have_no_key(spark):
    assert smallest_keys(spark.createDataFrame([(1, "x")] * 3, "a long, b string")) == []
    assert smallest_keys(spark.createDataFrame([], "a long, b string")) == []


def test_clashes_among_missing_values_are_found(spark):
    nan = float("nan")
    rows = [(k, float(k), str(k)) for k in range(20)] + [(None, nan, "a"), (None, nan, "b"), (30, nan, "c"), (31, 0.0, "1"), (32, -0.0, "0")]
    df = spark.createDataFrame(rows, "id long, amount double, name string")
    assert smallest_keys(df, at_hand=2) == [("id", "name")]
