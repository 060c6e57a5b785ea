"""Differing rows and column references on small made-up tables."""

import random
from collections import Counter

from scrubline.operators.difference import table_difference
from scrubline.operators.discovery import references


def test_difference_matches_counted_rows(spark):
    pick = random.Random(6)
    rows = [(pick.choice([None, *range(30)]), pick.choice([0, 1]), pick.choice([None, "a", "A"])) for _ in range(200)]
    other = rows[15:] + rows[60:64] + [(5, 0, "new"), (99, 1, None)]
    table = lambda x: spark.createDataFrame(x, "a long, b long, c string").repartition(3)
    missing, extra = Counter(), Counter()
    for row, n in (Counter(rows) - Counter(other)).items():
        missing[row[:2]] += n
    for row, n in (Counter(other) - Counter(rows)).items():
        extra[row[:2]] += n
    found = {(r.a, r.b): (r.rows_missing, r.rows_extra, r.change) for r in table_difference(table(rows), table(other), ["a", "b"]).collect()}
    name = lambda k: "lost" if not extra[k] else "added" if not missing[k] else "changed"
    assert found == {k: (missing[k], extra[k], name(k)) for k in missing | extra}
    assert table_difference(table(rows), table(rows[::-1]), ["a"]).count() == 0
    assert table_difference(table(rows), table([]), ["a"]).count() == len({r[0] for r in rows})


def test_references_of_two_tables(spark):
    parent = spark.createDataFrame([(1, "x"), (2, "y"), (3, None), (None, "1")], "id long, name string")
    child = spark.createDataFrame([(1.0, "X"), (1.0, "y"), (2.0, "y"), (9.0, None), (None, "z")], "ref double, tag string")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in references({"p": parent, "c": child}).collect()}
    assert found == {
        ("c", "ref", "p", "id"): (3, 2, 2 / 3, 1.0),
        ("p", "id", "c", "ref"): (3, 2, 2 / 3, 3 / 4),
        ("c", "tag", "p", "name"): (3, 1, 1 / 3, 1.0),
        ("p", "name", "c", "tag"): (3, 1, 1 / 3, 3 / 4),
    }
