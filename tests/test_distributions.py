"""Drift, class separation and monthly histories against plain Python on small made-up tables."""

import random
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from scrubline.operators import distributions, months


def _table(spark, seed, n, labelled=True):
    pick = random.Random(seed)
    values = [None, -1.5, 0.0, 2.0, 2.0, 7.25, float(seed)]
    texts = [None, "a", "A", "a ", "b", f"only {seed}"]
    rows = [(k, pick.choice([0, 0, 1, None, 5]), pick.choice(values), pick.choice(texts), 3) for k in range(n)]
    return rows, spark.createDataFrame(rows, "id long, y long, x double, t string, same long").repartition(3)


def test_drift_matches_sorted_values(spark):
    (old, old_df), (new, new_df) = _table(spark, 1, 90), _table(spark, 2, 70)
    share = lambda rows, v: Fraction(sum(r[2] is not None and r[2] <= v for r in rows), len(rows))
    largest = max(abs(share(old, v) - share(new, v)) for v in {r[2] for r in old + new} - {None})
    before, after = Counter(r[3] for r in old), Counter(r[3] for r in new)
    texts = sum(abs(Fraction(before[t], 90) - Fraction(after[t], 70)) for t in before | after) / 2
    out = {r[0]: r[1:] for r in distributions.drift(old_df, new_df, exclude=("id", "y")).collect()}
    assert set(out) == {"x", "t", "same"} and out["same"] == (0.0, None)
    assert abs(out["x"][0] - largest) < 1e-12 and abs(out["t"][0] - texts) < 1e-12
    assert out["t"][1] == after["only 2"]
    swapped = {r[0]: r[1] for r in distributions.drift(new_df, old_df, exclude=("id", "y")).collect()}
    assert all(abs(swapped[c] - out[c][0]) < 1e-12 for c in out)
    assert distributions.drift(old_df, new_df.limit(0)).count() == 0


def test_separation_matches_all_pairs(spark):
    rows, df = _table(spark, 3, 120)
    rows = [r for r in rows if r[1] in (0, 1)]
    ones = Counter(r[3] for r in rows if r[1] == 1)
    every = Counter(r[3] for r in rows)
    number = {"x": lambda r: float("-inf") if r[2] is None else r[2], "t": lambda r: Fraction(ones[r[3]], every[r[3]]), "same": lambda r: 3}
    out = {r.column_name: r for r in distributions.separation(df, "y", exclude=("id",)).collect()}
    assert set(out) == set(number)
    for name, value in number.items():
        pairs = [(value(a), value(b)) for a in rows if a[1] == 1 for b in rows if b[1] == 0]
        auc = sum(Fraction(1) if a > b else Fraction(1, 2) if a == b else 0 for a, b in pairs) / len(pairs)
        assert abs(out[name].auc - auc) < 1e-12 and abs(out[name].strength - abs(2 * auc - 1)) < 1e-12
    assert out["same"].auc == 0.5 and out["t"].auc >= 0.5
    assert distributions.separation(df.where("y = 1"), "y").count() == 0


def test_roll_rates_and_profile(spark):
    pick = random.Random(4)
    codes = ("C", "0", "1")
    # Words of months begin at multiples of 63; -64 to -62 and 62 to 64 lie around such places.
    spans = [-130, -127, -126, -125, -64, -63, -62, -1, 0, 1, 62, 63, 64, 125, 126]
    rows = [(pick.choice([1, 2, 3, None]), pick.choice([*spans, None]), pick.choice([*codes, "other"])) for _ in range(160)]
    rows += [(4, None, "C"), (5, -3, "C"), (5, -1, "C"), (6, 0, "0"), (6, 0, "0"), (6, 0, "1"), (6, 1, "C")]
    df = spark.createDataFrame(rows, "credit long, month long, status string").repartition(3)
    seen = {r for r in rows if None not in r[:2] and r[2] in codes}
    moves = Counter((s, t) for c, m, s in seen for t in codes if (c, m + 1, t) in seen)
    totals = Counter()
    for (s, _), n in moves.items():
        totals[s] += n
    out = {(r.from_status, r.to_status): (r.n_transitions, r.share) for r in months.roll_rates(df, "credit", "month", "status", codes).collect()}
    assert {k: v[0] for k, v in out.items()} == dict(moves)
    assert all(abs(share - n / totals[s]) < 1e-12 for (s, _), (n, share) in out.items())

    profile = {r[0]: tuple(r[1:]) for r in months.status_profile(df, "credit", "month", "status", codes).collect()}
    for credit in {r[0] for r in rows} - {None}:
        by_code = [len({m for c, m, s in seen if (c, s) == (credit, code)}) for code in codes]
        assert profile[credit] == (len({m for c, m, _ in seen if c == credit}), *by_code)
    assert profile[4] == (0, 0, 0, 0)
    assert months.roll_rates(df.where(F.lit(False)), "credit", "month", "status", codes).count() == 0
