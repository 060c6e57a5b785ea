"""Monthly histories as sets of months, held as bits.

A month is one bit of a 64-bit word, so the months in which an entity had a
status are a few numbers, however often each month was reported. Words are
built with a map-side combine: an entity with a tenth of all rows sends a few
of them. Sets are then compared and counted as whole words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Months of a word. The last bit repeats the first month of the next word, so neighbours always share a word.
WORD = 63


def _month_sets(df: DataFrame, entity: str, month: str, status: str, codes: Sequence[str]) -> DataFrame:
    """One row for each entity and word of months, with the months of each code as bits in ``s0``, ``s1``, ..."""
    place = F.pmod(F.col(month), F.lit(WORD)).cast("int")
    word = ((F.col(month) - place) / WORD).cast("long")
    here = F.struct(word.alias("word"), place.alias("place"))
    again = F.struct((word - 1).alias("word"), F.lit(WORD).alias("place"))
    places = F.explode(F.when(place == 0, F.array(here, again)).otherwise(F.array(here)))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at.place"))
    sets = [F.coalesce(F.bit_or(F.when(F.col("status") == code, bit)), F.lit(0)).alias(f"s{k}") for k, code in enumerate(codes)]
    rows = df.where(F.col(entity).isNotNull()).select(F.col(entity).alias("entity"), F.col(status).alias("status"), places.alias("at"))
    return rows.groupBy("entity", F.col("at.word").alias("word")).agg(*sets)


def _own_months(bits: Column) -> Column:
    return bits.bitwiseAND(F.lit((1 << WORD) - 1))


def roll_rates(df: DataFrame, entity: str, month: str, status: str, codes: Sequence[str]) -> DataFrame:
    """``(from_status, to_status, n_transitions, share)`` between consecutive months of the same entity.

    A month with several statuses takes part with each of them, and each counts once. A month without rows ends the
    chain. Rows without an entity or month, and statuses outside ``codes``, are left out.
    """
    sets = _month_sets(df.where(F.col(month).isNotNull()), entity, month, status, codes)
    pairs = [(a, b) for a in range(len(codes)) for b in range(len(codes))]
    # Moved down by one, a set's next months stand where the others' months are.
    moved = lambda b: F.call_function("shiftrightunsigned", F.col(f"s{b}"), F.lit(1))
    counts = sets.agg(*(F.sum(F.bit_count(_own_months(F.col(f"s{a}")).bitwiseAND(moved(b)))).alias(f"n{a}_{b}") for a, b in pairs))
    rows = [F.struct(F.lit(codes[a]).alias("from_status"), F.lit(codes[b]).alias("to_status"), F.col(f"n{a}_{b}").alias("n_transitions")) for a, b in pairs]
    found = counts.select(F.inline(F.array(*rows))).where("n_transitions > 0")
    return found.withColumn("share", F.col("n_transitions") / F.sum("n_transitions").over(Window.partitionBy("from_status")))


def status_profile(df: DataFrame, entity: str, month: str, status: str, codes: Sequence[str]) -> DataFrame:
    """For each entity the number of its months, and of those with each status, as ``months_<code>``.

    An entity without any month has zeros. Statuses outside ``codes`` count nowhere.
    """
    known = df.where(F.col(month).isNotNull())
    sets = _month_sets(known, entity, month, status, codes)
    union = F.lit(0).cast("long")
    for k in range(len(codes)):
        union = union.bitwiseOR(F.col(f"s{k}"))
    months = {"n_months": union} | {f"months_{code.lower()}": F.col(f"s{k}") for k, code in enumerate(codes)}
    counted = sets.select("entity", *(F.bit_count(_own_months(bits)).cast("long").alias(name) for name, bits in months.items()))
    silent = df.where(F.col(entity).isNotNull() & F.col(month).isNull()).select(F.col(entity).alias("entity")).distinct()
    every = counted.unionByName(silent, allowMissingColumns=True)
    return every.groupBy(F.col("entity").alias(entity)).agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in months))
