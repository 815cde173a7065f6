"""Does conversion depend on a factor, or does it differ by chance only?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.distributions import chi_squared_tail
from shelfwise.functions.text import count_quoted_names
from shelfwise.sources.staging import materialize

FACTORS = ("type_of_meal", "n_participants", "sales_rep_id")


def conversion_factor_tests(outcomes: DataFrame) -> DataFrame:
    """Pearson's chi-squared test of independence for each factor and the outcome.

    Meetings without a known outcome, or without a value of the factor, are left out
    of its test. All factors are counted in one pass. The statistic is added up in
    Spark over one row for each value, so a factor may have any number of values;
    only one result row for each factor reaches the driver.
    """
    known = outcomes.where(F.col("converted").isNotNull())
    known = known.withColumn("n_participants", count_quoted_names(F.col("participants")))
    pairs = F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("value")) for f in FACTORS))
    cells = known.select("converted", F.explode(pairs).alias("pair")).select("pair.*", "converted")
    cells = cells.where(F.col("value").isNotNull()).groupBy("factor", "value", "converted").agg(F.count(F.lit(1)).alias("n"))
    cells = materialize(cells)
    totals: dict[str, dict[int, int]] = {factor: {} for factor in FACTORS}
    for r in cells.groupBy("factor", "converted").agg(F.sum("n").alias("n")).collect():
        totals[r.factor][r.converted] = r.n
    rows = []
    for factor, by_outcome in totals.items():
        meetings = sum(by_outcome.values())
        seen = [F.sum(F.when(F.col("converted") == outcome, F.col("n")).otherwise(0)) for outcome in by_outcome]
        per_value = cells.where(F.col("factor") == factor).groupBy("value").agg(
            F.sum("n").alias("n"), F.array(*(s.cast("double") for s in seen)).alias("seen")
        )
        misses = F.lit(0.0)
        for i, total in enumerate(by_outcome.values()):
            expected = F.col("n") * F.lit(total / meetings)
            misses = misses + (F.get("seen", F.lit(i)) - expected) ** 2 / expected
        found = per_value.agg(F.count(F.lit(1)).alias("values"), F.sum(misses).alias("statistic")).first()
        degrees = (found["values"] - 1) * (len(by_outcome) - 1) if meetings else 0
        statistic = float(found.statistic) if degrees > 0 else 0.0
        rows.append((factor, meetings, statistic, max(0, degrees), round(chi_squared_tail(statistic, degrees), 6)))
    schema = "factor string, meetings long, chi_squared double, degrees_of_freedom long, p_value double"
    return outcomes.sparkSession.createDataFrame(rows, schema)
