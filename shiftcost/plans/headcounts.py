"""Estimates of how many different employees worked in any period, from stored summaries.

Each branch and day has a small sketch of its employee ids. Sketches merge, so
a period of any length is answered from those of its days, without the records. New records add
sketches of their own; those stored before stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Registers of a sketch, as a power of two: the usual error of an estimate is below one percent.
PRECISION = 14


def add_summaries(ts: DataFrame, employees: DataFrame, path: str) -> None:
    """Add the sketches of all branches and days in ``ts`` to the table at ``path``.

    An employee counts for every branch that any HR row gives them.
    """
    days = ts.where(F.col("employee_id").isNotNull()).select("employee_id", "date").distinct()
    homes = (employees.where(F.col("branch_id").isNotNull())
             .select(F.col("employe_id").alias("employee_id"), "branch_id").distinct())
    (days.join(homes, "employee_id").groupBy("branch_id", "date")
     .agg(F.hll_sketch_agg("employee_id", PRECISION).alias("sketch"))
     .repartition("date").withColumn("year", F.year("date")).write.mode("append").partitionBy("year").parquet(path))


def employees_in_periods(spark: SparkSession, path: str, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """first_day, last_day, branch_id and the estimated number of different employees, both days included.

    Repeated periods count once. Branches without an employee in a period have no row.
    """
    asked = F.array(*[F.struct(F.lit(first).alias("first_day"), F.lit(last).alias("last_day")) for first, last in sorted(set(periods))])
    covering = F.filter(asked, lambda p: F.col("date").between(p["first_day"], p["last_day"]))
    return (spark.read.parquet(path).where(F.col("date").between(min(first for first, _ in periods), max(last for _, last in periods)))
            .select(F.explode(covering).alias("period"), "branch_id", "sketch")
            .groupBy("period.first_day", "period.last_day", "branch_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("employees_est")))
