"""How long contracts last: Kaplan-Meier survival per contract type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanfit.plans.churn import read_users

CHURN_SURVIVAL = """
WITH last AS (SELECT greatest(max(begin_date), max(end_date)) AS day FROM users_churn),
contracts AS (
    SELECT type, end_date IS NOT NULL AS over, coalesce(end_date, day)::DATE - begin_date::DATE AS days
    FROM users_churn, last WHERE end_date IS NULL OR end_date >= begin_date
),
ends AS (SELECT type, days, count(*) AS ended FROM contracts WHERE over AND days IS NOT NULL GROUP BY ALL),
risk AS (
    SELECT e.type, e.days, count(*) AS at_risk, any_value(e.ended) AS ended
    FROM ends e JOIN contracts c ON c.type IS NOT DISTINCT FROM e.type AND c.days >= e.days GROUP BY e.type, e.days
)
SELECT a.type, a.days::INT, a.at_risk, a.ended, product(1 - b.ended / b.at_risk) AS survival
FROM risk a JOIN risk b ON b.type IS NOT DISTINCT FROM a.type AND b.days <= a.days
GROUP BY a.type, a.days, a.at_risk, a.ended
"""


def survival_curves(contracts: DataFrame, group: str, begin: str, end: str) -> DataFrame:
    """The share of contracts still running after each duration at which one ended.

    A contract without an end still runs on the latest date in the table. Contracts that
    end before they begin, or have no beginning, are left out. Contracts are counted by
    duration before the windows, which so hold one row for each day at most.
    """
    last = contracts.agg(F.greatest(F.max(begin), F.max(end))).first()[0]
    days = F.datediff(F.coalesce(F.col(end), F.lit(last).cast("date")), F.col(begin))
    lasting = contracts.select(group, days.alias("days"), F.col(end).isNotNull().alias("over")).where("days >= 0")
    counts = lasting.groupBy(group, "days").agg(F.count("*").alias("n"), F.count_if("over").alias("ended"))
    longest_first = Window.partitionBy(group).orderBy(F.desc("days"))
    ends = counts.withColumn("at_risk", F.sum("n").over(longest_first)).where("ended > 0")
    staying = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy(group).orderBy("days"))
    return ends.select(group, "days", "at_risk", "ended", staying.alias("survival"))


def churn_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival of customer contracts by contract type."""
    return survival_curves(read_users(spark, data_dir), "type", "begin_date", "end_date")
