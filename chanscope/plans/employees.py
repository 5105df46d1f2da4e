"""Employee salary queries: department means, above-mean earners, salary ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.operators import joins, ranking
from chanscope.sources.catalog import register_views
from chanscope.sources.tables import load


def employees(spark: SparkSession, root: str) -> DataFrame:
    """The employee extract, read with its fixed schema."""
    return load(spark, root, "employees")


def department_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean salary per department (exact department text; null is one department)."""
    return joins.group_mean(employees(spark, root), "dept", "salary", "avg_salary")


def above_group_mean(spark: SparkSession, root: str) -> DataFrame:
    """Employees paid strictly more than their department's mean, with that mean."""
    out = joins.above_group_mean(employees(spark, root), "dept", "salary", "avg_salary")
    return out.select("emp_id", "dept", "salary", "avg_salary")


def rank_within(spark: SparkSession, root: str, view: str = "employees") -> DataFrame:
    """Dense salary rank within each department, highest first.

    The extract is exposed to SQL as ``view`` and ranked from there, as an analyst
    would; ranks are computed on distinct (department, salary) pairs and joined back,
    so one very large department never sorts in a single task.
    """
    register_views({view: employees(spark, root)})
    table = spark.table(view)
    ranked = ranking.rank_within(table, "dept", "salary", "rank")
    return ranked.select("emp_id", F.col("rank").cast("int").alias("rank"))
