"""Grouped statistics over the stored model and the timing measurements.

Plain aggregates (count, sum, min, max, mean) use Spark's two-phase hash
aggregation: partial results are combined on the map side, so a department or
workload holding a large share of all rows shuffles one small row per task.
Order statistics use ``rolebook.functions.stats``; approximate ones use
mergeable sketches (quantile summaries, HyperLogLog++) of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolebook.functions import stats
from rolebook.sources.tables import Tables


def _mean(c: str):
    """Mean of non-null values as a double: exact sum divided by the count."""
    return F.sum(c).cast("double") / F.count(c)


def department_statistics(t: Tables) -> DataFrame:
    """Head count and salary statistics per exact department, best paid first."""
    return (
        t.employee.groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("employee_count"),
            _mean("salary").alias("avg_salary"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
            F.sum("salary").cast("decimal(20,2)").alias("total_salary"),
        )
        .orderBy(F.desc_nulls_first("avg_salary"), F.asc_nulls_last("department"))
    )


def departments(t: Tables) -> DataFrame:
    """Distinct department strings, ascending in code point order, null last."""
    return t.employee.select("department").distinct().orderBy(F.asc_nulls_last("department"))


def tier_statistics(t: Tables) -> DataFrame:
    """Customer count and loyalty point statistics per exact tier string."""
    return (
        t.customer.groupBy("customer_tier")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            _mean("loyalty_points").alias("avg_points"),
            F.min("loyalty_points").alias("min_points"),
            F.max("loyalty_points").alias("max_points"),
            F.sum(F.col("loyalty_points").cast("long")).alias("total_points"),
        )
        .orderBy(F.desc_nulls_first("avg_points"), F.asc_nulls_last("customer_tier"))
    )


def department_salary_median(t: Tables) -> DataFrame:
    """Exact median salary per department; null for a department without salary."""
    counts = t.employee.groupBy("department").agg(F.count("salary").alias("salary_count"))
    medians = stats.exact_median(t.employee, ["department"], "salary", "median_salary")
    return counts.join(medians, counts["department"].eqNullSafe(medians["department"]), "left").select(
        counts["department"], "salary_count", "median_salary"
    )


def registrations_by_month(t: Tables) -> DataFrame:
    """Customers per registration month (first day) and exact tier."""
    return (
        t.customer.groupBy(
            F.trunc("registration_date", "month").alias("month"), "customer_tier"
        ).agg(F.count(F.lit(1)).alias("customers"))
    )


def hires_by_year(t: Tables) -> DataFrame:
    """Hires per exact department and calendar year of hire."""
    return t.employee.groupBy("department", F.year("hire_date").alias("hire_year")).agg(
        F.count(F.lit(1)).alias("hires"), F.count("salary").alias("with_salary")
    )


def manager_span(t: Tables) -> DataFrame:
    """Direct reports, their departments and mean salary per named manager."""
    spans = (
        t.employee.where(F.col("manager_id").isNotNull())
        .groupBy("manager_id")
        .agg(
            F.count(F.lit(1)).alias("direct_reports"),
            F.countDistinct("department").alias("report_departments"),
            _mean("salary").alias("avg_report_salary"),
        )
    )
    known = t.employee.select(F.col("employee_id").alias("manager_id")).distinct().withColumn(
        "manager_exists", F.lit(True)
    )
    return spans.join(known, "manager_id", "left").select(
        "manager_id", "direct_reports", "report_departments", "avg_report_salary",
        F.coalesce("manager_exists", F.lit(False)).alias("manager_exists"),
    )


def email_case_collisions(t: Tables) -> DataFrame:
    """Lower-cased emails that more than one exact email string folds onto."""
    return (
        t.person.where(F.col("email").isNotNull())
        .groupBy(F.lower("email").alias("email_key"))
        .agg(
            F.countDistinct("email").alias("variants"),
            F.countDistinct("person_id").alias("persons"),
        )
        .where(F.col("variants") >= 2)
    )


def timing_summary(timings: DataFrame) -> DataFrame:
    """Count, mean, median, sample deviation, extremes and p95 per workload name.

    p95 is the value at zero-based position floor(0.95 n) of the sorted values;
    the deviation of a single value is 0.
    """
    basic = timings.groupBy("name").agg(
        F.count(F.lit(1)).alias("iterations"),
        F.avg("value").alias("mean"),
        F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("stdev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    order = stats.exact_quantiles(
        timings, ["name"], "value",
        {
            "_lo": stats.median_position_low,
            "_hi": stats.median_position_high,
            "p95": lambda n: stats.percent_position(n, 95),
        },
    ).select("name", ((F.col("_lo") + F.col("_hi")) / 2).alias("median"), "p95")
    return basic.join(order, "name").select(
        "name", "iterations", "mean", "median", "stdev", "min", "max", "p95"
    )


# Approximate statistics -----------------------------------------------------

# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_department_salary_quantiles(t: Tables) -> DataFrame:
    """p50, p90 and p99 salary per department from a mergeable quantile sketch."""
    q = F.percentile_approx("salary", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        t.employee.groupBy("department")
        .agg(F.count("salary").alias("salary_count"), q.alias("_q"))
        .select(
            "department",
            "salary_count",
            *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
        )
    )


def approx_timing_percentiles(timings: DataFrame) -> DataFrame:
    """p50, p95 and p99 of the timings per workload from a quantile sketch."""
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        timings.groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("name", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(("p50", "p95", "p99"))])
    )


# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def approx_email_domains(t: Tables) -> DataFrame:
    """Estimated distinct emails per lower-cased domain (text after the last '@')."""
    return (
        t.person.where(F.col("email").contains("@"))
        .groupBy(F.lower(F.substring_index("email", "@", -1)).alias("domain"))
        .agg(F.approx_count_distinct("email", DISTINCT_RSD).alias("distinct_emails"))
    )


def hot_customers(adjustments: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all distinct loyalty changes.

    Changes are counted per customer with repeated deliveries (equal ``seq``)
    merged; counting distinct ``(customer_id, seq)`` pairs shuffles on the
    pair, which no hot customer can skew, and the total is one scalar.
    """
    per_customer = adjustments.groupBy("customer_id").agg(F.countDistinct("seq").alias("changes"))
    total = adjustments.agg(F.countDistinct("seq")).first()[0] or 0
    return per_customer.where(F.col("changes") >= F.lit(share * total))


_D = "(SELECT DISTINCT * FROM {t})"

DEPARTMENT_STATISTICS_SQL = f"""
SELECT department, count(*)::BIGINT AS employee_count,
       sum(salary)::DOUBLE / count(salary) AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary,
       sum(salary)::DECIMAL(20,2) AS total_salary
FROM {_D.format(t='employee_role')} e GROUP BY department
ORDER BY avg_salary DESC NULLS FIRST, department NULLS LAST
"""

DEPARTMENTS_SQL = "SELECT DISTINCT department FROM employee_role ORDER BY department NULLS LAST"

TIER_STATISTICS_SQL = f"""
SELECT customer_tier, count(*)::BIGINT AS customers,
       sum(loyalty_points)::DOUBLE / count(loyalty_points) AS avg_points,
       min(loyalty_points) AS min_points, max(loyalty_points) AS max_points,
       sum(loyalty_points)::BIGINT AS total_points
FROM {_D.format(t='customer_role')} c GROUP BY customer_tier
ORDER BY avg_points DESC NULLS FIRST, customer_tier NULLS LAST
"""

DEPARTMENT_SALARY_MEDIAN_SQL = f"""
SELECT department, count(salary)::BIGINT AS salary_count, median(salary)::DOUBLE AS median_salary
FROM {_D.format(t='employee_role')} e GROUP BY department
"""

REGISTRATIONS_BY_MONTH_SQL = f"""
SELECT date_trunc('month', registration_date)::DATE AS month, customer_tier, count(*)::BIGINT AS customers
FROM {_D.format(t='customer_role')} c GROUP BY ALL
"""

HIRES_BY_YEAR_SQL = f"""
SELECT department, year(hire_date)::INT AS hire_year, count(*)::BIGINT AS hires,
       count(salary)::BIGINT AS with_salary
FROM {_D.format(t='employee_role')} e GROUP BY ALL
"""

MANAGER_SPAN_SQL = f"""
SELECT manager_id, count(*)::BIGINT AS direct_reports,
       count(DISTINCT department)::BIGINT AS report_departments,
       sum(salary)::DOUBLE / count(salary) AS avg_report_salary,
       manager_id IN (SELECT employee_id FROM employee_role) AS manager_exists
FROM {_D.format(t='employee_role')} e WHERE manager_id IS NOT NULL GROUP BY manager_id
"""

EMAIL_CASE_COLLISIONS_SQL = f"""
SELECT lower(email) AS email_key, count(DISTINCT email)::BIGINT AS variants,
       count(DISTINCT person_id)::BIGINT AS persons
FROM {_D.format(t='person')} p WHERE email IS NOT NULL GROUP BY lower(email)
HAVING count(DISTINCT email) >= 2
"""

TIMING_SUMMARY_SQL = """
WITH r AS (
    SELECT name, value, row_number() OVER (PARTITION BY name ORDER BY value) - 1 AS pos,
           count(*) OVER (PARTITION BY name) AS n
    FROM bench_timings
)
SELECT name, count(*)::BIGINT AS iterations, avg(value) AS mean, median(value) AS median,
       coalesce(stddev_samp(value), 0) AS stdev, min(value) AS min, max(value) AS max,
       max(CASE WHEN pos = (95 * n) // 100 THEN value END) AS p95
FROM r GROUP BY name
"""
