"""Two small learners built from grouped aggregates.

Both fit a model that is a handful of aggregated tables, so fitting is one
map-side-combined aggregation over the whole table, and predicting is a join
against a table with one row per cell.  The result depends only on the set
of rows, never on their order or partitioning.

Training rows exclude keys divisible by 5, which are held out for measuring
quality on rows the model has not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolebook import schema
from rolebook.sources.tables import Tables

HOLDOUT = 5


def held_out(key: str) -> Column:
    return (F.col(key) % HOLDOUT) == 0


# ---------------------------------------------------------------------------
# Tier from loyalty points and registration date


def _tier_cells(df: DataFrame) -> DataFrame:
    """Points on a quarter-octave scale, registration in two-year steps."""
    return df.withColumns(
        {
            "_pb": F.floor(F.log2(F.greatest(F.col("loyalty_points"), F.lit(0)) + 1) * 4),
            "_yb": F.floor(F.year("registration_date") / 2),
        }
    )


def _majority(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    counts = df.groupBy(*keys, "customer_tier").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*keys).agg(F.max(F.struct("_n", "customer_tier"))["customer_tier"].alias(name))


def tier_classifier(t: Tables) -> DataFrame:
    """A predicted tier for every customer, one of the four tiers.

    The model is the most frequent labelled tier per cell of (points band,
    registration band), backed off to the points band alone and then to the
    overall most frequent tier for cells without training rows.
    """
    labelled = _tier_cells(
        t.customer.where(F.col("customer_tier").isin(*schema.CUSTOMER_TIERS) & ~held_out("customer_id"))
    )
    fine = _majority(labelled, ["_pb", "_yb"], "_fine")
    coarse = _majority(labelled, ["_pb"], "_coarse")
    overall = labelled.groupBy("customer_tier").agg(F.count(F.lit(1)).alias("_n")).agg(
        F.max(F.struct("_n", "customer_tier"))["customer_tier"].alias("_all")
    )
    fallback = overall.first()
    default = fallback["_all"] if fallback and fallback["_all"] else "Bronze"
    cells = _tier_cells(t.customer.select("customer_id", "loyalty_points", "registration_date").distinct())
    return (
        cells.join(fine, [cells["_pb"].eqNullSafe(fine["_pb"]), cells["_yb"].eqNullSafe(fine["_yb"])], "left")
        .drop(fine["_pb"]).drop(fine["_yb"])
        .join(coarse, cells["_pb"].eqNullSafe(coarse["_pb"]), "left")
        .select(
            "customer_id",
            F.coalesce("_fine", "_coarse", F.lit(default)).alias("predicted_tier"),
        )
        .groupBy("customer_id")
        .agg(F.min("predicted_tier").alias("predicted_tier"))
    )


# ---------------------------------------------------------------------------
# Salary from department, position and hire date


def salary_estimator(t: Tables) -> DataFrame:
    """A positive salary estimate for every employee.

    log(salary) is modelled as a cell mean per (department, position), backed
    off to department, to position and to the overall mean, plus one overall
    slope in years since hire fitted by least squares on the residuals.
    """
    train = t.employee.where((F.col("salary") > 0) & ~held_out("employee_id")).withColumns(
        {"_y": F.log(F.col("salary").cast("double")), "_t": F.year("hire_date").cast("double")}
    )
    levels = {
        "_m_dp": ["department", "position"],
        "_m_d": ["department"],
        "_m_p": ["position"],
    }
    means = {name: train.groupBy(*keys).agg(F.avg("_y").alias(name)) for name, keys in levels.items()}
    overall = train.agg(F.avg("_y")).first()[0] or 0.0

    def with_means(df: DataFrame) -> DataFrame:
        for name, keys in levels.items():
            m = means[name]
            cond = [df[k].eqNullSafe(m[k]) for k in keys]
            df = df.join(m, cond, "left")
            for k in keys:
                df = df.drop(m[k])
        return df.withColumn("_base", F.coalesce("_m_dp", "_m_d", "_m_p", F.lit(overall)))

    fitted = with_means(train)
    trend = fitted.where(F.col("_t").isNotNull()).agg(
        F.covar_pop(F.col("_y") - F.col("_base"), "_t").alias("_cov"),
        F.var_pop("_t").alias("_var"),
        F.avg("_t").alias("_tm"),
    ).first()
    slope = (trend["_cov"] / trend["_var"]) if trend and trend["_var"] else 0.0
    t_mean = trend["_tm"] if trend and trend["_tm"] is not None else 0.0
    people = with_means(
        t.employee.select("employee_id", "department", "position", "hire_date").distinct()
        .withColumn("_t", F.year("hire_date").cast("double"))
    )
    shift = F.coalesce((F.col("_t") - F.lit(t_mean)) * F.lit(slope), F.lit(0.0))
    return people.groupBy("employee_id").agg(F.avg(F.exp(F.col("_base") + shift)).alias("predicted_salary"))
