"""Reports on loyalty balances: tiers that no longer fit, and monthly statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rolebook.operators.changes import _LOYALTY_WALK, APPLIED, LOYALTY_BALANCES_SQL, NOT_FOUND, REJECTED
from rolebook.sources.tables import Tables, dedupe_feed

#: Points from which each tier is earned, highest first; anything lower earns Bronze.
TIER_FROM = {"Platinum": 2500, "Gold": 1000, "Silver": 500}


def tier_drift(customers: DataFrame, tier_from: dict[str, int] = TIER_FROM) -> DataFrame:
    """Customers whose stored tier is not the one their balance earns.

    Tiers are compared exactly, so a null or oddly written tier differs too.
    Customers without a balance are left out.
    """
    earned = F.lit("Bronze")
    for tier, points in sorted(tier_from.items(), key=lambda x: x[1]):
        earned = F.when(F.col("loyalty_points") >= points, tier).otherwise(earned)
    return (
        customers.where(F.col("loyalty_points").isNotNull())
        .select("customer_id", "customer_tier", "loyalty_points", earned.alias("earned_tier"))
        .where(~F.col("customer_tier").eqNullSafe(F.col("earned_tier")))
    )


def monthly_statements(t: Tables, folded: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Points earned and redeemed, refused changes and closing balance per customer and month.

    ``folded`` is the output of ``fold_loyalty`` over ``adjustments``.  A change belongs to
    the month it was requested in, whenever it arrived.
    """
    month = dedupe_feed(adjustments.select("seq", F.trunc("requested_at", "month").alias("month")))
    points = F.when(F.col("status") == APPLIED, F.col("points").cast("long")).otherwise(0)
    months = (
        folded.where(F.col("status") != NOT_FOUND).join(month, "seq").groupBy("customer_id", "month")
        .agg(
            F.sum(F.greatest(points, F.lit(0))).alias("earned"),
            F.sum(F.greatest(-points, F.lit(0))).alias("redeemed"),
            F.count_if(F.col("status") == REJECTED).alias("refused"),
        )
    )
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    moved = months.withColumn("moved", F.sum(F.col("earned") - F.col("redeemed")).over(so_far))
    return moved.join(t.customer.select("customer_id", "loyalty_points"), "customer_id").select(
        "customer_id", "month", "earned", "redeemed", "refused", (F.col("loyalty_points") + F.col("moved")).alias("closing_points")
    )


TIER_DRIFT_SQL = f"""
SELECT * FROM (
    SELECT customer_id, customer_tier, loyalty_points,
           CASE WHEN loyalty_points >= 2500 THEN 'Platinum' WHEN loyalty_points >= 1000 THEN 'Gold'
                WHEN loyalty_points >= 500 THEN 'Silver' ELSE 'Bronze' END AS earned_tier
    FROM ({LOYALTY_BALANCES_SQL}) WHERE loyalty_points IS NOT NULL
) WHERE customer_tier IS DISTINCT FROM earned_tier
"""

MONTHLY_STATEMENTS_SQL = f"""
WITH RECURSIVE {_LOYALTY_WALK},
asked AS (SELECT seq, any_value(date_trunc('month', requested_at)::DATE) AS month FROM loyalty_adjustments GROUP BY seq),
steps AS MATERIALIZED (SELECT customer_id, seq, points, status FROM walk WHERE i > 0),
months AS (
    SELECT customer_id, month,
           coalesce(sum(points) FILTER (WHERE status = 'applied' AND points > 0), 0)::BIGINT AS earned,
           coalesce(-sum(points) FILTER (WHERE status = 'applied' AND points < 0), 0)::BIGINT AS redeemed,
           count(*) FILTER (WHERE status = 'rejected') AS refused
    FROM steps JOIN asked USING (seq) GROUP BY customer_id, month
)
SELECT m.*, (c.loyalty_points + sum(earned - redeemed) OVER (PARTITION BY m.customer_id ORDER BY month))::BIGINT AS closing_points
FROM months m JOIN c ON c.customer_id = m.customer_id
"""
