"""Merging duplicate persons into one, with everything that points to them.

Each value of a merged person is the newest that any of its rows has, chosen for
each attribute by itself, so an old row with the only known phone number still gives
that number.  Role rows move to the merged person, where one of each role stays, and
employees who reported to a dropped row report to the one that stays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolebook import schema
from rolebook.sources.store import cut_lineage
from rolebook.sources.tables import Tables

CONTACT = ("name", "address", "phone", "email")


@dataclass(frozen=True)
class Merged:
    """``groups`` has one row per merged person, ``keys`` the old and the kept key of every person merged."""

    groups: DataFrame
    tables: Tables
    keys: DataFrame


def _newest(column: str) -> Column:
    """The value last modified; of equally new ones the lowest.  Rows without a time are the oldest."""
    age = F.lit("9999-12-31").cast("timestamp_ntz") - F.col("last_modified")
    value = F.when(F.col(column).isNotNull(), F.struct(age.isNull().alias("unknown"), age.alias("age"), F.col(column).alias("value")))
    return F.min(value)["value"]


def merge_persons(t: Tables, groups: DataFrame) -> Merged:
    """Merge the persons that ``groups`` (``person_id, match_id``) gives the same ``match_id``, which becomes their key.

    Of several customer rows the one with the lowest key stays, with the points of all;
    of several employee rows the lowest key.  The merged person's type follows from its
    roles, or is the newest stored one without any.
    """
    keys = cut_lineage(groups.select("person_id", F.col("match_id").alias("kept_id")).distinct(), "merge")
    moved = keys.withColumnRenamed("kept_id", "_kept")

    def placed(df: DataFrame) -> DataFrame:
        return df.join(moved, "person_id", "left")

    customers = placed(t.customer).where("_kept IS NOT NULL").groupBy("_kept")
    first = F.min_by(F.struct("registration_date", "customer_tier"), F.struct("customer_id", "registration_date", "customer_tier"))
    customer = cut_lineage(
        customers.agg(F.min("customer_id").alias("customer_id"), F.sum(F.col("loyalty_points").cast("long")).alias("loyalty_points"), first.alias("c")), "merge"
    )
    staff = placed(t.employee)
    employee = cut_lineage(staff.where("_kept IS NOT NULL").groupBy("_kept").agg(F.min("employee_id").alias("employee_id")), "merge")
    dropped = staff.where("_kept IS NOT NULL").select("_kept", F.col("employee_id").alias("manager_id")).join(employee, "_kept")
    dropped = cut_lineage(dropped.where("manager_id != employee_id").select("manager_id", F.col("employee_id").alias("_manager")), "merge")

    rows = placed(t.person)
    contact = rows.where("_kept IS NOT NULL").groupBy(F.col("_kept").alias("person_id")).agg(
        *[_newest(c).alias(c) for c in (*CONTACT, "person_type")],
        F.min("created_date").alias("created_date"),
        F.max("last_modified").alias("last_modified"),
        F.countDistinct("person_id").alias("persons_merged"),
    )
    roles = customer.select(F.col("_kept").alias("person_id"), "customer_id", "loyalty_points").join(
        employee.select(F.col("_kept").alias("person_id"), "employee_id"), "person_id", "full"
    )
    merged = cut_lineage(contact.join(roles, "person_id", "left"), "merge")
    held = (
        F.when(F.col("customer_id").isNotNull() & F.col("employee_id").isNotNull(), "Both")
        .when(F.col("customer_id").isNotNull(), "Customer").when(F.col("employee_id").isNotNull(), "Employee").otherwise(F.col("person_type"))
    )
    persons = rows.where("_kept IS NULL").select(*schema.PERSON_COLUMNS).unionByName(
        merged.withColumn("person_type", held).select(*schema.PERSON_COLUMNS)
    )
    long_points = F.col("loyalty_points").cast("long").alias("loyalty_points")
    all_customers = placed(t.customer).where("_kept IS NULL").withColumn("loyalty_points", long_points).select(*schema.CUSTOMER_COLUMNS).unionByName(
        customer.select(F.col("_kept").alias("person_id"), "customer_id", "loyalty_points", "c.*").select(*schema.CUSTOMER_COLUMNS)
    )
    employees = (
        staff.join(employee.select("_kept", F.col("employee_id").alias("_stays")), "_kept", "left")
        .where("_kept IS NULL OR employee_id = _stays")
        .withColumn("person_id", F.coalesce("_kept", "person_id"))
        .join(dropped, "manager_id", "left")
        .withColumn("manager_id", F.coalesce("_manager", "manager_id"))
        .select(*schema.EMPLOYEE_COLUMNS)
    )
    report = merged.select("person_id", *CONTACT, "persons_merged", "customer_id", "loyalty_points", "employee_id")
    return Merged(report, Tables(persons, all_customers, employees), keys)
