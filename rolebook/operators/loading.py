"""Loading the stored tables: all-or-nothing, or keeping only clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolebook import schema
from rolebook.sources.tables import Tables

TABLES = ("person", "customer_role", "employee_role")


def split_clean(t: Tables, violations: DataFrame) -> tuple[Tables, DataFrame, DataFrame]:
    """Kept tables, quarantined rows with their rules, and the kept employees
    whose manager was cleared.

    A row is quarantined when its key is reported in its table under any rule
    but ``manager_ref``; a role row also when its person is not kept.  A kept
    employee whose manager is not kept loses the manager.
    """
    bad = violations.where(F.col("rule") != "manager_ref")

    def rules_of(table: str) -> DataFrame:
        return (
            bad.where(F.col("table_name") == table)
            .groupBy("row_key").agg(F.array_sort(F.collect_set("rule")).alias("rules"))
        )

    p_rules = rules_of("person").withColumnRenamed("row_key", "person_id")
    person = t.person.join(p_rules, "person_id", "left")
    kept_p = person.where(F.col("rules").isNull()).drop("rules")
    quarantined = [
        person.where(F.col("rules").isNotNull()).select(
            F.lit("person").alias("table_name"), F.col("person_id").alias("row_key"), "rules",
            F.to_json(F.struct(*schema.PERSON_COLUMNS)).alias("row"),
        )
    ]
    kept_ids = kept_p.select("person_id").distinct().withColumn("_kept_person", F.lit(True))
    kept_roles = {}
    for table, df, key, cols in (
        ("customer_role", t.customer, "customer_id", schema.CUSTOMER_COLUMNS),
        ("employee_role", t.employee, "employee_id", schema.EMPLOYEE_COLUMNS),
    ):
        r = rules_of(table).withColumnRenamed("row_key", key)
        marked = df.join(r, key, "left").join(kept_ids, "person_id", "left").withColumn(
            "rules",
            F.when(
                F.col("_kept_person").isNull(),
                F.array_union(F.coalesce("rules", F.array().cast("array<string>")), F.array(F.lit("person_not_kept"))),
            ).otherwise(F.col("rules")),
        )
        kept_roles[table] = marked.where(F.col("rules").isNull()).select(*cols)
        quarantined.append(
            marked.where(F.col("rules").isNotNull()).select(
                F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "rules",
                F.to_json(F.struct(*cols)).alias("row"),
            )
        )
    kept_mgrs = kept_roles["employee_role"].select(F.col("employee_id").alias("manager_id")).distinct().withColumn(
        "_mgr_kept", F.lit(True)
    )
    emp = kept_roles["employee_role"].join(kept_mgrs, "manager_id", "left").withColumn(
        "_cleared", F.col("manager_id").isNotNull() & F.col("_mgr_kept").isNull()
    )
    employees = emp.withColumn("manager_id", F.when(~F.col("_cleared"), F.col("manager_id"))).select(
        *schema.EMPLOYEE_COLUMNS
    )
    q = quarantined[0].unionByName(quarantined[1]).unionByName(quarantined[2])
    kept = Tables(kept_p, kept_roles["customer_role"], employees)
    cleared = emp.where(F.col("_cleared")).select("employee_id")
    return kept, q, cleared
