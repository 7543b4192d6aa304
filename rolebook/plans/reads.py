"""Read-only jobs over the stored model: records, lookups, sets and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolebook.operators import checks, records, roles, summaries
from rolebook.sources.tables import read_rows, read_table, read_tables


def customer_complete(spark: SparkSession, root: str) -> DataFrame:
    return records.customer_complete(read_tables(spark, root))


def employee_complete(spark: SparkSession, root: str) -> DataFrame:
    return records.employee_complete(read_tables(spark, root))


def all_persons(spark: SparkSession, root: str) -> DataFrame:
    return records.all_persons(read_tables(spark, root))


def all_customers(spark: SparkSession, root: str) -> DataFrame:
    return records.all_customers(read_tables(spark, root))


def person_by_id(spark: SparkSession, root: str, ids=(1,)) -> DataFrame:
    return records.person_by_id(read_tables(spark, root), ids)


def customer_by_id(spark: SparkSession, root: str, ids=(1,)) -> DataFrame:
    return records.customer_by_id(read_tables(spark, root), ids)


def employee_by_id(spark: SparkSession, root: str, ids=(1,)) -> DataFrame:
    return records.employee_by_id(read_tables(spark, root), ids)


def customer_by_email(spark: SparkSession, root: str, emails=None) -> DataFrame:
    """Customer records by email; by default, the emails of the signups feed:
    which new signups already belong to a stored customer."""
    if emails is None:
        emails = read_table(spark, root, "signups").select("email")
    return records.customer_by_email(read_tables(spark, root), emails)


def persons_by_name(spark: SparkSession, root: str, name: str | None = None, person_type: str | None = None) -> DataFrame:
    """Persons by exact name; by default the name of person 1."""
    t = read_tables(spark, root)
    if name is None:
        first = t.person.where(F.col("person_id") == 1).select("name").first()
        name = first[0] if first else None
    return records.persons_by_name(t, name, person_type)


def customers_by_tier(spark: SparkSession, root: str, tier: str = "Gold") -> DataFrame:
    return records.customers_by_tier(read_tables(spark, root), tier)


def employees_by_department(spark: SparkSession, root: str, department: str = "Engineering") -> DataFrame:
    return records.employees_by_department(read_tables(spark, root), department)


def employees_by_salary_range(spark: SparkSession, root: str, low=None, high=None) -> DataFrame:
    t = read_tables(spark, root)
    if low is None and high is None:
        return records.employees_by_salary_range(t)
    return records.employees_by_salary_range(t, low, high)


def high_value_customers(spark: SparkSession, root: str, threshold: int = 1000) -> DataFrame:
    return records.high_value_customers(read_tables(spark, root), threshold)


def department_statistics(spark: SparkSession, root: str) -> DataFrame:
    return summaries.department_statistics(read_tables(spark, root))


def departments(spark: SparkSession, root: str) -> DataFrame:
    return summaries.departments(read_tables(spark, root))


def tier_statistics(spark: SparkSession, root: str) -> DataFrame:
    return summaries.tier_statistics(read_tables(spark, root))


def department_salary_median(spark: SparkSession, root: str) -> DataFrame:
    return summaries.department_salary_median(read_tables(spark, root))


def registrations_by_month(spark: SparkSession, root: str) -> DataFrame:
    return summaries.registrations_by_month(read_tables(spark, root))


def hires_by_year(spark: SparkSession, root: str) -> DataFrame:
    return summaries.hires_by_year(read_tables(spark, root))


def manager_span(spark: SparkSession, root: str) -> DataFrame:
    return summaries.manager_span(read_tables(spark, root))


def email_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    return summaries.email_case_collisions(read_tables(spark, root))


def timing_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.timing_summary(read_table(spark, root, "bench_timings"))


def approx_department_salary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_department_salary_quantiles(read_tables(spark, root))


def approx_timing_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_timing_percentiles(read_table(spark, root, "bench_timings"))


def approx_email_domains(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_email_domains(read_tables(spark, root))


def approx_hot_customers(spark: SparkSession, root: str) -> DataFrame:
    return summaries.hot_customers(read_table(spark, root, "loyalty_adjustments"))


def all_contacts(spark: SparkSession, root: str) -> DataFrame:
    return roles.all_contacts(read_tables(spark, root))


def both_roles(spark: SparkSession, root: str) -> DataFrame:
    return roles.both_roles(read_tables(spark, root))


def customers_only(spark: SparkSession, root: str) -> DataFrame:
    return roles.customers_only(read_tables(spark, root))


def employees_only(spark: SparkSession, root: str) -> DataFrame:
    return roles.employees_only(read_tables(spark, root))


def unique_contacts(spark: SparkSession, root: str) -> DataFrame:
    return roles.unique_contacts(read_tables(spark, root))


def persons_without_role(spark: SparkSession, root: str) -> DataFrame:
    return roles.persons_without_role(read_tables(spark, root))


def person_type_drift(spark: SparkSession, root: str) -> DataFrame:
    return roles.person_type_drift(read_tables(spark, root))


def contact_gaps(spark: SparkSession, root: str) -> DataFrame:
    return roles.contact_gaps(read_tables(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_not_null(read_rows(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return checks.unique_violations(read_rows(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_domains(read_rows(spark, root))


def check_email(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_email(read_rows(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_ranges(read_rows(spark, root))


def check_hire_date(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_hire_date(read_rows(spark, root))


def check_types(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_types(read_rows(spark, root))


def check_person_refs(spark: SparkSession, root: str) -> DataFrame:
    return checks.person_ref_violations(read_rows(spark, root))


def check_manager_refs(spark: SparkSession, root: str) -> DataFrame:
    return checks.manager_ref_violations(read_rows(spark, root))


def management_chains(spark: SparkSession, root: str) -> DataFrame:
    from rolebook.operators import hierarchy

    return hierarchy.management_chains(read_tables(spark, root))


def manager_cycles(spark: SparkSession, root: str) -> DataFrame:
    from rolebook.operators import hierarchy

    return hierarchy.manager_cycles(read_tables(spark, root))


def transitive_reports(spark: SparkSession, root: str) -> DataFrame:
    from rolebook.operators import hierarchy

    return hierarchy.transitive_reports(read_tables(spark, root))


def tier_classifier(spark: SparkSession, root: str) -> DataFrame:
    from rolebook.operators import learn

    return learn.tier_classifier(read_tables(spark, root))


def salary_estimator(spark: SparkSession, root: str) -> DataFrame:
    from rolebook.operators import learn

    return learn.salary_estimator(read_tables(spark, root))


def duplicate_person_matcher(spark: SparkSession, root: str) -> DataFrame:
    """Groups of persons that share an email, name and phone, or name and address."""
    from rolebook.operators import matching

    return matching.duplicate_persons(read_rows(spark, root))
