"""Row-at-a-time models of the change jobs, used as brute-force references.

Each model reads small tables with pyarrow and replays the feed one call at a
time in ``seq`` order, exactly as a client issuing single-row requests would,
with checks seeing the stored tables as they were before the batch.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq

PATCHABLE = ("name", "address", "phone", "email", "person_type")
TYPES = ("Customer", "Employee", "Both")
TIERS = ("Bronze", "Silver", "Gold", "Platinum")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}")
TOP = 2**31 - 1
NOW = dt.datetime(2026, 7, 1)


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def distinct(rs: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rs:
        k = tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in r.items())
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def feed(root: str, name: str) -> list[dict]:
    by_seq = {}
    for r in rows(root, name):
        by_seq.setdefault(r["seq"], r)
    return [by_seq[s] for s in sorted(by_seq)]


def long(v, n):
    return v is not None and len(v.rstrip(" ")) > n


def person_rule(r):
    if r["name"] is None or r["email"] is None or r["person_type"] is None:
        return "not_null"
    if r["person_type"] not in TYPES:
        return "domain"
    if not EMAIL.fullmatch(r["email"]):
        return "email_format"
    if any(long(r[c], n) for c, n in (("name", 100), ("address", 255), ("phone", 20), ("email", 100), ("person_type", 20))):
        return "length"
    return None


def with_defaults(r):
    s = set(r["supplied_columns"] or [])
    out = dict(r)
    for c, d in (("loyalty_points", 0), ("customer_tier", "Bronze"), ("registration_date", NOW.date()),
                 ("hire_date", NOW.date()), ("position", None), ("manager_id", None)):
        if c not in s:
            out[c] = d
    return out


def role_rule(r, role, employees):
    if role == "customer":
        if r["customer_tier"] is not None and r["customer_tier"] not in TIERS:
            return "domain"
        if long(r["customer_tier"], 20):
            return "length"
        if r["loyalty_points"] is not None and r["loyalty_points"] < 0:
            return "range"
        return None
    if long(r["department"], 50) or long(r["position"], 100):
        return "length"
    if r["salary"] is not None and r["salary"] <= 0:
        return "range"
    if r["hire_date"] is not None and r["hire_date"] > NOW.date():
        return "hire_date"
    if r["manager_id"] is not None and r["manager_id"] not in employees:
        return "manager_ref"
    return None


def signup_rule(r, kind, employees):
    """First failing row-local rule of one signup, defaults already applied."""
    if r["name"] is None or r["email"] is None or r["person_type"] is None:
        return "not_null"
    if kind == "employee" and r["department"] is None:
        return "not_null"
    if r["person_type"] not in TYPES:
        return "domain"
    if kind == "customer" and r["customer_tier"] is not None and r["customer_tier"] not in TIERS:
        return "domain"
    if not EMAIL.fullmatch(r["email"]):
        return "email_format"
    if person_rule(r) == "length":
        return "length"
    if kind == "employee" and (long(r["department"], 50) or long(r["position"], 100)):
        return "length"
    if kind == "customer" and long(r["customer_tier"], 20):
        return "length"
    if kind == "customer" and r["loyalty_points"] is not None and r["loyalty_points"] < 0:
        return "range"
    if kind == "employee":
        if r["salary"] is not None and r["salary"] <= 0:
            return "range"
        if r["hire_date"] is not None and r["hire_date"] > NOW.date():
            return "hire_date"
        if r["manager_id"] is not None and r["manager_id"] not in employees:
            return "manager_ref"
    return None


def signups(root: str) -> dict[int, tuple[str, str, str | None]]:
    persons = distinct(rows(root, "person"))
    employees = {e["employee_id"] for e in distinct(rows(root, "employee_role"))}
    taken = {p["email"] for p in persons if p["email"] is not None}
    claimed, out = set(), {}
    for r in feed(root, "signups"):
        kind = r["kind"]
        if kind not in ("person", "customer", "employee"):
            continue
        rule = signup_rule(with_defaults(r), kind, employees)
        if rule is None:
            if r["email"] in taken or r["email"] in claimed:
                rule = "unique"
            claimed.add(r["email"])
        out[r["seq"]] = (kind, "applied" if rule is None else "rejected", rule)
    return out


def grants(root: str) -> dict[int, tuple[str, str | None]]:
    persons = {p["person_id"] for p in distinct(rows(root, "person"))}
    employees = {e["employee_id"] for e in distinct(rows(root, "employee_role"))}
    holds = {(c["person_id"], "customer") for c in rows(root, "customer_role")}
    holds |= {(e["person_id"], "employee") for e in rows(root, "employee_role")}
    claimed, out = set(), {}
    for r in feed(root, "role_grants"):
        r = with_defaults(r)
        role = r["role"]
        if r["person_id"] not in persons:
            rule = "person_ref"
        elif role == "employee" and r["department"] is None:
            rule = "not_null"
        elif role not in ("customer", "employee"):
            rule = "domain"
        else:
            rule = role_rule(r, role, employees)
        if rule is None:
            key = (r["person_id"], role)
            if key in holds or key in claimed:
                rule = "unique"
            claimed.add(key)
        out[r["seq"]] = ("applied" if rule is None else "rejected", rule)
    return out


def patches(root: str) -> dict[int, tuple[str, str | None]]:
    stored: dict[int, list[dict]] = {}
    for p in distinct(rows(root, "person")):
        stored.setdefault(p["person_id"], []).append(p)
    holders: dict[str, set] = {}
    for p in distinct(rows(root, "person")):
        if p["email"] is not None:
            holders.setdefault(p["email"], set()).add(p["person_id"])
    order = ("not_null", "domain", "email_format", "length")
    taken: dict[str, set] = {}
    out = {}
    for r in feed(root, "person_patches"):
        pid, cols, email = r["person_id"], r["set_columns"], r["email"]
        if pid not in stored:
            out[r["seq"]] = ("not_found", None)
        elif any(c not in PATCHABLE for c in cols):
            out[r["seq"]] = ("rejected", "unknown_column")
        elif not cols:
            out[r["seq"]] = ("no_op", None)
        elif failing := {person_rule(v | {c: r[c] for c in cols}) for v in stored[pid]} - {None}:
            out[r["seq"]] = ("rejected", min(failing, key=order.index))
        elif "email" in cols and pid not in holders.get(email, ()) and (holders.get(email) or taken.get(email, set()) - {pid}):
            out[r["seq"]] = ("rejected", "unique")
        else:
            out[r["seq"]] = ("applied", None)
            if "email" in cols:
                taken.setdefault(email, set()).add(pid)
    return out


def loyalty(root: str) -> dict[int, tuple[int, str, int | None]]:
    balance = {}
    for c in distinct(rows(root, "customer_role")):
        balance[c["customer_id"]] = c["loyalty_points"]
    out = {}
    for r in feed(root, "loyalty_adjustments"):
        k = r["customer_id"]
        if k not in balance:
            out[r["seq"]] = (k, "not_found", None)
            continue
        b = balance[k]
        if b is None:
            out[r["seq"]] = (k, "applied", None)
            continue
        nb = b + r["points"]
        if 0 <= nb <= TOP:
            balance[k] = nb
            out[r["seq"]] = (k, "applied", nb)
        else:
            out[r["seq"]] = (k, "rejected", b)
    return out


def removals(root: str) -> dict[int, tuple]:
    persons = {p["person_id"] for p in rows(root, "person")}
    customers = distinct(rows(root, "customer_role"))
    employees = distinct(rows(root, "employee_role"))
    removed: dict[int, int] = {}
    status = {}
    for r in feed(root, "person_removals"):
        pid = r["person_id"]
        if pid in persons and pid not in removed:
            removed[pid] = r["seq"]
            status[r["seq"]] = "applied"
        else:
            status[r["seq"]] = "not_found"
    remaining = [e for e in employees if e["person_id"] not in removed]
    out = {}
    for r in feed(root, "person_removals"):
        s = r["seq"]
        if status[s] != "applied":
            out[s] = ("not_found", 0, 0, 0)
            continue
        pid = r["person_id"]
        gone = {e["employee_id"] for e in employees if e["person_id"] == pid}
        out[s] = (
            "applied",
            sum(1 for c in customers if c["person_id"] == pid),
            len([e for e in employees if e["person_id"] == pid]),
            sum(1 for e in remaining if e["manager_id"] in gone),
        )
    return out


def rekeys(root: str) -> dict[int, tuple[str, str | None]]:
    persons = {p["person_id"] for p in rows(root, "person")}
    moved, taken, out = set(), set(), {}
    for r in feed(root, "person_rekeys"):
        pid, new = r["person_id"], r["new_person_id"]
        if pid not in persons:
            out[r["seq"]] = ("not_found", None)
        elif new is None:
            out[r["seq"]] = ("rejected", "not_null")
        elif pid in moved:
            out[r["seq"]] = ("rejected", "conflict")
        elif new in persons or new in taken:
            out[r["seq"]] = ("rejected", "unique")
        else:
            moved.add(pid)
            taken.add(new)
            out[r["seq"]] = ("applied", None)
    return out
