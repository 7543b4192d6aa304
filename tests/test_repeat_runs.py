"""Jobs run again: on feeds that grew meanwhile, and over results they wrote before."""

from __future__ import annotations

import shutil

import pytest

from rolebook import schema
from rolebook.operators import changes
from rolebook.plans import changes as jobs
from rolebook.plans import change_log, storage
from rolebook.sources.tables import Tables


def test_a_later_file_of_a_feed_is_seen(spark, small, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for name in ("person", "customer_role", "employee_role"):
        shutil.copy(f"{small}/{name}.parquet", root / f"{name}.parquet")
    feed = spark.read.parquet(f"{small}/signups.parquet")
    half = feed.agg({"seq": "avg"}).first()[0]
    feed.where(feed.seq < half).write.parquet(str(root / "signups.parquet"))
    first = jobs.insert_persons(spark, str(root)).count()
    feed.where(feed.seq >= half).write.mode("append").parquet(str(root / "signups.parquet"))
    again = jobs.insert_persons(spark, str(root)).count()
    assert again == jobs.insert_persons(spark, small).count() > first


def test_a_move_applied_in_a_later_round_still_conflicts(spark):
    people = spark.createDataFrame([(i, f"p{i}", None, None, f"p{i}@mail.example", "Customer", None, None) for i in (1, 2, 3)], schema.PERSON)
    t = Tables.of(people, spark.createDataFrame([], schema.CUSTOMER), spark.createDataFrame([], schema.EMPLOYEE))
    requests = [(1, 1, 100), (2, 1, 101), (3, 2, 101), (4, 3, 102), (5, 2, 102)]
    got = changes.rekey_decisions(t, spark.createDataFrame(requests, "seq long, person_id long, new_person_id long"))
    assert {r.seq: r.rule for r in got.collect()} == {1: None, 2: "conflict", 3: None, 4: None, 5: "conflict"}


def test_views_can_be_refreshed(spark, small, tmp_path):
    out = str(tmp_path / "views")
    counts = [{r.view_name: r.row_count for r in storage.materialize_views(spark, small, out).collect()} for _ in range(2)]
    assert counts[0] == counts[1]
    assert storage.stored_view(spark, out, "customer_complete").count() == counts[0]["customer_complete"]


def test_a_stopped_change_log_takes_every_row_of_a_feed_that_grew(spark, small, tmp_path, monkeypatch):
    root, out = tmp_path / "tables", str(tmp_path / "log")
    root.mkdir()
    for name in ("person", "customer_role", "employee_role", *change_log.FEEDS[1:]):
        shutil.copy(f"{small}/{name}.parquet", root / f"{name}.parquet")
    feed = spark.read.parquet(f"{small}/signups.parquet")
    feed.where("seq % 2 = 0").write.parquet(str(root / "signups.parquet"))

    rekey, calls = changes.rekey_persons, []

    def stop_in_second_batch(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        return rekey(*args)

    monkeypatch.setattr(changes, "rekey_persons", stop_in_second_batch)
    with pytest.raises(InterruptedError):
        change_log.apply_change_log(spark, str(root), out=out)
    monkeypatch.undo()

    # Half of these rows belong to the range of the first batch, which is done.
    feed.where("seq % 2 = 1").write.mode("append").parquet(str(root / "signups.parquet"))
    reports = change_log.apply_change_log(spark, str(root), out=out).orderBy("batch").collect()
    assert [r.batch for r in reports] == [0, 1]
    taken = [r.seq for s in reports for r in spark.read.parquet(f"{out}/{s.state}/taken").where("feed = 'signups'").collect()]
    assert sorted(taken) == sorted(r.seq for r in feed.select("seq").distinct().collect())
    person = spark.read.parquet(f"{out}/{reports[-1].state}/person")
    assert person.count() == reports[-1].persons
    assert person.where("person_id IS NOT NULL").groupBy("person_id").count().where("count > 2").isEmpty()
