"""Keyed tables rewrite only what changes; snapshots that nothing needs are found and removed."""

from __future__ import annotations

import os

from careloom.sources import store as stored
from careloom.sources.store import SnapshotStore


def rows(spark, ids, value, gone=False):
    return spark.createDataFrame([(i, value, value, gone) for i in ids], "id string, value int, since int, gone boolean")


def write(store, frame):
    snapshot = store.new_snapshot_id()
    holders = store.write_changes(snapshot, "t", ["id"], frame, first=["since"], gone="gone")
    store.commit(snapshot, ["t"], {"t": holders})
    return snapshot, holders


def test_a_small_change_rewrites_its_buckets_alone(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "s"), rows_per_bucket=10)
    first, holders = write(store, rows(spark, [f"k{i}" for i in range(300)], 1))
    assert len(holders) == 32 and set(holders) == {first}
    changes = rows(spark, ["k7", "new"], 2).union(rows(spark, ["k8", "never there"], 2, gone=True))
    second, holders = write(store, changes)
    assert 1 <= holders.count(second) <= 4 and holders.count(first) == 32 - holders.count(second)
    found = {r.id: (r.value, r.since) for r in store.read("t").collect()}
    assert found == {f"k{i}": (1, 1) for i in range(300) if i != 8} | {"k7": (2, 1), "new": (2, 2)}
    folders = [f for f in os.listdir(tmp_path / "s" / "snapshots" / second / "t") if f.startswith("_bucket")]
    assert len(folders) == holders.count(second)
    # Once all buckets change, their number follows the table's size.
    assert len(write(store, rows(spark, [f"k{i}" for i in range(3000)], 3))[1]) == 512
    assert store.read("t").count() == 3001


def test_rows_that_do_not_change_are_not_shuffled(spark, tmp_path, monkeypatch):
    store, shuffled, deal = SnapshotStore(spark, str(tmp_path / "s"), rows_per_bucket=1000), [], stored.deal
    monkeypatch.setattr(stored, "deal", lambda rows, *rest: shuffled.append(rows.count()) or deal(rows, *rest))
    write(store, rows(spark, [f"k{i}" for i in range(3000)], 1))
    changes = rows(spark, [f"k{i}" for i in range(100)] + ["new"], 2).union(rows(spark, ["k200"], 2, gone=True))
    assert len(write(store, changes)[1]) == 4 and 3000 <= shuffled[0] and shuffled[1] < 300
    found = {r.id: (r.value, r.since) for r in store.read("t").collect()}
    assert found == {f"k{i}": (1 + (i < 100), 1) for i in range(3000) if i != 200} | {"new": (2, 2)}


def test_a_keyed_table_may_lose_all_rows(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "s"))
    write(store, rows(spark, ["a", "b"], 1))
    write(store, rows(spark, ["a", "b"], 2, gone=True))
    assert store.read("t").count() == 0 and store.read("t").columns == ["id", "value", "since"]
    write(store, rows(spark, ["c"], 3))
    assert [r.id for r in store.read("t").collect()] == ["c"]


def test_snapshots_that_nothing_needs(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "s"))
    old = store.publish({"t": rows(spark, ["a"], 1)})
    reading = store.read("t")
    new = store.publish({"t": rows(spark, ["b"], 1)})
    failed = store.new_snapshot_id()
    store.write(failed, "t", rows(spark, ["c"], 1))
    later_run = SnapshotStore(spark, store.root)
    assert later_run.unneeded_snapshots() == [old, failed]
    assert later_run.unneeded_snapshots(keep=[failed]) == [old]
    assert later_run.remove_unneeded() == []
    assert store.remove_unneeded() == [failed] and reading.count() == 1
    store.release()
    assert store.remove_unneeded() == [old]
    assert os.listdir(tmp_path / "s" / "snapshots") == [new] and store.read("t").first().id == "b"


def test_most_keys_that_are_not_wanted_are_told_apart(spark):
    table = spark.range(20_000).selectExpr("id", "if(id % 100 = 0, null, id) AS other")
    wanted = table.where("id % 50 = 7 OR id = 100")
    marked = stored.mark_keys(table, wanted, ["id", "other"], "maybe")
    assert marked.columns == ["id", "other", "maybe"]
    assert marked.join(wanted, "id", "left_semi").where("maybe").count() == wanted.count() == 401
    assert marked.where("maybe").count() < 450
