"""Tests that table writes are atomic and that each batch is committed exactly once."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from tests.rows import at, frame, values
from tillstream import files
from tillstream.operators.merge import MergeRule
from tillstream.session import materialize, run_concurrently, short_lived_steps
from tillstream.sinks.manifest import Batch, Manifest
from tillstream.sinks.table import TableSpec

PLAIN = TableSpec("plain", "id int")
DAILY = TableSpec("daily", "id int, day date", day_column="day")
KEYED = TableSpec(
    "keyed",
    "key string, status string, price int, time timestamp",
    merge=MergeRule(key=("key",)),
)
PARTIAL_UPDATE = replace(
    KEYED, merge=MergeRule(key=("key",), updates=("status", "time"))
)
UPDATE_IF_LATER = replace(
    KEYED, merge=replace(PARTIAL_UPDATE.merge, only_if_later="time")
)
MONDAY, TUESDAY, WEDNESDAY = (date(2020, 1, day) for day in (6, 7, 8))


def make_table_df(table, *rows):
    return frame(table.spark, table.spec.schema, rows)


def test_unwritten_table_reads_as_empty(warehouse):
    table = warehouse.table(DAILY)
    assert not table.exists()
    assert table.read().columns == ["id", "day"]
    assert values(table.read()) == []


def test_batch_is_committed_once_per_source(warehouse):
    table = warehouse.table(PLAIN)
    for row_id, batch in enumerate(
        [Batch("a", 0), Batch("a", 0), Batch("b", 0), Batch("a", 1)]
    ):
        table.append(make_table_df(table, [row_id]), batch)
    table.compact()
    table.append(make_table_df(table, [9]), Batch("a", 1))
    assert values(table.read()) == [(0,), (2,), (3,)]


def test_failed_write_commits_nothing_and_can_be_retried(spark, warehouse):
    table = warehouse.table(PLAIN)
    failing_df = spark.range(4, numPartitions=4).where(
        assert_true(col("id") < 3, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.append(failing_df, Batch("a", 0))
    assert values(table.read()) == []
    table.append(spark.range(2), Batch("a", 0))
    assert values(table.read()) == [(0,), (1,)]


def test_reads_are_snapshot_isolated_and_ignore_unpublished_drafts(warehouse):
    table = warehouse.table(PLAIN)
    table.replace(make_table_df(table, [1]))
    draft = table.draft(make_table_df(table, [2]))
    snapshot_df = table.read()
    assert table.unused_paths() == []
    draft.publish()
    assert (values(snapshot_df), values(table.read())) == ([(1,)], [(2,)])
    data_path, manifest_path = table.unused_paths(min_age=timedelta(0))
    assert "write=0000000001" in data_path and manifest_path.endswith("0000000001.json")


def test_publish_fails_on_write_conflict(warehouse):
    table = warehouse.table(PLAIN)
    stale_draft = table.draft(make_table_df(table, [1]))
    table.replace(make_table_df(table, [2]))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert values(table.read()) == [(2,)]


def test_replace_days_overwrites_or_clears_only_target_partitions(warehouse):
    table = warehouse.table(DAILY)
    table.replace(
        make_table_df(table, (1, MONDAY), (2, TUESDAY), (3, WEDNESDAY), (4, None))
    )
    untouched_files = sorted(table.read([WEDNESDAY, None]).inputFiles())
    table.replace_days(make_table_df(table, (5, MONDAY)), [MONDAY, TUESDAY])
    assert values(table.read()) == [(3, WEDNESDAY), (4, None), (5, MONDAY)]
    assert sorted(table.read([WEDNESDAY, None]).inputFiles()) == untouched_files
    with pytest.raises(ValueError, match="outside the days"):
        table.replace_days(make_table_df(table, (6, WEDNESDAY)), [MONDAY])


def test_upsert_matches_null_keys_and_deletes(warehouse):
    table = warehouse.table(KEYED)
    table.replace(
        make_table_df(
            table,
            (None, "old", 1, None),
            ("", "old", 1, None),
            ("gone", "old", 1, None),
        )
    )
    table.upsert(
        make_table_df(table, (None, "new", 2, None)),
        delete=make_table_df(table, {"key": "gone"}),
    )
    assert values(table.read(), "key", "status", "price") == [
        (None, "new", 2),
        ("", "old", 1),
    ]


@pytest.mark.parametrize(
    ("spec", "expected"),
    [
        (KEYED, [("new", None, 5, None), ("stored", None, 5, None)]),
        (PARTIAL_UPDATE, [("new", None, 1, None), ("stored", None, None, None)]),
        (
            UPDATE_IF_LATER,
            [
                ("new", "latest", 1, at("12:00")),
                ("stored", "latest", None, at("12:00")),
            ],
        ),
    ],
    ids=["whole rows", "some columns", "only if later"],
)
def test_merge_rules_hold_across_compactions(warehouse, spec, expected):
    table = warehouse.table(spec)
    table.replace(make_table_df(table, ("stored", "first", None, at("09:00"))))
    changes = [
        ("untimed", None),
        ("latest", at("12:00")),
        ("as late", at("12:00")),
        ("older", at("08:00")),
    ]
    for price, (status, time) in enumerate([*changes, (None, None)], 1):
        table.upsert(
            make_table_df(
                table, ("stored", status, price, time), ("new", status, price, time)
            )
        )
        if price == 2:
            table.compact()
    assert [write.added for write in table.manifest().writes] == [
        False,
        True,
        True,
        True,
    ]
    assert values(table.read()) == expected
    table.compact()
    assert values(table.read()) == expected


def test_compacting_appends_keeps_every_row_and_rewrites_each_once(warehouse):
    table = warehouse.table(DAILY)
    for day in (MONDAY, MONDAY):
        table.append(make_table_df(table, (1, day)))
    table.compact()
    compacted_files = table.read().inputFiles()
    table.append(make_table_df(table, (1, None)))
    table.compact()
    assert len(compacted_files) == 1 and set(compacted_files) < set(
        table.read().inputFiles()
    )
    assert values(table.read()) == [(1, None), (1, MONDAY), (1, MONDAY)]


def test_compacting_upserts_skips_unchanged_partitions(warehouse):
    table = warehouse.table(
        replace(
            DAILY,
            schema=f"{DAILY.schema}, note string",
            merge=MergeRule(key=("id", "day")),
        )
    )
    table.replace(
        make_table_df(
            table, (1, MONDAY, "old"), (1, TUESDAY, "old"), (2, TUESDAY, "old")
        )
    )
    monday_files = table.read([MONDAY]).inputFiles()
    table.upsert(make_table_df(table, (1, TUESDAY, "new")))
    table.compact()
    assert (
        table.read([MONDAY]).inputFiles() == monday_files
        and len(table.read().inputFiles()) == 2
    )
    assert values(table.read()) == [
        (1, MONDAY, "old"),
        (1, TUESDAY, "new"),
        (2, TUESDAY, "old"),
    ]


@pytest.mark.parametrize("overtaken", ["compaction", "batch"])
def test_concurrent_compaction_and_upsert_both_commit(
    warehouse, monkeypatch, overtaken
):
    table = warehouse.table(KEYED)
    original_commit = Manifest.commit
    table.upsert(
        make_table_df(table, ("a", "old", 1, None), ("b", "old", 1, None)),
        Batch("job", 0),
    )
    upsert = partial(
        table.upsert, make_table_df(table, ("a", "new", 2, None)), Batch("job", 1)
    )
    slow_write, fast_write = (
        (table.compact, upsert)
        if overtaken == "compaction"
        else (upsert, table.compact)
    )

    def commit_after_concurrent_write(*args):
        monkeypatch.undo()
        fast_write()
        original_commit(*args)

    monkeypatch.setattr(Manifest, "commit", commit_after_concurrent_write)
    slow_write()
    assert [write.added for write in table.manifest().writes] == [False, True]
    assert values(table.read(), "key", "status") == [("a", "new"), ("b", "old")]
    assert table.manifest().has(Batch("job", 1))


def test_concurrent_appends_all_commit(spark, warehouse):
    table = warehouse.table(PLAIN)
    run_concurrently(
        spark,
        *(partial(table.append, make_table_df(table, [row_id])) for row_id in range(6)),
    )
    assert values(table.read()) == [(row_id,) for row_id in range(6)]


def test_table_copy_without_expired_manifests_reads_all_rows(warehouse, tmp_path):
    table = warehouse.table(PLAIN)
    for row_id in range(3):
        table.append(make_table_df(table, [row_id]))
    expired = (Path(path).name for path in table.unused_paths(min_age=timedelta(0)))
    shutil.copytree(
        table.path, tmp_path / "copy", ignore=shutil.ignore_patterns(*expired)
    )
    table_copy = replace(table, path=str(tmp_path / "copy"))
    assert len(list(Path(table_copy.path).glob("*/*.json"))) == 1
    table_copy.append(make_table_df(table, [3]))
    assert values(table_copy.read()) == [(0,), (1,), (2,), (3,)]


def test_added_column_is_preserved_by_old_schema_writes_and_compaction(warehouse):
    old_table = warehouse.table(DAILY)
    new_table = warehouse.table(replace(DAILY, schema=f"{DAILY.schema}, note string"))
    new_table.append(make_table_df(new_table, (1, MONDAY, "kept")))
    old_table.append(make_table_df(old_table, (2, TUESDAY)))
    old_table.compact()
    assert values(old_table.read()) == [(1, MONDAY, "kept"), (2, TUESDAY, None)]
    with pytest.raises(ValueError, match="other types"):
        warehouse.table(replace(DAILY, schema="id string, day date")).read()


def test_intermediate_batch_results_are_cleaned_up(spark):
    long_lived_df = materialize(spark.range(3))
    with short_lived_steps(spark):
        (temp_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert not files.exists(spark, temp_files[0]) and long_lived_df.count() == 3
