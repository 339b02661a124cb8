"""Tests for shared storage, JSON files and keyed tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.stopping import stopped_at
from tillcast.sources import keyed_table
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.storage import (
    exists,
    materialize,
    read_json,
    releasing_scratch,
    replace_table,
    scratch_space,
    get_shared_root,
    create_small_dataframe,
    write_json,
)


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def create_key_value_df(spark, **values):
    rows = [{"key": key, "value": value} for key, value in values.items()]
    return create_small_dataframe(spark, rows, "key string, value int")


def content(table, **options):
    return {
        row.key: (row.value, row.version) for row in table.read(**options).collect()
    }


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_root(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///a"})
        )
        == "hdfs:///a"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session("yarn", {}))


def test_materialize_writes_under_shared_root(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_space_deletes_only_its_own_directory(spark):
    unrelated_df = materialize(spark.range(3), "numbers")
    with scratch_space(spark, "numbers") as scratch_dir:
        write_json(spark, f"{scratch_dir}/note.json", [])
    assert not exists(spark, scratch_dir)
    assert unrelated_df.count() == 3


def test_releasing_scratch_deletes_only_tables_materialized_in_scope(spark):
    existing_df = materialize(spark.range(3), "numbers")
    with releasing_scratch(spark):
        scratch_files = materialize(spark.range(3), "numbers").inputFiles()
    assert scratch_files and not any(exists(spark, path) for path in scratch_files)
    assert existing_df.count() == 3


def test_read_json_falls_back_to_backup_after_partial_write(spark, tmp_path):
    path = tmp_path / "state.json"
    assert read_json(spark, str(path), default=[]) == []
    with pytest.raises(FileNotFoundError):
        read_json(spark, str(path))
    write_json(spark, str(path), {"n": 1})
    write_json(spark, str(path), {"n": 2})
    path.write_text("")
    assert read_json(spark, str(path)) == {"n": 2}


def test_read_json_picks_up_manual_edits(spark, tmp_path):
    path = tmp_path / "params.json"
    write_json(spark, str(path), {"n": 1})
    path.write_text('{"n": 25}')
    assert read_json(spark, str(path)) == {"n": 25}


def test_upserts_overwrite_keys_and_are_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_versions=2)
    table.upsert(create_key_value_df(spark, a=1, b=1), 0)
    table.upsert(create_key_value_df(spark, b=None, c=2), 1)
    assert content(table) == {"a": (1, 0), "b": (None, 1), "c": (2, 1)}
    assert content(
        table, matching=create_key_value_df(spark, b=0, z=0).select("key")
    ) == {"b": (None, 1)}
    table.upsert(create_key_value_df(spark, c=3), 2)
    assert table.versions() == [2]
    assert content(table) == {"a": (1, 0), "b": (None, 1), "c": (3, 2)}
    assert table.latest_changes().count() == 1


def test_version_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(create_key_value_df(spark, a=1), 0)
    with stopped_at(keyed_table, "write_json"):
        table.upsert(create_key_value_df(spark, a=2, lost=2), 1)
    assert content(table) == {"a": (1, 0)}
    table.upsert(create_key_value_df(spark, a=3), 1)
    table.upsert(create_key_value_df(spark, a=4), 1)
    assert content(table) == {"a": (3, 1)}
    table.replace(create_key_value_df(spark, b=5), 2)
    assert content(table) == {"b": (5, 2)}


def test_out_of_order_batch_is_applied_exactly_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for batch_id, key in ((0, "a"), (2, "b"), (1, "c"), (1, "again")):
        table.upsert(create_key_value_df(spark, **{key: batch_id}), batch_id)
    assert content(table) == {"a": (0, 0), "b": (2, 1), "c": (1, 2)}
    assert read_json(spark, str(tmp_path / "versions.json"))["deliveries"] == [[0, 2]]


def test_replace_prunes_old_versions_but_keeps_those_of_other_writers(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"]).replace(
        create_key_value_df(spark, a=0), 0
    )
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for batch_id in range(1, 8):
        table.replace(create_key_value_df(spark, a=batch_id), batch_id)
    assert sorted(int(path.name[-8:]) for path in tmp_path.glob("version-*")) == [
        0,
        6,
        7,
    ]
    assert content(table) == {"a": (7, 7)}


def test_replace_table_overwrites_tables_but_not_unrelated_files(spark, tmp_path):
    replace_table(create_key_value_df(spark, a=1, b=2), str(tmp_path), "key")
    (tmp_path / "_temporary").mkdir()
    assert replace_table(create_key_value_df(spark, c=3), str(tmp_path)).collect() == [
        ("c", 3)
    ]

    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("kept")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError, match="is not replaced"):
            replace_table(create_key_value_df(spark, d=4), str(path))
    assert unrelated_file.read_text() == "kept" and any(tmp_path.glob("part-*"))
