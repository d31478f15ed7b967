"""Tests for stored table writes: affected partitions and recovery from interrupted writes."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    SimulatedCrash,
    list_data_files,
    get_rewritten_partitions,
    collect_rows,
    stop,
)
from tillstar.paths import SharedPath
from tillstar.schemas import DATE, TEXT, columns
from tillstar.scratch import Workspace, get_scratch_root
from tillstar.session import create_local_dataframe
from tillstar.sinks.table import StoredTable, TableSpec, IncompleteWriteError
from tillstar.sinks.warehouse import PARTITION_BY_LOAD, partition_by_day

EVENTS = TableSpec(
    "marts", "events", columns(key=TEXT, sold=DATE), partition_by_day("sold")
)
MON, TUE, WED = (date(2026, 3, day) for day in (2, 3, 4))


@pytest.fixture
def events(spark):
    return lambda *rows: create_local_dataframe(spark, rows, EVENTS.schema)


@pytest.fixture
def table(warehouse, events):
    warehouse.publish(EVENTS, events(("a", MON), ("b", TUE), (None, TUE), ("c", None)))
    return warehouse.writable(EVENTS)


def test_delete_insert_rewrites_only_old_and_new_partitions_of_moved_key(table, events):
    files_before = list_data_files(table)
    table.delete_insert(events(("a", WED), ("a", WED), (None, WED)), ["key"])
    assert get_rewritten_partitions(files_before, list_data_files(table)) == [
        "2026-03-02",
        "2026-03-04",
    ]
    assert collect_rows(table.read()) == [
        (None, TUE),
        (None, WED),
        ("a", WED),
        ("a", WED),
        ("b", TUE),
        ("c", None),
    ]


def test_delete_insert_with_empty_input_is_noop(table, events):
    files_before = list_data_files(table)
    table.delete_insert(events(), ["key"])
    assert list_data_files(table) == files_before


def test_overwrite_removes_stale_partitions_and_writes_plain_parquet(
    spark, table, events
):
    table.overwrite(events(("z", WED)))
    assert collect_rows(spark.read.parquet(table.path.uri), "key", "month") == [
        ("z", "2026-03")
    ]


def test_next_writer_recovers_incomplete_write(warehouse, table, events, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("tillstar.sinks.table.concurrently", stop)
        table.delete_insert(events(("a", WED)), ["key"])
    with pytest.raises(IncompleteWriteError):
        warehouse.read(EVENTS)
    recovered_df = warehouse.writable(EVENTS).read()
    assert collect_rows(recovered_df) == [
        (None, TUE),
        ("a", WED),
        ("b", TUE),
        ("c", None),
    ]


def test_table_does_not_exist_after_interrupted_overwrite(
    warehouse, table, events, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "_write", stop)
        table.overwrite(events(("z", WED)))
    assert not warehouse.writable(EVENTS).exists()


def test_append_once_is_idempotent_per_batch(warehouse, events):
    event_log = warehouse.writable(
        TableSpec("raw", "events", EVENTS.schema, PARTITION_BY_LOAD)
    )
    for batch_id in ("1", "1", "2"):
        event_log.append_once(events((batch_id, MON)), batch_id)
    assert collect_rows(event_log.read()) == [("1", MON), ("2", MON)]


def test_workspace_uses_checkpoint_dir_and_removes_only_its_own_files(spark, events):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert get_scratch_root(spark).mounted_path == str(checkpoint_dir)
    entries_before = set(checkpoint_dir.iterdir())
    with Workspace(spark) as workspace:
        assert collect_rows(workspace.save(events(("a", MON)))) == [("a", MON)]
    assert set(checkpoint_dir.iterdir()) == entries_before


def test_new_partition_is_written_once_despite_crash_between_file_moves(
    warehouse, table, events, monkeypatch
):
    april_first = date(2026, 4, 1)
    new_rows = [("a", WED), ("d", april_first), ("e", TUE), (None, WED)]
    original_move_to = SharedPath.move_to
    moved_files = []

    def move_once_then_crash(source, target):
        if moved_files:
            raise SimulatedCrash
        original_move_to(source, target)
        moved_files.append(Path(target.mounted_path).name)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SharedPath, "move_to", move_once_then_crash)
        table.delete_insert(events(*new_rows), ["key"], settled=True)
    with pytest.raises(IncompleteWriteError):
        table.read()
    [staged_file] = Path(warehouse.root.mounted_path).glob(
        f"journal/**/day={april_first}/part-*.parquet"
    )
    table.recover()
    assert collect_rows(table.read()) == collect_rows(
        events(*new_rows, ("b", TUE), (None, TUE), ("c", None))
    )
    assert list_data_files(table)[f"month=2026-03/day={WED}"] == set(moved_files)
    assert list_data_files(table)[f"month=2026-04/day={april_first}"] == {
        staged_file.name
    }
