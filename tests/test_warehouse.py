"""Publishing is atomic, and readers never see partially written tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from holdfast import Warehouse
from holdfast.frames import run_concurrently
from holdfast.schema import CheckConstraint, Field, Table, text
from holdfast.sources.checked_write import ConstraintViolation, DuplicateKeyError
from holdfast.sources.warehouse import ConcurrentWriteError
from holdfast.tables import SESSIONS, TICKETS
from tests.builders import (
    create_df,
    collect_sorted_rows,
    collect_sorted_values,
    write_table,
)

NOTES = Table(
    "notes",
    (Field("note_id", "bigint"), text("note")),
    serial="note_id",
    required=("note",),
    checks=(CheckConstraint.between("note_id", 0, 100),),
)
MEMOS = Table("memos", NOTES.fields, serial="note_id")
DIARY = Table("diary", (text("note"), Field("day", "date")), partition_by="day")
MONDAY, TUESDAY, FRIDAY = (date(2026, 6, day) for day in (1, 2, 5))


@pytest.fixture
def notes(spark):
    return lambda *ids: create_df(
        spark, NOTES, [{"note_id": key, "note": "x"} for key in ids]
    )


def read_note_ids(reader, table=NOTES):
    return collect_sorted_values(reader.read(table), "note_id")


def test_writes_become_visible_atomically_on_publish(warehouse, notes):
    initial_snapshot = warehouse.snapshot()
    with warehouse.change() as change:
        change.append(NOTES, notes(1))
        change.append(MEMOS, notes(2))
        change.set_mark("step", {"done": True})
        assert read_note_ids(change) == [1]
        assert (
            read_note_ids(warehouse) == [] and warehouse.snapshot().mark("step") is None
        )
    assert (read_note_ids(warehouse), read_note_ids(warehouse, MEMOS)) == ([1], [2])
    assert warehouse.snapshot().mark("step") == {"done": True}
    assert read_note_ids(initial_snapshot) == []


def test_reader_keeps_its_snapshot_when_table_is_replaced(warehouse, notes):
    with warehouse.change() as change:
        change.replace(NOTES, notes(1, 2))
    original_df = warehouse.read(NOTES)
    with warehouse.change() as change:
        change.replace(
            NOTES, change.read(NOTES).selectExpr("note_id + 10 AS note_id", "note")
        )
    assert collect_sorted_values(original_df, "note_id") == [1, 2]
    assert read_note_ids(warehouse) == [11, 12]


def test_constraint_violation_publishes_nothing_and_counts_invalid_rows(
    spark, warehouse, notes
):
    with pytest.raises(ConstraintViolation) as exc_info, warehouse.change() as change:
        change.append(MEMOS, notes(1))
        change.append(
            NOTES, create_df(spark, NOTES, [{"note_id": 101}, {"note_id": None}])
        )
    assert exc_info.value.broken == {"note present": 2, "note_id within 0 to 100": 1}
    assert read_note_ids(warehouse) == read_note_ids(warehouse, MEMOS) == []
    assert len(warehouse.unlisted_folders()) == 2


def test_discarded_change_publishes_nothing(warehouse, notes):
    with warehouse.change() as change:
        change.append(NOTES, notes(1))
        change.discard()
    assert read_note_ids(warehouse) == []


def test_concurrent_writes_to_different_tables_succeed(spark, warehouse, notes):
    def append_to_table(index):
        with warehouse.change() as change:
            change.append(Table(f"table{index}", NOTES.fields), notes(index))

    run_concurrently(
        spark, *(lambda index=index: append_to_table(index) for index in range(6))
    )
    actual = [
        read_note_ids(warehouse, Table(f"table{index}", NOTES.fields))
        for index in range(6)
    ]
    assert actual == [[index] for index in range(6)]


def test_concurrent_writes_to_same_table_reject_the_later_commit(warehouse, notes):
    with pytest.raises(ConcurrentWriteError), warehouse.change() as slow_change:
        slow_change.append(NOTES, notes(1))
        with warehouse.change() as fast_change:
            fast_change.append(NOTES, notes(2))
    assert read_note_ids(warehouse) == [2]


def test_source_is_read_in_place_and_never_modified(spark, tmp_path, notes):
    source = tmp_path / "source"
    root = str(tmp_path / "warehouse")
    write_table(source, NOTES, [{"note_id": 7}])
    files = {path: path.read_bytes() for path in source.rglob("*") if path.is_file()}
    with Warehouse(spark, root, str(source)).change() as change:
        change.append(NOTES, notes(change.last_key(NOTES) + 1))

    reopened = Warehouse(spark, root)
    assert read_note_ids(reopened) == [7, 8]
    with reopened.change() as change:
        change.replace(NOTES, notes(3))
    assert read_note_ids(reopened) == [3]
    assert {
        path: path.read_bytes() for path in source.rglob("*") if path.is_file()
    } == files


def test_surrogate_keys_are_never_reused(spark, tmp_path, notes):
    write_table(tmp_path, NOTES, [{"note_id": 7}])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path))
    with warehouse.change() as change:
        change.append(NOTES, notes(8))
    write_table(tmp_path, NOTES, [{"note_id": 20}])
    with warehouse.change() as change:
        assert change.last_key(NOTES) == 20
        change.clear(NOTES)
    assert warehouse.snapshot().last_key(NOTES) == 20


def test_last_key_does_not_rescan_known_source_rows(spark, tmp_path, notes):
    file = write_table(tmp_path, NOTES, [{"note_id": key} for key in (7, None, 7, -1)])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path))
    with warehouse.change() as change:
        change.append(NOTES, notes(change.last_key(NOTES) + 1))
    # Deliberately corrupt the row data so it is unreadable, leaving the Parquet footer intact.
    content = file.read_bytes()
    file.write_bytes(content[:4] + bytes(40) + content[44:])
    assert warehouse.snapshot().last_key(NOTES) == 8


def test_warehouse_can_use_another_warehouse_as_source(
    spark, tmp_path, warehouse, notes
):
    with warehouse.change() as change:
        change.append(NOTES, notes(1))
    derived_warehouse = Warehouse(spark, str(tmp_path / "trial"), source=warehouse.root)
    with derived_warehouse.change() as change:
        change.append(NOTES, notes(2))
    assert (read_note_ids(warehouse), read_note_ids(derived_warehouse)) == ([1], [1, 2])


def test_missing_required_source_table_raises(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), source=str(tmp_path))
    assert read_note_ids(warehouse) == []
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        warehouse.read(SESSIONS)


def test_replace_partitions_preserves_files_in_other_partitions(spark, warehouse):
    def create_diary_df(*pairs):
        return create_df(
            spark, DIARY, [{"day": day, "note": note} for day, note in pairs]
        )

    with warehouse.change() as change:
        before = change.replace(
            DIARY, create_diary_df((MONDAY, "a"), (TUESDAY, "b"), (FRIDAY, "c"))
        )
    with warehouse.change() as change:
        change.replace_partitions(
            DIARY, create_diary_df((MONDAY, "new")), [MONDAY, TUESDAY]
        )
    after = warehouse.read(DIARY)
    assert collect_sorted_rows(after) == [("c", FRIDAY), ("new", MONDAY)]
    (unchanged_file,) = set(before.inputFiles()) & set(after.inputFiles())
    assert Path(unchanged_file).parent.name == f"day={FRIDAY}"
    unreferenced_partitions = [
        Path(folder).name for folder in warehouse.unlisted_folders()
    ]
    assert unreferenced_partitions == [f"day={MONDAY}", f"day={TUESDAY}"]

    with pytest.raises(ConstraintViolation), warehouse.change() as change:
        change.replace_partitions(DIARY, create_diary_df((FRIDAY, "stray")), [MONDAY])


def test_compaction_merges_only_appends_since_last_compaction(warehouse, notes):
    with warehouse.change() as change:
        for key in range(6):
            change.append(NOTES, notes(key))
            if key % 3 == 2:
                change.compact(NOTES)
    assert read_note_ids(warehouse) == list(range(6))
    assert warehouse.snapshot().folder_count(NOTES) == 2
    assert len(warehouse.unlisted_folders()) == 6


def test_opening_snapshot_lists_only_latest_manifest_directory(warehouse, monkeypatch):
    monkeypatch.setattr("holdfast.sources.warehouse._MANIFESTS_PER_SHELF", 10)
    for step in range(43):
        with warehouse.change() as change:
            change.set_mark("step", step)
    listed_entries = []
    original_matches = warehouse.files._matches

    def record_matches(*args):
        listed_entries.extend(matches := original_matches(*args))
        return matches

    monkeypatch.setattr(warehouse.files, "_matches", record_matches)
    assert warehouse.snapshot().mark("step") == 42
    assert len(listed_entries) == 5 + 4


@pytest.mark.parametrize("table", [SESSIONS, TICKETS], ids=lambda table: table.name)
def test_writes_reject_new_duplicate_business_keys(spark, tmp_path, table):
    def build_rows(*keys):
        return [{table.unique: key} for key in keys]

    def write(mode, *keys):
        with warehouse.change() as change:
            getattr(change, mode)(table, create_df(spark, table, build_rows(*keys)))

    write_table(tmp_path, table, build_rows("old", "old", None))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path))
    write("append", "a", None, None)
    for mode, *keys in (
        ("append", "a", "old", "b"),
        ("replace", "a", "a", "b", "b", "old", "old"),
    ):
        with pytest.raises(
            DuplicateKeyError, match=f"{table.name}.*{table.unique}"
        ) as exc_info:
            write(mode, *keys)
        assert exc_info.value.clashing == 2
    assert collect_sorted_values(warehouse.read(table), table.unique) == [
        "a",
        "old",
        "old",
        *[None] * 3,
    ]
    write("replace", "old", "old")
