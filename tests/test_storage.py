"""Test folder and database table storage, and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, inline, lit, raise_error, struct

from tests.comparison import assert_same_rows
from tests.scans import count_input_rows
from tests.tables import add_rows, at, window
from wicketflow.operators.joins import lookup_by_key
from wicketflow.runtime import materialize, shared_folder
from wicketflow.storage import FolderStore, FolderTable, files, open_folder
from wicketflow.storage import folder as folder_tables


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(spark, str(tmp_path / "totals"), ["player_name"])


@pytest.fixture
def totals(spark):
    def create_df(*rows: tuple):
        literals = [struct(lit(name).cast("string"), lit(runs)) for name, runs in rows]
        df = spark.range(1, numPartitions=1).select(inline(array(*literals)))
        return df.toDF("player_name", "runs")

    return create_df


def _inject_write_failure(df):
    return df.withColumn("runs", raise_error("this write fails on purpose").cast("int"))


def test_rows_upserted_into_an_empty_table_are_read_in_one_scan(spark, table, totals):
    rows = [("A", 1), ("A", 1), (None, 2), ("", 3)]
    table.upsert(totals(*rows).limit(0))
    table.upsert(totals(*rows).select(col("runs").cast("long"), "player_name"))
    assert count_input_rows(spark, table.read().collect) == len(rows)
    assert table.read().dtypes == [("player_name", "string"), ("runs", "int")]
    assert_same_rows(table.read(), rows)


def test_upsert_after_empty_upsert_does_not_overwrite_table(table, totals):
    for df in (totals(("A", 1), (None, 2)), totals((None, 3))):
        table.upsert(df.limit(0))
        table.upsert(df)
    assert_same_rows(table.read(), [("A", 1), (None, 3)])


def test_labelled_write_is_idempotent_and_retryable_after_failure(
    spark, tmp_path, totals
):
    log_table = FolderTable(spark, str(tmp_path))
    with pytest.raises((PySparkException, Py4JJavaError)):
        log_table.append(_inject_write_failure(totals(("A", 1))), label="batch-1")
    for label in ("batch-1", "batch-2", "batch-1"):
        log_table.append(totals((label, 1)), label)
    assert_same_rows(log_table.read(), [("batch-1", 1), ("batch-2", 1)])


def test_reads_have_snapshot_isolation(table, totals):
    table.replace(totals(("A", 1)))
    snapshot_df = table.read()
    table.upsert(totals(("A", 2)))
    assert_same_rows(snapshot_df, [("A", 1)])


def test_compaction_preserves_rows_and_supersedes_old_folders(table, totals):
    table.replace(totals(("A", 1), ("B", 1)))
    table.upsert(totals(("A", 2)))
    table.upsert(totals(("A", 3), ("C", 3)))
    table.compact()
    table.upsert(totals(("C", 4)))

    assert_same_rows(table.read(), [("A", 3), ("B", 1), ("C", 4)])
    superseded = table.superseded_folders()
    assert len(superseded) == 3 and all(Path(folder).exists() for folder in superseded)
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


@pytest.mark.parametrize("key", [["player_name"], []], ids=["upserts", "appends"])
def test_small_writes_are_compacted_automatically(
    spark, tmp_path, totals, monkeypatch, key
):
    monkeypatch.setattr(folder_tables, "_FOLD_PERIODS", (3, 9))
    table = FolderTable(spark, str(tmp_path), key)
    rows = [(str(number % 7), number) for number in range(1, 14)]
    for row in rows:
        (table.upsert if key else table.append)(totals(row))

    assert_same_rows(table.read(), dict(rows).items() if key else rows)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 4


def test_concurrent_writes_during_compaction_lose_no_rows(
    spark, tmp_path, totals, monkeypatch
):
    monkeypatch.setattr(folder_tables, "_FOLD_PERIODS", (4,))
    writer = FolderTable(spark, str(tmp_path))
    compactor = FolderTable(spark, str(tmp_path))
    original_save = compactor._save

    def save_after_concurrent_writes(*args):
        writer.append(totals(("A", 3)))
        writer.append(totals(("A", 4)))
        original_save(*args)

    writer.append(totals(("A", 1)))
    writer.append(totals(("A", 2)))
    monkeypatch.setattr(compactor, "_save", save_after_concurrent_writes)
    compactor.compact()

    assert_same_rows(writer.read(), [("A", runs) for runs in (1, 2, 3, 4)])
    superseded = compactor.superseded_folders()
    assert not any(
        folder in file for folder in superseded for file in writer.read().inputFiles()
    )


@pytest.mark.parametrize("keys", [2, 2000])
def test_lookup_of_any_size_pushes_filter_down_to_every_scan(
    spark, table, totals, keys
):
    table.replace(totals(("0", 1), ("1", 1), ("other", 1)))
    table.upsert(totals(("0", 2)))
    table.upsert(totals(("0", 3), ("other", 3)))
    batch_df = spark.range(keys).selectExpr("string(id) AS player_name")
    matched_df = lookup_by_key(table.read, batch_df, ["player_name"])

    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert ["GreaterThanOrEqual(player_name" in scan for scan in scans] == [True] * 3
    assert_same_rows(matched_df, [("0", 3), ("1", 1)])


def test_lookup_scan_size_does_not_grow_with_unrelated_rows(spark, table):
    def create_players_df(start: int, end: int):
        return spark.range(start, end, 1, 1).selectExpr(
            "format_string('%07d', id) AS player_name"
        )

    def count_scanned_rows() -> int:
        predicates = []
        lookup_by_key(
            lambda predicate: predicates.append(predicate) or table.read(predicate),
            create_players_df(0, 900),
            table.key,
        )
        matched_df = table.read(*predicates)
        assert len(matched_df.collect()) == 900
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    table.replace(create_players_df(0, 30_000))
    baseline_count = count_scanned_rows()
    table.replace(create_players_df(0, 300_000))
    assert count_scanned_rows() <= baseline_count


def test_invalid_writes_are_rejected(spark, table, totals):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(totals(("A", 1)))
    with pytest.raises(ValueError, match="columns"):
        table.upsert(totals(("A", 1)).withColumnRenamed("runs", "wickets"))
    with pytest.raises(ValueError, match="has a key"):
        table.append(totals(("A", 1)))
    with pytest.raises(ValueError, match="no key"):
        FolderTable(spark, table.path).upsert(totals(("A", 1)))
    with pytest.raises(ValueError, match="label"):
        table.upsert(totals(("A", 1)), label="../elsewhere")


def test_upsert_cannot_shadow_existing_parquet_table(spark, tmp_path):
    add_rows(tmp_path, "batting_stats", [window(0, player_name="A")])
    store = FolderStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError, match="batting_stats.parquet"):
        store.table("batting_stats").upsert(store.read("batting_stats").limit(0))
    assert store.read("batting_stats").count() == 1


def test_folder_listing_handles_special_characters(spark, tmp_path):
    folder = tmp_path / "a, {b}"
    names = ["c,d", "e f", "g}"]
    for name in names:
        (folder / name).mkdir(parents=True)
    assert files.child_names(spark, str(folder)) == names
    assert files.child_names(spark, str(folder / "e f")) == []
    assert files.child_names(spark, str(folder / "missing")) == []


def test_open_folder_rejects_jdbc_url(spark):
    with pytest.raises(ValueError, match="needs a folder"):
        open_folder(spark, "jdbc:postgresql://database.invalid/cricket")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
