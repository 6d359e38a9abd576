"""Tests for versioned outputs, keyed tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from fieldclock.operators import encoding
from fieldclock.operators.frames import key_range_filter
from fieldclock.sources import workspace
from fieldclock.sources.keyed_table import KeyedTable
from fieldclock.sources.tables import create_local_dataframe, read_output, write_table
from fieldclock.sources.versions import new_version
from tests.support import session_settings

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"], compact_every=3)


def test_every_version_can_be_read_across_compactions(spark, table):
    snapshots = [{}]
    for version in range(8):
        upserts, deleted_key = {version % 4: f"v{version}", 9: None}, (version + 2) % 4
        table.upsert(
            version,
            create_local_dataframe(spark, upserts.items(), SCHEMA),
            create_local_dataframe(spark, [(deleted_key,)], "key int"),
        )
        snapshots.append(
            {
                key: value
                for key, value in (snapshots[-1] | upserts).items()
                if key != deleted_key
            }
        )
    assert [
        dict(table.read(before=version).collect()) for version in range(9)
    ] == snapshots
    assert table.read(
        matching=create_local_dataframe(spark, [(3,), (3,), (1,)], "key int")
    ).collect() == [(3, "v7")]
    assert table.next_version() == 8


def test_compaction_skips_unchanged_key_ranges(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], compact_every=1, rows_per_file=10
    )
    table.replace(
        0, create_local_dataframe(spark, [(key, "old") for key in range(50)], SCHEMA)
    )
    table.upsert(1, create_local_dataframe(spark, [], SCHEMA))
    files_before = set(table.read().inputFiles())
    upserts = {15: "edited", 70: "new"}
    table.upsert(
        2,
        create_local_dataframe(spark, upserts.items(), SCHEMA),
        create_local_dataframe(spark, zip(range(40, 50)), "key int"),
    )
    files_after = set(table.read().inputFiles())
    assert (
        len(files_before),
        len(files_before & files_after),
        len(files_after - files_before),
    ) == (5, 3, 2)
    assert dict(table.read().collect()) == dict.fromkeys(range(40), "old") | upserts
    lookup_df = table.read(matching=create_local_dataframe(spark, [(3,)], "key int"))
    assert (lookup_df.collect(), len(lookup_df.inputFiles())) == ([(3, "old")], 1)


def test_large_summary_is_computed_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    n_rows = 2 * workspace.MAX_SUMMARY_ROWS
    summary_df = workspace.materialize_lookup(
        spark.range(n_rows).mapInArrow(count_rows, "id long")
    )
    assert summary_df.count() == row_counter.value == n_rows


@pytest.mark.parametrize("n_rows", [5, 2 * workspace.MAX_SUMMARY_ROWS])
def test_summary_stays_cached_when_identical_query_finishes_first(
    spark, monkeypatch, n_rows
):
    original_fetch, plans = workspace.fetch_within, []

    def build_counts():
        return spark.range(n_rows).groupBy("id").count()

    def fetch_after_identical_query(df, *limits):
        monkeypatch.setattr(workspace, "fetch_within", original_fetch)
        workspace.compute_summary(build_counts())
        plans.append(df.select("*")._jdf.queryExecution().optimizedPlan().toString())
        return original_fetch(df, *limits)

    monkeypatch.setattr(workspace, "fetch_within", fetch_after_identical_query)
    assert sorted(workspace.materialize_summary(build_counts()).collect()) == [
        (key, 1) for key in range(n_rows)
    ]
    assert "InMemoryRelation" in plans[0]


def test_encoding_checks_size_of_levels_before_collect_or_broadcast(spark, monkeypatch):
    df = spark.range(100).selectExpr("lpad(id, 1000, 'x') AS level")
    features = encoding.FeatureSet((), ("level",))
    fitted_encoding = encoding.Encoding.learn(df, features)
    assert not fitted_encoding.with_positions(df).inputFiles()
    monkeypatch.setattr(workspace, "MAX_SUMMARY_BYTES", 50_000)
    assert fitted_encoding.with_positions(df).inputFiles()
    monkeypatch.setattr(encoding, "MAX_LEVEL_BYTES", 50_000)
    with pytest.raises(ValueError, match="too many levels"):
        encoding.Encoding.learn(df, features)


def test_upsert_skips_committed_version_and_rewrites_uncommitted_version(spark, table):
    table.replace(0, create_local_dataframe(spark, [(1, "first")], SCHEMA))
    table.upsert(1, create_local_dataframe(spark, [(2, "second")], SCHEMA))
    table.upsert(1, create_local_dataframe(spark, [(2, "replayed")], SCHEMA))
    # Simulate an interrupted write with a truncated Parquet file.
    uncommitted_dir = Path(new_version(spark, f"{table.path}/changes", 2))
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert sorted(table.read().collect()) == [(1, "first"), (2, "second")]
    table.upsert(
        table.next_version(), create_local_dataframe(spark, [(1, "third")], SCHEMA)
    )
    assert sorted(table.read().collect()) == [(1, "third"), (2, "second")]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        scoped_df = workspace.materialize(spark.range(3))
        assert all(
            workspace.shared_folder(spark).removeprefix("file:") in path
            for path in scoped_df.inputFiles()
        )
    assert not workspace.path_exists(spark, scoped_df.inputFiles()[0])
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_only_small_lookups_are_broadcast(spark):
    small_df = workspace.materialize_lookup(spark.range(workspace.MAX_SUMMARY_ROWS))
    over_row_limit_df = workspace.materialize_lookup(
        spark.range(workspace.MAX_SUMMARY_ROWS + 1)
    )
    over_byte_limit_df = workspace.materialize_lookup(
        spark.range(2).selectExpr(f"repeat('x', {workspace.MAX_SUMMARY_BYTES}) AS text")
    )
    assert [
        bool(df.inputFiles())
        for df in (small_df, over_row_limit_df, over_byte_limit_df)
    ] == [False, True, True]
    assert over_row_limit_df.count() == workspace.MAX_SUMMARY_ROWS + 1


def test_key_range_filter_includes_keys_and_excludes_gaps(spark):
    keys = [-(2**63), 1000, 2**62, 2**62 + 2, 2**63 - 1]
    stored_df = create_local_dataframe(
        spark, [(key,) for key in [*keys, 0, 1001, 2**61, 2**62 + 1]], "key long"
    )
    in_key_range = key_range_filter(
        create_local_dataframe(spark, [(key,) for key in [*keys, None]], "key long"),
        "key",
    )
    assert {row.key for row in stored_df.filter(in_key_range).collect()} == {
        *keys,
        2**62 + 1,
    }


def test_write_table_overwrites_only_its_own_output(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path), "ours")
    assert write_table(spark.range(2), str(tmp_path), "ours").count() == 2
    assert read_output(spark, str(tmp_path), "ours").count() == 2
    (tmp_path / "theirs").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(2), str(tmp_path), "theirs")
    assert (tmp_path / "theirs").read_text() == "keep"
    spark.range(3).write.parquet(str(tmp_path / "their_table"))
    with pytest.raises(FileExistsError):
        write_table(spark.range(2), str(tmp_path), "their_table")


def test_readers_are_isolated_from_failed_and_later_writes(spark, tmp_path):
    first_version_df = write_table(spark.range(5), str(tmp_path), "table")
    with pytest.raises(PySparkException, match="simulated crash"):
        failing_df = spark.range(9).selectExpr(
            "if(id < 8, id, raise_error('simulated crash')) AS id"
        )
        write_table(failing_df, str(tmp_path), "table")
    assert read_output(spark, str(tmp_path), "table").count() == 5
    write_table(spark.range(2), str(tmp_path), "table")
    assert (
        first_version_df.count(),
        read_output(spark, str(tmp_path), "table").count(),
    ) == (5, 2)


def test_versions_are_committed_when_success_markers_are_disabled(spark, tmp_path):
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        write_table(spark.range(3), str(tmp_path), "table")
    assert read_output(spark, str(tmp_path), "table").count() == 3
