"""Test versioned tables: atomic commits, idempotent replays and out-of-order changes."""

from pathlib import Path
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlake import schemas
from marketlake.filesystem import Location
from marketlake.operators.frames import literal_rows
from marketlake.plans.ingest.replicas import merge_changes
from marketlake.sources.keyed_tables import KeyedTable
from marketlake.sources.tables import Table
from marketlake.workspace import (
    release_materialized,
    materialize,
    create_scratch_folder,
    get_shared_folder,
)
from tests.support import assert_rows, make_change_row

# Pending-change ratios that trigger compaction.
NEVER, EVERY_BATCH = 1e9, 0
SNAPSHOT = [
    ("a", "toys", "1"),
    ("a", "toys", "2"),
    ("b", None, "3"),
    (None, "toys", "4"),
] * 2


def _make_replica(spark, compaction_threshold: float) -> KeyedTable:
    folder = create_scratch_folder(spark, "replica")
    replica = KeyedTable(spark, folder, ["product_id"], schemas.CHANGE_ORDER_COLUMNS)
    replica.max_pending_share = compaction_threshold
    replica.replace(literal_rows(spark, SNAPSHOT, schemas.TABLES["raw_products"]))
    return replica


def _make_changes(spark, *rows):
    return literal_rows(spark, rows, schemas.TABLES["product_changes"])


def test_reading_unwritten_table_raises(spark, lake_dir):
    with pytest.raises(FileNotFoundError):
        Table(spark, lake_dir).read()


def test_replace_preserves_snapshot_isolation(spark, lake_dir):
    table = Table(spark, lake_dir)
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert_rows(snapshot_df, [(0,)])
    assert_rows(table.read(), [(5,)])
    assert_rows(spark.sql(f"SELECT * FROM {table.relation()}"), [(5,)])
    assert_rows(spark.read.parquet(*table.unused_folders()), [(0,)])


def test_failed_write_leaves_table_unchanged(spark, lake_dir):
    table = Table(spark, lake_dir)
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken row'), id) AS id")
        )
    assert_rows(table.read(), [(0,)])


def test_version_file_is_never_overwritten(spark, lake_dir):
    file = Location(spark, lake_dir) / "1.json"
    file.create_text("first")
    with pytest.raises(FileExistsError):
        file.create_text("second")
    assert file.read_text() == "first"


def test_replayed_batch_is_appended_once(spark, lake_dir):
    table = Table(spark, lake_dir)
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(table.read(), [(0,), (1,)])
    with pytest.raises(ValueError, match="cannot add"):
        table.append(spark.range(1).toDF("other"), 2)


@pytest.mark.parametrize("partition_by", [None, "side"])
def test_small_batches_are_compacted(spark, lake_dir, partition_by):
    table = Table(spark, lake_dir)
    table.max_writes = 3
    for batch_id in range(7):
        batch = spark.range(2).selectExpr(f"{batch_id} AS batch", "id AS side")
        table.append(batch, batch_id, partition_by)
        if batch_id == 0:
            table.name_as("batches", "so_far")
    for df in (table.read(), spark.table("batches.so_far")):
        assert_rows(df, [(batch_id, side) for batch_id in range(7) for side in (0, 1)])
    assert len(table.version().parts["rows"].writes) <= 3


def test_empty_table_can_be_queried_with_sql(spark, lake_dir):
    table = Table(spark, lake_dir)
    table.create_if_missing(schemas.TABLES["raw_payments"])
    assert_rows(
        spark.sql(f"SELECT count(payment_type) FROM {table.relation()}"), [(0,)]
    )


@pytest.mark.parametrize("fold_in", [NEVER, EVERY_BATCH], ids=["pending", "folded"])
def test_stale_update_does_not_restore_deleted_key(spark, fold_in):
    replica = _make_replica(spark, fold_in)
    remaining_rows = [row for row in SNAPSHOT if row[0] != "a"]
    merge_changes(
        replica, _make_changes(spark, make_change_row(5, "DELETE", "a", None, None))
    )
    merge_changes(
        replica,
        _make_changes(
            spark, make_change_row(4, "UPDATE", "a", "late", "9", delivery=6)
        ),
    )
    assert_rows(replica.read(), remaining_rows)
    merge_changes(
        replica, _make_changes(spark, make_change_row(7, "INSERT", "a", None, "7"))
    )
    assert_rows(replica.read(), [*remaining_rows, ("a", None, "7")])


def test_rebuild_preserves_tombstones(spark):
    replica = _make_replica(spark, NEVER)
    replica.rebuild(
        replica.read(),
        _make_changes(spark, make_change_row(5, "DELETE", "a", None, None)),
    )
    merge_changes(
        replica, _make_changes(spark, make_change_row(4, "UPDATE", "a", "late", "9"))
    )
    assert_rows(replica.read(), [row for row in SNAPSHOT if row[0] != "a"])


def test_small_batch_does_not_rewrite_table(spark):
    replica = _make_replica(spark, NEVER)
    files = set(replica.read().inputFiles())
    merge_changes(
        replica, _make_changes(spark, make_change_row(1, "UPDATE", "b", "tools", "5"))
    )
    assert files < set(replica.read().inputFiles())
    with pytest.raises(ValueError, match="KeyedTable"):
        Table(spark, replica.location).read()
    replica.compact()
    assert not files & set(replica.read().inputFiles())


_CHANGE_STRATEGY = st.tuples(
    st.integers(1, 6),
    st.sampled_from(["INSERT", "UPDATE", "DELETE"]),
    st.sampled_from(["a", "b", "c", ""]),
    st.sampled_from([None, "toys"]),
    st.sampled_from([None, "", "7"]),
)


@given(st.lists(_CHANGE_STRATEGY, min_size=8, max_size=14), st.data())
def test_merge_is_independent_of_batching_order_and_duplicates(spark, changes, data):
    deliveries = [
        make_change_row(*fields, delivery=number)
        for number, fields in enumerate(changes, start=1)
    ]
    arrivals = data.draw(st.permutations(deliveries + deliveries[::3]))
    replica = _make_replica(spark, NEVER)
    replica.max_writes = 2
    merge_changes(replica, _make_changes(spark, *arrivals[::4]))
    replica.compact()
    for start in (1, 2, 3):
        merge_changes(replica, _make_changes(spark, *arrivals[start::4]))

    expected = SNAPSHOT
    for _, _, op, _, _, *row in sorted(deliveries, key=lambda d: (d[1], d[0])):
        expected = [old for old in expected if old[0] != row[0]] + (
            [] if op == "DELETE" else [row]
        )
    assert_rows(replica.read(), expected)
    assert_rows(spark.sql(f"SELECT * FROM {replica.relation()}"), expected)


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(
        str(Location(spark, get_shared_folder(spark))).removeprefix("file:")
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(shared_dir.as_uri()) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": master}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_catalog_view_reflects_merges_and_compaction_by_any_writer(spark):
    replica = _make_replica(spark, NEVER)
    replica.name_as("followed", "products")
    writer = KeyedTable(spark, str(replica.location), replica.keys, replica.order)
    merge_changes(
        writer,
        _make_changes(spark, make_change_row(5, "DELETE", "a", None, None)),
        may_compact=False,
    )
    remaining_rows = [row for row in SNAPSHOT if row[0] != "a"]
    assert_rows(spark.table("followed.products"), remaining_rows)
    writer.compact()
    assert_rows(spark.table("followed.products"), remaining_rows)
    active_files = " ".join(spark.table("followed.products").inputFiles())
    assert not any(
        folder.rpartition("/")[2] in active_files for folder in writer.unused_folders()
    )


@pytest.mark.parametrize("versions", [1, 2, 1023, 1024, 3000])
def test_latest_version_lookup_uses_few_existence_checks(spark, tmp_path, versions):
    (tmp_path / "_versions").mkdir()
    for number in range(1, versions + 1):
        (tmp_path / f"_versions/{number:012d}.json").write_text(
            '{"parts": {}, "properties": {}}'
        )
    with mock.patch.object(
        Location, "exists", autospec=True, side_effect=Location.exists
    ) as exists_spy:
        assert Table(spark, tmp_path).version().number == versions
    assert 0 < exists_spy.call_count <= 25


def test_release_materialized_deletes_only_intermediate_results(spark, lake_dir):
    table_df = Table(spark, lake_dir).replace(spark.range(3))
    materialized_df = materialize(spark.range(3))
    files = materialized_df.inputFiles()
    release_materialized(table_df, materialized_df)
    assert table_df.count() == 3
    assert not any(Location(spark, file).exists() for file in files)
