from __future__ import annotations
from types import SimpleNamespace

import pytest

from shelftick import Warehouse
from shelftick.config import REPORT_TIME
from shelftick.session import run_concurrently
from shelftick.storage.folders import HadoopPath
from shelftick.storage.scratch import (
    keeps_only_its_result,
    materialize,
    get_scratch_root,
    staged,
)
from shelftick.storage.tables import QUARANTINE, RAW_PRODUCTS
from tests.compare import assert_same_rows
from tests.rows import REFERENCE_DATE, create_feed_df, make_time_columns, product


def products(spark, *rows):
    return create_feed_df(spark, "raw_products", list(rows))


def read_titles(warehouse, table=RAW_PRODUCTS) -> list[str]:
    return sorted(row.title for row in warehouse.read(table).collect())


def reopen_warehouse(warehouse: Warehouse, suffix: str = "again") -> Warehouse:
    """Reopen the warehouse in a new database to simulate a restart without a persistent catalog."""
    database = f"{warehouse.database}_{suffix}"
    return Warehouse(
        warehouse.spark, warehouse.location, database=database, now=REPORT_TIME
    )


def test_empty_rerun_clears_only_matching_date_and_source(spark, warehouse):
    two_days_df = products(
        spark, product(title="older", **make_time_columns(1)), product(title="newer")
    )
    for source in ("a", "b/c"):
        warehouse.replace_days(QUARANTINE, two_days_df, days=two_days_df, source=source)
    warehouse.replace_days(
        QUARANTINE, products(spark), days=[REFERENCE_DATE], source="b/c"
    )
    remaining_df = warehouse.read(QUARANTINE).select("source", "title")
    assert_same_rows(remaining_df, [("a", "older"), ("a", "newer"), ("b/c", "older")])


def test_tables_and_partition_drops_persist_across_sessions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "with space")
    products_df = products(
        spark, product(title="a", **make_time_columns(1)), product(title="b")
    )
    warehouse.append(RAW_PRODUCTS, products_df)
    reopened = reopen_warehouse(warehouse)
    assert read_titles(reopened) == ["a", "b"]
    reopened.drop_partitions(RAW_PRODUCTS, [{"partition_date": str(REFERENCE_DATE)}])
    assert read_titles(reopened) == read_titles(reopen_warehouse(reopened)) == ["a"]


def test_append_unseen_does_not_duplicate_rows_in_unregistered_partitions(
    spark, warehouse
):
    warehouse.append(
        RAW_PRODUCTS, products(spark, product(title="a", **make_time_columns(1)))
    )
    products_df = products(spark, product(title="b"))
    reopen_warehouse(warehouse).append(RAW_PRODUCTS, products_df)
    warehouse.append_unseen(RAW_PRODUCTS, products_df)
    assert read_titles(warehouse) == ["a", "b"]


def test_warehouse_rejects_directory_or_database_already_in_use(
    spark, tmp_path, warehouse
):
    (tmp_path / "other" / "competitors").mkdir(parents=True)
    with pytest.raises(ValueError, match="not a warehouse"):
        Warehouse(spark, tmp_path / "other")
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, tmp_path / "new", database=warehouse.database)


def test_materialize_writes_under_scratch_root(spark):
    root = str(HadoopPath(spark, get_scratch_root(spark))).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(root in file for file in files)


def test_cleanup_removes_staged_files_and_preserves_existing_directories(
    spark, tmp_path
):
    with staged(spark.range(3)) as staged_df:
        file = HadoopPath(spark, staged_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()
    with pytest.raises(FileExistsError), HadoopPath(
        spark, str(tmp_path)
    ).created_for_block():
        pass
    assert tmp_path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_operator_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_dfs = []

    @keeps_only_its_result
    def duplicate_rows(df):
        intermediate_dfs.extend(
            run_concurrently(spark, lambda: materialize(df), lambda: materialize(df))
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    assert duplicate_rows(spark.range(3)).count() == 6
    assert not any(
        HadoopPath(spark, path).exists()
        for df in intermediate_dfs
        for path in df.inputFiles()
    )
