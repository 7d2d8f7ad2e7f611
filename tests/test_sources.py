"""Test control sheet I/O, shared folders and atomic table writes."""

import re
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from listing_ledger.sources.crawl import SCHEMAS
from listing_ledger.sources.folders import create_scratch_folder, get_shared_root
from listing_ledger.sources.sheet import (
    SheetError,
    read_sheet,
    read_stored_sheet,
    write_sheet,
)
from listing_ledger.sources.tables import (
    ConflictError,
    KeyedTable,
    Table,
    append_to_tables,
)
from tests.support.plans import explain_plan
from tests.support.tables import assert_same_rows


def create_failing_df(spark):
    return spark.range(4, numPartitions=2).selectExpr(
        "if(id < 3, id, raise_error('lost')) AS id"
    )


def test_sheet_csv_round_trip_preserves_cells(spark, folder):
    cells = [
        None,
        "",
        " ",
        "enable ",
        'a "quoted", cell',
        "two\nlines",
        "back\\slash\\",
        '"',
        "\xa0é",
        "#x",
    ]
    rows = [(batch_id, 1, cell, cell, cell) for batch_id, cell in enumerate(cells)]
    write_sheet(spark.createDataFrame(rows, SCHEMAS["watchlist"]), folder.path)
    assert_same_rows(read_sheet(spark, folder.path), rows)


def test_sheet_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "scrape,owner,url,run_id,batch_id\r\nenable,me,u,2,7\r\n"
    )
    assert_same_rows(
        read_sheet(spark, str(tmp_path / "sheet.csv")), [(7, 2, "u", "enable", None)]
    )


def test_generated_batch_ids_are_unique_across_runs_and_stable_under_filters(
    spark, tmp_path
):
    (tmp_path / "sheet.csv").write_text("url,scrape\nu,off\nu,enable\nu,enable\n")
    first_df, second_df = (
        read_sheet(spark, str(tmp_path / "sheet.csv"), run_id) for run_id in (1, 2)
    )
    assert first_df.union(second_df).select("batch_id").distinct().count() == 6
    assert_same_rows(first_df.filter("scrape = 'enable'"), first_df.collect()[1:])


def test_read_sheet_supports_date_based_run_ids_and_multiple_files(spark, tmp_path):
    for row_count in (3, 0, 1, 2):
        (tmp_path / f"sheet{row_count}.csv").write_text(
            "url,scrape\n" + "u,enable\n" * row_count
        )
    batches_df = read_sheet(spark, str(tmp_path), run_id=20241201).select(
        "run_id", "batch_id"
    )
    assert_same_rows(
        batches_df,
        [(20241201, 20241201_0000000000 + row_index) for row_index in range(6)],
    )
    assert read_sheet(spark, str(tmp_path / "sheet0.csv"), run_id=1).collect() == []
    with pytest.raises(SheetError, match="64 bits"):
        read_sheet(spark, str(tmp_path), run_id=10**9)


def test_rejects_sheet_missing_required_column(spark, tmp_path):
    sheet_df = spark.createDataFrame(
        [(1, 1, "u")], "batch_id bigint, run_id bigint, url string"
    )
    write_sheet(sheet_df, str(tmp_path / "csv"))
    sheet_df.write.parquet(str(tmp_path / "watchlist.parquet"))
    with pytest.raises(SheetError, match="no column scrape"):
        read_sheet(spark, str(tmp_path / "csv"))
    with pytest.raises(SheetError, match="no column scrape"):
        read_stored_sheet(spark, str(tmp_path))


def test_scratch_folders_are_unique_and_under_shared_root(spark):
    first = create_scratch_folder(spark, "x")
    second = create_scratch_folder(spark, "x")
    assert first != second
    assert first.path.startswith(get_shared_root(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_read_merges_load_schemas_by_column_name(spark, folder):
    table = Table(folder)
    table.append(spark.sql("SELECT 1 AS id, 'x' AS `a (b)`"))
    table.append(spark.sql("SELECT 'y' AS c, 2 AS id"))
    expected = [(1, "x", None), (2, None, "y")]
    assert_same_rows(table.read().select("id", "a (b)", "c"), expected)
    assert_same_rows(
        spark.read.option("mergeSchema", True)
        .parquet(folder.path)
        .select("id", "a (b)", "c"),
        expected,
    )


def test_append_with_load_id_is_idempotent_even_after_replace(spark, folder):
    table = Table(folder)
    table.append(spark.range(2), "first")
    table.append(spark.range(5), "first")
    table.replace(table.read())
    table.append(spark.range(5), "first")
    table.append(spark.range(1))
    assert_same_rows(table.read(), [(0,), (0,), (1,)])


def test_rejects_path_traversal_in_load_id(spark, folder):
    with pytest.raises(ValueError, match="load id"):
        Table(folder).append(spark.range(1), "../elsewhere")


def test_failed_write_leaves_all_tables_unchanged(spark, folder):
    first_table = Table(folder / "first")
    second_table = Table(folder / "second")
    append_to_tables({first_table: spark.range(1), second_table: spark.range(1)})
    with pytest.raises(PySparkException, match="lost"):
        append_to_tables(
            {first_table: spark.range(9), second_table: create_failing_df(spark)}
        )
    with pytest.raises(PySparkException, match="lost"):
        first_table.replace(create_failing_df(spark))
    assert_same_rows(first_table.read().union(second_table.read()), [(0,), (0,)])


def test_missing_table_reads_as_empty_only_with_schema(folder):
    assert Table(folder, "id bigint").read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(folder).read()


def test_concurrent_replace_raises_conflict_and_keeps_first_commit(spark, folder):
    table = Table(folder)
    table.append(spark.range(2))
    with pytest.raises(ConflictError):
        table.replace(
            spark.range(7), check=lambda _: Table(folder).replace(spark.range(1))
        )
    assert_same_rows(table.read(), [(0,)])


def test_free_space_deletes_only_own_parts_and_retains_load_ids(spark, folder):
    Table(folder).append(spark.range(1), "theirs")
    table = Table(folder)
    table.append(spark.range(1), "own")
    table.replace(table.read())
    table.free_space()
    assert [name for name in folder.names() if "=" in name] == [
        "load=00000001-theirs",
        "snapshot=00000001",
    ]
    assert table.append(spark.range(9), "own").count() == 0
    assert_same_rows(table.read(), [(0,), (0,)])


def create_max_value_table(folder) -> KeyedTable:
    def aggregate_max_value(df):
        return df.groupBy("id").agg(F.max("value").alias("value"))

    return KeyedTable(folder, "id bigint, value bigint", ["id"], aggregate_max_value)


def test_small_upserts_do_not_rewrite_or_shuffle_large_table(spark, folder):
    table = create_max_value_table(folder)
    table.MIN_BYTES_LEFT_IN_PLACE = 0
    table.upsert(spark.range(50_000).withColumn("value", lit(1).cast("bigint")))
    (base_part,) = table.parts()
    for i in range(40):
        table.upsert(
            spark.sql(
                f"SELECT nullif({i % 20 - 10}L, -10L) AS id, {i // 20 * 2}L AS value"
            )
        )
    assert (
        base_part in table.parts() and len(table.parts()) <= table.PARTS_BEFORE_FOLDING
    )
    assert re.search("BroadcastHashJoin.*LeftAnti", explain_plan(table.current()))
    for table.MAX_BROADCAST_KEYS in (1_000, 0):
        assert_same_rows(
            table.current().agg(count("*"), F.sum("value")), [(50_010, 50_030)]
        )


def test_upserts_exceeding_table_size_trigger_compaction(spark, folder):
    table = create_max_value_table(folder)
    for start, end in [(0, 20_000), (10_000, 25_000), (20_000, 35_000), (0, 1)]:
        table.upsert(spark.range(start, end).withColumn("value", col("id")))
    assert len(table.parts()) == 1 and table.current().count() == 35_000


def test_origin_column_identifies_source_part_for_loads_and_partitioned_snapshots(
    spark, folder
):
    table = Table(folder / "load=elsewhere")
    first_df, second_df, third_df = (
        spark.createDataFrame([(n, 2024)], "id bigint, year int") for n in range(3)
    )
    table.replace(first_df, partition_by=["year"])
    table.append(second_df, "v1.0")
    table.append(third_df, "late-one")
    expected = [
        (0, "snapshot=00000001"),
        (1, "load=00000001-v1.0"),
        (2, "load=00000002-late-one"),
    ]
    assert_same_rows(
        table.read("id bigint", origin="part").select("id", "part"), expected
    )
    assert_same_rows(
        table.read(parts=[expected[1][1]], origin="part").select("id", "part"),
        expected[1:2],
    )
