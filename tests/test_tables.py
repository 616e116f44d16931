import pytest
from pyspark.sql import functions as F

from milepost.errors import TableError
from milepost.sources.tables import PART_COLUMN, Table, register_views


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3), "first")
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('disk full'), id) AS id"
            ),
            "second",
        )
    assert ids(table.read()) == [0, 1, 2]
    assert table.version().run_id == "first"


def test_table_can_be_overwritten_from_itself_with_new_schema(spark, table):
    table.replace(spark.range(3))
    assert (
        table.replace(
            table.read().filter("id > 0").selectExpr("string(id) AS id", "true AS kept")
        )
        == 2
    )
    assert ids(table.read()) == ["1", "2"]
    assert ids(table.read(version=1)) == [0, 1, 2]


def test_append_accumulates_rows_and_replace_part_is_idempotent(spark, table):
    for _ in range(2):
        table.append(spark.range(1))
        table.replace_part(spark.range(5, 6), "tuesday")
    assert ids(table.read()) == [0, 0, 5]
    assert ids(table.read("tuesday")) == [5]


def test_append_requires_explicit_schema_evolution(spark, table):
    table.replace(spark.range(1))
    extended_df = spark.range(1, 2).selectExpr("true AS is_active", "id")
    with pytest.raises(TableError, match="is_active"):
        table.append(extended_df)
    table.add_columns(is_active="boolean")
    table.append(extended_df)
    assert sorted(table.read().collect()) == [(0, None), (1, True)]
    with pytest.raises(TableError, match="id:string"):
        table.append(extended_df.withColumn("id", F.lit("x")))


def test_distribute_overwrites_or_appends_per_part(spark, table):
    df = spark.range(4).withColumn(PART_COLUMN, F.expr("if(id < 2, 'open', 'closed')"))
    assert table.distribute(df, replace=["open"], append=["closed"]) == {
        "open": 2,
        "closed": 2,
    }
    table.distribute(df.filter("id = 3"), replace=["open"], append=["closed"])
    assert ids(table.read("open")) == []
    assert ids(table.read()) == [2, 3, 3]


def test_create_registers_existing_partitioned_files_without_modifying_them(
    spark, table, tmp_path
):
    df = spark.range(2).selectExpr("id", "int(id) AS shard")
    df.write.partitionBy("shard").parquet(str(tmp_path / "old"))
    original_files = sorted((tmp_path / "old").rglob("*"))
    table.create(df.schema, adopt=str(tmp_path / "old"))
    table.append(df)
    assert sorted(table.read().collect()) == [(0, 0), (0, 0), (1, 1), (1, 1)]
    assert sorted((tmp_path / "old").rglob("*")) == original_files


def test_unused_folders_excludes_retained_versions(spark, table):
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    table.distribute(
        spark.range(3).withColumn(PART_COLUMN, F.lit("more")),
        replace=[],
        append=["more"],
    )
    assert table.unused_folders(keep_versions=3) == []
    assert [
        ids(spark.read.parquet(folder))
        for folder in table.unused_folders(keep_versions=1)
    ] == [[0]]


def test_published_tables_can_be_queried_in_sql(spark, tmp_path):
    Table(spark, str(tmp_path / "numbers")).replace(spark.range(4))
    (tmp_path / "notes").mkdir()
    assert register_views(spark, str(tmp_path)) == ["numbers"]
    assert spark.sql("SELECT count(*) FROM numbers").first()[0] == 4


def test_version_is_published_only_once(spark, table):
    with pytest.raises(TableError):
        table.read()
    table.create(spark.range(0).schema)
    with pytest.raises(TableError, match="Another writer"):
        table.create(spark.range(0).schema)


def test_catalog_entry_reflects_every_committed_write(spark, table):
    def read_from_new_session():
        return sorted(
            spark.newSession().sql("SELECT * FROM reporting.numbers").collect()
        )

    table.create(spark.range(0).schema)
    table.expose("reporting.numbers")
    assert not spark.catalog.getTable("reporting.numbers").isTemporary
    assert read_from_new_session() == []

    writer = Table(spark, table.path)
    writer.append(spark.range(1))
    writer.append(spark.range(1, 2))
    with pytest.raises(Exception, match="disk full"):
        writer.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('disk full'), id) AS id")
        )
    assert read_from_new_session() == [(0,), (1,)]

    writer.add_columns(note="string")
    writer.append(spark.sql("SELECT 2L AS id, 'new' AS note"))
    assert read_from_new_session() == [(0, None), (1, None), (2, "new")]
