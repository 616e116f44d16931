from contextlib import ExitStack
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from milepost.concurrency import run_concurrently
from milepost.errors import SourceError, WorkspaceError
from milepost.session import held_settings
from milepost.sources.warehouse import read_source
from milepost.sources.workspace import shared_folder, stage, temporary_stages
from tests.builders import make_arrow_table, write_sources


def test_read_source_raises_on_missing_source_or_schema_mismatch(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        practices=make_arrow_table({"practice_id": "string"}, []),
        exchange_rates=make_arrow_table(
            {"iso_code": "string", "eur": "double", "quotation_per": "int"}, []
        ),
    )
    with pytest.raises(SourceError, match="projects cannot be read"):
        read_source(spark, source_dir, "projects")
    with pytest.raises(SourceError, match="lacks .'practice_name'."):
        read_source(spark, source_dir, "practices")
    with pytest.raises(SourceError, match="eur is double"):
        read_source(spark, source_dir, "exchange_rates")


def test_catalog_table_columns_are_resolved_by_name(spark):
    source_df = spark.sql(
        "SELECT DATE '2025-01-02' AS Expected_Order_Date, 1 AS extra, 'Lost' AS STAGE_NAME, 'o1' AS opportunity_id"
    )
    spark.sql("CREATE DATABASE sales")
    source_df.write.saveAsTable("sales.opportunities")
    assert read_source(spark, "catalog:sales", "opportunities").collect() == [
        ("o1", "Lost", datetime(2025, 1, 2))
    ]


def test_stage_writes_to_shared_folder(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_temporary_stages_deletes_only_files_staged_in_its_scope(spark):
    outer_df = stage(spark.range(3))
    with temporary_stages(spark):
        [temp_files] = run_concurrently(spark, lambda: stage(outer_df).inputFiles())
    assert temp_files and not any(
        Path(urlparse(file).path).exists() for file in temp_files
    )
    assert outer_df.count() == 3


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(WorkspaceError):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    first, second = (
        held_settings(spark, {"spark.sql.files.minPartitionNum": "3"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "3"
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
