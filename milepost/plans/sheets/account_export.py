"""Export the lookup sheet that offices use to select a project's account."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milepost.periods import RUN_DATE
from milepost.sources.delimited import delimited_table
from milepost.sources.tables import Table
from milepost.sources.warehouse import read_source
from milepost.sources.workspace import output_folder

log = logging.getLogger(__name__)

LOOKUP_SHEET = "mapping_workbook/Sheet2"


def get_distinct_accounts(accounts: DataFrame) -> DataFrame:
    """Return distinct account id and name pairs, without normalisation. Nulls are preserved."""
    return accounts.select("system_id", "account_name").distinct()


def lookup_sheet_table(spark: SparkSession, output_dir: str | None) -> Table:
    return delimited_table(spark, f"{output_folder(spark, output_dir)}/{LOOKUP_SHEET}")


def account_pair_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Overwrite the lookup sheet as delimited text and read it back. Other sheets are not modified."""
    sheet = lookup_sheet_table(spark, output_dir)
    count = sheet.replace(
        get_distinct_accounts(read_source(spark, source_dir, "customer_accounts")),
        run_date.isoformat(),
    )
    log.info("Exported %d pairs of account id and name", count)
    return sheet.read()
