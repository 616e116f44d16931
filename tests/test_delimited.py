import csv
import random
from collections import Counter

import pytest

from milepost.plans.sheets.account_export import account_pair_export
from milepost.sources.delimited import (
    read_records,
    read_sheet_files,
    read_sheet_rows,
    write_sheet_files,
)
from tests.builders import row_multiset, make_df, write_sources, make_sheet

# Synthetic values that exercise edge cases in delimited text parsing.
EDGE_CASE_CELLS = [
    *(
        None,
        "",
        " ",
        " 12 ",
        "5.0",
        "a,b",
        ",",
        '"',
        '""',
        'say "hi"',
        "back\\slash",
        '\\"',
        "#note",
        "null",
    ),
    *(
        "two\nlines",
        "dos\r\nline",
        "\r",
        "\n",
        'open"\n,quote',
        "tab\t",
        "\ufeffmark",
        "Réunion ✓ 𝄞",
        "line\u2028end",
    ),
]


def normalize_cells(cells):
    cells = [cell or None for cell in cells]
    while cells and cells[-1] is None:
        cells.pop()
    return cells


def test_export_preserves_values_and_overwrites_previous_export(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    other_sheet = tmp_path / "out" / "mapping_workbook" / "Sheet1.csv"
    account_pair_export(
        spark,
        write_sources(tmp_path / "old", customer_accounts=[("gone", "Gone Ltd")]),
        output_dir,
    )
    other_sheet.write_text("kept")

    pairs = [
        (system_id, name) for system_id in EDGE_CASE_CELLS for name in EDGE_CASE_CELLS
    ] + [("system_id", "account_name")]
    exported_df = account_pair_export(
        spark, write_sources(tmp_path / "new", customer_accounts=pairs * 2), output_dir
    )
    assert row_multiset(exported_df) == Counter(pairs)
    assert other_sheet.read_text() == "kept"


def test_sheets_round_trip_when_input_splits_fall_inside_quotes(
    spark, tmp_path, configure
):
    rng = random.Random(2)
    rows = [
        row
        for upload_id, name, row_count in [
            (1, "Sheet1", 150),
            (1, "sheet 1/a_b=%", 3),
            (2, "", 2),
            (3, "007", 1),
        ]
        for row in make_sheet(
            upload_id,
            name,
            [],
            *(
                rng.choices(EDGE_CASE_CELLS, k=rng.randrange(6))
                for _ in range(row_count)
            ),
            [],
        )
    ]
    write_sheet_files(
        make_df(spark, "sheet_rows", rng.sample(rows, len(rows))),
        str(tmp_path / "landing"),
    )
    assert len(list((tmp_path / "landing").glob("*/part-*"))) == 4

    configure({"spark.sql.files.maxPartitionBytes": 150})
    actual_rows = read_sheet_files(spark, str(tmp_path / "landing")).collect()
    assert sorted(map(tuple, actual_rows)) == sorted(
        (upload_id, name, row_no, normalize_cells(cells))
        for upload_id, name, row_no, _, cells in rows
    )
    upload_times_df = read_sheet_rows(spark, str(tmp_path / "landing")).select(
        "upload_id", "uploaded_at"
    )
    assert row_multiset(upload_times_df) == Counter((row[0], row[3]) for row in rows)


def test_writes_one_file_per_sheet_on_mounted_filesystem(spark, tmp_path):
    df = make_df(
        spark,
        "sheet_rows",
        [
            row
            for upload_id in range(1, 31)
            for row in make_sheet(upload_id, "Sheet1", ["id"], ["é"])
        ],
    )
    landing_dir = tmp_path / "new landing"
    write_sheet_files(df, str(landing_dir))
    with pytest.raises(Exception, match="already exists"):
        write_sheet_files(df, str(landing_dir))
    assert [file.read_bytes() for file in landing_dir.glob("*/*")] == [
        "id\né\n".encode()
    ] * 30
    assert list(tmp_path.iterdir()) == [landing_dir]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    df = make_df(spark, "sheet_rows", make_sheet(1, "Sheet1", ["id"])).repartition(2)
    failing_df = df.selectExpr(
        "* EXCEPT (cells)", "if(row_no = 0, raise_error('lost'), cells) AS cells"
    )
    with pytest.raises(Exception, match="lost"):
        write_sheet_files(failing_df, str(tmp_path / "landing"))
    assert list(tmp_path.iterdir()) == []


def test_reads_excel_dialect_csv_with_bom(spark, tmp_path):
    records = [["id", "name"], EDGE_CASE_CELLS, [], ["last"]]
    with open(tmp_path / "export.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, dialect="excel").writerows(records)
    actual_rows = read_records(spark, str(tmp_path)).orderBy("record_no").collect()
    assert [row.cells for row in actual_rows] == [
        normalize_cells(record) for record in records
    ]


# Synthetic files, deliberately corrupted for this test.
@pytest.mark.parametrize(
    "content, complaint",
    [
        (b'a,"never closed\nb\n', "Broken quoting: a quote is never closed"),
        (b'a\n5" disk\nb\n3" disk\n', "Broken quoting in record 1"),
        (b"a,\xff\xfe\n", "Not UTF-8"),
    ],
)
def test_malformed_file_error_includes_filename(spark, tmp_path, content, complaint):
    (tmp_path / "bad.csv").write_bytes(content)
    with pytest.raises(Exception, match=f"{complaint}.*bad.csv"):
        read_records(spark, str(tmp_path)).collect()
