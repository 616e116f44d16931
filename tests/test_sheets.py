from milepost.plans.sheets.dimensions import (
    MAPPING_TABLE,
    landed_sheets_load,
    mapping_dimension_load,
    threshold_rows,
    get_current_thresholds,
)
from milepost.sources.tables import output_table
from tests.builders import (
    by_key,
    make_df,
    write_sources,
    make_mapping_sheet,
    make_sheet,
)


def test_invalid_sheets_are_rejected_and_valid_sheets_load_once(spark, tmp_path):
    uploads = [
        *make_mapping_sheet(
            [" p1", "", "a1", " 4e2 "], [], ["p2", "Two", "a2", "n/a"], upload_id=1
        ),
        *make_mapping_sheet(["p3", "", "", "1"], ["p4", "", "", "1.5"], upload_id=2),
        *make_sheet(3, "Sheet1", ["id", "name"], ["p5", "Five"]),
        *make_sheet(3, "Sheet2", ["a", "b", "c", "d"], ["p6", "", "", "1"]),
    ]
    source_dir = write_sources(tmp_path, sheet_rows=uploads)
    output_dir = str(tmp_path / "out")
    mapping_dimension_load(spark, source_dir, output_dir)
    write_sources(
        tmp_path, sheet_rows=make_mapping_sheet(["p2", "Two", "a2"], upload_id=4)
    )

    assert sorted(mapping_dimension_load(spark, source_dir, output_dir).collect()) == [
        (1, 1, " p1", None, "a1", 400),
        (1, 2, None, None, None, None),
        (1, 3, "p2", "Two", "a2", None),
        (4, 1, "p2", "Two", "a2", None),
    ]
    rejected_df = output_table(spark, output_dir, f"{MAPPING_TABLE}_rejected").read()
    assert by_key(rejected_df.selectExpr("upload_id", "status", "header[0]")) == {
        2: ("bad_number", "project"),
        3: ("wrong_width", "id"),
    }


def test_loads_sheets_from_csv_files(spark, tmp_path):
    for upload_id, text in {
        1: 'a,b,c,d,\r\np1,"One, Ltd",007,5.0,\r\n',
        2: "a,b,c,d\r\np2,,,,e\r\n",
    }.items():
        sheet_dir = tmp_path / "landing" / f"sheet={upload_id}_Sheet1"
        sheet_dir.mkdir(parents=True)
        (sheet_dir / "export.csv").write_bytes(text.encode())

    status_df = landed_sheets_load(
        spark, str(tmp_path / "landing"), str(tmp_path / "out")
    )
    assert by_key(status_df.select("upload_id", "status")) == {
        1: "accepted",
        2: "wrong_width",
    }
    mapping_df = output_table(spark, str(tmp_path / "out"), MAPPING_TABLE).read()
    assert mapping_df.collect() == [(1, 1, "p1", "One, Ltd", "007", 5)]


def test_current_thresholds_use_latest_accepted_row(spark):
    header = ["target"] * 22
    valid = [
        *make_sheet(1, "Thresholds", header, ["1"] * 22),
        *make_sheet(2, "Thresholds", header, ["2"] * 22, ["3", "70%"]),
    ]
    invalid = make_sheet(3, "Thresholds", header, ["4"] * 21 + ["inf"])

    thresholds = by_key(
        get_current_thresholds(
            threshold_rows(make_df(spark, "sheet_rows", valid + invalid))
        )
    )
    assert len(thresholds) == 22
    assert {kpi: value for kpi, value in thresholds.items() if value is not None} == {
        "high_risk_projects": 3
    }
    assert (
        get_current_thresholds(
            threshold_rows(make_df(spark, "sheet_rows", invalid))
        ).collect()
        == []
    )
