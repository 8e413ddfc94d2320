"""Reading report sheets back, from small made-up sheets."""

from __future__ import annotations

from panelfold.plans.sheets import read_sheets
from panelfold.spec import STANDARD_REPORT


def test_sheets_of_each_width_are_parsed_once(spark, tmp_path):
    label = STANDARD_REPORT.block_label("price", "")
    fixed = [STANDARD_REPORT.key_labels[k] for k in (STANDARD_REPORT.dates_column, "code", "name", "sector")]
    sheets = {
        # The second company is called like the first column.
        "a": [[*fixed, f"{label}20250401"], ["x", "1001", "n", "s", "5.0"], ["x", "1002", fixed[0], "s", "6.0"]],
        "b": [[f"{label}20250502", *fixed, f'"{label}2025,05"'], ["7.0", "x", "1001", '"n, ""m""\nline"', "", "8.0"]],
    }
    for name, lines in sheets.items():
        folder = tmp_path / f"month={name}"
        folder.mkdir()
        (folder / "part-0.txt").write_text("".join(",".join(cells) + "\n" for cells in lines), encoding="utf-8")
    long = read_sheets(spark, str(tmp_path), "month")
    assert {(r.target_date, r.code, r.name, r.sector, r.price) for r in long.collect()} == {
        ("20250401", "1001", "n", "s", 5.0),
        ("20250401", "1002", fixed[0], "s", 6.0),
        ("20250502", "1001", 'n, "m"\nline', None, 7.0),
        ("2025,05", "1001", 'n, "m"\nline', None, 8.0),
    }
    assert long._jdf.queryExecution().sparkPlan().toString().count("FileScan csv") == len(sheets)
