"""Written outputs: panel refreshes, sheet replacement and plan shape."""

from __future__ import annotations

import csv
import glob
import os
from panelfold.plans import panel
from panelfold.sources.sinks import write_report


def read_document(folder):
    """A target written as one CSV document split over ordered part files."""
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            lines += list(csv.reader(fh))
    return lines


def read_csv(folder):
    """A target written by Spark's CSV writer, which repeats the header in every part file."""
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            rows = list(csv.reader(fh))
        lines += rows if not lines else rows[1:]
    return lines


def test_text_survives(spark, tmp_path):
    # Made-up cells with quotes, commas, edge spaces and full-width text.
    rows = [(' "quoted", name ', "セクター（全角）", "  "), ("plain", None, "")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    target = str(tmp_path / "t")
    assert write_report(df, target, header={"a": "見出し A"}) == 2
    got = read_csv(target)
    assert got[0] == ["見出し A", "b", "c"]
    assert sorted(got[1:]) == sorted([[' "quoted", name ', "セクター（全角）", "  "], ["plain", "", ""]])
