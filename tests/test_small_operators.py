"""Small operators on made-up rows: date lists, date stamps, layout, newest rows."""

from __future__ import annotations
from panelfold.operators.layout import layout_report, sort_report, stamp_dates
from panelfold.operators.periods import available_dates, filter_dates, filter_period


def test_date_filters(spark):
    df = spark.createDataFrame(
        [("20250401", 1), ("20250401 ", 2), ("20250402", 3), ("2025-04-03", 4), ("20250405", 5)],
        "target_date string, v int",
    )
    assert sorted(r.v for r in filter_dates(df, ["20250402", "20250405"]).collect()) == [3, 5]
    assert filter_dates(df, []).count() == 0
    # Text comparison: a trailing space sorts inside the range, a dashed date before it.
    assert sorted(r.v for r in filter_period(df, "20250401", "20250402").collect()) == [1, 2, 3]
    assert [r[0] for r in available_dates(df, descending=True).collect()] == [
        "20250405", "20250402", "20250401 ", "20250401", "2025-04-03",
    ]


def test_stamp_and_layout(spark):
    df = spark.createDataFrame([("1", "a", 2.0, "x")], "code string, name string, price_1 double, extra string")
    stamped = stamp_dates(df, ["20250402", "20250401"])
    assert stamped.columns[0] == "report_dates" and stamped.first().report_dates == "20250402,20250401"
    laid = layout_report(stamped, ["report_dates", "code", "missing", "price_1"], {"code": "コード"})
    assert laid.columns == ["report_dates", "コード", "price_1"]


def test_sort_nulls_last(spark):
    df = spark.createDataFrame([(None, "b"), ("2", None), ("1", "z"), ("1", None)], "code string, name string")
    assert [tuple(r) for r in sort_report(df, ["code", "name"]).collect()] == [
        ("1", "z"), ("1", None), ("2", None), (None, "b"),
    ]
    one = sort_report(df, ["code", "name"], single_partition=True)
    assert one.rdd.getNumPartitions() == 1 and [tuple(r) for r in one.collect()][0] == ("1", "z")
