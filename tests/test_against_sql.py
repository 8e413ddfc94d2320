"""Every job with a SQL statement of its result gives exactly that result.

The statements run in DuckDB over the same Parquet tables; rows compare as
multisets, or in order where the job promises an order.
"""

from __future__ import annotations

import pytest

from panelfold.plans import jobs, sql
from tests.conftest import duck, norm, row_key, rows_of, tables_dir

# Jobs that promise an order, with the positions of their sort columns; rows
# tied on those may come in any order.
ORDERED = {"available_dates": [0], "export_long_text": [0, 1, 2, 3], "export_day_report": [1, 2, 3]}
STATEMENTS = sql.statements()
SLOW = {"export_monthly_reports", "import_report_sheets", "stream_daily_feed_coverage", "stream_day_reports"}
# Repeated rows make one of its reports there 141 billion rows long.
ENDLESS = {"restore_requested_reports"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_root, folder, name):
    if folder == "odd" and name in SLOW:
        pytest.skip("covered at sf0.001")
    if folder == "odd" and name in ENDLESS:
        pytest.skip("a report too long to write")
    path = tables_dir(data_root, folder)
    df = getattr(jobs, name)(spark, path)
    got = rows_of(df)
    res = duck(path).execute(STATEMENTS[name])
    want = [tuple(norm(x) for x in r) for r in res.fetchall()]
    assert df.columns == [d[0] for d in res.description]
    if name in ORDERED:
        keys = ORDERED[name]
        assert [tuple(r[i] for i in keys) for r in got] == [tuple(r[i] for i in keys) for r in want]
    assert sorted(got, key=row_key) == sorted(want, key=row_key)
