"""Tables written as workbooks and read back.  Titles and texts are made up for the tests."""

from __future__ import annotations

import tracemalloc
from pathlib import Path
from carryover.plans import jobs
from carryover.sources.workbooks import first_sheet, read_tables
from carryover.workspace import Workspace

TEXTS = ["007", " both ends ", "two\nlines\r\n", "", None, "a\tb", "_x0041_", "\x00\x1f￾", "<&\">'", "ﬁ 日本 𝄞", "TRUE", "1e5"]


def test_reports_as_workbooks(spark, small_tables):
    found = jobs.report_workbooks(spark, small_tables)
    report = jobs.preload_report(spark, small_tables)
    assert found.columns == ["workbook", *report.columns]
    assert dict(found.dtypes)["success"] == "boolean"
    assert found.count() == report.count()
    columns = [c for c in report.columns if c != "errors"]
    assert found.select(*columns).exceptAll(report.select(*columns)).isEmpty()
