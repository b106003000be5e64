"""Workbook decoding, header scan and type inference."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from carryover.operators import mapping
from carryover.sources import snapshots, workbooks
from carryover.workspace import Workspace

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _ref(col: int, row: int) -> str:
    s, n = "", col + 1
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return f"{s}{row}"


def _write_xlsx(path, rows, sheet="Sheet1"):
    """A minimal workbook: shared strings for even columns, inline strings for odd ones."""
    shared: list[str] = []
    body = []
    for rn, cells in enumerate(rows, 1):
        cs = []
        for ci, v in enumerate(cells):
            if v is None:
                continue
            if ci % 2 == 0:
                shared.append(v)
                cs.append(f'<c r="{_ref(ci, rn)}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cs.append(f'<c r="{_ref(ci, rn)}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
        body.append(f'<row r="{rn}">{"".join(cs)}</row>')
    sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>')


ROWS_A = [
    ["Contractor list"],
    [],
    ["ID", "Name", "Amount", "Day", "Flag", "Name"],
    ["073", "Acme & Co", "1.50", "2024-02-29", "TRUE", "dup header"],
    [],
    ["12", None, "-0.5", "45000", "false"],
]
ROWS_B = [["t"], ["2024-01-01"], ["ID", "Amount"], ["5", "7"], ["-3", "n/a"]]


def _folder(tmp_path):
    _write_xlsx(tmp_path / "src_contractors_00001.xlsx", ROWS_A)
    _write_xlsx(tmp_path / "src_contractors_00002.xlsx", ROWS_B)
    return str(tmp_path)


def test_decode_keeps_gaps_and_text(tmp_path):
    _write_xlsx(tmp_path / "a.xlsx", ROWS_A)
    sheet, rows = workbooks.first_sheet((tmp_path / "a.xlsx").read_bytes())
    rows = [(number, cells) for number, cells, _ in rows]
    assert sheet == "Sheet1"
    assert rows[3] == (4, ["073", "Acme & Co", "1.50", "2024-02-29", "TRUE", "dup header"])
    assert rows[4] == (5, [])
    assert rows[5] == (6, ["12", None, "-0.5", "45000", "false"])


def test_scan_uses_third_row_as_header(spark, tmp_path):
    cells = workbooks.read_workbook_cells(spark, _folder(tmp_path))
    got = {(r["file_name"], r["row_number"]): r["fields"] for r in workbooks.scan_cells(cells).collect()}
    assert set(got) == {("src_contractors_00001.xlsx", 4), ("src_contractors_00001.xlsx", 6), ("src_contractors_00002.xlsx", 4), ("src_contractors_00002.xlsx", 5)}
    assert got[("src_contractors_00001.xlsx", 4)] == {"ID": "073", "Name": "Acme & Co", "Amount": "1.50", "Day": "2024-02-29", "Flag": "TRUE"}
    assert got[("src_contractors_00001.xlsx", 6)]["Name"] is None


def test_infer_types_over_all_values(spark):
    cells = spark.createDataFrame(
        [
            ("src_x_00001.xlsx", "Sheet1", 3, ["code", "num", "real", "day", "flag", "mixed", "empty"]),
            ("src_x_00001.xlsx", "Sheet1", 4, ["073", "-12", "0.5", "2024-02-29", "True", "2024-01-01", None]),
            ("src_x_00002.xlsx", "Sheet1", 3, ["code", "num", "real", "day", "flag", "mixed", "empty"]),
            ("src_x_00002.xlsx", "Sheet1", 4, ["12", "9223372036854775807", "3", "2023-12-31", "FALSE", "45000", None]),
            ("src_x_00002.xlsx", "Notes", 4, ["x", "y"]),
        ],
        workbooks.CELLS_SCHEMA,
    )
    scanned = workbooks.scan_cells(cells)
    got = {r["column_name"]: (r["position"], r["column_type"]) for r in workbooks.infer_types(scanned, workbooks.header_fields(cells)).collect()}
    assert got == {
        "code": (1, "string"),
        "num": (2, "bigint"),
        "real": (3, "double"),
        "day": (4, "date"),
        "flag": (5, "boolean"),
        "mixed": (6, "string"),
        "empty": (7, "string"),
    }


def test_workbooks_of_the_same_name_are_snapshotted_apart(spark, tmp_path):
    """Two folders hold a file of one name with different headers; a mapping workbook has its header on top."""
    for folder, header, row in (("a", ["code", "n"], ["073", "5"]), ("b", ["n", "code"], ["-7", "12"])):
        (tmp_path / folder).mkdir()
        _write_xlsx(tmp_path / folder / "src_x_00001.xlsx", [["Title"], [], header, row])
    ws = Workspace.create(spark)
    assert [tuple(r) for r in snapshots.snapshot_sources(ws, str(tmp_path), fmt="xlsx").collect()] == [("src_x", 2)]
    table = ws.table("src_x")
    assert dict(table.dtypes) == {"code": "string", "n": "bigint"}
    assert sorted((r.code, r.n) for r in table.collect()) == [("073", 5), ("12", -7)]
    sheet = [list(mapping.MAPPING_COLUMNS), ["Account", "Name", "src_x", "copy", "code"]]
    _write_xlsx(tmp_path / "map.xlsx", sheet)
    rules = mapping.read_mapping(spark, f"{tmp_path}/map.xlsx", "xlsx")
    assert [tuple(r) for r in rules.collect()] == [("Account", "Name", "src_x", "copy", "code", None, None)]


def test_numbers_are_only_what_reads_back_the_same(spark):
    values = spark.createDataFrame([("12",), ("-12",), ("0",), ("-0",), ("012",), ("12\n",), ("",)], "v string")
    fits = {r.v: r.ok for r in values.select("v", workbooks._fits("bigint", F.col("v")).alias("ok")).collect()}
    assert fits == {"12": True, "-12": True, "0": True, "-0": False, "012": False, "12\n": False, "": False}
