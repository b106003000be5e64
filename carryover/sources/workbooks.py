"""Workbook sources: decode spreadsheets, find their headers, infer column types.

Source sheets arrive as many workbook files.  A workbook cannot be split, so
parallelism is per file: ``binaryFile`` lists and reads the files, and each
file is decoded inside a ``mapInArrow`` task with the standard library's
``zipfile`` and XML parser.  Decoding yields *cells*: one row per sheet row
with the cell texts left to right.  Everything after that (headers, data
rows, type inference, typed tables) is ordinary DataFrame work.

The layout is the one produced by common exports: row 1 is a title, row 2 a
run date or blank, row 3 the header and data follows.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import islice
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import workbook_source
from ..workspace import saved

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

HEADER_ROW = 3
#: Sheet rows that a task decodes before it hands them on.
ROWS_AT_A_TIME = 4096

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Characters that XML can't hold are written by their code.
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


@cache
def _column_index(letters: str) -> int:
    """0-based column named ``letters``, such as 27 for ``AB``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _unescaped(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _text(node) -> str:
    """All text of an inline or shared string item, rich-text runs joined and escaped characters restored."""
    return _unescaped("".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t")))


def _elements(file, name: str) -> Iterator[ET.Element]:
    """The elements called ``name`` of an XML file, each forgotten once the next is wanted."""
    parents: list[ET.Element] = []
    for event, node in ET.iterparse(file, events=("start", "end")):
        if event == "start":
            parents.append(node)
        else:
            parents.pop()
            if node.tag == f"{{{_NS['m']}}}{name}":
                yield node
                parents[-1].clear()


class _SharedTexts:
    """A workbook's shared texts as one run of bytes, many times smaller than as Python strings."""

    def __init__(self, items: Iterator[ET.Element]):
        self.data, self.ends = bytearray(), array("Q", [0])
        for item in items:
            self.data += _text(item).encode("utf-8", "surrogatepass")
            self.ends.append(len(self.data))

    def __getitem__(self, i: int) -> str:
        return self.data[self.ends[i] : self.ends[i + 1]].decode("utf-8", "surrogatepass")


def _sheet_rows(sheet, shared: _SharedTexts | None) -> Iterator[tuple[int, list[str | None], list[str | None]]]:
    """Rows of a sheet's XML as :func:`first_sheet` gives them.

    Sheets have many small elements, so they are taken from the parser one by
    one, without a tree.
    """
    row, cell, inline, text, value = (f"{_NS['m']} {name}" for name in ("row", "c", "is", "t", "v"))
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    done: list[tuple[int, list[str | None], list[str | None]]] = []
    parts: list[str] = []
    cells: list[str | None] = []
    kinds: list[str | None] = []
    number = before = at = pos = 0
    kind, found = "n", False

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal cells, kinds, number, at, pos, kind, found
        if name == cell:
            # found: inside a cell's inline text, or past its value.
            ref, kind, found = attributes.get("r"), attributes.get("t", "n"), False
            at = _column_index(ref.rstrip("0123456789")) if ref else pos
            pos += 1
            parts.clear()
        elif name == text and found and kind == "inlineStr" or name == value and kind != "inlineStr" and not found:
            parser.CharacterDataHandler = parts.append
        elif name == inline:
            found = kind == "inlineStr"
        elif name == row:
            cells, kinds, pos, number = [], [], 0, int(attributes.get("r", before + 1))

    def end(name: str) -> None:
        nonlocal before, found
        if name == text:
            parser.CharacterDataHandler = None
        elif name == value:
            parser.CharacterDataHandler, found = None, kind != "inlineStr"
        elif name == cell:
            content = "".join(parts)
            if not (content or found and kind == "inlineStr"):
                return
            short = "n" if kind == "n" else "b" if kind == "b" else "s"
            if kind == "inlineStr":
                content = _unescaped(content)
            elif kind == "s":
                content = shared[int(content)]
            elif kind == "b":
                content = "TRUE" if content == "1" else "FALSE"
            missing = at + 1 - len(cells)
            if missing > 0:
                cells.extend([None] * missing)
                kinds.extend([None] * missing)
            cells[at], kinds[at] = content, short
        elif name == row:
            before += 1
            done.append((number, cells, kinds))

    parser.StartElementHandler, parser.EndElementHandler = start, end
    while data := sheet.read(1 << 16):
        parser.Parse(data)
        yield from done
        done.clear()
    parser.Parse(b"", True)


def first_sheet(data: bytes) -> tuple[str, Iterator[tuple[int, list[str | None], list[str | None]]]]:
    """A workbook's first sheet: its name, and its rows one by one as ``(row_number, cell texts, cell kinds)``.

    Reads cell values only: shared strings, inline strings, numbers and
    booleans as their stored text.  Gaps become None; trailing gaps are not
    materialised.  Only one row is held in memory at a time.
    """
    zf = zipfile.ZipFile(io.BytesIO(data))
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
    sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))

    def rows():
        shared = None
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as texts:
                shared = _SharedTexts(_elements(texts, "si"))
        with zf.open(sheet_path) as sheet:
            yield from _sheet_rows(sheet, shared)

    return first.get("name"), rows()


def read_workbook_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Decode every matching workbook under ``path`` into cells, on executors.

    Each file is decoded by one task, row by row, and never split.  ``file_name`` is
    the file's full path, as folders can hold files of the same name; only the first sheet of each workbook is read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    return decode_files(files)


def decode_files(files: DataFrame) -> DataFrame:
    """Cells of ``(path, content)`` workbook rows, a bounded number of sheet rows at a time."""
    schema = pa.schema(
        [("file_name", pa.string()), ("sheet_name", pa.string()), ("row_number", pa.int32()), ("cells", pa.list_(pa.string()))]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                sheet, rows = first_sheet(content.as_py())
                while part := list(islice(rows, ROWS_AT_A_TIME)):
                    columns = [[path] * len(part), [sheet] * len(part), *zip(*part)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return files.mapInArrow(decode, CELLS_SCHEMA)


def _stemmed_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """All matching workbooks under ``path`` with their lower-cased file stems."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    stem = F.lower(F.regexp_extract("path", r"([^/]+)\.[^./]+$", 1))
    return files.select("path", stem.alias("stem"), "content")


def _headers(files: DataFrame, header_row: int) -> DataFrame:
    """``stem`` and ``header`` of every workbook that has row ``header_row``; no sheet is read beyond it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stem, content in zip(batch.column("stem").to_pylist(), batch.column("content")):
                header = next((cells for n, cells, _ in first_sheet(content.as_py())[1] if n == header_row), None)
                if header is not None:
                    yield pa.RecordBatch.from_pydict({"stem": [stem], "header": pa.array([header], pa.list_(pa.string()))})

    return files.mapInArrow(read, "stem string, header array<string>")


def _rows_by_name(files: DataFrame, names: dict[str, list[str]] | list[str], header_row: int) -> DataFrame:
    """The data rows of all workbooks, each with its cells in the order of ``names``.

    ``names`` are the columns wanted, for all workbooks or by file stem.
    ``kinds`` has one letter for each: ``s`` text, ``n`` number, ``b`` boolean,
    ``-`` no value.  A task knows the header of the workbook that it decodes,
    so the rows need not be joined with it.
    """
    schema = pa.schema([("_file", pa.string()), ("_stem", pa.string()), ("cells", pa.list_(pa.string())), ("kinds", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, stem, content in zip(*(batch.column(c).to_pylist() for c in ("path", "stem")), batch.column("content")):
                rows = first_sheet(content.as_py())[1]
                header = next((cells for n, cells, _ in rows if n == header_row), None)
                if header is None:
                    continue
                wanted = names[stem] if isinstance(names, dict) else names
                places = [header.index(n) if n in header else len(header) for n in wanted]
                data = ((cells, kinds) for n, cells, kinds in rows if n > header_row and cells)
                while part := list(islice(data, ROWS_AT_A_TIME)):
                    for cells, kinds in part:
                        # Cells beyond the header have no name; the place after it stands for missing columns.
                        for row in (cells, kinds):
                            del row[len(header) :]
                            row += [None] * (len(header) + 1 - len(row))
                    texts = [[cells[i] for i in places] for cells, _ in part]
                    marks = ["".join([kinds[i] or "-" for i in places]) for _, kinds in part]
                    columns = [[path] * len(part), [stem] * len(part), texts, marks]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return saved(files.mapInArrow(read, "_file string, _stem string, cells array<string>, kinds string"))


def read_rows(spark: SparkSession, path: str, names: list[str], glob: str = "*.xlsx", header_row: int = 1) -> DataFrame:
    """The rows of all matching workbooks under ``path`` as one table: the named columns as text, and ``_file``.

    A column that a workbook lacks is NULL there.  Blank rows are skipped.
    """
    rows = _rows_by_name(_stemmed_files(spark, path, glob), names, header_row)
    return rows.select(*(F.col("cells")[i].alias(n) for i, n in enumerate(names)), "_file")


def read_tables(spark: SparkSession, path: str, glob: str = "*.xlsx", header_row: int = 1) -> dict[str, DataFrame]:
    """The tables of all matching workbooks under ``path``, by lower-cased file stem.

    Workbooks of one stem form one table, whatever their folders and the
    order of their columns.  A column's type comes from the kinds of its cells
    alone: ``double`` if all are numbers, ``boolean`` if all are booleans,
    else text, which stays as it is.  ``_file`` names a row's workbook.
    Blank rows are skipped.
    """
    files = _stemmed_files(spark, path, glob)
    named = _headers(files, header_row).select("stem", F.posexplode("header").alias("at", "name")).where("name IS NOT NULL")
    columns: dict[str, list[str]] = {}
    for r in named.groupBy("stem", "name").agg(F.min("at").alias("at")).orderBy("stem", "at", "name").collect():
        columns.setdefault(r["stem"], []).append(r["name"])
    # Workbooks without any column name have no table.
    rows = _rows_by_name(files.where(F.col("stem").isin(*columns)), columns, header_row)
    tables = {}
    for source, names in columns.items():
        own = rows.where(F.col("_stem") == source)
        marks = [F.nullif(F.substring("kinds", i + 1, 1), F.lit("-")) for i in range(len(names))]
        kinds = own.agg(*(F.bool_and(m == k).alias(f"{k}{i}") for i, m in enumerate(marks) for k in "nb")).first()
        tables[source] = own.select(
            *(
                F.col("cells")[i].cast("double" if kinds[f"n{i}"] else "boolean" if kinds[f"b{i}"] else "string").alias(n)
                for i, n in enumerate(names)
            ),
            "_file",
        )
    return tables


def scan_cells(cells: DataFrame, sheet: str | None = "Sheet1", header_row: int = HEADER_ROW) -> DataFrame:
    """Data rows of workbooks as ``fields`` maps from header name to cell text.

    Only ``sheet`` is read (None: every sheet).  The header is row
    ``header_row``; a repeated header name keeps its leftmost cell.  Rows
    before and at the header and blank rows are skipped.  Cell text is kept
    exactly; a missing or empty cell is NULL.  ``file_name`` is returned
    without its folder.  The header is joined to the
    data rows by file; with one header row per file that side is small and
    adaptive execution broadcasts it.
    """
    rows = cells if sheet is None else cells.filter(F.col("sheet_name") == sheet)
    headers = rows.filter(F.col("row_number") == header_row).select(
        F.col("file_name").alias("_h_file"), F.col("cells").alias("_header")
    )
    data = rows.filter((F.col("row_number") > header_row) & (F.size("cells") > 0))
    joined = data.join(headers, F.col("file_name") == F.col("_h_file"))
    header = F.col("_header")
    positions = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(header), F.lit(1))),
        lambda i: F.try_element_at(header, i).isNotNull()
        & (F.array_position(header, F.try_element_at(header, i)) == i),
    )
    entries = F.transform(
        positions,
        lambda i: F.struct(F.try_element_at(header, i).alias("key"), F.try_element_at(F.col("cells"), i).alias("value")),
    )
    return joined.select(
        workbook_source(F.col("file_name")).alias("source"),
        F.substring_index("file_name", "/", -1).alias("file_name"),
        "row_number",
        F.map_from_entries(entries).alias("fields"),
    )


def header_fields(cells: DataFrame, sheet: str | None = "Sheet1", header_row: int = HEADER_ROW) -> DataFrame:
    """``(source, column_name, position)``: each source's header fields, leftmost first."""
    rows = cells if sheet is None else cells.filter(F.col("sheet_name") == sheet)
    h = rows.filter(F.col("row_number") == header_row).select(
        workbook_source(F.col("file_name")).alias("source"), F.posexplode("cells").alias("pos0", "column_name")
    )
    return (
        h.filter(F.col("column_name").isNotNull())
        .groupBy("source", "column_name")
        .agg(F.min(F.col("pos0") + 1).cast("int").alias("position"))
    )


BIGINT_TEXT = r"^(0|-?[1-9][0-9]*)\z"
DOUBLE_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _fits(kind: str, v):
    if kind == "bigint":
        return v.rlike(BIGINT_TEXT) & v.try_cast("bigint").isNotNull()
    if kind == "double":
        return v.rlike(DOUBLE_TEXT)
    if kind == "date":
        return v.rlike(DATE_TEXT) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    if kind == "boolean":
        return F.lower(v).isin("true", "false")
    raise ValueError(kind)


KINDS = ("bigint", "double", "date", "boolean")


def infer_types(scanned: DataFrame, headers: DataFrame) -> DataFrame:
    """Type of every header field from all of its non-NULL values.

    The first of bigint, double, date and boolean that every value fits,
    else string; a field without values is string.  Codes with a leading
    zero fit neither number pattern, so they stay text.  One aggregate with
    a ``bool_and`` per type, partial on the map side, covers all fields.
    """
    values = scanned.select("source", F.explode("fields").alias("column_name", "value")).filter(
        F.col("value").isNotNull()
    )
    aggs = [F.bool_and(_fits(k, F.col("value"))).alias(k) for k in KINDS]
    fits = values.groupBy("source", "column_name").agg(*aggs)
    kind = F.lit("string")
    for k in reversed(KINDS):
        kind = F.when(F.coalesce(F.col(k), F.lit(False)), F.lit(k)).otherwise(kind)
    return headers.join(fits, ["source", "column_name"], "left").select(
        "source", "column_name", "position", kind.alias("column_type")
    )


def typed_value(v, kind: str):
    if kind == "bigint":
        return v.try_cast("bigint")
    if kind == "double":
        return v.try_cast("double")
    if kind == "date":
        return F.try_to_date(v, "yyyy-MM-dd")
    if kind == "boolean":
        return F.when(v.isNotNull(), F.lower(v) == "true")
    return v


def typed_source(scanned: DataFrame, types: list[tuple[str, str]], source: str) -> DataFrame:
    """One source's scanned rows as a table: one typed column per header field."""
    return scanned.filter(F.col("source") == source).select(
        *[typed_value(F.col("fields").getItem(name), kind).alias(name) for name, kind in types]
    )


def ingest_workbooks(ws, cells: DataFrame) -> DataFrame:
    """Write one typed table per source stem and report files, rows and columns.

    Types are inferred over every row of a source, not a sample.  The small
    table of inferred types is brought to the driver to build each source's
    projection; the rows themselves stay on the cluster.  The cells are saved
    first, so each workbook is decoded once.
    """
    cells = saved(cells)
    scanned = saved(scan_cells(cells))
    types = infer_types(scanned, header_fields(cells)).collect()
    by_source: dict[str, list[tuple[int, str, str]]] = {}
    for r in types:
        by_source.setdefault(r["source"], []).append((r["position"], r["column_name"], r["column_type"]))
    files = dict(
        (r["source"], r["files"])
        for r in cells.filter((F.col("sheet_name") == "Sheet1") & (F.col("row_number") > HEADER_ROW) & (F.size("cells") > 0))
        .groupBy(workbook_source(F.col("file_name")).alias("source"))
        .agg(F.countDistinct("file_name").alias("files"))
        .collect()
    )
    out = []
    for source, fields in sorted(by_source.items()):
        ordered = [(n, k) for _, n, k in sorted(fields)]
        rows = ws.write_version(source, typed_source(scanned, ordered, source), step="workbook_ingest")
        out.append((source, int(files.get(source, 0)), rows, len(ordered)))
    return ws.spark.createDataFrame(out, "source string, files bigint, row_count bigint, column_count bigint")
