"""Reading the first sheet of many Excel workbooks into raw operation records.

A workbook cannot be split, so the work is parallel by file: each task parses
its files with the standard library (``zipfile`` and XML), row by row, and
passes them on in batches of bounded size. The
first row of the first sheet is the header; columns other than the 66
cells of the record are ignored and a missing one fails the job. Every
cell comes out as text, as a spreadsheet shows it: shared and inline
strings as written, whole numbers without a fraction, date-formatted
numbers as ``yyyy-MM-dd HH:mm:ss`` (1900 or 1904 date system), booleans
as ``True`` / ``False`` and empty cells as NULL.
"""

from __future__ import annotations

import datetime
import io
import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystar.functions.schema import RAW_NAMES, raw_text_schema

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")

# Rows are numbered within their file, files in their order.
_ROW_BITS = 32

_BATCH_ROWS = 2000


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    """The text of a cell or shared string, in one piece or in formatted runs, without its reading aids."""
    return "".join(t.text or "" for t in [*el.findall("m:t", _NS), *el.findall("m:r/m:t", _NS)])


def _is_date_format(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return any(ch in cleaned for ch in "ymdhs")


def _number_text(raw: str, is_date: bool, date1904: bool) -> str:
    value = float(raw)
    if is_date:
        epoch = datetime.datetime(1904, 1, 1) if date1904 else datetime.datetime(1899, 12, 30)
        moment = epoch + datetime.timedelta(days=value)
        moment = moment.replace(microsecond=0) if moment.microsecond < 500_000 else (
            moment.replace(microsecond=0) + datetime.timedelta(seconds=1))
        return moment.strftime("%Y-%m-%d %H:%M:%S")
    if value.is_integer() and abs(value) < 1e15:
        return str(int(value))
    return repr(value)


def parse_workbook(name: str, content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, 66 text cells) of every row below the header of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        pr = wb.find("m:workbookPr", _NS)
        date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        first = wb.find("m:sheets/m:sheet", _NS)
        rid = first.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target))
        shared = []
        if "xl/sharedStrings.xml" in names:
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        date_styles: list[bool] = []
        if "xl/styles.xml" in names:
            st = ElementTree.fromstring(z.read("xl/styles.xml"))
            custom = {int(f.get("numFmtId")): f.get("formatCode", "")
                      for f in st.findall("m:numFmts/m:numFmt", _NS)}
            for xf in st.findall("m:cellXfs/m:xf", _NS):
                fid = int(xf.get("numFmtId", "0"))
                date_styles.append(fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])))
        def cell_text(c: ElementTree.Element) -> str | None:
            kind, v = c.get("t", "n"), c.find("m:v", _NS)
            if kind == "inlineStr":
                return _text(c.find("m:is", _NS))
            if v is None or v.text is None:
                return None
            if kind == "s":
                return shared[int(v.text)]
            if kind == "b":
                return "True" if v.text.strip() in ("1", "true") else "False"
            if kind == "e":
                return None
            if kind in ("str", "d"):
                return v.text
            style = int(c.get("s", "0"))
            return _number_text(v.text, style < len(date_styles) and date_styles[style], date1904)

        index: list[int] | None = None
        number = 0
        with z.open(sheet_path) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag != f"{{{_NS['m']}}}row":
                    continue
                # A row or cell without a reference follows the one before it.
                number = int(row.get("r", number + 1))
                cells, col = {}, -1
                for c in row.findall("m:c", _NS):
                    ref = c.get("r")
                    col = _column_index(_CELL_REF.match(ref).group(1)) if ref else col + 1
                    cells[col] = cell_text(c)
                row.clear()
                if index is not None:
                    yield number, [cells.get(i) for i in index]
                    continue
                header = {text: at for at, text in cells.items()}
                if missing := [n for n in RAW_NAMES if n not in header]:
                    raise ValueError(f"{name}: first sheet lacks columns {missing}")
                index = [header[n] for n in RAW_NAMES]


def workbook_rows(files: DataFrame) -> DataFrame:
    """Raw records of workbook files: file_id, _seq, source_file, sheet_row, 66 text cells.

    ``files`` has file_id (the order of the files), source_file and content. ``_seq`` is the file's number
    in that order shifted left by 32 bits, plus the row number, so that ids of any size or type will do.
    A formula counts as its result, an error as blank.
    """
    schema = T.StructType([files.schema["file_id"], *raw_text_schema()])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, file_id, name, content in zip(batch["_number"], batch["file_id"], batch["source_file"], batch["content"]):
                rows = parse_workbook(name, content)
                while part := list(itertools.islice(rows, _BATCH_ROWS)):
                    yield pd.DataFrame([[file_id, (int(number) << _ROW_BITS) + n, name, n, *cells] for n, cells in part],
                                       columns=schema.fieldNames())

    # One row per file: the file count bounds this window, not the rows.
    numbers = files.select(F.col("file_id").alias("_id")).distinct().select("_id", F.row_number().over(Window.orderBy("_id")).alias("_number"))
    numbered = files.join(numbers, F.col("file_id") == F.col("_id")).select("_number", "file_id", "source_file", "content")
    # A number of its own keeps Spark from merging the partitions again, small as the files are.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return numbered.repartition(tasks, "_number").mapInPandas(parse, schema)


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """The rows of every workbook under ``path``, with the files in path order: _seq, source_file, sheet_row, 66 text cells."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    named = files.select(F.col("path").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("source_file"), "content")
    return workbook_rows(named).drop("file_id")
