import os
import zipfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from quaystar.functions.cleaning import conform
from quaystar.functions.schema import FACT_TABLE, RAW_NAMES
from quaystar.plans import batch
from quaystar.sources.warehouse import Warehouse
from quaystar.sources.workbooks import read_workbooks, workbook_rows
from tests.conftest import BASE_RECORD

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path, header, rows, date1904=False):
    """A minimal workbook: a first sheet with shared, inline, numeric, boolean and date cells.

    Each cell of ``rows`` is None (omitted), ("s", text), ("i", text), ("n", number),
    ("b", bool) or ("d", serial) — a number shown with a date format.
    """
    shared: list[str] = []

    def cell(ref, spec):
        kind, v = spec
        if kind == "s":
            if v not in shared:
                shared.append(v)
            return f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>'
        if kind == "i":
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        if kind == "b":
            return f'<c r="{ref}" t="b"><v>{1 if v else 0}</v></c>'
        if kind == "d":
            return f'<c r="{ref}" s="1"><v>{v}</v></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    lines = []
    for r, values in enumerate([[("s", h) for h in header]] + rows, start=1):
        cells = "".join(cell(f"{_col(i)}{r}", v) for i, v in enumerate(values) if v is not None)
        lines.append(f'<row r="{r}">{cells}</row>')
    sheet = f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(lines)}</sheetData></worksheet>'
    sst = f'<sst xmlns="{_MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    wb = (f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}">{pr}<sheets>'
          f'<sheet name="Ops" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
    styles = (f'<styleSheet xmlns="{_MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
              '<xf numFmtId="22"/></cellXfs></styleSheet>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", styles)


def _row(**changes):
    rec = {**BASE_RECORD}
    out = []
    for n in RAW_NAMES:
        if n in changes:
            out.append(changes[n])
        else:
            out.append(("s", rec[n]))
    return out


def test_reads_first_sheet_cells_as_text(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    header = list(RAW_NAMES) + ["Extra"]
    write_xlsx(os.path.join(folder, "a.xlsx"), header, [
        _row(IMO=("n", 9354001), VesselName=("i", "INLINE NAME"), IsSpecificCall=("b", True),
             Arvl_Dt=("d", 45352.5), TE_TC20=("n", 12.5)) + [("s", "ignored")],
        _row(IMO=None, LOA=None, Call_Key=("n", 101)),
    ])
    write_xlsx(os.path.join(folder, "b.xlsx"), header, [_row(Arvl_Dt=("d", 43890.25))], date1904=True)
    df = read_workbooks(spark, folder).orderBy("_seq")
    rows = df.collect()
    assert [(r.source_file, r.sheet_row) for r in rows] == [("a.xlsx", 2), ("a.xlsx", 3), ("b.xlsx", 2)]
    a, b, c = rows
    assert a.IMO == "9354001" and a.VesselName == "INLINE NAME" and a.IsSpecificCall == "True"
    assert a.Arvl_Dt == "2024-03-01 12:00:00" and a.TE_TC20 == "12.5"
    assert b.IMO is None and b.LOA is None and b.Call_Key == "101"
    assert c.Arvl_Dt == "2024-03-01 06:00:00"  # 1904 date system
    typed = conform(df).orderBy("_seq").collect()
    assert typed[0].TE_TC20 == 12 and typed[0].IsSpecificCall is True
    assert len({r._seq for r in rows}) == 3


def test_workbooks_of_one_partition_are_parsed_by_several_tasks(spark, tmp_path):
    path = tmp_path / "book.xlsx"
    write_xlsx(path, RAW_NAMES, [[("i", BASE_RECORD[n]) for n in RAW_NAMES]] * 2)
    files = spark.createDataFrame([(i, f"{i}.xlsx", path.read_bytes()) for i in range(12)], "file_id long, source_file string, content binary")
    rows = workbook_rows(files.coalesce(1)).select("source_file", F.spark_partition_id().alias("task")).collect()
    assert len(rows) == 24 and len({r.task for r in rows}) > 3


def stored_files(spark, tmp_path, books):
    """Made-up workbook files as a table: per file its rows, each a dict of changed cells."""
    out = []
    for i, rows in books.items():
        path = tmp_path / f"{i}.xlsx"
        write_xlsx(path, RAW_NAMES, [[None] * len(RAW_NAMES) if r is None else _row(**r) for r in rows])
        out.append((i, path.name, path.read_bytes()))
    return spark.createDataFrame(out, "file_id long, source_file string, content binary")


def test_each_workbook_is_loaded_once_also_after_a_stop(spark, scratch, tmp_path, monkeypatch):
    call = lambda key, **more: {"Call_Key": ("i", key), "Call_ID": ("s", f"C{key}"), **more}
    first = {1: [call(1), None, call(2, Containers_Handled=("n", 20), Arvl_Dt=("s", "2024-02-01 00:00:00"))], 2: [None], 3: [call("TBD"), {"Call_Key": ("i", " ")}]}
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    files = stored_files(spark, tmp_path, first)
    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "log_keys", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            batch.load_workbooks(wh, files)
    expected = {(1, "1.xlsx", 2, 2, 0, 200, date(2024, 2, 1), date(2024, 3, 1)), (2, "2.xlsx", 0, 0, 0, None, None, None), (3, "3.xlsx", 2, 0, 2, None, None, None)}
    assert set(map(tuple, batch.load_workbooks(wh, files).collect())) == expected
    both = files.union(stored_files(spark, tmp_path, {4: [call(2), call(4)]}))
    for _ in range(2):
        assert set(map(tuple, batch.load_workbooks(wh, both).collect())) == expected | {(4, "4.xlsx", 2, 2, 0, 360, date(2024, 3, 1), date(2024, 3, 1))}
    facts = wh.table(FACT_TABLE)
    assert sorted((r.fact_key, r.call_key) for r in facts.collect()) == [(1, 1), (2, 2), (3, 2), (4, 4)]
    assert wh.side_table(batch.REJECTS_TABLE).select("source_file", "sheet_row").distinct().count() == 2


def test_file_ids_may_be_any_numbers(spark, scratch, tmp_path):
    ids = [-(1 << 62), 3, 100_000_000_001, (1 << 63) - 1]
    files = stored_files(spark, tmp_path, {i: [{"Call_Key": ("i", str(n)), "Call_ID": ("s", f"C{n}")}] * 2 for n, i in enumerate(ids, 1)})
    rows = workbook_rows(files).orderBy("_seq").collect()
    assert [(r.file_id, r.sheet_row) for r in rows] == [(i, n) for i in ids for n in (2, 3)] and len({r._seq for r in rows}) == 8
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    assert sorted((r.file_id, r.rows_read, r.facts_loaded) for r in batch.load_workbooks(wh, files).collect()) == [(i, 2, 2) for i in ids]
    assert [r.call_key for r in wh.table(FACT_TABLE).orderBy("fact_key").collect()] == [1, 1, 2, 2, 3, 3, 4, 4]


def test_errors_are_blank_and_reading_aids_no_text(spark, tmp_path):
    path = tmp_path / "book.xlsx"
    write_xlsx(path, RAW_NAMES, [_row(VesselName=("s", "</t></si><si><r><t>TO</t></r><r><t>KYO</t></r><rPh sb='0' eb='1'><t>aid"))])
    with zipfile.ZipFile(path) as z:
        parts = {n: z.read(n).decode() for n in z.namelist()}
    # The cell of the name now means the string after its own, and the ship owner's name is an error.
    header = [*RAW_NAMES]
    at = lambda name: f'r="{_col(header.index(name))}2" t="s"><v>'
    sheet = parts["xl/worksheets/sheet1.xml"]
    parts["xl/sharedStrings.xml"] = parts["xl/sharedStrings.xml"].replace("<t>aid</t></si>", "<t>aid</t></rPh></si>")
    strings = parts["xl/sharedStrings.xml"].split("<si>")
    name = next(i for i, s in enumerate(strings) if "KYO" in s) - 1
    start = sheet.index(at("VesselName")) + len(at("VesselName"))
    sheet = sheet[:start] + str(name) + sheet[sheet.index("</v>", start):]
    start = sheet.index(at("VesselClass"))
    sheet = sheet[:start] + sheet[start:].replace('t="s"><v>', 't="e"><v>#N/A</v></c><c r="ZZ2" t="s"><v>', 1)
    parts["xl/worksheets/sheet1.xml"] = sheet
    with zipfile.ZipFile(path, "w") as z:
        for n, text in parts.items():
            z.writestr(n, text)
    row = read_workbooks(spark, str(tmp_path)).first()
    assert (row.VesselName, row.VesselClass) == ("TOKYO", None)
