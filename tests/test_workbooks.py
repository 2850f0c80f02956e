"""Decoding uploaded workbook files: a file built in the test round-trips to the cells, merges and
sheet names it was built from, and a truncated file is set aside with a reason."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import zipfile
from xml.sax.saxutils import escape

from sheetcat.sources import workbooks as wb

BLOBS = "blob_id bigint, path string, received_at timestamp, content binary"
T0 = dt.datetime(2025, 1, 1)


def _col(c: int) -> str:
    s = ""
    c += 1
    while c:
        c, r = divmod(c - 1, 26)
        s = chr(65 + r) + s
    return s


def build_xlsx(sheets: dict[str, tuple[dict, list[str]]]) -> bytes:
    """A minimal spreadsheet package: sheets of {(row, col): value} with merged ranges."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f"<sheets>{entries}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" '
                       'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, (cells, merges) in enumerate(sheets.values()):
            rows = {}
            for (r, c), v in sorted(cells.items()):
                ref = f"{_col(c)}{r + 1}"
                if isinstance(v, str):
                    cell = f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
                else:
                    cell = f'<c r="{ref}"><v>{v!r}</v></c>'
                rows.setdefault(r, []).append(cell)
            data = "".join(f'<row r="{r + 1}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
            mc = "".join(f'<mergeCell ref="{m}"/>' for m in merges)
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                       f"<sheetData>{data}</sheetData>"
                       + (f"<mergeCells>{mc}</mergeCells>" if mc else "") + "</worksheet>")
    return buf.getvalue()


def test_round_trip_and_quarantine(spark):
    first = {(0, 2): "IV кв 2024", (1, 0): "Категория", (1, 1): " 1 234,5 ", (2, 0): "Печи", (2, 1): 12.5,
             (3, 27): 3.0}
    good = build_xlsx({"Лист1": (first, ["C1:F1", "C1:F1", "B4"]), "Пусто": ({(0, 0): "x"}, [])})
    bad = good[: len(good) // 2]
    blobs = spark.createDataFrame([(1, "a.xlsx", T0, bytearray(good)), (2, "b.xlsx", T0, bytearray(bad)),
                                   (1, "a.xlsx", T0, bytearray(good))], BLOBS)
    decoded = wb.decode_blobs(blobs)
    cells = {(r["sheet"], r["row_idx"], r["col_idx"]): (r["kind"], r["text"], r["num"])
             for r in wb.cells_of(decoded).collect()}
    assert cells[("Лист1", 1, 1)] == ("text", " 1 234,5 ", None)
    assert cells[("Лист1", 2, 1)] == ("number", None, 12.5)
    assert cells[("Лист1", 3, 27)] == ("number", None, 3.0)
    assert len(cells) == 7
    merges = sorted(tuple(r)[1:] for r in wb.merges_of(decoded).collect())
    assert merges == [("Лист1", 0, 0, 2, 5), ("Лист1", 3, 3, 1, 1)]
    quarantined = wb.quarantine_of(decoded).collect()
    assert [r["blob_id"] for r in quarantined] == [2] and quarantined[0]["reason"]
    manifest = wb.manifest(blobs, decoded)
    assert manifest.count() == 2
    man = {r["blob_id"]: r for r in manifest.collect()}
    assert man[1]["readable"] and man[1]["sheet_names"] == ["Лист1", "Пусто"] and man[1]["sheet_count"] == 2
    assert man[1]["sha256"] == hashlib.sha256(good).hexdigest()
    assert not man[2]["readable"] and man[2]["sheet_names"] is None


def test_dates_and_cells_without_reference(spark):
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="2"><c t="str"><v>Дата</v></c><c/><c t="b"><v>1</v></c></row>'
             '<row><c r="B3" t="d"><v>2025-01-31</v></c><c><v>4</v></c></row></sheetData></worksheet>')
    packed = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(build_xlsx({"Лист1": ({}, [])}))) as old, zipfile.ZipFile(packed, "w") as new:
        for name in old.namelist():
            new.writestr(name, sheet if "worksheets/" in name else old.read(name))
    decoded = wb.decode_blobs(spark.createDataFrame([(5, "a.xlsx", T0, bytearray(packed.getvalue()))], BLOBS))
    cells = {(r["row_idx"], r["col_idx"]): (r["kind"], r["text"] or r["num"]) for r in wb.cells_of(decoded).collect()}
    assert cells == {(1, 0): ("text", "Дата"), (1, 2): ("bool", "TRUE"), (2, 1): ("date", "2025-01-31"), (2, 2): ("number", 4.0)}
    rows = wb.as_grid(decoded).where("col_idx = 0").orderBy("row_idx").collect()
    assert [(r["workbook"], r["row_idx"], r["kind"]) for r in rows] == [("5", 0, None), ("5", 1, "text"), ("5", 2, None)]
