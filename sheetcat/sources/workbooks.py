"""Reading uploaded spreadsheet files (.xlsx) into positional cell grids, merged ranges and a manifest.

Spark has no spreadsheet source, so each file is decoded inside the executors: a file cannot be split,
so parallelism is one task slot per file batch, and the decoder streams each sheet part with
``xml.etree.ElementTree.iterparse``. One decoding pass emits four record kinds (sheet, cell, merge,
error) that are written once and then split, so files are never decoded twice. A damaged file never
fails the job: it becomes an error record with a reason.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetcat.session import materialize, ship_with_tasks

ship_with_tasks(__name__)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Za-z]+)([0-9]+)$")

RECORD_SCHEMA = T.StructType([
    T.StructField("rec", T.StringType()),
    T.StructField("blob_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_pos", T.IntegerType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("num", T.DoubleType()),
    T.StructField("min_row", T.LongType()),
    T.StructField("max_row", T.LongType()),
    T.StructField("min_col", T.IntegerType()),
    T.StructField("max_col", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

_CHUNK = 50_000


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def _ref_to_pos(ref: str) -> tuple[int, int]:
    m = _CELL_REF.match(ref.replace("$", ""))
    if not m:
        raise ValueError(f"bad cell reference {ref!r}")
    return int(m.group(2)) - 1, _col_number(m.group(1)) - 1


def _text_of(elem: ET.Element) -> str:
    """Concatenated <t> texts of a rich or inline string element."""
    return "".join(t.text or "" for t in elem.iter(f"{_MAIN}t"))


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in the workbook's own sheet order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = {}
    if "xl/_rels/workbook.xml.rels" in z.namelist():
        for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG_REL}Relationship"):
            rels[r.get("Id")] = r.get("Target")
    out = []
    for i, s in enumerate(wb.iter(f"{_MAIN}sheet")):
        target = rels.get(s.get(f"{_REL}id"), f"worksheets/sheet{i + 1}.xml")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), path))
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_text_of(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]


def _decode_sheet(z: zipfile.ZipFile, part: str, shared: list[str]):
    """Cells (row, col, kind, text, num) and merges (min_row, max_row, min_col, max_col) of one part."""
    cells, merges = [], []
    row, col = -1, -1
    with z.open(part) as fh:
        for event, el in ET.iterparse(fh, events=("start", "end")):
            tag = el.tag
            if event == "start":
                if tag == f"{_MAIN}row":
                    row, col = int(el.get("r", row + 2)) - 1, -1
            elif tag == f"{_MAIN}c":
                # A cell without a reference sits right of the one before it, a row without one below the last.
                ref = el.get("r")
                row, col = _ref_to_pos(ref) if ref else (row, col + 1)
                t = el.get("t", "n")
                v = el.find(f"{_MAIN}v")
                vtext = v.text if v is not None else None
                if t == "inlineStr":
                    is_el = el.find(f"{_MAIN}is")
                    if is_el is not None:
                        cells.append((row, col, "text", _text_of(is_el), None))
                elif t == "s" and vtext is not None:
                    cells.append((row, col, "text", shared[int(vtext)], None))
                elif t == "str" and vtext is not None:
                    cells.append((row, col, "text", vtext, None))
                elif t == "b" and vtext is not None:
                    flag = vtext.strip() in ("1", "true")
                    cells.append((row, col, "bool", "TRUE" if flag else "FALSE", 1.0 if flag else 0.0))
                elif t == "e" and vtext is not None:
                    cells.append((row, col, "error", vtext, None))
                elif t == "d" and vtext is not None and vtext.strip() != "":
                    cells.append((row, col, "date", vtext.strip(), None))
                elif vtext is not None and vtext.strip() != "":
                    cells.append((row, col, "number", None, float(vtext)))
                el.clear()
            elif tag == f"{_MAIN}mergeCell":
                a, _, b = (el.get("ref") or "").partition(":")
                r1, c1 = _ref_to_pos(a)
                r2, c2 = _ref_to_pos(b) if b else (r1, c1)
                merges.append((min(r1, r2), max(r1, r2), min(c1, c2), max(c1, c2)))
            elif tag == f"{_MAIN}row":
                el.clear()
    return cells, merges


def decode_workbook(blob_id: int, data: bytes) -> list[dict]:
    """All records of one file. Any failure to open the package or read a listed sheet turns the
    whole file into one error record, so a damaged file yields no partial cells."""
    try:
        z = zipfile.ZipFile(io.BytesIO(data))
        parts = _sheet_parts(z)
        shared = _shared_strings(z)
        decoded = [(name, pos, *_decode_sheet(z, part, shared)) for pos, (name, part) in enumerate(parts)]
    except Exception as exc:
        return [{"rec": "error", "blob_id": blob_id, "reason": f"{type(exc).__name__}: {exc}"[:500]}]
    recs = []
    for name, pos, cells, merges in decoded:
        recs.append({"rec": "sheet", "blob_id": blob_id, "sheet": name, "sheet_pos": pos})
        for row, col, kind, text, num in cells:
            recs.append({"rec": "cell", "blob_id": blob_id, "sheet": name, "sheet_pos": pos, "row_idx": row,
                         "col_idx": col, "kind": kind, "text": text, "num": num})
        for r1, r2, c1, c2 in merges:
            recs.append({"rec": "merge", "blob_id": blob_id, "sheet": name, "sheet_pos": pos, "min_row": r1,
                         "max_row": r2, "min_col": c1, "max_col": c2})
    return recs


_ARROW_SCHEMA = pa.schema([
    ("rec", pa.string()), ("blob_id", pa.int64()), ("sheet", pa.string()), ("sheet_pos", pa.int32()),
    ("row_idx", pa.int64()), ("col_idx", pa.int32()), ("kind", pa.string()), ("text", pa.string()),
    ("num", pa.float64()), ("min_row", pa.int64()), ("max_row", pa.int64()), ("min_col", pa.int32()),
    ("max_col", pa.int32()), ("reason", pa.string()),
])


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("blob_id").to_pylist()
        contents = batch.column("content").to_pylist()
        for blob_id, content in zip(ids, contents):
            recs = decode_workbook(int(blob_id), content or b"")
            for start in range(0, len(recs), _CHUNK):
                yield pa.RecordBatch.from_pylist(recs[start:start + _CHUNK], schema=_ARROW_SCHEMA)


def decode_blobs(blobs: DataFrame) -> DataFrame:
    """One decoding pass over the uploaded files, written once: sheet, cell, merge and error records."""
    return materialize(blobs.select("blob_id", "content").mapInArrow(_decode_batches, RECORD_SCHEMA),
                       "decoded_workbooks")


def cells_of(decoded: DataFrame) -> DataFrame:
    """Positional cells (blob_id, sheet, row_idx, col_idx, kind, text, num) of readable files."""
    return (decoded.where(F.col("rec") == "cell")
            .select("blob_id", "sheet", "row_idx", "col_idx", "kind", "text", "num").distinct())


def merges_of(decoded: DataFrame) -> DataFrame:
    """Merged ranges, 0-based inclusive, each declared range once per sheet."""
    return (decoded.where(F.col("rec") == "merge")
            .select("blob_id", "sheet", "min_row", "max_row", "min_col", "max_col").distinct())


def quarantine_of(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("rec") == "error").select("blob_id", "reason").distinct()


def manifest(blobs: DataFrame, decoded: DataFrame) -> DataFrame:
    """One row per file: content hash (computed in the JVM), size, readability and ordered sheet names.
    A file uploaded twice in identical rows is listed once."""
    sheets = (decoded.where(F.col("rec") == "sheet").select("blob_id", "sheet_pos", "sheet").distinct()
              .groupBy("blob_id")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("sheet_pos", "sheet"))), lambda s: s["sheet"])
                   .alias("names")))
    bad = quarantine_of(decoded).select("blob_id", F.lit(True).alias("__bad"))
    readable = F.col("__bad").isNull()
    # A repeated upload row is dropped after hashing, so only small columns are compared, never the bytes.
    return (blobs.select("blob_id", "path", F.sha2("content", 256).alias("sha256"),
                         F.length("content").cast("long").alias("size_bytes"), "received_at").distinct()
            .join(sheets, "blob_id", "left").join(bad, "blob_id", "left")
            .select("blob_id", "path", "sha256", "size_bytes", readable.alias("readable"),
                    F.when(readable, F.size(F.coalesce("names", F.array().cast("array<string>"))))
                    .cast("int").alias("sheet_count"),
                    F.when(readable, F.coalesce("names", F.array().cast("array<string>"))).alias("sheet_names"),
                    "received_at"))


def as_grid(decoded: DataFrame) -> DataFrame:
    """Decoded cells in the grid layout that the structure operators read: the file's id as workbook, the
    sheet's position as sheet_idx, and a blank column-0 placeholder for every row up to the last filled
    one, so blank rows stay visible. Cells with an empty text count as absent."""
    sheet = ["blob_id", "sheet", "sheet_pos"]
    cells = (decoded.where((F.col("rec") == "cell") & ((F.col("kind") != "text") | (F.col("text") != "")))
             .select(*sheet, "row_idx", "col_idx", "kind", "text", "num").distinct())
    last = cells.groupBy(*sheet).agg(F.max("row_idx").alias("last"))
    blanks = (last.select(*sheet, F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("row_idx"))
              .join(cells.where("col_idx = 0").select(*sheet, "row_idx"), [*sheet, "row_idx"], "left_anti")
              .withColumn("col_idx", F.lit(0)))
    return (cells.unionByName(blanks, allowMissingColumns=True)
            .select(F.col("blob_id").cast("string").alias("workbook"), "sheet", F.col("sheet_pos").alias("sheet_idx"),
                    "row_idx", "col_idx", "kind", "text", "num"))
