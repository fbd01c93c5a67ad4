"""Decoding exported ``.xlsx`` workbooks on the executors.

An ``.xlsx`` file is a zip of XML parts and cannot be split, so the unit of
parallelism is the file: the file listing (``path``, ``content``, as the
``binaryFile`` source or an exported listing gives it) is spread over tasks
by path, and each task unzips and streams its files' sheets with
``iterparse`` inside ``mapInArrow``, emitting Arrow batches.  Only standard
library XML and zip code runs per file; every later step is Spark SQL.

Decoded cells are text: text cells as written, numbers exactly as stored,
cells with a date number format as ISO dates, booleans as true/false, and
absent cells as NULL.  A file that cannot be decoded fails the job, naming
the file and sheet.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The decoder runs in Python workers, which need not have this package
# installed: ship the module's code with the task instead of a reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = "path string, sheet string, sheet_index int, row_no int, cells array<string>"
SHEET_SCHEMA = "path string, sheet string, sheet_index int"

_ROW_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("sheet", pa.string()),
        ("sheet_index", pa.int32()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
    ]
)
_SHEET_ARROW = pa.schema([("path", pa.string()), ("sheet", pa.string()), ("sheet_index", pa.int32())])

_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = frozenset(range(14, 23)) | frozenset(range(45, 48)) | frozenset(range(27, 37)) | frozenset(range(50, 59))
_DATE_TOKENS = re.compile(r"[ymdhs]", re.IGNORECASE)
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_OUT_ROWS = 4096


class WorkbookDecodeError(ValueError):
    """A workbook file or one of its sheets cannot be decoded."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _text_of(el: ElementTree.Element) -> str:
    """Concatenated text of the ``t`` runs of a string item, phonetic runs excluded."""
    if _local(el.tag) == "rPh":
        return ""
    own = el.text or "" if _local(el.tag) == "t" else ""
    return own + "".join(map(_text_of, el))


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _is_date_format(code: str) -> bool:
    return bool(_DATE_TOKENS.search(_QUOTED.sub("", code)))


class _Workbook:
    """The parts of one workbook needed to read its sheets."""

    def __init__(self, data: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(data))
        names = set(self.zip.namelist())
        root = ElementTree.fromstring(self.zip.read("xl/workbook.xml"))
        self.date1904 = any(
            _local(el.tag) == "workbookPr" and el.get("date1904") in ("1", "true") for el in root.iter()
        )
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ElementTree.fromstring(self.zip.read("xl/_rels/workbook.xml.rels")):
                target = rel.get("Target", "")
                target = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
                rels[rel.get("Id")] = target
        self.sheets: list[tuple[str, str]] = []
        for el in root.iter():
            if _local(el.tag) == "sheet":
                rid = el.get(f"{{{_REL_NS}}}id")
                self.sheets.append((el.get("name"), rels.get(rid, "")))
        self._names = names
        self._shared: list[str] | None = None
        self._date_styles: set[int] | None = None

    @property
    def shared(self) -> list[str]:
        if self._shared is None:
            self._shared = []
            if "xl/sharedStrings.xml" in self._names:
                for _, el in ElementTree.iterparse(self.zip.open("xl/sharedStrings.xml")):
                    if _local(el.tag) == "si":
                        self._shared.append(_text_of(el))
                        el.clear()
        return self._shared

    @property
    def date_styles(self) -> set[int]:
        """Indexes of cell formats (``s`` attribute) that display dates."""
        if self._date_styles is None:
            self._date_styles = set()
            if "xl/styles.xml" in self._names:
                root = ElementTree.fromstring(self.zip.read("xl/styles.xml"))
                custom = {}
                for el in root.iter():
                    if _local(el.tag) == "numFmt":
                        custom[int(el.get("numFmtId"))] = el.get("formatCode", "")
                for el in root.iter():
                    if _local(el.tag) == "cellXfs":
                        for i, xf in enumerate(x for x in el if _local(x.tag) == "xf"):
                            fmt = int(xf.get("numFmtId", "0"))
                            if fmt in _BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
                                self._date_styles.add(i)
        return self._date_styles

    def serial_to_iso(self, text: str) -> str:
        serial = float(text)
        if self.date1904:
            base = date(1904, 1, 1)
        else:
            base = date(1899, 12, 30) if serial >= 61 else date(1899, 12, 31)
        return (base + timedelta(days=int(serial // 1))).isoformat()

    def rows(self, part: str) -> Iterator[tuple[int, list[str | None]]]:
        """(row number, cells from column A to the last present cell) for
        every row of a sheet that holds at least one valued cell."""
        last_row = 0
        for _, el in ElementTree.iterparse(self.zip.open(part)):
            if _local(el.tag) != "row":
                continue
            r = el.get("r")
            row_no = int(r) if r else last_row + 1
            last_row = row_no
            values: dict[int, str] = {}
            col = 0
            for c in el:
                if _local(c.tag) != "c":
                    continue
                ref = c.get("r")
                m = _CELL_REF.match(ref) if ref else None
                col = _column_number(m.group(1)) if m else col + 1
                value = self._cell_value(c)
                if value is not None:
                    values[col] = value
            el.clear()
            if values:
                width = max(values)
                yield row_no, [values.get(i) for i in range(1, width + 1)]

    def _cell_value(self, c: ElementTree.Element) -> str | None:
        kind = c.get("t", "n")
        v = None
        inline = None
        for child in c:
            name = _local(child.tag)
            if name == "v":
                v = child.text if child.text is not None else ""
            elif name == "is":
                inline = _text_of(child)
        if kind == "inlineStr":
            return inline
        if v is None:
            return None
        if kind == "s":
            return self.shared[int(v)]
        if kind == "b":
            return "true" if v.strip() in ("1", "true") else "false"
        if kind in ("str", "e", "d"):
            return v
        style = c.get("s")
        if style is not None and int(style) in self.date_styles and v != "":
            return self.serial_to_iso(v)
        return v


def _decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: dict[str, list] = {name: [] for name in _ROW_ARROW.names}

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(out, schema=_ROW_ARROW)
        for v in out.values():
            v.clear()
        return batch

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            sheet = None
            try:
                book = _Workbook(contents[i].as_py())
                for index, (sheet, part) in enumerate(book.sheets, start=1):
                    if index == 1:
                        continue
                    for row_no, cells in book.rows(part):
                        out["path"].append(path)
                        out["sheet"].append(sheet)
                        out["sheet_index"].append(index)
                        out["row_no"].append(row_no)
                        out["cells"].append(cells)
                        if len(out["path"]) >= _OUT_ROWS:
                            yield flush()
            except Exception as exc:
                where = f"sheet {sheet!r} of " if sheet else ""
                raise WorkbookDecodeError(f"cannot decode {where}workbook {path}: {exc}") from exc
    if out["path"]:
        yield flush()


def _list_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {name: [] for name in _SHEET_ARROW.names}
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            try:
                book = _Workbook(contents[i].as_py())
            except Exception as exc:
                raise WorkbookDecodeError(f"cannot decode workbook {path}: {exc}") from exc
            for index, (sheet, _) in enumerate(book.sheets, start=1):
                out["path"].append(path)
                out["sheet"].append(sheet)
                out["sheet_index"].append(index)
        yield pa.RecordBatch.from_pydict(out, schema=_SHEET_ARROW)


def _spread(files: DataFrame) -> DataFrame:
    """Spread files over tasks by path so each task decodes a few of them."""
    return files.select("path", "content").repartition(F.col("path"))


def scan_workbooks(files: DataFrame) -> DataFrame:
    """One row per non-empty spreadsheet row of every sheet after the first:
    path, sheet, sheet_index (1-based, so from 2), row_no, cells."""
    return _spread(files).mapInArrow(_decode_rows, ROW_SCHEMA)


def list_sheets(files: DataFrame) -> DataFrame:
    """Every sheet of every workbook, the first included: path, sheet, sheet_index."""
    return _spread(files).mapInArrow(_list_sheets, SHEET_SCHEMA)
