"""Reading the first sheet of an .xlsx workbook (Office Open XML) into rows.

A workbook is a zip of XML parts: the workbook lists its sheets, a relations
part maps the first sheet to its XML file, and text cells may point into a
shared-strings table.  Only cell values are read; styles and formulas are not.
Rows are parsed one by one, so a long sheet is never held whole.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def first_sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """The rows of the first sheet as text cells (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", NS)
        rid = first.get(f"{{{NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", NS)
                      if r.get("Id") == rid)
        sheet_path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", NS)]
        with z.open(sheet_path) as sheet:
            data = None
            for event, el in ET.iterparse(sheet, ("start", "end")):
                if event == "start" and el.tag == f"{{{NS['m']}}}sheetData":
                    data = el
                elif event == "end" and el.tag == f"{{{NS['m']}}}row":
                    yield _cells(el, shared)
                    data.clear()


def _cells(row: ET.Element, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for c in row.findall("m:c", NS):
        kind = c.get("t")
        v = c.find("m:v", NS)
        if kind == "s" and v is not None:
            val = shared[int(v.text)]
        elif kind == "inlineStr":
            val = _text(c)
        else:
            val = v.text if v is not None else None
        cells[_col_index(c.get("r"))] = val
    width = max(cells) + 1 if cells else 0
    return [cells.get(i) for i in range(width)]
