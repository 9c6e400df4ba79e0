"""Long workbooks are read row by row."""

import io
import tracemalloc
import zipfile

from basketlens.sources.workbook import first_sheet_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: str) -> bytes:
    parts = {"xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>',
             "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                           '<Relationship Id="r1" Type="sheet" Target="worksheets/one.xml"/></Relationships>',
             "xl/worksheets/one.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>"}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return out.getvalue()


def test_a_long_sheet_is_never_held_whole():
    content = workbook("".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="C{i}"><v>2</v></c></row>' for i in range(1, 30_001)))
    tracemalloc.start()
    try:
        total = sum(int(first) for first, missing, last in first_sheet_rows(content) if missing is None and last == "2")
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == 30_000 * 30_001 // 2
    assert peak < 2_000_000
