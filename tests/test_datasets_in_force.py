"""Uploads in force at a given time, and workbooks as spreadsheet programs save them."""

from __future__ import annotations

import io
import random
import zipfile
from datetime import datetime, timedelta

from incident_lens.operators.as_of import as_of


def test_as_of_equals_a_plain_search(spark):
    draw, start = random.Random(4), datetime(2024, 1, 1)

    def time():
        return start + timedelta(hours=draw.randrange(400) // 7 * 7)

    events = [(i, time()) for i in range(200)] + [(900, None), (901, start - timedelta(days=9))]
    states = [(i, time()) for i in range(40)] + [(77, None)]
    got = as_of(spark.createDataFrame(events, "id long, at timestamp"), "at", spark.createDataFrame(states, "id long, since timestamp"), "since", "id")
    expected = {}
    for i, at in events:
        before = [(since, j) for j, since in states if at and since and since <= at]
        expected[i] = max(before)[1] if before else None
    assert {r["id"]: r["state"] and r["state"]["id"] for r in got.collect()} == expected


def saved_workbook(cells: str, strings: str = "", formats: str = "", styles: str = "", settings: str = "") -> bytes:
    """A workbook made up for the test, with its sheet of reports after another one in the archive."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relation = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>")
        book.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{relation}">{settings}<sheets><sheet name="Reports" sheetId="7" r:id="b"/>'
                                         '<sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                    '<Relationship Id="a" Target="worksheets/sheet1.xml"/><Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        book.writestr("xl/styles.xml", f"<styleSheet {main}><numFmts>{formats}</numFmts><cellStyleXfs><xf numFmtId=\"14\"/></cellStyleXfs><cellXfs>{styles}</cellXfs></styleSheet>")
        book.writestr("xl/sharedStrings.xml", f"<sst {main}>{strings}</sst>")
        book.writestr("xl/worksheets/sheet2.xml", f"<worksheet {main}><sheetData>{cells}</sheetData></worksheet>")
    return out.getvalue()


STYLES = "".join(f'<xf numFmtId="{n}"/>' for n in (0, 22, 170, 171))
FORMATS = '<numFmt numFmtId="170" formatCode="yyyy\\-mm\\-dd hh:mm"/><numFmt numFmtId="171" formatCode="0.0 &quot;days&quot;"/>'
