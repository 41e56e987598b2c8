"""Readers and writers: dump round trips, upload decoding, old layouts and published snapshots."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans.publish import publish_ledger_snapshot, read_ledger_snapshot
from ledgerline.schemas import EMPLOYEES, OVERALL_BUDGETS
from ledgerline.session import work_dir
from ledgerline.sources.delimited import dump_lines, load_delimited, read_evolved, write_delimited
from ledgerline.sources.entry_files import decode_csv, decode_xlsx, read_entry_csv, read_files


def test_dump_round_trip_keeps_text_byte_for_byte(spark):
    # Made-up employee rows with awkward text: tabs, backslashes, line breaks, a literal "\N".
    rows = [(1, "Tab\there", "back\\slash", Decimal("12.50"), True, False),
            (2, "line\nbreak\r\n", "\\N", None, None, True),
            (3, None, "  padded  é", Decimal("-0.01"), False, None),
            (4, "\\t not a tab", "", Decimal("0.00"), True, True)]
    df = spark.createDataFrame(rows, EMPLOYEES)
    path = work_dir(spark, "dump-test")
    write_delimited(df, path)
    loaded, malformed = load_delimited(spark, path, EMPLOYEES)
    assert malformed.count() == 0
    assert sorted(loaded.collect()) == sorted(df.collect())
    assert dump_lines(df.filter("id = 2")).first()[0] == "2\tline\\nbreak\\r\\n\t\\\\N\t\\N\t\\N\tt"


def test_csv_decoding_aligns_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('\ufeff"date","amount","description"\r\n"2024-01-02","1,5","multi\nline"\r\n'.encode())
    (tmp_path / "b.CSV").write_bytes(b'"description","date"\r\n"say ""hi""","2024-01-03"\r\n"short"\r\n')
    (tmp_path / "c.txt").write_bytes(b'"x"\r\n"1"\r\n')
    got = {(r["file_name"], r["line_no"]): r["fields"] for r in read_entry_csv(read_files(spark, str(tmp_path)))[0].collect()}
    assert got == {("a.csv", 1): {"date": "2024-01-02", "amount": "1,5", "description": "multi\nline"},
                   ("b.CSV", 1): {"description": 'say "hi"', "date": "2024-01-03"},
                   ("b.CSV", 2): {"description": "short", "date": ""}}
    assert list(decode_csv(b'"a","b"\n"1"\n')) == [["a", "b"], ["1"]]


def _workbook(shared: list[str], sheet_rows: str) -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="rId7" Type="{rel}/worksheet" Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        z.writestr("xl/worksheets/data.xml", f"<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>")
    return buf.getvalue()


def test_xlsx_decoding_shared_inline_and_skipped_cells():
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
            '<row r="2"><c r="A2" t="inlineStr"><is><t xml:space="preserve"> 2024-03-01 </t></is></c>'
            '<c r="C2"><v>12.5</v></c></row>'
            '<row r="4"><c r="B4" t="inlineStr"><is><r><t>rich </t></r><r><t>text_x000B_</t></r></is></c></row>')
    got = list(decode_xlsx(_workbook(["date", "description", "amount"], rows)))
    assert got == [(1, ["date", "description", "amount"]), (2, [" 2024-03-01 ", "", "12.5"]), (4, ["", "rich text\x0b"])]


def test_old_layout_files_read_with_current_schema(spark):
    path = work_dir(spark, "evolved-test")
    spark.createDataFrame([(1, Decimal("5.00"))], "id bigint, amount decimal(18,2)").write.parquet(f"{path}/old")
    spark.createDataFrame([(2, "2024-01", Decimal("6.00"), "ceiling")], OVERALL_BUDGETS).write.parquet(f"{path}/new")
    got = sorted(read_evolved(spark, path, OVERALL_BUDGETS).collect())
    assert [tuple(r) for r in got] == [(1, None, Decimal("5.00"), None), (2, "2024-01", Decimal("6.00"), "ceiling")]


def test_snapshot_replaces_the_previous_one(spark, data_dir):
    out = work_dir(spark, "snapshot-test")
    root = f"{data_dir}/sf0.001"
    first = publish_ledger_snapshot(spark, root, out).count()
    second = publish_ledger_snapshot(spark, root, out).count()
    assert first == second == read_ledger_snapshot(spark, out).count()
    assert read_ledger_snapshot(spark, out).filter(F.col("date").isNull() & F.col("month").isNotNull()).count() == 0


def test_report_export_parts_read_in_order(spark, data_dir):
    import csv as csvmod
    import glob
    from ledgerline.plans.publish import financial_report
    out = work_dir(spark, "report-test")
    section = financial_report(spark, f"{data_dir}/sf0.001", out=out)
    if out.startswith("file:"):
        out = out[len("file:"):]
    dates = []
    for part in sorted(glob.glob(f"{out}/export/ledger/*/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            dates += [row["date"] for row in csvmod.DictReader(fh)]
    assert dates == sorted(dates) and len(dates) == section.count()
    assert {os.path.basename(p) for p in glob.glob(f"{out}/export/*")} == {"kpis", "breakdown", "ledger"}


def test_a_very_long_cell_keeps_its_file(spark, tmp_path):
    (tmp_path / "long.csv").write_text(f"date,details\n2024-01-01,{'x' * 200_000}\n2024-01-02,short\n")
    (tmp_path / "broken.csv").write_bytes(b"\xff\xfe\x00")
    found, rejects = read_entry_csv(read_files(spark, str(tmp_path), "*.csv"))
    assert [len(r["fields"]["details"]) for r in found.orderBy("line_no").collect()] == [200_000, 5]
    assert [r["file_name"] for r in rejects.collect()] == ["broken.csv"]


def _peak(name: str, content: bytes) -> tuple[int, int, int]:
    """Lines decoded, the largest batch, and the most memory that decoding held at once."""
    import tracemalloc

    import pandas as pd

    from ledgerline.sources.entry_files import _decode_batches
    files = pd.DataFrame({"path": [name], "modificationTime": [pd.Timestamp("2024-01-01")], "content": [content]})
    tracemalloc.start()
    sizes = [len(lines) for lines in _decode_batches([files])]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return sum(sizes), max(sizes), peak


def test_large_uploads_leave_the_decoder_in_pieces():
    from ledgerline.sources.entry_files import LINES
    n = 6 * LINES
    # Made-up lines, each with a quoted line break.
    csv_file = b"date,details\n" + b'2024-01-01,"two\nlines"\n' * n
    sheet = _workbook(["date"], '<row r="1"><c r="A1" t="s"><v>0</v></c></row>' + '<row><c t="s"><v>0</v></c><c><v>1</v></c></row>' * n)
    for name, content in (("a.csv", csv_file), ("b.xlsx", sheet)):
        lines, largest, peak = _peak(name, content)
        one = _peak(name, csv_file[:13 + 23 * LINES] if name == "a.csv" else _workbook(
            ["date"], '<row r="1"><c r="A1" t="s"><v>0</v></c></row>' + '<row><c t="s"><v>0</v></c><c><v>1</v></c></row>' * LINES))[2]
        assert (lines, largest) == (n, LINES)
        assert peak < 2 * one + 2 * len(content)
    damaged = csv_file + b"\xff\n"
    assert _peak("c.csv", damaged)[0] == 1
