"""The workbook scanner on small workbooks written by the test (made-up content)."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest

from builders import facts
from retentio import schema as S
from retentio.plans import loads
from retentio.sources import workbooks
from retentio.sources.published import one_part, replace_table

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _book(path, sheets, shared):
    with zipfile.ZipFile(path, "w") as z:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{R}"><sheets>{names}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/s{i}.xml" Type="{R}/worksheet"/>'
                       for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   '</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{sst}</sst>')
        for i, (_, xml) in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{NS}"><sheetData>{xml}</sheetData></worksheet>')


@pytest.fixture(scope="module")
def folder():
    d = tempfile.mkdtemp(prefix="workbooks-test-")
    heads = "".join(f'<c r="{chr(65 + i)}1" t="inlineStr"><is><t>{h}</t></is></c>'
                    for i, h in enumerate(["DISTRIBUIDORA", "ASEGURADORA", "MEDIO DE RECEPCION"]))
    row2 = ('<c r="A2" t="s"><v>0</v></c><c r="D2" t="inlineStr"><is><t xml:space="preserve"> C-1 </t></is></c>'
            '<c r="M2"><v>46035.75</v></c>')
    row4 = '<c r="B4" t="s"><v>1</v></c>'
    os.makedirs(os.path.join(d, "sub"))
    _book(os.path.join(d, "sub", "a.xlsx"), [("Resumen", '<row r="1"><c r="A1"><v>7</v></c></row>'),
                                            ("Base", f'<row r="1">{heads}</row><row r="2">{row2}</row>'
                                                     f'<row r="4">{row4}</row>')], ["GDO", "SURA"])
    out_cells = ('<row r="1"><c r="A1" t="inlineStr"><is><t>CONTRATO</t></is></c>'
                 '<c r="B1" t="inlineStr"><is><t>Tipo de contacto</t></is></c></row>'
                 '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="A2" t="inlineStr"><is><t>9</t></is></c></row>')
    _book(os.path.join(d, "b.xlsx"), [("OUT", out_cells)], ["LLAMADA"])
    return d


def test_scan_keeps_cells_types_and_row_numbers(spark, folder):
    scanned = workbooks.scan_workbooks(spark, folder)
    rows = {(r.source_file, r.sheet_name, r.source_row): r for r in scanned.collect()}
    assert set(rows) == {("sub/a.xlsx", "Resumen", 1), ("sub/a.xlsx", "Base", 1), ("sub/a.xlsx", "Base", 2),
                         ("sub/a.xlsx", "Base", 4), ("b.xlsx", "OUT", 1), ("b.xlsx", "OUT", 2)}
    main = {r.source_row: r for r in workbooks.main_feed_rows(scanned).collect()}
    assert set(main) == {2, 4}
    assert (main[2].distributor, main[2].contract, main[2].executed_raw) == ("GDO", " C-1 ", "46035.75")
    assert main[2].executed_is_number and not main[2].base_is_number
    assert main[4].insurer == "SURA" and main[4].distributor is None
    assert workbooks.main_feed_rows(scanned).columns == list(S.SHEET_ROWS.fieldNames())


def test_headers_and_named_sheets(spark, folder):
    scanned = workbooks.scan_workbooks(spark, folder)
    heads = {(r.source_file, r.sheet_name, r.position): r.header for r in workbooks.header_rows(scanned).collect()}
    assert heads[("sub/a.xlsx", "Base", 3)] == "MEDIO DE RECEPCION"
    named = workbooks.named_rows(scanned, "OUT", ("contrato", "tipo_de_contacto", "estado")).collect()
    assert [(r.contrato, r.tipo_de_contacto, r.estado) for r in named] == [("9", "LLAMADA", None)]


def test_missing_required_sheet_fails(spark, folder):
    with pytest.raises(Exception, match="no sheet named"):
        workbooks.scan_workbooks(spark, folder, {"Base": ()}).collect()


def _cells(values: list[str | None]) -> str:
    """A sheet row whose cells and row carry no references."""
    return "<row>" + "".join("<c/>" if v is None else f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in values) + "</row>"


def test_blank_and_repeated_headers_without_references(spark, tmp_path):
    sheet = _cells(["CONTRATO", None, " ", "Estado", "CONTRATO"]) + _cells(["1", "x", "y", "RETENIDO", "2"])
    _book(str(tmp_path / "c.xlsx"), [("OUT", sheet)], [])
    scanned = workbooks.scan_workbooks(spark, str(tmp_path))
    named = workbooks.named_rows(scanned, "OUT", ("contrato", "estado")).collect()
    assert [(r.source_row, r.contrato, r.estado) for r in named] == [(2, "1", "RETENIDO")]


def test_a_folder_of_workbooks_becomes_the_table(spark, tmp_path):
    table = loads.new_table(spark, "test-facts")
    folder = tmp_path / "delivered"
    folder.mkdir()
    _book(str(folder / "a.xlsx"), [("Base", _cells(["DISTRIBUIDORA"]) + _cells(["GDO"]) + _cells([None]) + _cells(["CEO"]))], [])
    assert {r.distributor_key for r in loads.load_workbooks(spark, str(folder), table).collect()} == {"GDO", "CEO"}
    _book(str(folder / "b.xlsx"), [("Hoja1", _cells(["DISTRIBUIDORA"]))], [])
    with pytest.raises(Exception, match="no sheet named"):
        loads.load_workbooks(spark, str(folder), table)
    assert table.read().count() == 2


def test_corrections_need_both_sheets_and_all_headers(spark, tmp_path):
    table, backup = loads.new_table(spark, "test-facts"), loads.new_table(spark, "test-backup", one_part())
    replace_table(table, facts(spark, [dict(distributor_key="GDO", contract="old"), dict(distributor_key="CEO", contract="keep")]))

    def correct(name: str, sheets: dict[str, list[str]]):
        folder = tmp_path / name
        folder.mkdir()
        _book(str(folder / "c.xlsx"), [(sheet, _cells(heads) + _cells([f"{h} 1" for h in heads])) for sheet, heads in sheets.items()], [])
        return loads.correct_from_workbooks(spark, str(folder), table, backup)

    inbound, outbound = ([c.upper().replace("_", " ") for c in cells] for cells in (S.INBOUND_CELLS, S.OUTBOUND_CELLS))
    with pytest.raises(Exception, match="no sheet named 'OUT'"):
        correct("sheet", {"GESTIÓN INBOUND": inbound})
    with pytest.raises(Exception, match="lacks the columns .*motivo"):
        correct("header", {"GESTIÓN INBOUND": inbound, "OUT": [h for h in outbound if h != "MOTIVO"]})
    assert sorted(r.contract for r in table.read().collect()) == ["keep", "old"] and not backup.is_published()
    rows = correct("whole", {"OUT": outbound[::-1], "GESTIÓN INBOUND": inbound[:-1]}).collect()  # the last column is not needed
    assert sorted((r.contract, r.desk_key, r.reason) for r in rows if r.distributor_key == "GDO") == [
        ("CONTRATO 1", "INBOUND", "CATEGORIA DETALLE 1"), ("CONTRATO 1", "OUTBOUND", "MOTIVO 1")]
    assert [r.contract for r in backup.read().collect()] == ["old"] and len(rows) == 3
