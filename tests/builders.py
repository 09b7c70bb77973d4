"""Small hand-built frames for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from retentio import schema as S

LOADED = dt.datetime(2026, 3, 1, 12, 0, 0)


def facts(spark, rows: list[dict]):
    """A call_facts frame; unspecified columns are NULL, ids and lineage are filled in."""
    out = []
    for i, r in enumerate(rows, start=1):
        full = {f.name: None for f in S.CALL_FACTS.fields}
        full.update(call_id=i, source_file="made-up.xlsx", source_row=i + 1, loaded_at=LOADED)
        full.update(r)
        out.append(tuple(full[f.name] for f in S.CALL_FACTS.fields))
    return spark.createDataFrame(out, S.CALL_FACTS)


def sheet_rows(spark, rows: list[dict], source_file: str = "made-up.xlsx"):
    """A base_sheet_rows frame; unspecified cells are NULL and numeric flags false."""
    out = []
    for i, r in enumerate(rows, start=2):
        full = {f.name: None for f in S.SHEET_ROWS.fields}
        full.update(source_file=source_file, source_row=i, executed_is_number=False, base_is_number=False,
                    sold_is_number=False)
        full.update(r)
        out.append(tuple(full[f.name] for f in S.SHEET_ROWS.fields))
    return spark.createDataFrame(out, S.SHEET_ROWS)


def d(s: str | None):
    return None if s is None else dt.date.fromisoformat(s)


# The twelve-call golden table: (distributor, insurer, desk, status, month, executed_on, product, reason).
GOLDEN = [
    ("GDO", "ALFA", "INBOUND", "RETENIDO", "ENERO", "2026-01-05", "Vida", "Precio"),
    ("GDO", "LIBERTY SEGUROS", "OUTBOUND", "CANCELADO", "ENERO", "2026-01-20", "Vida", "Precio"),
    ("GDO", "SURA", "INBOUND", "CANCELADO + VENTA", "FEBRERO", "2026-02-02", "vida", "Mudanza"),
    ("CEO", "GNP", "INBOUND", "RETENIDO", "ENERO", "2026-01-09", "Hogar", "Precio"),
    ("CEO", "IKE", "OUTBOUND", "RETENIDO", "ENERO", None, "Hogar", None),
    ("CEO", None, "INBOUND", "CANCELADO", "ENERO", "2026-01-30", "Vida", "Mudanza"),
    ("CEO", "GNP SEGUROS", "OUTBOUND", "CANCELADO + REINTEGRO", "FEBRERO", "2026-02-11", "Exequial", "Servicio"),
    ("SURTIGAS", "RECORDAR", "INBOUND", "CANCELADA + VENTA", None, "2026-02-14", "Exequial", "Precio"),
    ("SURTIGAS", "NO APLICA", "OUTBOUND", "NO CONTACTO", "FEBRERO", "2026-02-15", None, None),
    ("CARIBE", "HDI", None, "RETENIDO", "ENERO", "2025-01-12", "Vida", "Servicio"),
    ("EFIGAS", "ACME", "OUTBOUND", None, None, None, "Hogar", "Precio"),
    ("CARIBE", "ALFA", "INBOUND", "RETENIDA", "MARZO", "2026-03-03", "Vida", "Mudanza"),
]


def golden_facts(spark):
    rows = []
    for dist, ins, desk, status, month, executed, product, reason in GOLDEN:
        rows.append(dict(distributor=dist, distributor_key=dist, insurer=ins, insurer_key=ins, desk=desk,
                         desk_key=desk, status=status, status_key=status, month_label=month, month_key=month,
                         executed_on=d(executed), product=product, reason=reason))
    return facts(spark, rows)
