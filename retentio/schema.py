"""Declared schemas of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType(), T.TimestampType()

# The twenty main-feed cells, columns A to T, in sheet order.
MAIN_FEED_CELLS = (
    "distributor", "insurer", "intake_medium", "contract", "locality", "agent", "channel",
    "product", "contact_type", "status", "sub_type", "reason", "executed_raw", "base_raw",
    "sold_on_raw", "seller", "month_label", "desk", "year_raw", "classification",
)
MAIN_FEED_FLAGS = ("executed_is_number", "base_is_number", "sold_is_number")

SHEET_ROWS = T.StructType(
    [T.StructField("source_file", S, False), T.StructField("source_row", L, False)]
    + [T.StructField(c, S) for c in MAIN_FEED_CELLS]
    + [T.StructField(c, B, False) for c in MAIN_FEED_FLAGS]
)

# Keys derived from cells: trimmed, upper-cased, whitespace collapsed.
KEY_SOURCES = (
    ("distributor_key", "distributor"),
    ("insurer_key", "insurer"),
    ("channel_key", "channel"),
    ("desk_key", "desk"),
    ("status_key", "status"),
    ("month_key", "month_label"),
    ("classification_key", "classification"),
)
KEY_COLUMNS = tuple(k for k, _ in KEY_SOURCES)

# Fact columns in stored order, without the call id.
FACT_BODY = (
    ("source_file", S), ("source_row", L),
    ("distributor", S), ("insurer", S), ("intake_medium", S), ("contract", S), ("locality", S),
    ("agent", S), ("channel", S), ("product", S), ("contact_type", S), ("status", S),
    ("sub_type", S), ("reason", S), ("executed_on", D), ("base_raw", S), ("sold_on", D),
    ("sold_on_raw", S), ("seller", S), ("month_label", S), ("desk", S), ("report_year", I),
    ("classification", S),
) + tuple((k, S) for k in KEY_COLUMNS)

FACT_COLUMNS = ("call_id",) + tuple(n for n, _ in FACT_BODY) + ("loaded_at",)
CONFORMED_COLUMNS = tuple(n for n, _ in FACT_BODY) + ("loaded_at",)
MAPPED_COLUMNS = tuple(n for n, _ in FACT_BODY)

CALL_FACTS = T.StructType(
    [T.StructField("call_id", L, False)]
    + [T.StructField(n, t, n not in ("source_file", "source_row")) for n, t in FACT_BODY]
    + [T.StructField("loaded_at", TS, False)]
)

# Columns that make two fact rows the same call, whatever their lineage.
CONTENT_COLUMNS = tuple(
    n for n in FACT_COLUMNS if n not in ("call_id", "source_file", "source_row", "loaded_at")
)

INBOUND_CELLS = (
    "contrato", "entidad_facturacion", "canal", "localidad", "nombre_asesor_retencion", "producto_1",
    "tipo_contacto", "resultado_final", "subtipificacion", "categoria_detalle", "fecha_de_llamada",
    "fecha_venta", "nombre_asesor_venta", "mes", "observacion",
)
OUTBOUND_CELLS = (
    "contrato", "aseguradora", "medio_recepcion", "localidad_solicitud", "operador", "canal", "producto",
    "tipo_de_contacto", "estado", "subcategoria", "motivo", "fecha_ejecucion", "fecha_de_venta",
    "nombre_del_asesor_de_venta", "mes", "resultado_de_retencion",
)


def _sheet(cells):
    return T.StructType(
        [T.StructField("source_file", S, False), T.StructField("source_row", L, False)]
        + [T.StructField(c, S) for c in cells]
    )


INBOUND_ROWS = _sheet(INBOUND_CELLS)
OUTBOUND_ROWS = _sheet(OUTBOUND_CELLS)

SHEET_HEADERS = T.StructType([
    T.StructField("source_file", S, False),
    T.StructField("sheet_name", S, False),
    T.StructField("position", I, False),
    T.StructField("header", S),
])

REPORT_REQUESTS = T.StructType(
    [T.StructField("request_id", L, False), T.StructField("from_date", D), T.StructField("to_date", D)]
    + [T.StructField(c, T.ArrayType(S)) for c in (
        "months", "distributors", "insurers", "channels", "desks", "statuses", "classifications")]
    + [T.StructField("search", S)])

AUDIT_ISSUE = T.StructType([
    T.StructField("source_file", S), T.StructField("source_row", L), T.StructField("column", S),
    T.StructField("distributor", S), T.StructField("contract", S), T.StructField("month_label", S),
    T.StructField("issue", S), T.StructField("bad_year", I), T.StructField("value", S),
    T.StructField("suggestion", S), T.StructField("note", S),
])
AUDIT_COLUMNS = tuple(f.name for f in AUDIT_ISSUE.fields)

TABLES = {
    "call_facts": CALL_FACTS,
    "base_sheet_rows": SHEET_ROWS,
    "inbound_sheet_rows": INBOUND_ROWS,
    "outbound_sheet_rows": OUTBOUND_ROWS,
    "sheet_headers": SHEET_HEADERS,
    "report_requests": REPORT_REQUESTS,
}
