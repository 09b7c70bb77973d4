"""SQL fragments shared by the checking SQL of the reports (DuckDB dialect).

The checking SQL states, independently of the DataFrame code, what each
report returns; tests run it in DuckDB over the same Parquet tables and
compare. These fragments spell out the business rules once.
"""

from __future__ import annotations

MONTHS = ("['ENERO','FEBRERO','MARZO','ABRIL','MAYO','JUNIO','JULIO','AGOSTO',"
          "'SEPTIEMBRE','OCTUBRE','NOVIEMBRE','DICIEMBRE']")
SHORTS = "['Ene','Feb','Mar','Abr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dic']"
EFFECTIVE_MONTH = f"coalesce(month_key, {MONTHS}[month(executed_on)], 'SIN MES')"
RETAINED = "coalesce(status_key IN ('RETENIDO','CANCELADO + VENTA','CANCELADA + VENTA'), false)"
ELIGIBLE = ("coalesce(status_key IN ('RETENIDO','CANCELADO + VENTA','CANCELADA + VENTA',"
            "'CANCELADO','CANCELADO + REINTEGRO'), false)")
OVERRIDDEN = "coalesce(insurer_key IN ('GNP','PROEXEQUIAL','IKE'), false)"
INBOUND = "coalesce(desk_key = 'INBOUND', false)"
OUTBOUND = "coalesce(desk_key = 'OUTBOUND', false)"
FAMILY = """CASE
  WHEN upper(insurer_key) LIKE '%ALFA%' THEN 'ALFA'
  WHEN upper(insurer_key) LIKE '%HDI%' OR upper(insurer_key) LIKE '%LIBERTY%' THEN 'HDI'
  WHEN upper(insurer_key) LIKE '%SURA%' THEN 'SURA'
  WHEN upper(insurer_key) LIKE '%GNP%' THEN 'GNP'
  WHEN upper(insurer_key) LIKE '%PROEXEQUIAL%' OR upper(insurer_key) LIKE '%RECORDAR%'
       OR upper(insurer_key) LIKE '%CAPILLA%' THEN 'PROEXEQUIAL'
  WHEN upper(insurer_key) LIKE '%IKE%' THEN 'IKE'
  WHEN insurer_key IS NULL OR upper(insurer_key) IN ('','N/A','NA','NO APLICA','NO APTO') THEN 'SIN DATO'
  ELSE 'OTRAS' END"""
# Unicode whitespace as an RE2 class, for trimming hand-typed cells.
WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}\x{FEFF}]"


def month_no(expr: str) -> str:
    return f"CAST(coalesce(list_position({MONTHS}, {expr}), 99) AS INTEGER)"


def rate(retained: str, eligible: str) -> str:
    return (f"CASE WHEN ({eligible}) > 0 THEN floor(CAST({retained} AS DOUBLE) / ({eligible}) * 1000.0 + 0.5) / 10.0 "
            f"ELSE 0.0 END")


def pct(part: str, whole: str) -> str:
    return f"CASE WHEN ({whole}) = 0 THEN 0.0 ELSE CAST({part} AS DOUBLE) / ({whole}) * 100.0 END"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def clean(expr: str) -> str:
    return f"nullif({strip(expr)}, '')"


def blank(expr: str) -> str:
    return f"coalesce({strip(expr)} = '', true)"


def key(expr: str) -> str:
    return f"nullif(regexp_replace(upper({strip(expr)}), '{WS}+', ' ', 'g'), '')"


def kpi_counts(eligible: str = "elig") -> str:
    """The twelve KPI counts over a CTE with columns ret, inb, outb and the given eligibility."""
    e = eligible
    return ",\n  ".join([
        "CAST(count(*) AS BIGINT) AS total",
        "CAST(count_if(inb) AS BIGINT) AS inbound",
        "CAST(count_if(outb) AS BIGINT) AS outbound",
        "CAST(count_if(ret) AS BIGINT) AS retained",
        f"CAST(count_if({e}) AS BIGINT) AS eligible",
        f"CAST(count_if(NOT {e}) AS BIGINT) AS ineligible",
        "CAST(count_if(inb AND ret) AS BIGINT) AS inbound_retained",
        f"CAST(count_if(inb AND {e}) AS BIGINT) AS inbound_eligible",
        f"CAST(count_if(inb AND NOT {e}) AS BIGINT) AS inbound_ineligible",
        "CAST(count_if(outb AND ret) AS BIGINT) AS outbound_retained",
        f"CAST(count_if(outb AND {e}) AS BIGINT) AS outbound_eligible",
        f"CAST(count_if(outb AND NOT {e}) AS BIGINT) AS outbound_ineligible",
    ])


COUNT_LIST = ("total, inbound, outbound, retained, eligible, ineligible, inbound_retained, inbound_eligible, "
              "inbound_ineligible, outbound_retained, outbound_eligible, outbound_ineligible")

# Fact rows with their effective month and outcome flags.
FACTS_CTE = f"""facts AS (
  SELECT *, {EFFECTIVE_MONTH} AS eff_month, {RETAINED} AS ret, {ELIGIBLE} AS elig,
         {INBOUND} AS inb, {OUTBOUND} AS outb
  FROM call_facts)"""


def date_of(y: str, m: str, d: str) -> str:
    return f"TRY_CAST(lpad({y}, 4, '0') || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE)"


def repair(raw: str, flag: str) -> str:
    """The main feed's date repair cascade for one cell."""
    s = strip(raw)
    num = f"TRY_CAST({s} AS DOUBLE)"
    c = r"'^(\d{1,2})/(\d{2})(\d{4})$'"
    p = r"'^(\d{1,2})[/-](\d{1,2})[/-](\d{2,4})$'"
    i = r"'^(\d{4})-(\d{2})-(\d{2})'"
    a, b, y = (f"regexp_extract({s}, {p}, {k})" for k in (1, 2, 3))
    year = f"CASE length({y}) WHEN 2 THEN '20' || {y} WHEN 3 THEN '2026' ELSE {y} END"
    swap = f"(TRY_CAST({b} AS INTEGER) > 12 AND TRY_CAST({a} AS INTEGER) <= 12)"
    return f"""(CASE
  WHEN {blank(raw)} THEN NULL
  WHEN coalesce({flag}, false) AND {num} > 20000 AND {num} < 60000
    THEN CAST(DATE '1899-12-30' + CAST(floor({num}) AS INTEGER) AS DATE)
  WHEN regexp_matches({s}, {c}) THEN {date_of(f"regexp_extract({s}, {c}, 3)", f"regexp_extract({s}, {c}, 2)", f"regexp_extract({s}, {c}, 1)")}
  WHEN regexp_matches({s}, {p}) THEN {date_of(year, f"CASE WHEN {swap} THEN {a} ELSE {b} END", f"CASE WHEN {swap} THEN {b} ELSE {a} END")}
  WHEN regexp_matches({s}, {i}) THEN {date_of(f"regexp_extract({s}, {i}, 1)", f"regexp_extract({s}, {i}, 2)", f"regexp_extract({s}, {i}, 3)")}
  ELSE NULL END)"""


def coerce(raw: str) -> str:
    """Correction-sheet date: ISO date with an optional time of day, else NULL."""
    s = strip(raw)
    pat = r"'^(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$'"
    return f"(CASE WHEN regexp_matches({s}, {pat}) THEN TRY_CAST(regexp_extract({s}, {pat}, 1) AS DATE) END)"


def year_cell(raw: str) -> str:
    s = strip(raw)
    num = f"(CASE WHEN regexp_matches({s}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$') THEN TRY_CAST({s} AS DOUBLE) END)"
    return f"(CASE WHEN {num} >= 1900 AND {num} < 2036 THEN CAST(floor({num}) AS INTEGER) END)"


MAIN_CELLS = ("distributor", "insurer", "intake_medium", "contract", "locality", "agent", "channel", "product",
              "contact_type", "status", "sub_type", "reason", "executed_raw", "base_raw", "sold_on_raw", "seller",
              "month_label", "desk", "year_raw", "classification")
ALL_BLANK = " AND ".join(blank(c) for c in MAIN_CELLS)
