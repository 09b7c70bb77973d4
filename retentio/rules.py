"""Business rules of retention reporting, kept as data.

Every operator reads its vocabularies from a :class:`Rules` instance, so a
team can change a status list or the distributor roster without touching
operator code. ``DEFAULT_RULES`` holds the values the reports use today.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Upper-case Spanish month names, January to December (calendar ordinal = index + 1).
MONTH_NAMES = (
    "ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO",
    "JULIO", "AGOSTO", "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE",
)

# Short labels shown on trend charts, in the same order as MONTH_NAMES.
MONTH_SHORT = ("Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic")

# The twenty main-feed headers, columns A to T, as the spreadsheet template spells them.
EXPECTED_HEADERS = (
    "DISTRIBUIDORA", "ASEGURADORA", "MEDIO DE RECEPCION", "CONTRATO", "LOCALIDAD",
    "OPERADOR", "CANAL", "PRODUCTO", "TIPO DE CONTACTO", "ESTADO", "SUBTIPIFICACION",
    "MOTIVO", "FECHA DE EJECUCION", "BASE", "fecha de venta", "asesor de venta",
    "Mes", "Cabina", "AÑO", "CLASIFICACION",
)

# Insurer families: ordered (family, substrings) rules, first match wins.
INSURER_FAMILY_RULES = (
    ("ALFA", ("ALFA",)),
    ("HDI", ("HDI", "LIBERTY")),
    ("SURA", ("SURA",)),
    ("GNP", ("GNP",)),
    ("PROEXEQUIAL", ("PROEXEQUIAL", "RECORDAR", "CAPILLA")),
    ("IKE", ("IKE",)),
)
# Insurer values that mean "no data" rather than an insurer.
INSURER_NO_DATA = ("", "N/A", "NA", "NO APLICA", "NO APTO")

# Outcome spellings of the correction sheets and the canonical status they mean.
STATUS_ALIASES = (
    ("RETENIDA", "RETENIDO"),
    ("RETENIDO", "RETENIDO"),
    ("CANCELADA", "CANCELADO"),
    ("CANCELADO", "CANCELADO"),
    ("CANCELADA+VENTA", "CANCELADO + VENTA"),
    ("CANCELADO+VENTA", "CANCELADO + VENTA"),
    ("CANCELADO + VENTA", "CANCELADO + VENTA"),
    ("CANCELADA+REINTEGRO", "CANCELADO + REINTEGRO"),
    ("CANCELADO+REINTEGRO", "CANCELADO + REINTEGRO"),
    ("CANCELADO + REINTEGRO", "CANCELADO + REINTEGRO"),
    ("NO HUBO CONTACTO", "NO CONTACTO"),
    ("NO CONTACTO", "NO CONTACTO"),
)


@dataclass(frozen=True)
class Rules:
    """Vocabularies and bounds that define the retention metrics."""

    retained_statuses: tuple[str, ...] = ("RETENIDO", "CANCELADO + VENTA", "CANCELADA + VENTA")
    # Eligible ("apto") statuses: the retained ones plus plain cancellations.
    eligible_statuses: tuple[str, ...] = (
        "RETENIDO", "CANCELADO + VENTA", "CANCELADA + VENTA", "CANCELADO", "CANCELADO + REINTEGRO",
    )
    plain_retained_status: str = "RETENIDO"
    cancel_sale_statuses: tuple[str, ...] = ("CANCELADO + VENTA", "CANCELADA + VENTA")
    # Under a report filtered to exactly this distributor, these insurers are not eligible.
    override_distributor: str = "CEO"
    override_insurers: tuple[str, ...] = ("GNP", "PROEXEQUIAL", "IKE")
    roster: tuple[str, ...] = ("GDO", "SURTIGAS", "CEO", "CARIBE", "EFIGAS")
    inbound: str = "INBOUND"
    outbound: str = "OUTBOUND"
    month_names: tuple[str, ...] = MONTH_NAMES
    month_short: tuple[str, ...] = MONTH_SHORT
    no_month: str = "SIN MES"
    no_month_short: str = "Sin mes"
    other_month_no: int = 99
    total_month_no: int = 100
    no_data: str = "SIN DATO"
    classification_values: tuple[str, ...] = ("APTO", "NO APTO")
    insurer_family_rules: tuple[tuple[str, tuple[str, ...]], ...] = INSURER_FAMILY_RULES
    insurer_no_data: tuple[str, ...] = INSURER_NO_DATA
    other_family: str = "OTRAS"
    # Insurer keys hidden from the insurer dropdown.
    insurer_facet_hidden: tuple[str, ...] = ("NO APLICA", "NO APTO")
    status_aliases: tuple[tuple[str, str], ...] = STATUS_ALIASES
    expected_headers: tuple[str, ...] = EXPECTED_HEADERS
    placeholder_contract: str = "0"
    main_sheet: str = "Base"
    inbound_sheet: str = "GESTIÓN INBOUND"
    outbound_sheet: str = "OUT"
    replacement_distributor: str = "GDO"
    replacement_year: int = 2026
    # Years accepted from the typed year cell, and years a date may plausibly carry.
    accepted_years: tuple[int, int] = (1900, 2035)
    plausible_years: tuple[int, int] = (1990, 2030)
    # A three-digit year such as 206 is read as this year when repairing dates.
    repair_year: int = 2026
    # Numeric spreadsheet cells strictly inside this range are day serials.
    serial_bounds: tuple[int, int] = (20000, 60000)
    serial_epoch: str = "1899-12-30"
    default_date_range: tuple[str, str] = ("2026-01-01", "2026-12-31")
    families: tuple[str, ...] = field(
        default=("ALFA", "HDI", "SURA", "GNP", "PROEXEQUIAL", "IKE", "OTRAS", "SIN DATO")
    )


DEFAULT_RULES = Rules()
