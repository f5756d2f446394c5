"""Business constants and thresholds, all overridable.

Defaults are the business rules' standard values; each job takes them from
a :class:`Params` instance so a caller can rerun a report with other limits.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Header names of the monthly leg files, in file order. The k-th field of a
# data line belongs to the k-th name.
LEG_HEADER = (
    "Carrier ICAO",
    "Flight Number",
    "Authorization Code (DI)",
    "Line Type Code",
    "Origin Aerodrome ICAO",
    "Destination Aerodrome ICAO",
    "Scheduled Departure",
    "Actual Departure",
    "Scheduled Arrival",
    "Actual Arrival",
    "Flight Status",
    "Justification Code",
)

# Column names the raw leg table gives those twelve fields, same order.
LEG_FIELDS = (
    "carrier_icao",
    "flight_number",
    "di_code",
    "line_type",
    "origin_icao",
    "dest_icao",
    "sched_departure_text",
    "actual_departure_text",
    "sched_arrival_text",
    "actual_arrival_text",
    "flight_status",
    "justification_code",
)

# Header of the public aerodrome registry, in file order.
AERODROME_HEADER = (
    "OACI Code", "CIAD", "Name", "City", "State", "Served City", "Served State",
    "LATGEOPOINT", "LONGEOPOINT", "Latitude", "Longitude", "Altitude",
    "Day Operation", "Night Operation", "Status", "Registration Valid Until",
)

# Header of both carrier registries, in file order.
CARRIER_HEADER = (
    "ICAO", "IATA", "Legal Name", "Trade Name", "Service", "Tax Id", "Street",
    "City", "State", "Country", "Phone", "Email", "Active",
)

AERODROME_FILE = "aerodromes_public.csv"
CARRIER_FILES = {"carriers_national.csv": "national", "carriers_foreign.csv": "foreign"}

# Flight status values of the source.
FLOWN = "REALIZADO"
CANCELLED = "CANCELADO"

# Text written into the content hash when a time is missing.
NO_PLANNED_TIME = "SEM_PREVISTO"
NO_ACTUAL_TIME = "SEM_REAL"

# Source clock: one fixed offset, UTC-3, no daylight saving.
SOURCE_UTC_OFFSET = -3

# UTC offset of airports: codes that override the state rule, then states
# whose clock differs from UTC-3. Any other known state is UTC-3.
OFFSET_BY_CODE = {"SBFN": -2, "SBTT": -5, "SWEI": -5}
OFFSET_BY_STATE = {
    "Acre": -5,
    "Amazonas": -4,
    "Rondônia": -4,
    "Roraima": -4,
    "Mato Grosso": -4,
    "Mato Grosso do Sul": -4,
}

# Second letter after S in ICAO codes of the national airspace.
DOMESTIC_ICAO_PREFIX = r"^S[BDIJNSW]"

# Night-operation text meaning "no night operation".
NO_NIGHT_OPERATION = "Sem Operação"

# Fallback names for codes missing from the registries.
AIRPORT_FALLBACK = "AIRPORT NOT IN REGISTRY"
CARRIER_FALLBACK = "CARRIER NOT IN REGISTRY"

# Weekday names by dayofweek number (1 = Sunday), locale-free.
WEEKDAY_NAMES = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")

# Guard of assistant-generated SQL: words that make a statement unsafe.
FORBIDDEN_SQL_WORDS = (
    "DROP", "DELETE", "INSERT", "UPDATE", "ALTER", "TRUNCATE", "CREATE", "MERGE",
    "GRANT", "REVOKE", "COPY", "VACUUM", "OPTIMIZE", "CALL", "USE",
)

# Business rules recognised in generated SQL by the column names they use.
SQL_RULE_PATTERNS = (
    ("R1", r"\b(entra_em_cancelamento|entra_em_pontualidade)\b"),
    ("R2", r"\bcancelamento_operacional\b"),
    ("RAW", r"\bvoo_cancelado\b"),
    ("R3", r"\bhora_local_origem\b"),
    ("R4", r"\bsuspeita_erro_horario\b"),
    ("R5", r"\bdia_atipico\b"),
    ("R6", r"\bpercentile"),
)

REDACTED = "[oculto]"


@dataclass(frozen=True)
class Params:
    """Thresholds of the rules and reports, with their standard values."""

    punctuality_limit_min: int = 15
    ghost_min_occurrences: int = 30
    ghost_min_share: float = 0.98
    speed_lo_kmh: float = 200.0
    speed_hi_kmh: float = 950.0
    atypical_min_legs: int = 500
    atypical_factor: float = 3.0
    route_month_min_legs: int = 20
    earth_radius_km: float = 6371.0
    distance_bands: tuple = ((400.0, "short"), (1000.0, "medium"), (2000.0, "long"))
    distance_band_last: str = "very_long"
    delay_bands: tuple = ((15, "on_time"), (30, "light"), (60, "moderate"), (120, "severe"))
    delay_band_last: str = "critical"
    index_weights: tuple = (0.40, 0.30, 0.30)
    index_p90_cap_min: float = 120.0
    sql_row_limit: int = 500
    question_max_len: int = 500
    secret_min_len: int = 8
    # Largest number of rows a side of a join may have to be broadcast.
    broadcast_max_rows: int = 2_000_000

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)


DEFAULT = Params()
