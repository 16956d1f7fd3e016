"""Business rules of the warehouse, defined as constants that are passed to operators as arguments."""

from __future__ import annotations

from datetime import date

from acequia.functions.ranges import RangeRule

# Default run date for jobs: the date on which the published snapshot was taken.
SNAPSHOT_DATE = date(2024, 2, 15)
MIN_SAMPLE_DATE = date(2000, 1, 1)

# Default values for a blank name or location, an unrecognized status, and a missing service.
UNKNOWN = "DESCONOCIDO"
OTHER_STATUS = "OTRO"
DEFAULT_SERVICE = "acueducto"

# The country's bounding box, in degrees.
BOUNDING_BOX = {"latitud": (-5.0, 15.0), "longitud": (-82.0, -66.0)}

# Canonical names mapped to their LIKE patterns. The first match wins.
SERVICE_PATTERNS = {
    "ACUEDUCTO": ["%ACUED%"],
    "ALCANTARILLADO": ["%ALCANT%"],
    "ASEO": ["%ASEO%"],
}
STATUS_PATTERNS = {
    "OPERATIVA": ["OPERATIVA", "EN OPERACION", "EN OPERACIÓN", "ACTIVA"],
    "SUSPENDIDA": ["SUSPEN%"],
}

# Provider count metrics, each mapped to a column and the substring that column must contain.
PROVIDER_COUNTERS = {
    "acueducto_total": ("servicio", "ACUED"),
    "alcantarillado_total": ("servicio", "ALCANT"),
    "aseo_total": ("servicio", "ASEO"),
    "operativos_total": ("estado", "OPER"),
    "suspendidos_total": ("estado", "SUSP"),
}

# Physically plausible ranges for readings. These are not drinking water safety limits.
PH = RangeRule(("PH",), 0, 14)
CHLORINE_RANGE = RangeRule(("CLORO%",), 0, 5)
NON_NEGATIVE_RANGE = RangeRule(
    ("TURBIDEZ", "CONDUCTIVIDAD", "DUREZA", "ALCALINIDAD"), 0
)
PLAUSIBLE_RANGES = {
    "ph": PH,
    "cloro": CHLORINE_RANGE,
    "non_negative": NON_NEGATIVE_RANGE,
}

# The scorecard matches by substring, so it also covers parameters that are not range-checked during cleaning.
SCORECARD_RANGES = {
    "estado_ph": RangeRule(("%PH%",), 0, 14),
    "estado_cloro": RangeRule(("%CLORO%",), 0, 5),
}

# Validation patterns for contact fields, and the punctuation allowed in phone numbers.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_PATTERN = r"\+?[0-9]{7,15}"
PHONE_PUNCTUATION = " -()"

# Columns excluded from categorical profiling, matched by substring and by exact name.
CHART_EXCLUDED_SUBSTRINGS = (
    "departamento",
    "municipio",
    "direccion",
    "email",
    "telefono",
)
CHART_EXCLUDED_COLUMNS = ("servicio", "tipo_inscripcion", "representante_legal")

# Normalized names of Colombia's departments and capital district: the default catalog for a refresh.
DEPARTMENTS = (
    "AMAZONAS",
    "ANTIOQUIA",
    "ARAUCA",
    "ATLANTICO",
    "BOLIVAR",
    "BOYACA",
    "CALDAS",
    "CAQUETA",
    "CASANARE",
    "CAUCA",
    "CESAR",
    "CHOCO",
    "CORDOBA",
    "CUNDINAMARCA",
    "GUAINIA",
    "GUAJIRA",
    "GUAVIARE",
    "HUILA",
    "MAGDALENA",
    "META",
    "NARINO",
    "NORTE DE SANTANDER",
    "PUTUMAYO",
    "QUINDIO",
    "RISARALDA",
    "SAN ANDRES Y PROVIDENCIA",
    "SANTANDER",
    "SUCRE",
    "TOLIMA",
    "VALLE DEL CAUCA",
    "VAUPES",
    "VICHADA",
    "BOGOTA D.C.",
)
