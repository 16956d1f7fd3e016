"""Column lists, keys and declared schemas of the staged and published tables."""

from __future__ import annotations

from collections.abc import Sequence

GEO_COLUMNS = ["departamento", "municipio"]
CONTACT_COLUMNS = ["direccion", "telefono", "email"]

# Columns staged from each source, all as strings.
API_COLUMNS = [
    "nombre",
    "departamento_prestacion",
    "municipio_prestacion",
    "departamento_domicilio",
    "municipio_domicilio",
    "servicio",
    "estado",
    "clasificacion",
]
REGISTRY_COLUMNS = ["nit", *API_COLUMNS, *CONTACT_COLUMNS]
SAMPLE_COLUMNS = [
    *GEO_COLUMNS,
    "fecha",
    "propiedad_observada",
    "resultado",
    "unidad_del_resultado",
    "nombre_del_punto_de_monitoreo",
    "latitud",
    "longitud",
]

# Columns and keys of the clean layer.
PROVIDER_COLUMNS = [
    "provider_id",
    "nombre",
    *GEO_COLUMNS,
    "servicio",
    "estado",
    "clasificacion",
]
PROVIDER_KEY = ["provider_id", "servicio", *GEO_COLUMNS]
DAILY_KEY = [*GEO_COLUMNS, "fecha_muestra", "parametro"]
SAMPLE_KEY = [*DAILY_KEY, "nombre_punto"]

# Columns and keys of the fact model.
PROVIDER_ATTRIBUTES = [
    "nombre",
    "tipo",
    "clasificacion",
    *GEO_COLUMNS,
    *CONTACT_COLUMNS,
]
SERVICE_FACT_KEY = ["provider_id", "servicio", "fecha"]
QUALITY_FACT_KEY = [*GEO_COLUMNS, "parametro", "fecha"]


def build_string_ddl(columns: Sequence[str]) -> str:
    """Build a DDL schema that declares the given columns as strings."""
    return ", ".join(f"`{name}` string" for name in columns)


# Explicit schemas for streaming reads, which cannot infer one, and for creating empty tables.
TABLE_SCHEMAS = {
    "registry_files": "file_id bigint, file_name string, content binary",
    "stg_new": f"seq bigint, {build_string_ddl([*SAMPLE_COLUMNS, 'elevacion', 'tipo_fuente'])}",
    "dim_prestador_stage": f"provider_id string, {build_string_ddl(PROVIDER_ATTRIBUTES)}, load_date date",
    "fact_servicio_stage": "provider_id string, servicio string, estado string, fecha date, load_date date",
    "fact_calidad_stage": (
        f"{build_string_ddl(GEO_COLUMNS)}, parametro string, valor double, fecha date, unidad string, load_date date"
    ),
}
