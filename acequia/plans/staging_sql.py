"""DuckDB SQL equivalents of the staging jobs that can be expressed in SQL."""

STAGED_REGISTRY = "SELECT * FROM stg_old"

_SHARED_COLUMNS = "seq, nombre, departamento_prestacion, municipio_prestacion, servicio, estado, clasificacion"

WIDENED_REGISTRATIONS = f"""
SELECT 'api' AS source, {_SHARED_COLUMNS} FROM stg_api
UNION ALL BY NAME SELECT 'csv' AS source, {_SHARED_COLUMNS}, direccion, telefono, email FROM stg_old
"""
