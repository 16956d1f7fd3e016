"""DuckDB SQL equivalents of the ingest steps that can be expressed in SQL."""

STAGED_SAMPLES = "SELECT * EXCLUDE (elevacion, tipo_fuente) FROM stg_new"
