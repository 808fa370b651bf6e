"""Sources: the stored Parquet tables, CSV exports of the dimensions and relational databases."""

from revline.sources.tables import Model, SchemaMismatch, check_schema, load_model, model_of, table_scan

__all__ = ["Model", "SchemaMismatch", "check_schema", "load_model", "model_of", "table_scan"]
