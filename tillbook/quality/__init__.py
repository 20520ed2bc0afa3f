"""Data quality diagnostics for exports, loads and the changes made by cleaning."""
