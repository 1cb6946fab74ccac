"""Dimensional warehouse: table definitions, loading, audits and KPI queries."""
