"""KPI reports from the warehouse and from the raw sources, and their reconciliation."""
