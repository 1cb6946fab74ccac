"""Business rules for cleaning raw flights, slots and reports before aggregation."""
