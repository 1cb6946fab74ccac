"""Maintenance and reliability: downtime, defects and work orders."""
