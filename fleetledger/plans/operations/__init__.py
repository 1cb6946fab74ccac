"""Flight operations: utilization, punctuality and the route network."""
