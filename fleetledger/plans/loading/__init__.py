"""Jobs that land the sources, stage them and load the warehouse."""
