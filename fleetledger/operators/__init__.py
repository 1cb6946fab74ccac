"""Generic DataFrame operators that Spark lacks, or whose built-in versions send all rows for a key to a single task."""
