"""Storage for results and intermediate data as Parquet folders on any Hadoop-compatible file system."""
