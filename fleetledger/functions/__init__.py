"""Column expressions. Arguments are column names or Spark SQL expressions; everything runs in the JVM."""
