"""Column expressions composed from built-in Spark functions, which run in the JVM."""
