"""Column expressions built from Spark built-ins. They run in the JVM, in batch and streaming."""
