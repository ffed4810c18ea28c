"""Column expressions shared by the jobs; all run inside Spark's JVM."""
