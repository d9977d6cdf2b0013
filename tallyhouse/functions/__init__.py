"""Column expressions shared by the jobs. All run in the JVM and none raises on bad input."""
