"""Column expressions for statuses, timestamps, ids and JSON. All of them run in the JVM."""
