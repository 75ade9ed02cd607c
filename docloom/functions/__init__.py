"""Native column expressions. Each takes columns, returns a column and runs entirely in the JVM."""
