"""Column expressions for codes, months, percentages and text. All of them run in the JVM."""
