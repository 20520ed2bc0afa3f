"""Column expressions for export text, numbers, dates and money; all run inside the JVM."""
