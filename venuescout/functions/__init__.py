"""Column expressions for text, numbers, dates and geometry. All of them run inside the JVM."""
