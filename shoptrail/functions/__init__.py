"""Column expressions for times, text, ratios and buckets. All of them run inside the JVM."""
