"""Column expressions. All use Spark built-in functions, so they execute in the JVM."""
