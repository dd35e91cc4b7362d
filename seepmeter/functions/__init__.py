"""Column expressions. All use Spark built-in functions and run entirely in the JVM."""
