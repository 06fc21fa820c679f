"""Column expressions. All use Spark built-in functions unless noted otherwise."""
