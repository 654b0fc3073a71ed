"""Row-level formulas, written as Spark SQL expressions so that they run inside generated JVM code."""
