"""Table-level operators that work on any DataFrame: plain functions and Spark ML estimators."""
