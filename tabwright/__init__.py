"""Feature engineering, feature selection and boosted-tree classification for large tables on Spark."""

__version__ = "0.1.0"
