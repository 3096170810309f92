"""tablelearn: load, profile, clean, encode, split, fit, score and evaluate tables on Spark."""

__version__ = "0.1.0"
