"""Credit-approval modelling on Spark, from CSV ingestion to model evaluation and persistence."""

__version__ = "0.2.0"
