"""Payment fraud scoring on Spark: enrichment, scoring, drift detection, retraining and alerting."""

__version__ = "0.1.0"
