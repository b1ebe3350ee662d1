"""Machine learning jobs. Spark aggregates rows into statistics sized only by the survey form."""
