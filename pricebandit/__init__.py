"""Reserve-price recommendation on Spark.

The package cleans an ad server's price-and-revenue log, derives calendar and
placement features, estimates how often each floor price was tried, learns a
contextual-bandit pricing policy and publishes a price schedule per ad unit,
weekday and hour.  Every step is a DataFrame transformation so the work stays
on the executors; only vocabularies and model weights are ever small enough to
be treated as dimension tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
