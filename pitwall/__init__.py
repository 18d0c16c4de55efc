"""pitwall: lap-by-lap motorsport analytics on Spark.

Raw race logs (lap rows, weather samples, circuit, driver, calendar and
qualifying lists) are cleaned into typed tables and analysed with lazy
DataFrame plans: race attractiveness metrics, tyre stint statistics,
qualifying-to-finish transitions, driver comparisons across conditions,
correlations, feature tables and regression models, plus streaming ingest.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
