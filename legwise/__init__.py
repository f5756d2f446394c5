"""legwise: flight-leg punctuality and cancellation analytics on Spark.

The library turns raw monthly flight-leg files and registry files into typed,
keyed legs, applies the business rules (population, ghost flights, atypical
days, local time, distance and speed plausibility, three-valued punctuality)
and publishes KPIs and reports. Every job is a Spark DataFrame plan; every
threshold is a parameter with a documented default.
"""

from legwise.config import Params

__all__ = ["Params"]
