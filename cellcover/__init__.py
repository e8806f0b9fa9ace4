"""cellcover: LTE measurement-report (MRO) coverage analytics on Spark.

The package turns vendor MRO archives into typed samples, reduces them to
per-file serving, neighbour, frequency and competitor counters, and rolls the
counters up into daily cell and district coverage reports. Every operator is a
function from DataFrame to DataFrame so that batch and streaming jobs share
them; ``cellcover.plans.jobs`` holds the ready-made jobs over a table folder.
"""

__all__ = ["config"]
