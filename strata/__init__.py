"""Layered batch analytics for taxi trip deliveries, built on Spark.

Raw Parquet deliveries become a deduplicated bronze layer, a cleaned silver
layer and three reporting marts, with data-quality contracts gating each
stored layer. Everything runs as Spark DataFrame plans.
"""

__version__ = "0.1.0"
