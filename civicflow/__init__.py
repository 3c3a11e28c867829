"""civicflow: Spark-native analytics for municipal service requests.

The package loads paged JSON fetches of service requests into a month-partitioned
Parquet lake, deduplicates and cleans them, enriches every request with
resolution metrics, checks data quality and builds the reporting marts and
dashboard tables.  Every transformation is a DataFrame plan that Catalyst
optimises; nothing is collected to the driver except small control values.
"""

from civicflow.config import PipelineConfig, DEFAULT_CONFIG

__all__ = ["PipelineConfig", "DEFAULT_CONFIG"]
