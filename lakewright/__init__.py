"""lakewright: change-data-capture lake and data-quality jobs on Spark.

Change messages from MySQL, PostgreSQL, MongoDB and DynamoDB connectors are
turned into an hourly raw archive, typed daily snapshots, streaming change
logs and real-time views, all driven by one JSON contract per table. The same
contracts drive validation of the published tables and rule suggestion.

Every job is a function from DataFrames (or a table folder) to DataFrames, so
batch and Structured Streaming share one set of transforms.
"""

from lakewright.contracts import Contract, load_contracts, parse_contract

__all__ = ["Contract", "load_contracts", "parse_contract"]
