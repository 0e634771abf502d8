"""Spark config overrides for individual tests."""

# Disable partition coalescing and auto-broadcast joins so small inputs use large-data plans.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
