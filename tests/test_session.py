"""Tests that Spark config overrides always restore the caller's original values."""

from contextlib import ExitStack

import pytest
from pyspark.errors import PySparkException

from shelfcast.session import overridden

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.mark.parametrize(
    "key", [SHUFFLE_PARTITIONS_KEY, "spark.sql.files.minPartitionNum"]
)
def test_concurrent_overrides_can_exit_in_entry_order(spark, key):
    original_value = spark.conf.get(key, None)
    with ExitStack() as second_job:
        with overridden(spark, {key: "11"}):
            second_job.enter_context(overridden(spark, {key: "12"}))
        assert spark.conf.get(key) == "12"
    assert spark.conf.get(key, None) == original_value


def test_nested_override_restores_outer_value(spark):
    with overridden(spark, {SHUFFLE_PARTITIONS_KEY: "11"}):
        with overridden(spark, {SHUFFLE_PARTITIONS_KEY: "12"}):
            assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "12"
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "11"


def test_invalid_value_rolls_back_earlier_settings(spark):
    original_value = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    settings = {SHUFFLE_PARTITIONS_KEY: "11", "spark.sql.ansi.enabled": "perhaps"}
    with pytest.raises(PySparkException), overridden(spark, settings):
        pass
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == original_value
