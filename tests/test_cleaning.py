"""Tests for the cleaning functions' regex-free fast path and regex fallback."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.functions.cleaning import clean_customer_id, clean_description
from shelfcast.session import create_small_df


def cleaned(spark, clean_fn, texts):
    df = create_small_df(spark, zip(texts), "text string").select(
        clean_fn(F.col("text"))
    )
    return [value for (value,) in df.collect()]


def test_fast_path_skips_regex_for_common_values(spark, monkeypatch):
    def fail_on_regex(column, *args):
        return F.raise_error(column).cast("string")

    monkeypatch.setattr(F, "regexp_extract", fail_on_regex)
    monkeypatch.setattr(F, "regexp_replace", fail_on_regex)
    monkeypatch.setattr(
        type(F.col("text")), "rlike", lambda col, _: fail_on_regex(col).isNull()
    )
    assert cleaned(spark, clean_customer_id, ["12345.0", " -7.0 "]) == [12345, -7]
    assert cleaned(spark, clean_description, [" RED MUG ", "", None]) == [
        "RED MUG",
        "",
        None,
    ]


def test_cleans_edge_case_values(spark):
    ids = ["7", "+7.0", "007.0", "-0.0", " ", None]
    assert cleaned(spark, clean_customer_id, ids) == [7, 7, 7, 0, None, None]
    texts = [f"A{whitespace}B" for whitespace in ("  ", *"\t\n\v\f\r")]
    assert cleaned(spark, clean_description, texts) == ["A B"] * 6


@pytest.mark.parametrize(
    "text", ["7.5", "7.00", "7.0.0", "\t7.0", ".0", "2147483648.0"]
)
def test_malformed_or_out_of_range_customer_id_raises(spark, text):
    with pytest.raises(PySparkException, match="not a 32-bit whole number"):
        cleaned(spark, clean_customer_id, [text])
