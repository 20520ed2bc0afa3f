import pytest
from pyspark.sql.functions import col, xxhash64

from tillbook.operators.sieve import BloomFilter
from tillbook.session import setting
from tillbook.workspace import BROADCAST_LIMIT_CONF_KEY


@pytest.mark.parametrize(
    ("keys", "most_strays"), [(0, 0), (16_000, 1000), (400_000, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_load(spark, keys, most_strays):
    with setting(spark, BROADCAST_LIMIT_CONF_KEY, 0):
        bloom_filter = BloomFilter(spark.range(keys), xxhash64("id"))
    matched_df, unmatched_df = bloom_filter.split(
        spark.range(keys + 100_000), xxhash64("id")
    )
    false_positives = matched_df.filter(col("id") >= keys).count()
    assert (matched_df.count(), unmatched_df.count()) == (
        keys + false_positives,
        100_000 - false_positives,
    ) and false_positives <= most_strays
