"""Scalability tests based on query plans and the distribution of rows across partitions."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import add_months, col, lit, spark_partition_id, when

from tests.support import get_executed_plan, get_scan_metric, values
from tillbook.cleaning import queries as cleaning
from tillbook.cleaning import standardize
from tillbook.operators.columns import calendar_columns
from tillbook.operators.joins import KeyedBatch, Lookup, lookup_join
from tillbook.operators.running import running_totals
from tillbook.reports import queries as reports
from tillbook.session import setting
from tillbook.sources.datasets import raw_transactions, sales_ledger
from tillbook.sources.folders import Folder
from tillbook.sources.sales_table import get_sales_table
from tillbook.streaming.batch_log import BatchLog
from tillbook.workspace import BROADCAST_LIMIT_CONF_KEY, pin, get_checkpoint_dir


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling AQE partition coalescing and automatic broadcast joins."""
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.shuffle.partitions", 32),
    ):
        yield


def max_partition_share(df, partition_col) -> float:
    counts = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(counts) / sum(counts)


def make_skewed_df(spark, hot):
    return spark.range(0, 32_000, 1, 16).withColumn(
        "key", when(col("id") % 2 == 0, hot).otherwise(col("id"))
    )


@pytest.mark.parametrize("hot", [7, None])
def test_hot_key_does_not_skew_large_join(spark, as_if_large, hot):
    joined_df = lookup_join(
        make_skewed_df(spark, hot),
        Lookup(spark.range(32_000).selectExpr("id AS key", "1"), ["key"]),
    )
    assert joined_df.count() == 32_000
    assert max_partition_share(joined_df, spark_partition_id()) < 0.05


def test_hot_key_does_not_skew_running_totals(spark, as_if_large):
    totals_df = running_totals(
        make_skewed_df(spark, 7), ["key"], ["id"], {"rows": lit(1)}
    )
    assert (
        max_partition_share(totals_df.filter("running_rows > 0"), spark_partition_id())
        < 0.15
    )


def test_table_layout_enables_data_skipping_for_each_filter_column(
    spark, as_if_large, sample, tmp_path
):
    date_col = add_months(lit("2024-01-15"), col("month") % 2)
    table = get_sales_table(spark, tmp_path / "sales")
    sales_df = sales_ledger(spark, sample).withColumn("transaction_date", date_col)
    table.replace(calendar_columns(sales_df, "transaction_date"))
    row_count = table.read().count()
    for column, max_share in {
        "transaction_date": 0.5,
        "category": 0.2,
        "item": 0.2,
        "customer_id": 0.2,
    }.items():
        rarest_value = (
            table.read().groupBy(column).count().orderBy("count", column).first()[0]
        )
        filtered_df = table.read().filter(col(column) == rarest_value)
        assert (
            0 < get_scan_metric(filtered_df, "numOutputRows") <= max_share * row_count
            and filtered_df.count()
        ), column


@pytest.mark.parametrize("spelling", ["id", "concat('TX-', 1000000 + id)"])
def test_old_and_outlier_keys_do_not_trigger_full_history_scan(
    spark, as_if_large, tmp_path, spelling
):
    def to_keys(ids_df):
        return ids_df.selectExpr(f"{spelling} AS key")

    log = BatchLog(
        Folder(spark, tmp_path / "log"),
        to_keys(spark.range(0)).schema,
        cluster_by=["key"],
    )
    log.record(to_keys(spark.range(64_000).repartition(4)), 0)
    existing_df = spark.range(63_900, 64_000).union(spark.range(5, 40_000, 30_000))
    batch = KeyedBatch(
        to_keys(
            existing_df.union(spark.range(64_000, 65_000)).union(
                spark.range(-7, 10**7, 10**6)
            )
        ),
        "key",
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert values(batch.matches_in(log.entries())) == values(to_keys(existing_df))
        assert (
            get_scan_metric(batch.matches_in(log.entries()), "numOutputRows")
            < 0.15 * 64_000
        )


def test_broadcast_threshold_uses_byte_size_not_row_count(spark):
    with setting(spark, BROADCAST_LIMIT_CONF_KEY, 10_000):
        assert pin(spark.range(10).selectExpr("id", "'short' AS text")).small
        assert not pin(
            spark.range(10).selectExpr("id", "repeat('long', 300) AS text")
        ).small


def test_cleaning_deduplicates_map_side_and_avoids_extra_shuffles(spark, sample):
    deduped_df = standardize.dedup_and_standardize(raw_transactions(spark, sample))
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(deduped_df))
    plan = get_executed_plan(cleaning.clean_sales(spark, sample))
    assert (
        plan.count("FileScan") == 1
        and plan.count("BroadcastHashJoin") == 2
        and "SortMergeJoin" not in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_sales,
        cleaning.recover_missing,
        cleaning.recover_until_stable,
    ],
)
def test_query_deduplicates_each_row_once_across_jobs(
    spark, sample, monkeypatch, either_join, query
):
    row_counter = spark.sparkContext.accumulator(0)
    original_dedup = standardize.dedup_by_key

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    def count_and_dedup(df, *args):
        return original_dedup(df.mapInArrow(count_rows, df.schema), *args)

    monkeypatch.setattr(standardize, "dedup_by_key", count_and_dedup)
    query(spark, sample).write.format("noop").mode("append").save()
    assert row_counter.value == raw_transactions(spark, sample).count()


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (
            reports.top_products,
            "category:string,item:string,quantity:bigint,total_spent:double",
        ),
        (reports.category_sales, "category:string,total_spent:double"),
        (reports.average_order_value, "total_spent:double,location:string"),
        (reports.yearly_growth, "total_spent:double,year:int"),
    ],
)
def test_report_uses_single_scan_with_column_pruning(spark, sample, report, columns):
    assert re.findall(
        r"ReadSchema: struct<(.*)>", get_executed_plan(report(spark, sample))
    ) == [columns]


def test_top_k_avoids_global_sort_and_cutoff_filter_is_pushed_down(spark, sample):
    assert "TakeOrderedAndProject" in get_executed_plan(
        reports.top_customers(spark, sample)
    )
    assert "LessThan(year,2025)" in get_executed_plan(
        reports.yearly_growth(spark, sample)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cluster_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
