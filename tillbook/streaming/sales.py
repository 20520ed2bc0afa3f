"""Streaming aggregations of loaded sales. Spark keeps running totals in its state store and emits updated rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillbook.operators.dedup import dedup_by_key
from tillbook.operators.metrics import top_k_per_group
from tillbook.reports.measures import (
    avg_order_value,
    purchase_date_aggregates,
    revenue,
    summarize,
)
from tillbook.schema import PRODUCT_KEY, SALES_SCHEMA
from tillbook.sources.folders import Location
from tillbook.sources.tables import MAX_SMALL_FILES, Table
from tillbook.sources.upserts import upsert
from tillbook.streaming.batch_log import Snapshot
from tillbook.streaming.job import StreamJob


class SalesStream(StreamJob):
    """Base class for streaming jobs whose input already satisfies the sales table's constraints."""

    output_mode = "update"

    def source(self, reader: DataStreamReader, folder: Location) -> DataFrame:
        return reader.schema(SALES_SCHEMA).parquet(str(folder))


class CustomerTotalsStream(SalesStream):
    """Maintains lifetime metrics per customer, rewriting only files that contain customers with new purchases."""

    SCHEMA = """
        customer_id string, lifetime_spend double, orders bigint, avg_order_value double, first_purchase date,
        last_purchase date
    """

    def __init__(self, spark: SparkSession, out_dir: Location):
        super().__init__(spark, out_dir)
        self.customers = Table(
            self.out / "customers",
            StructType.fromDDL(self.SCHEMA),
            cluster_by=["customer_id"],
        )
        self.customers.folder.create()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return summarize(stream_df, "customer_id").select(
            "customer_id",
            revenue("lifetime_spend"),
            "orders",
            avg_order_value(),
            *purchase_date_aggregates()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert(self.customers, batch_df, "customer_id", version="orders")
        if (batch_id + 1) % MAX_SMALL_FILES == 0:
            self.customers.compact()

    def result(self) -> DataFrame:
        return self.customers.read()


class TopProductsStream(SalesStream):
    """Publishes each channel's top ``k`` products by revenue after every batch.

    Revenue increases monotonically, so a product can only enter the ranking in a batch where it has sales.
    The new ranking can therefore be computed from just the previous ranking and the updated products.
    """

    SCHEMA = """
        location string, place int, item string, category string, revenue double, units_sold bigint, orders bigint
    """

    def __init__(self, spark: SparkSession, out_dir: Location, k: int = 10):
        super().__init__(spark, out_dir)
        self.k = k
        self.ranking = Snapshot(self.out / "ranking", self.SCHEMA, self._ranking)

    def _ranking(self, totals_df: DataFrame) -> DataFrame:
        latest_df = dedup_by_key(totals_df, ["location", *PRODUCT_KEY], desc("orders"))
        return top_k_per_group(latest_df, ["location"], "revenue", self.k, PRODUCT_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        null_rank = lit(None).cast("int").alias("place")
        totals_df = summarize(stream_df, "location", *PRODUCT_KEY)
        return totals_df.select(
            "location", null_rank, *PRODUCT_KEY, revenue(), "units_sold", "orders"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.ranking.holds(batch_id):
            # The state store only advances when a batch is evaluated, so run it even if it is already committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.ranking.record(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.ranking.read()
