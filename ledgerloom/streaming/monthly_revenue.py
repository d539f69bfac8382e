"""USD revenue per order month, kept current while order lines arrive.

Order lines are read as a file stream in arrival order; orders and exchange
rates are static tables.  Each micro-batch joins its lines to the rated order
headers (stream-static inner join) and updates a running aggregate per
``yyyy-MM`` held in the state store, one state row per month.  Every trigger
rewrites the totals table from the full aggregate, so after a stop the query
restarts from its checkpoint and never counts a file twice.  No watermark:
late lines count, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import calendar as cal
from ledgerloom.functions import money
from ledgerloom.operators.joins import header_line_join
from ledgerloom.plans.silver import rated_orders
from ledgerloom.schemas import RAW_SCHEMAS

TOTALS_SCHEMA = "year_month string, revenue_usd double, lines bigint"


def line_stream(spark: SparkSession, folder: str, file_glob: str = "*",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Order-line files as a stream, with the declared schema; ``folder`` may also be one file."""
    reader = (spark.readStream.schema(RAW_SCHEMAS["raw_sales_order_lines"])
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark streams from a plain path only if it is a folder; a pattern may also name one file.
    if not set(folder) & set("*?[{"):
        folder = folder.rstrip("/")
        folder = f"{folder[:-1]}[{folder[-1]}]"
    return reader.parquet(folder)


def monthly_revenue(lines: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue and line count per order month; works on a stream or a batch of lines."""
    o = rated_orders(orders.select("order_id", "order_date", "currency_code"), rates)
    j = header_line_join(lines.select("order_id", "extended_price"),
                         o.select("order_id", "order_date", "fx_rate"), "inner")
    usd = money.to_base_currency("extended_price", "fx_rate")
    agg = j.groupBy(cal.year_month("order_date").alias("year_month")).agg(
        money.sum_cents(usd).alias("_cents"), F.count(F.lit(1)).alias("lines"))
    return agg.select("year_month", money.cents_to_double("_cents").alias("revenue_usd"), "lines")


def run_monthly_revenue_stream(spark: SparkSession, lines: DataFrame, orders: DataFrame,
                               rates: DataFrame, totals_path: str, checkpoint: str,
                               available_now: bool = True) -> DataFrame:
    """Run the stream to the end of the available files; returns the totals table.

    With ``available_now=False`` the query keeps running and the caller owns it
    through ``spark.streams``.
    """
    totals = monthly_revenue(lines, orders, rates)

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return spark.read.schema(TOTALS_SCHEMA).parquet(totals_path)
