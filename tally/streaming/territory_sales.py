"""Daily sales per territory while order headers and order lines arrive as two separate streams.

A line is joined to its order when both were modified at most a day apart.  Rows may come up to a day
late, so a row is only kept until both streams are two days past it: then no partner and no copy of it
can come any more.  What is kept depends on how much arrives in a few days, not on how long the stream runs.

Every micro-batch joins its rows to each other and to the kept ones, which the batch before wrote to a
folder, as ordinary joins by shuffle.  A state store would look up and write every row by itself, which
takes several times as long when much arrives at once.

The matched lines, summed per order, are added to one table.  The totals of the days a batch touched are
then computed again from that table and appended to another, which ``current_totals`` reads.  So an order
whose lines arrive in several batches still counts once.  All folders take a replayed batch once: its
folder is skipped when complete, and rows that a stopped attempt left behind are equal copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.plans.orders import line_amount, net_sales
from tally.sources.snapshots import committed_children, path_exists, remove_folder
from tally.sources.tables import SCHEMAS
from tally.streaming.totals import current_totals, delta_writer

TOTALS_KEYS = ["order_date", "territory_id"]


def arrivals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order headers and order lines as the rows of one stream."""
    headers = orders.select("order_id", "modified_at", "order_date", "territory_id", F.lit(False).alias("is_line"))
    sold = lines.select("order_id", "modified_at", "line_id", line_amount().alias("amount"), F.lit(True).alias("is_line"))
    return headers.unionByName(sold, allowMissingColumns=True)


def _once(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key, with the batch that first brought it; dealt by order, as the join needs them."""
    first = [F.first(c).alias(c) for c in values]
    return rows.repartition("order_id").groupBy("order_id", "modified_at", *keys).agg(*first, F.min("_batch").alias("_batch"))


def matched_lines(rows: DataFrame, batch_id: int) -> DataFrame:
    """Each line once with the date and territory of its order, where the batch brought either of them."""
    headers = _once(rows.where(~F.col("is_line")), [], TOTALS_KEYS).alias("o")
    sold = _once(rows.where("is_line"), ["line_id"], ["amount"]).alias("l")
    a_day_apart = "l.modified_at between o.modified_at - interval 1 day and o.modified_at + interval 1 day"
    is_new = F.greatest("o._batch", "l._batch") == batch_id
    same_order = F.expr(f"o.order_id = l.order_id and {a_day_apart}")
    return headers.join(sold, same_order & is_new).select("o.order_id", *TOTALS_KEYS, "amount")


def still_open(rows: DataFrame) -> DataFrame:
    """The rows that may still find a partner: those at most two days older than the newest of either table."""
    newest = rows.groupBy("is_line").agg(F.max("modified_at").alias("newest"))
    limit = newest.select(F.when(F.count("newest") == 2, F.min("newest") - F.expr("interval 2 days"))).scalar()
    return rows.where(F.col("modified_at") >= F.coalesce(limit, F.col("modified_at")))


def _totals_of_touched_days(matched: DataFrame, batch_id: int) -> DataFrame:
    """Totals of every day and territory that the batch added lines to, over all batches so far."""
    touched = matched.where(F.col("_batch") == batch_id).select(*TOTALS_KEYS).distinct()
    same = [matched[k].eqNullSafe(touched[k]) for k in TOTALS_KEYS]
    return (
        matched.join(touched, same, "left_semi")
        .distinct()
        .groupBy(*TOTALS_KEYS)
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("line_count").alias("line_count"),
            net_sales(F.col("amount")).alias("net_sales"),
        )
    )


def batch_adder(table_dir: str) -> Callable[[DataFrame, int], None]:
    """What adds one micro-batch of ``arrivals`` to the tables."""
    matched_dir, open_dir = (f"{table_dir.rstrip('/')}_{part}" for part in ("matched", "open"))
    kept: list[str] = []

    def keep_open(rows: DataFrame, batch_id: int) -> None:
        folder = f"{open_dir}/batch={batch_id:09d}"
        if not path_exists(rows.sparkSession, folder):
            kept.append(folder)
        delta_writer(open_dir)(still_open(rows), batch_id)
        # A replay of this batch needs the folder before it.  Older ones go, if this run wrote them.
        if len(kept) > 2:
            remove_folder(rows.sparkSession, kept.pop(0))

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        earlier = [name for name in committed_children(session, open_dir) if int(name.split("=", 1)[1]) < batch_id]
        if earlier:
            rows = session.read.parquet(f"{open_dir}/{earlier[-1]}").unionByName(rows)
        per_order = matched_lines(rows, batch_id).groupBy("order_date", "territory_id", "order_id").agg(
            F.count(F.lit(1)).alias("line_count"), F.sum("amount").alias("amount")
        )
        delta_writer(matched_dir)(per_order, batch_id)
        keep_open(rows, batch_id)
        done = [f"{matched_dir}/{name}" for name in committed_children(session, matched_dir)]
        delta_writer(table_dir)(_totals_of_touched_days(session.read.parquet(*done), batch_id), batch_id)

    return add


def start_territory_daily_sales(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the totals over files arriving in ``source_dir``'s folders sales_order and sales_order_line."""
    orders, lines = (
        spark.readStream.schema(SCHEMAS[table])
        .option("recursiveFileLookup", "true")
        .parquet(f"{source_dir.rstrip('/')}/{table}")
        for table in ("sales_order", "sales_order_line")
    )
    writer = (
        arrivals(orders, lines)
        .writeStream.outputMode("append")
        .foreachBatch(batch_adder(table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def territory_daily_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """The totals as of the last finished batch."""
    return current_totals(spark, table_dir, TOTALS_KEYS).select(*TOTALS_KEYS, "order_count", "line_count", "net_sales")
