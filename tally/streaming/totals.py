"""Running sales totals over order files that keep arriving.

Each job reads a folder of Parquet files as a stream with a declared schema, removes re-delivered
copies by their key (the set of keys already seen lives in the checkpointed state store, so a
restart neither loses nor double-counts), aggregates, and appends every micro-batch's changed
totals to a table folder as one delta per batch id.  A batch replayed after a failure writes to
the folder of its own id, which is skipped when already complete, so the table is exactly-once.

The current totals are the newest row of each key (``current_totals``), read from the latest
compaction (``compact_totals``) and the deltas after it.  No watermark is used: rows for any past
period are accepted, whatever their arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.sources.snapshots import committed_children, path_exists
from tally.sources.tables import SCHEMAS


def product_quantity_totals(lines: DataFrame) -> DataFrame:
    """Per product: distinct lines and the quantity summed once per line id."""
    return (
        lines.dropDuplicates(["line_id"])
        .groupBy("product_id")
        .agg(F.count("line_id").alias("line_count"), F.sum("order_qty").cast("bigint").alias("total_qty"))
    )


def salesperson_sales_totals(orders: DataFrame) -> DataFrame:
    """Per salesperson and order year: distinct orders and their summed subtotal."""
    return (
        orders.where(F.col("salesperson_id").isNotNull())
        .dropDuplicates(["order_id"])
        .groupBy("salesperson_id", F.year("order_date").cast("int").alias("order_year"))
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("subtotal").cast("decimal(38,4)").alias("total_sales"),
        )
    )


def delta_writer(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id:09d}"
        if path_exists(batch.sparkSession, f"{table_dir.rstrip('/')}/{name}/_SUCCESS"):
            return  # this batch was already written before a restart
        # An interrupted earlier attempt leaves only a hidden _temporary folder, which readers
        # skip; appending next to it never removes anything.
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
            f"{table_dir.rstrip('/')}/{name}"
        )

    return write


def _start(totals: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    # The ids seen so far outgrow an executor's memory; RocksDB keeps them on disk.
    totals.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(delta_writer(table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_product_quantity_totals(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the per-product totals over the order-line files under ``source_dir``."""
    lines = (
        spark.readStream.schema(SCHEMAS["sales_order_line"])
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
    return _start(product_quantity_totals(lines), table_dir, checkpoint_dir, available_now)


def start_salesperson_sales_totals(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the per-salesperson yearly totals over the order-header files under ``source_dir``."""
    orders = (
        spark.readStream.schema(SCHEMAS["sales_order"]).option("recursiveFileLookup", "true").parquet(source_dir)
    )
    return _start(salesperson_sales_totals(orders), table_dir, checkpoint_dir, available_now)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _compactions(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}_compacted"


def _newest(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = [c for c in deltas.columns if c not in (*keys, "_batch", "batch")]
    latest = deltas.groupBy(*keys).agg(F.max_by(F.struct(*value_cols, "_batch"), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in (*value_cols, "_batch")])


def _since_compaction(spark: SparkSession, table_dir: str) -> tuple[DataFrame, int]:
    """The latest compaction with the finished batches after it, and the last batch these cover.

    A batch that is still being written has no ``_SUCCESS`` and is left for later; batches follow each
    other, so none after it is finished.
    """
    done = committed_children(spark, _compactions(table_dir))[-1:]
    upto = int(done[0].split("=", 1)[1]) if done else -1
    batches = [name for name in committed_children(spark, table_dir) if int(name.split("=", 1)[1]) > upto]
    folders = [f"{_compactions(table_dir)}/{name}" for name in done] + [f"{table_dir.rstrip('/')}/{name}" for name in batches]
    return spark.read.parquet(*folders), int(batches[-1].split("=", 1)[1]) if batches else upto


def current_totals(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key: the latest compaction plus the deltas written after it."""
    return _newest(_since_compaction(spark, table_dir)[0], keys).drop("_batch")


def compact_totals(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> str:
    """Write the current totals as one snapshot covering every delta so far; return its folder.

    Later reads start from the newest snapshot and only the deltas after it, so their cost stays
    bounded however long the stream runs.  Deltas are never removed here.
    """
    deltas, upto = _since_compaction(spark, table_dir)
    path = f"{_compactions(table_dir)}/upto={upto:09d}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return path
    _newest(deltas, keys).write.mode("errorifexists").parquet(path)
    return path
