"""Apply a stream to a materialized view with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithgraph.plans.scratch import make_scratch_path, scratch_scope
from kithgraph.session import recommended_settings
from kithgraph.sources import files
from kithgraph.views.base import MaterializedView


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the first micro-batch containing it, however late duplicates arrive.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation combines
    them map-side. A row is new if its earliest and latest batch timestamps are equal.
    """
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(F.expr("min(_batch_time) = max(_batch_time) AS _new"))
        .filter("_new")
        .drop("_new")
    )


def start_view_stream(
    stream_df: DataFrame, view: MaterializedView, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates a view every `trigger_interval`, or until available input is consumed.

    The checkpoint is stored in the view's folder, and each batch ID is committed atomically with its
    writes, so a batch replayed after a restart is detected and skipped. A missing or mismatched
    checkpoint is rejected because its batch IDs would make new rows look already processed.
    """
    spark = view.store.spark
    checkpoint_path = f"{view.store.path}/checkpoint"
    if view.store.batch_id >= 0 and not files.exists(
        spark, f"{checkpoint_path}/offsets/{view.store.batch_id}"
    ):
        raise FileNotFoundError(
            f"{checkpoint_path} has lost the batches that the view has taken in"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        view.store.bind_stream(
            files.read_json(spark, f"{checkpoint_path}/metadata")["id"]
        )
        with scratch_scope(spark):
            # Materialize the batch so streaming state is updated exactly once, however often the view reads it.
            batch_path = make_scratch_path(spark, "batch")
            batch_df.write.parquet(batch_path)
            if batch_id > view.store.batch_id:
                view.apply(
                    spark.read.schema(batch_df.schema).parquet(batch_path), batch_id
                )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A streaming query copies the session configuration when it starts.
    with recommended_settings(spark):
        return writer.option("checkpointLocation", checkpoint_path).start()
