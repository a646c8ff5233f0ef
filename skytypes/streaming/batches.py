"""Exactly-once writes for streaming micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from skytypes.frames import create_local_dataframe
from skytypes.storage.journal import Journal, Step
from skytypes.streaming.feeds import Feed


def store_batches(
    stream_df: DataFrame,
    feed: Feed,
    journal: Journal,
    write_batch: Callable[[Step, DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Run the stream until the feed ends, calling ``write_batch`` in one journal step per batch.

    The batch ID is committed atomically with the step. If the job stops after that commit but
    before Spark checkpoints the batch, the replayed batch is detected and not written again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = journal.begin()
        last_batch_id = step.recall("batch_id", -1)
        if batch_id == last_batch_id + 1:
            write_batch(step, batch_df)
            step.commit(batch_id=batch_id)
        elif batch_id == last_batch_id:
            # Aggregation state is only updated if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"batch {batch_id} can't follow {last_batch_id} in {journal.root.path}"
            )
        feed.batch_done(batch_id)

    if last_commit := journal.latest():
        feed.batch_done(last_commit.facts["batch_id"])
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    feed.run(writer.option("checkpointLocation", (journal.root / "checkpoint").path))


def publish_totals(
    totals_df: DataFrame,
    feed: Feed,
    journal: Journal,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write a streaming aggregate to ``totals`` after each batch and return the final table."""

    def write_totals(step: Step, batch_df: DataFrame) -> None:
        step.write("totals", finish(batch_df))

    store_batches(totals_df, feed, journal, write_totals, output_mode="complete")
    if journal.latest():
        return journal.read("totals")
    return finish(create_local_dataframe(journal.spark, [], totals_df.schema))
