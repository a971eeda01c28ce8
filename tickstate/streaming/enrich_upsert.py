"""The running enrichment query: decode, enrich with a fresh dimension and upsert the state.

Each micro-batch reloads the dimension (so price changes reach the next batch),
left-joins it, projects state rows and writes the batch's latest row per rowkey as
its own batch folder of the upsert target. A replayed batch id overwrites its
folder, an empty batch writes nothing, and keys absent from a batch survive. The
current state is the latest row per rowkey by arrival order over all batches, so
any split of the feed into batches gives the same state as the batch backfill.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstate.functions import composite_key, format_epoch
from tickstate.operators.enrich import ARRIVAL_ORDER, STATE_COLUMNS, join_enrich, project_state_row
from tickstate.operators.latest import desc_nulls_last, latest_per_key
from tickstate.operators.messages import decode_messages
from tickstate.sinks import upsert
from tickstate.streaming.runner import checkpoint_has_commits, with_trigger


def enriched_state_batch(messages: DataFrame, dimension: DataFrame) -> DataFrame:
    """State rows of one batch of messages, with partition and offset for ordering."""
    return project_state_row(join_enrich(decode_messages(messages).drop("epoch_ms"), dimension))


def start_enrich_upsert(stream: DataFrame, load_dimension: Callable[[], DataFrame], target: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the enrichment query over a message stream, upserting into ``target``.

    ``load_dimension`` is called once per micro-batch. A target that already holds
    batches cannot be paired with a checkpoint that has none, because batch ids
    would restart at zero and overwrite its history.
    """
    spark = stream.sparkSession
    if upsert.batch_ids(spark, target) and not checkpoint_has_commits(spark, checkpoint):
        raise ValueError(f"{target} belongs to another checkpoint")
    order = desc_nulls_last(*ARRIVAL_ORDER)

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert.write_batch(enriched_state_batch(batch, load_dimension()), target, batch_id, ["rowkey"], order)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def start_state_updates(stream: DataFrame, load_dimension: Callable[[], DataFrame], sink: Callable[[DataFrame, int], None],
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a keyed database up to date from a message stream.

    Spark holds the newest message of every rowkey as streaming state. Each batch hands ``sink`` (see
    :func:`tickstate.sinks.upsert.connector_sink`) one row for every rowkey that it touched, enriched with the
    documents of that moment. The row is of the newest message, even if that came in an earlier batch, so an older
    message replaces nothing and a replayed batch hands over the same rows. Nothing written before is
    read again: a batch costs what it holds, however many came before it.
    """
    d = decode_messages(stream)
    newest = F.max(F.struct("offset", "partition", format_epoch("ts").alias("timestamp"), "stock_code"))
    touched = d.groupBy(composite_key("|", "source_ip", "stock_code").alias("rowkey")).agg(newest.alias("_newest"))

    def process(batch: DataFrame, batch_id: int) -> None:
        found = join_enrich(batch.select("rowkey", "_newest.*"), load_dimension())
        rows = found.select("rowkey", "stock_code", F.col("CompanyName").alias("stock_name"), F.col("LastPrice").alias("last_price"), "timestamp")
        sink(latest_per_key(rows, ["rowkey"], desc_nulls_last("stock_name", "last_price")), batch_id)

    writer = touched.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_enriched_state(spark: SparkSession, target: str) -> DataFrame:
    """The current keyed state held by an enrichment upsert target."""
    return upsert.read_state(spark, target, ["rowkey"], desc_nulls_last(*ARRIVAL_ORDER), STATE_COLUMNS)


def compact_enriched_state(spark: SparkSession, target: str, new_target: str) -> str:
    """Rewrite an enrichment target as one snapshot batch in ``new_target``; the old one stays readable."""
    return upsert.compact(spark, target, new_target, ["rowkey"], desc_nulls_last(*ARRIVAL_ORDER))
