"""Track the latest version of each corrected or late-arriving trip."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from curbline.operators.versions import latest_per_key
from curbline.sinks.batch_tables import KeyedTable
from curbline.sinks.trip_table import UPDATE_ORDER
from curbline.streaming.runner import StreamJob, StreamRunner


def track_latest_versions(updates: DataFrame, runner: StreamRunner) -> StreamJob:
    """Maintain ``latest_versions`` with the latest update and the update count for each trip ID.

    The set of IDs is unbounded, so it is not held in streaming state. Each micro-batch upserts its
    latest record per ID, and the table keeps the later ``sent_at`` regardless of arrival order.
    """
    counted = updates.withColumn("update_count", lit(1).cast("long"))
    merge_args = {"keys": ["id"], "version": UPDATE_ORDER, "summed": ["update_count"]}
    output = runner.output
    table = KeyedTable(
        output.spark, output.claim("latest_versions"), counted.schema, **merge_args
    )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.upsert(latest_per_key(batch_df, **merge_args), batch_no)

    return StreamJob(
        runner.for_each_batch("latest_versions", counted, upsert_batch), table.read
    )
