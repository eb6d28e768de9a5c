"""Streaming recommendations: answer requests as they arrive against a fixed rules table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.operators.recommend import item_products, recommend_products, rejected_requests
from tillroll.session import cut_lineage
from tillroll.streaming.commits import CommitLog


def stream_recommendations(spark: SparkSession, source_dir: str, schema: StructType, rules: DataFrame,
                           state_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Each micro-batch of requests is answered once; a replayed batch is skipped by the commit log.

    The rules are reduced to scores once, before the first batch.
    """
    log = CommitLog(state_root)
    rules = cut_lineage(rules)
    by_item = item_products(rules)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    requests = reader.parquet(source_dir)

    def handle(arrived: DataFrame, batch_id: int) -> None:
        batch = log.begin(spark, batch_id)
        if batch is None:
            return
        arrived = cut_lineage(arrived)
        log.write(rejected_requests(arrived), "rejected_requests", batch)
        log.write(recommend_products(arrived, rules, by_item=by_item), "recommendations", batch)
        log.commit(spark, batch)

    query = (requests.writeStream.option("checkpointLocation", f"{state_root}/_checkpoints/requests")
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()
    return log.all_rows(spark, "recommendations")
