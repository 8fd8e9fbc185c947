"""The flagship stream: browse events enriched with the product version
valid at their event time, landed in Parquet with a resumable checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.functions.times import local_text_ms
from rivulet.plans.enrichment import BROWSE_COLUMNS
from rivulet.session import scratch_path
from rivulet.streaming.runner import stream_table
from rivulet.streaming.temporal import StreamingAsofJoin

SIX_HOURS_MS = 6 * 3_600_000


def run_browse_enrichment(browse: DataFrame, versions: DataFrame, out: str, delay_ms: int = SIX_HOURS_MS) -> StreamingAsofJoin:
    """Run (or resume) the enrichment of two topic streams until the available
    input is consumed.  Matches go to ``out/data``; records with a bad time
    or without a product id go to ``out/rejected``."""
    join = StreamingAsofJoin(
        out, delay_ms, key="product_id", fact_time="event_ms",
        fact_columns=["msg_id", "user_id", "product_id", "event_type", "product_price", "event_ms"],
        version_time="version_ms", version_order="msg_id", payload=["product_name", "product_category", "version_ms"],
    )
    join.join(
        browse.withColumn("event_ms", local_text_ms("event_time")),
        versions.withColumn("version_ms", local_text_ms("updated_at")),
    )
    return join


def browse_product_temporal_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every browse event with the product version valid at its time, by the
    stream.  The tables are finite, so events that still wait are released."""
    out = scratch_path(spark, "browse-products")
    streams = [stream_table(spark, tables_dir, name) for name in ("browse_events", "product_versions")]
    run_browse_enrichment(*streams, out).end(spark)
    return spark.read.parquet(f"{out}/data").select(*BROWSE_COLUMNS)
