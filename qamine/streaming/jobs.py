"""Structured Streaming jobs over arriving export files.

Every job takes a streaming DataFrame of raw rows (``spark.readStream`` over
a folder where export files arrive) and keeps a result current.  Results do
not depend on micro-batch boundaries or arrival order:

* repeated export lines are removed with streaming ``dropDuplicates`` on the
  line number, whose state lives in the checkpoint;
* per-key results are stateful aggregates (counts, or ``min_by`` on the line
  number for first-line-wins loads), emitted in update mode to a
  :class:`~qamine.streaming.sinks.KeyedTable`;
* a restart resumes from the checkpoint, and the sink's per-batch folders
  make a replayed batch overwrite itself instead of counting twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from qamine.functions.cleaning import parse_date_text
from qamine.functions.tags import basket
from qamine.operators.constraints import prepare
from qamine.schema import MEMBERS, POSTS, TableSpec
from qamine.streaming.sinks import KeyedTable


def run_keyed(result: DataFrame, table: KeyedTable, checkpoint: str, name: str,
              available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Starts ``result`` (a streaming aggregate) writing updated keys into ``table``."""
    writer = (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(table.write_batch)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def first_line_per_key(stream: DataFrame, spec: TableSpec) -> DataFrame:
    """Streaming aggregate: per key, the cleaned row with the smallest line number seen so far."""
    others = [c for c in spec.column_names if c != spec.key]
    return stream.groupBy(spec.key).agg(
        F.min_by(F.struct(*others), F.col(spec.order_column)).alias("_row")
    ).select(spec.key, *[F.col("_row")[c].alias(c) for c in others])


def member_load(stream: DataFrame) -> DataFrame:
    """Arriving user lines cleaned by the user load rules, earliest line per uid kept."""
    return first_line_per_key(prepare(stream, MEMBERS), MEMBERS)


def post_load(stream: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Arriving post lines checked against the loaded users (a static table).

    Returns ``(accepted, rejected)``: the streaming first-line-per-pid
    aggregate of posts whose owner (after defaults) is a loaded user, and the
    stream of rejected lines for a quarantine table.
    """
    cleaned = prepare(stream, POSTS)
    owners = members.select(F.col("uid").alias("owner_user_id"))
    accepted = cleaned.join(owners, on="owner_user_id", how="left_semi").select(*cleaned.columns)
    rejected = cleaned.join(owners, on="owner_user_id", how="left_anti").select(
        F.lit("posts").alias("table_name"), F.col("line_no"), F.col("pid").alias("key_value"),
        F.lit("missing_parent").alias("reason"), F.lit("owner_user_id").alias("missing_column"))
    return first_line_per_key(accepted, POSTS), rejected


def comment_counts_by_user(stream: DataFrame) -> DataFrame:
    """Running count of distinct comment lines per non-NULL commenting user."""
    lines = stream.select("line_no", "user_info_id").dropDuplicates(["line_no"])
    return lines.where(F.col("user_info_id").isNotNull()).groupBy("user_info_id").agg(
        F.count(F.lit(1)).alias("n_comments"))


def post_vote_counts(stream: DataFrame) -> DataFrame:
    """Running vote totals per non-NULL post: all votes, up votes (type 2), down votes (type 3).

    Counting is partially aggregated in every task before the shuffle, so a
    post drawing a large share of all votes costs one partial row per task.
    """
    lines = stream.select("line_no", "post_id", "vote_type_id").dropDuplicates(["line_no"])
    return lines.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_votes"),
        F.count_if(F.col("vote_type_id") == 2).alias("up_votes"),
        F.count_if(F.col("vote_type_id") == 3).alias("down_votes"),
    )


def tag_counts(stream: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Running count of distinct question lines carrying each vocabulary tag."""
    lines = stream.select("line_no", "tags").dropDuplicates(["line_no"])
    items = lines.select(F.explode(basket(F.col("tags"), vocabulary)).alias("tag"))
    return items.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def daily_vote_counts(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Votes per post and calendar day, each day closed once the watermark passes it.

    The event time is the vote's date.  A vote arriving after its day has
    closed (more than ``lateness`` behind the latest date seen) is dropped.
    Emitted in append mode: one final row per post and day.
    """
    dated = stream.select(
        "line_no", "post_id",
        F.to_timestamp(parse_date_text(F.col("creation_date"))).alias("event_time"),
    ).where(F.col("event_time").isNotNull() & F.col("post_id").isNotNull())
    watermarked = dated.withWatermark("event_time", lateness)
    unique = watermarked.dropDuplicatesWithinWatermark(["line_no"])
    return unique.groupBy("post_id", "event_time").agg(F.count(F.lit(1)).alias("n_votes")).select(
        "post_id", F.to_date("event_time").alias("activity_day"), "n_votes")


def run_append(result: DataFrame, path: str, checkpoint: str, name: str,
               available_now: bool = True) -> StreamingQuery:
    """Starts ``result`` appending to Parquet files at ``path`` (exactly once, via the file sink log)."""
    writer = (
        result.writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint).queryName(name)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_stream(spark: SparkSession, landing_dir: str, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw rows from Parquet export files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(spec.raw_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
