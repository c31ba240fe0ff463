"""Structured Streaming jobs over arriving review rows and pair-file lines.

Every job reads a folder that new files arrive in, keeps its progress (and
any state) in a checkpoint folder under ``out_dir``, and writes its output
so that a stop and restart neither loses nor repeats a row:

* file sinks are exactly-once through the sink's own commit log;
* ``foreachBatch`` writers put each micro-batch into a folder named by its
  batch id and overwrite it on a replay, and read earlier output only from
  lower batch ids;
* keyed tables are kept as upsert logs: each batch appends the new versions
  of the keys it changed, and the table is the latest version per key.

The ``run_*`` functions process everything available (``availableNow``) and
return the resulting table; calling one again continues where it stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.thresholds import relative_support
from basketry.operators.baskets import count_baskets
from basketry.operators.pair_lines import classify_lines, pairs_from_lines
from basketry.operators.reviews import unusable_reviews
from basketry.plans.mining import frequent_itemsets, mine
from basketry.session import path_missing, run_dir

LATE_AFTER_DAYS = 30
MICROS_PER_DAY = 86_400 * 1_000_000


# ---------------------------------------------------------------------- sources
def stream_of(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (schema taken from the files present)."""
    reader = spark.readStream.schema(spark.read.parquet(folder).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(log: DataFrame, keys, value_cols) -> DataFrame:
    """The newest version of every key in an upsert log with a ``batch_id`` column."""
    newest = F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


# ---------------------------------------------------------------------- reviews
def run_state_pairs(spark: SparkSession, review_dir: str, keys: DataFrame, out_dir: str, **opts) -> DataFrame:
    """Append (user_id, business_id) of arriving reviews of the selected businesses.

    ``keys`` is a fixed table of business ids; the stream is semi-joined with
    it, so repeated key rows never repeat a review.
    """
    reviews = stream_of(spark, review_dir, opts.get("max_files_per_trigger"))
    pairs = (
        reviews.where(F.col("user_id").isNotNull())
        .join(keys.select("business_id"), "business_id", "left_semi")
        .select("user_id", "business_id")
    )
    q = (
        pairs.writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{out_dir}/pairs")
    )
    _finish(q)
    return spark.read.parquet(f"{out_dir}/pairs")


def run_review_quarantine(spark: SparkSession, review_dir: str, business: DataFrame, out_dir: str, **opts) -> DataFrame:
    """Append each arriving review that cannot become a pair to a quarantine table, with the reason."""
    reviews = stream_of(spark, review_dir, opts.get("max_files_per_trigger"))
    q = (
        unusable_reviews(reviews, business)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{out_dir}/quarantine")
    )
    _finish(q)
    return _read_or_empty(spark, f"{out_dir}/quarantine", "review_id string, reason string")


def late_flag(lag_micros):
    return lag_micros > F.lit(LATE_AFTER_DAYS * MICROS_PER_DAY)


def run_late_reviews(spark: SparkSession, review_dir: str, out_dir: str, **opts) -> DataFrame:
    """Set aside reviews loaded more than 30 days after they were written.

    Late rows go to ``late/``, the others to ``on_time/``; both are written per
    micro-batch, so a replayed batch overwrites its own output.
    """
    reviews = stream_of(spark, review_dir, opts.get("max_files_per_trigger"))
    lag = F.unix_micros("loaded_at") - F.unix_micros("date")
    tagged = reviews.select(
        "*", late_flag(lag).alias("_late"), F.floor(lag / F.lit(MICROS_PER_DAY)).cast("long").alias("lag_days")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where("_late").select("review_id", "date", "loaded_at", "lag_days").write.mode("overwrite").parquet(
            f"{out_dir}/late/batch_id={batch_id}"
        )
        batch.where("not _late").drop("_late", "lag_days").write.mode("overwrite").parquet(
            f"{out_dir}/on_time/batch_id={batch_id}"
        )
        batch.unpersist()

    q = (
        tagged.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _finish(q)
    schema = "review_id string, date timestamp, loaded_at timestamp, lag_days bigint"
    return _read_or_empty(spark, f"{out_dir}/late", schema).select("review_id", "date", "loaded_at", "lag_days")


def run_dedup_reviews(spark: SparkSession, review_dir: str, out_dir: str, **opts) -> DataFrame:
    """Pass each review id on once; the ids seen so far live in the checkpointed state."""
    cols = ["review_id", "user_id", "business_id", "stars", "text", "date", "loaded_at"]
    reviews = stream_of(spark, review_dir, opts.get("max_files_per_trigger")).select(*cols)
    q = (
        reviews.dropDuplicates(["review_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{out_dir}/reviews")
    )
    _finish(q)
    return spark.read.parquet(f"{out_dir}/reviews")


def run_monthly_frequent_pairs(
    spark: SparkSession, review_dir: str, out_dir: str, delay: str = "30 days", divisor: int = 200, floor: int = 2,
    **opts,
) -> DataFrame:
    """Frequent business pairs per calendar month of review date, late reviews dropped.

    The stream passes every review on at once, without repeats, under a
    watermark on the review date, so only a review arriving more than ``delay``
    behind the newest date seen is dropped.  All rows accepted so far are then
    mined anew per month in one grouped run, with the month's support
    ``max(floor, ceil(N_month / divisor))``.
    """
    reviews = stream_of(spark, review_dir, opts.get("max_files_per_trigger"))
    daily = (
        reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .withWatermark("date", delay)
        .dropDuplicates(["date", "user_id", "business_id"])
        .select(F.col("date").alias("day"), "user_id", "business_id")
    )
    q = (
        daily.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{out_dir}/accepted")
    )
    _finish(q)
    accepted = _read_or_empty(spark, f"{out_dir}/accepted", "day timestamp, user_id string, business_id string")
    pairs = accepted.select(
        F.date_format("day", "yyyy-MM").alias("month"),
        F.col("user_id").alias("basket_id"),
        F.col("business_id").alias("item"),
    )
    n = pairs.select("month", "basket_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    s = F.greatest(F.lit(floor), F.ceil(F.col("n") / F.lit(divisor))).cast("long")
    found = mine(pairs, group_cols=["month"], thresholds=n.select("month", s.alias("s"), s.alias("t")),
                 max_size=2, state_dir=run_dir(spark, "monthly-pairs"))
    return found.where(F.col("k") == 2).select("month", "itemset", "support")


# ---------------------------------------------------------------------- pair lines
def run_user_baskets(spark: SparkSession, lines_dir: str, out_dir: str, **opts) -> DataFrame:
    """Maintain user baskets as lines arrive; quarantine lines with three or more fields.

    The basket sets live in the aggregation state; each micro-batch appends
    the new version of every basket it changed to an upsert log, and the
    table is the newest version per basket id.
    """
    lines = stream_of(spark, lines_dir, opts.get("max_files_per_trigger"))
    quarantine = classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "source", "line_no", "value", "reason"
    )
    q1 = (
        quarantine.writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoint_quarantine")
        .trigger(availableNow=True)
        .start(f"{out_dir}/quarantine")
    )
    baskets = pairs_from_lines(lines).groupBy("basket_id").agg(F.array_sort(F.collect_set("item")).alias("items"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.select("basket_id", "items", F.size("items").alias("n_items")).write.mode("overwrite").parquet(
            f"{out_dir}/log/batch_id={batch_id}"
        )

    q2 = (
        baskets.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{out_dir}/_checkpoint_baskets")
        .trigger(availableNow=True)
        .start()
    )
    _finish(q1)
    _finish(q2)
    log = _read_or_empty(spark, f"{out_dir}/log", "basket_id string, items array<string>, n_items int, batch_id bigint")
    return latest_per_key(log, ["basket_id"], ["items", "n_items"])


def run_item_support(spark: SparkSession, lines_dir: str, out_dir: str, **opts) -> DataFrame:
    """Running count of distinct baskets per item: pairs deduplicated in state, then counted."""
    lines = stream_of(spark, lines_dir, opts.get("max_files_per_trigger"))
    counts = pairs_from_lines(lines).dropDuplicates(["basket_id", "item"]).groupBy("item").agg(
        F.count(F.lit(1)).alias("support")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/log/batch_id={batch_id}")

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _finish(q)
    log = _read_or_empty(spark, f"{out_dir}/log", "item string, support bigint, batch_id bigint")
    return latest_per_key(log, ["item"], ["support"])


def run_pair_support(spark: SparkSession, lines_dir: str, out_dir: str, **opts) -> DataFrame:
    """Running supports of item pairs over the whole stream's baskets.

    Each micro-batch finds its pairs not seen before, and pairs each with the
    items its basket already had and with the other new items, so a pair counts
    once per basket however often or late its lines arrive.  The batch then
    appends the new support of every item pair it changed to an upsert log.
    """
    lines = stream_of(spark, lines_dir, opts.get("max_files_per_trigger"))
    pairs = pairs_from_lines(lines)
    seen_schema = "basket_id string, item string, batch_id bigint"
    log_schema = "itemset array<string>, support bigint, batch_id bigint"

    def update(batch: DataFrame, batch_id: int) -> None:
        seen = _read_or_empty(spark, f"{out_dir}/seen", seen_schema).where(F.col("batch_id") < batch_id)
        fresh = batch.select("basket_id", "item").distinct().join(
            seen.select("basket_id", "item"), ["basket_id", "item"], "left_anti"
        )
        fresh = fresh.persist()
        old = seen.select("basket_id", F.col("item").alias("other"))
        with_old = fresh.join(old, "basket_id")
        new_b = fresh.select("basket_id", F.col("item").alias("other"))
        with_new = fresh.join(new_b, "basket_id").where(F.col("item") < F.col("other"))
        found = with_old.unionByName(with_new).groupBy(
            F.array(F.least("item", "other"), F.greatest("item", "other")).alias("itemset")
        ).agg(F.count(F.lit(1)).alias("more"))
        log = _read_or_empty(spark, f"{out_dir}/log", log_schema).where(F.col("batch_id") < batch_id)
        # Supports only grow, so the largest version is the newest.
        before = log.groupBy("itemset").agg(F.max("support").alias("before"))
        found.join(before, "itemset", "left").select(
            "itemset", (F.col("more") + F.coalesce("before", F.lit(0))).alias("support")
        ).write.mode("overwrite").parquet(f"{out_dir}/log/batch_id={batch_id}")
        fresh.write.mode("overwrite").parquet(f"{out_dir}/seen/batch_id={batch_id}")
        fresh.unpersist()

    q = (
        pairs.writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _finish(q)
    return latest_per_key(_read_or_empty(spark, f"{out_dir}/log", log_schema), ["itemset"], ["support"])


def run_frequent_refresh(
    spark: SparkSession, lines_dir: str, out_dir: str, divisor: int = 200, floor: int = 20, **opts
) -> DataFrame:
    """Re-mine frequent itemsets whenever pair files arrive and publish a snapshot per arrival.

    Each micro-batch stores its lines under its batch id, mines all lines
    stored so far and writes the snapshot to ``snapshots/batch_id=<id>``; the
    newest snapshot is the published result.
    """
    lines = stream_of(spark, lines_dir, opts.get("max_files_per_trigger"))
    lines_schema = "source string, line_no bigint, value string, batch_id bigint"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.select("source", "line_no", "value").write.mode("overwrite").parquet(
            f"{out_dir}/lines/batch_id={batch_id}"
        )
        so_far = spark.read.schema(lines_schema).parquet(f"{out_dir}/lines").where(F.col("batch_id") <= batch_id)
        pairs = pairs_from_lines(so_far)
        s = relative_support(count_baskets(pairs), divisor, floor)
        snap = frequent_itemsets(pairs, s, state_dir=f"{out_dir}/mining/batch_id={batch_id}")
        snap.write.mode("overwrite").parquet(f"{out_dir}/snapshots/batch_id={batch_id}")

    q = (
        lines.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _finish(q)
    snaps = _read_or_empty(
        spark, f"{out_dir}/snapshots", "k int, itemset array<string>, support bigint, batch_id bigint"
    )
    last = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.where(F.col("batch_id") == F.lit(last)).select("k", "itemset", "support")
