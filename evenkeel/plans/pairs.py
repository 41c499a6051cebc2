"""Jobs over ``left_pairs`` (skewed records) and ``right_pairs`` (per-key versions).

left_pairs: rec_id, key, value, amount_cents, event_time, ingest_time; one key
holds about a tenth of the rows and rows with one rec_id are redelivered
copies.  right_pairs: key, version, value, updated_at; a key's current value
is its highest version.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators import aggregate as agg
from evenkeel.operators import join as J
from evenkeel.operators import partition as part
from evenkeel.operators import profile as prof
from evenkeel.operators.records import dedup_records, quality_report
from evenkeel.operators import salt as salting
from evenkeel.session import input_tag, job_dir
from evenkeel.sources.sink import write_table
from evenkeel.sources.tables import read_table

log = logging.getLogger(__name__)

KEY = "key"
# The literal tag table of the inline join: (key, tag).
INLINE_TAGS = [(9500000, "first"), (77, "second")]
# Hot keys given to the hot/cold split.
GIVEN_HOT_KEYS = [9500000, 77]


def left_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The left_pairs table as stored."""
    return read_table(spark, folder, "left_pairs")


def right_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The right_pairs table as stored."""
    return read_table(spark, folder, "right_pairs")


def _left_side(spark, folder):
    return left_pairs(spark, folder).select(KEY, "rec_id", F.col("value").alias("left_value"))


def _right_side(spark, folder):
    return right_pairs(spark, folder).select(KEY, "version", F.col("value").alias("right_value"))


_JOIN_COLS = [KEY, "rec_id", "left_value", "version", "right_value"]


# -- profiling ---------------------------------------------------------------


def key_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per key (null keys as one row), ranked most frequent first."""
    return prof.key_frequency(left_pairs(spark, folder), KEY).select(KEY, "n", "rank")


def top_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The two most frequent non-null keys by exact count."""
    return prof.top_keys(left_pairs(spark, folder), KEY, 2).select("rank", KEY, "n")


def hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The two hottest keys of a 10% row sample, with estimated row counts."""
    return prof.hot_keys(left_pairs(spark, folder), KEY, k=2, fraction=0.1)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A 10% Bernoulli sample of the rows, repeatable with its seed."""
    return prof.sample_rows(left_pairs(spark, folder), 0.1)


def sampled_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per key within a 10% sample, null keys as one row."""
    return prof.key_counts(prof.sample_rows(left_pairs(spark, folder), 0.1), KEY)


def unit_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's key with the count 1, the input of a sum per key."""
    return left_pairs(spark, folder).select(KEY, F.lit(1).cast("bigint").alias("n"))


def sort_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per key with the count first, sorted by count descending, then key."""
    counts = prof.key_counts(left_pairs(spark, folder), KEY)
    return counts.select("n", KEY).orderBy(F.col("n").desc(), F.col(KEY).asc_nulls_last())


def skew_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the key's skew."""
    return prof.skew_profile(left_pairs(spark, folder), KEY)


def approx_top_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated ten most frequent keys, one bounded-memory pass."""
    return prof.approx_top_keys(left_pairs(spark, folder), KEY, 10)


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct non-null keys."""
    return prof.approx_distinct_keys(left_pairs(spark, folder), KEY)


def approx_key_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of rows per key: how far the heaviest keys stand out."""
    return prof.approx_key_count_quantiles(left_pairs(spark, folder), KEY)


def join_fanout_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Output rows of the left/right join per key, computed from key counts."""
    return prof.join_fanout(left_pairs(spark, folder), right_pairs(spark, folder), KEY)


def left_pairs_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each quality check."""
    return quality_report(left_pairs(spark, folder))


def dedup_left_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record id."""
    return dedup_records(left_pairs(spark, folder), "rec_id")


def drop_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """All rows except those of the hottest key; logs the dropped key."""
    rest, dropped = prof.drop_hot_keys(left_pairs(spark, folder), KEY, 1)
    for d in dropped:
        log.warning("dropped hot key %s with %d rows", d.key, d.rows)
    return rest


def split_hot_cold(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the given hot keys and all other rows, stored as two tables and read back tagged by side."""
    df = left_pairs(spark, folder).select("rec_id", KEY)
    root = job_dir(spark, input_tag(folder), "split")
    hot, cold = prof.split_hot_cold(df, KEY, GIVEN_HOT_KEYS)
    hot, cold = write_table(hot, f"{root}/hot"), write_table(cold, f"{root}/cold")
    return hot.withColumn("side", F.lit("hot")).unionByName(cold.withColumn("side", F.lit("cold")))


# -- salting -----------------------------------------------------------------


def add_salt(spark: SparkSession, folder: str) -> DataFrame:
    """A stable salt in 0..9 per row, hashed from the record id."""
    df = left_pairs(spark, folder).select("rec_id", KEY)
    return salting.add_salt(df, 10, by=["rec_id"], name="salt")


def replicate_right(spark: SparkSession, folder: str) -> DataFrame:
    """Every right_pairs row once per salt 0..99."""
    df = right_pairs(spark, folder).select(KEY, "version", "value")
    return salting.replicate(df, 100, "salt")


# -- aggregation -------------------------------------------------------------


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Plain rows and amount total per key."""
    return agg.aggregate(left_pairs(spark, folder), [KEY], agg.totals_aggs())


def salted_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amount total per key in two stages over 10 salts."""
    return agg.salted_aggregate(left_pairs(spark, folder), [KEY], agg.totals_aggs(), 10, ["rec_id"])


def salted_partial_sum(spark: SparkSession, folder: str) -> DataFrame:
    """First stage only, salt = (rec_id div 10) mod 10."""
    salt = F.expr("(rec_id div 10) % 10")
    return agg.salted_partial_sum(left_pairs(spark, folder), KEY, salt)


def salted_multi_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum, min, max and average per key from salted partials."""
    aggs = [
        agg.Agg("rows", None, "n_rows"),
        agg.Agg("count", "amount_cents", "n_amounts"),
        agg.Agg("sum", "amount_cents", "sum_cents"),
        agg.Agg("min", "amount_cents", "min_cents"),
        agg.Agg("max", "amount_cents", "max_cents"),
        agg.Agg("avg", "amount_cents", "avg_cents"),
    ]
    return agg.salted_aggregate(left_pairs(spark, folder), [KEY], aggs, 10, ["rec_id"])


def split_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Hot keys (from a sample) summed with salts, the rest plainly."""
    return agg.split_aggregate(
        left_pairs(spark, folder), KEY, agg.totals_aggs(), k=2, salts=10, salt_by=["rec_id"]
    )


def recursive_salt_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Sum per key, no first-stage group above 50,000 rows."""
    return agg.recursive_salt_aggregate(
        left_pairs(spark, folder), KEY, agg.totals_aggs(), 50_000, ["rec_id"]
    )


def group_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every key's non-null values in one sorted list; partial lists sorted over 10 salts."""
    return agg.group_values(left_pairs(spark, folder), KEY, "value", salts=10, salt_by=["rec_id"])


def salted_group_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every key's sorted values, with the number and greatest length of the partial lists over 10 salts."""
    return agg.salted_group_values(left_pairs(spark, folder), KEY, "value", 10, ["rec_id"])


def group_values_by_width(spark: SparkSession, folder: str, partitions: int = 24) -> DataFrame:
    """Every key's sorted values, grouped in ``partitions`` partitions; ``pid`` tells which one holds the key."""
    placed = part.place_by_id(left_pairs(spark, folder), F.pmod(F.hash(KEY), F.lit(partitions)), partitions)
    grouped = placed.groupBy("pid", KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list("value")).alias("vals")
    )
    return grouped.select(KEY, "pid", "n_rows", "vals")


def last_value_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each right_pairs key."""
    return agg.last_value_by_key(right_pairs(spark, folder), KEY, "version", ["value", "updated_at"])


def daily_key_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records and amount total per event day and key."""
    df = dedup_records(left_pairs(spark, folder), "rec_id").withColumn("day", F.to_date("event_time"))
    return df.groupBy("day", KEY).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("amount_cents").alias("total_cents")
    )


def totals_by_right_value(spark: SparkSession, folder: str) -> DataFrame:
    """Records and amounts per current right_pairs value.

    Records are totalled per key before the lookup, so the join sees one
    row per key instead of the hot key's rows.
    """
    per_key = dedup_records(left_pairs(spark, folder), "rec_id").groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("amount_cents").alias("total_cents")
    )
    current = agg.last_value_by_key(right_pairs(spark, folder), KEY, "version", ["value"])
    looked = J.broadcast_join(
        per_key, current.select(KEY, F.col("value").alias("right_value")), KEY, "left",
        size_of=right_pairs(spark, folder).select(KEY, "value"),
    )
    return looked.groupBy("right_value").agg(
        F.sum("n_records").cast("bigint").alias("n_records"), F.sum("total_cents").alias("total_cents")
    )


# -- joins -------------------------------------------------------------------


def shuffle_join(spark: SparkSession, folder: str) -> DataFrame:
    """The plain inner join on key, all versions."""
    return J.shuffle_join(_left_side(spark, folder), _right_side(spark, folder), KEY).select(*_JOIN_COLS)


def broadcast_multi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join with right_pairs sent whole to every task."""
    right = _right_side(spark, folder).filter(F.col(KEY).isNotNull())
    return J.broadcast_join(_left_side(spark, folder), right, KEY, "inner").select(*_JOIN_COLS)


def broadcast_lookup(spark: SparkSession, folder: str, **limits: int) -> DataFrame:
    """Each left row with its key's current right version and value."""
    right = right_pairs(spark, folder).select(
        KEY, F.col("version").alias("right_version"), F.col("value").alias("right_value")
    )
    out = J.broadcast_lookup(_left_side(spark, folder), right, KEY, "right_version", ["right_value"], **limits)
    return out.select(KEY, "rec_id", "left_value", "right_version", "right_value")


def broadcast_fallback_join(spark: SparkSession, folder: str) -> DataFrame:
    """The same lookup with at most 100 rows sent to every task, so keys are salted by their size instead."""
    return broadcast_lookup(spark, folder, max_rows=100, rows_per_task=500)


def membership_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Left rows whose key occurs in right_pairs."""
    return J.membership_filter(left_pairs(spark, folder), right_pairs(spark, folder), KEY)


def inline_table_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left rows joined to a literal two-row tag table."""
    tags = spark.createDataFrame(INLINE_TAGS, "key bigint, tag string")
    return left_pairs(spark, folder).join(F.broadcast(tags), KEY).select("rec_id", KEY, "tag")


def salted_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join over 100 salts; equals the plain join."""
    out = J.salted_join(_left_side(spark, folder), _right_side(spark, folder), KEY, "inner", 100, ["rec_id"])
    return out.select(*_JOIN_COLS)


def salted_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left outer join over 100 salts; unmatched left rows kept once."""
    out = J.salted_join(_left_side(spark, folder), _right_side(spark, folder), KEY, "left", 100, ["rec_id"])
    return out.select(*_JOIN_COLS)


def salted_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left rows whose key has no right row, with the salted layout."""
    return J.salted_join(left_pairs(spark, folder), right_pairs(spark, folder), KEY, "left_anti", 100, ["rec_id"])


def salted_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left rows whose key occurs in right_pairs, with the salted layout, for
    key sets too large to send to every task."""
    return J.salted_join(left_pairs(spark, folder), right_pairs(spark, folder), KEY, "left_semi", 100, ["rec_id"])


def split_skew_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join salting only the sampled hottest key."""
    out = J.split_skew_join(_left_side(spark, folder), _right_side(spark, folder), KEY, "inner", k=1, salt_by=["rec_id"])
    return out.select(*_JOIN_COLS)


def multi_hot_split_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join salting the five sampled hottest keys, each in proportion to its rows."""
    out = J.split_skew_join(_left_side(spark, folder), _right_side(spark, folder), KEY, "inner", k=5, salt_by=["rec_id"])
    return out.select(*_JOIN_COLS)


def sized_salted_join(spark: SparkSession, folder: str, rows_per_task: int = 500) -> DataFrame:
    """Inner join where each key's salts follow its exact left row count."""
    out = J.sized_salted_join(_left_side(spark, folder), _right_side(spark, folder), KEY, "inner", rows_per_task, ["rec_id"])
    return out.select(*_JOIN_COLS)


# -- placement ---------------------------------------------------------------


def pinned_partitioning(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per partition under the pinned 12-partition rule, read from the real placement."""
    placed = part.pin_partitions(left_pairs(spark, folder), KEY, 12)
    return part.partition_sizes(placed, 12)


def set_parallelism(spark: SparkSession, folder: str, partitions: int = 48) -> DataFrame:
    """All rows, hash-partitioned by key into ``partitions`` partitions."""
    return part.set_parallelism(left_pairs(spark, folder), partitions, [KEY])


def adaptive_parallelism(spark: SparkSession, folder: str, target_rows: int = 1_000_000) -> DataFrame:
    """All rows, partitioned by key into ceil(rows / target_rows) partitions."""
    return part.adaptive_parallelism(left_pairs(spark, folder), KEY, target_rows, ["rec_id"])


def balanced_key_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Whole keys assigned greedily by size to 12 partitions."""
    return part.balanced_key_placement(left_pairs(spark, folder), KEY, 12)

