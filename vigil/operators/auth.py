"""SSH authentication analytics.

A failed login is a row whose ``status`` is exactly ``'failed'`` (case and
spaces matter); repeated rows count each time. Time-based results use the
parsed event time and ignore rows without one.

Attack traffic is skewed: one address can send a large share of all rows.
Grouped counts absorb that with partial aggregation before the shuffle. The
two order-dependent analyses (bursts, success after failures) would normally
sort every row of an address in one task; here they are split by time bucket
so a task only ever holds a few minutes of one address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigil.functions.buckets import MICROS_PER_MINUTE, bucket_index, utc_date, utc_hour
from vigil.functions.event_time import event_time

FAILED = "failed"
SUCCESS = "success"


def is_failed() -> F.Column:
    return F.col("status") == F.lit(FAILED)


def is_success() -> F.Column:
    return F.col("status") == F.lit(SUCCESS)


def timed(auth: DataFrame) -> DataFrame:
    """Rows with a parsed ``event_time``; rows without one are dropped."""
    return auth.withColumn("event_time", event_time("timestamp")).where(F.col("event_time").isNotNull())


def failed_logins_hourly(auth: DataFrame) -> DataFrame:
    """Failed logins and distinct targeted usernames per UTC hour and address."""
    failed = timed(auth.where(is_failed()))
    return failed.groupBy(utc_hour("event_time").alias("hour_start"), "source_ip").agg(
        F.count(F.lit(1)).alias("failed_attempts"),
        F.count_distinct("username").alias("distinct_users"),
    )


def credential_stuffing_users(auth: DataFrame) -> DataFrame:
    """Failed logins and distinct source addresses per username and UTC day."""
    failed = timed(auth.where(is_failed() & F.col("username").isNotNull()))
    return failed.groupBy("username", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("failed_attempts"),
        F.count_distinct("source_ip").alias("distinct_sources"),
    )


def failed_login_ratio_by_ip(auth: DataFrame) -> DataFrame:
    """Failed and successful logins per address over the whole log, and the
    share that failed. Other statuses count in neither."""
    rows = auth.where(F.col("source_ip").isNotNull() & (is_failed() | is_success()))
    counts = rows.groupBy("source_ip").agg(
        F.count_if(is_failed()).alias("failed"),
        F.count_if(is_success()).alias("succeeded"),
    )
    return counts.withColumn(
        "failure_ratio", F.col("failed").cast("double") / (F.col("failed") + F.col("succeeded"))
    )


def top_targeted_usernames(auth: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` usernames by failed logins, with how many addresses tried them.

    The ranking is a top-k: each partition keeps its best ``top`` rows and only
    those are merged, so no task sees every username.
    """
    failed = auth.where(is_failed() & F.col("username").isNotNull())
    per_user = failed.groupBy("username").agg(
        F.count(F.lit(1)).alias("failed"), F.count_distinct("source_ip").alias("sources")
    )
    order = [F.col("failed").desc(), F.col("username").asc()]
    best = per_user.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "username", "failed", "sources"
    )


def attack_bursts(auth: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Split each address's failed logins into bursts separated by quiet gaps
    of ``gap_minutes`` or more.

    Two events in the same ``gap``-wide time bucket are less than a gap apart,
    so a bucket never straddles two bursts. One scan feeds a skew-proof
    partial aggregate per (address, bucket, username); the gap rule then runs
    over each address's bucket summaries, whose number is bounded by the time
    span, not by the number of attempts; burst totals and distinct usernames
    are summed from the per-username rows.
    """
    gap_us = gap_minutes * MICROS_PER_MINUTE
    failed = timed(auth.where(is_failed())).withColumn("bucket", bucket_index("event_time", gap_us))

    # One row per (address, bucket, username): a partial aggregate that also
    # carries each bucket's distinct usernames (NULL usernames form one row).
    per_user = failed.groupBy("source_ip", "bucket", "username").agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("attempts"),
    )
    buckets = per_user.groupBy("source_ip", "bucket").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )
    by_ip = Window.partitionBy("source_ip").orderBy("bucket")
    previous_last = F.lag("last_time").over(by_ip)
    starts = F.when(
        previous_last.isNull()
        | (F.unix_micros(F.col("first_time")) - F.unix_micros(previous_last) >= F.lit(gap_us)),
        1,
    ).otherwise(0)
    numbered = (
        buckets.withColumn("starts_burst", starts)
        .withColumn(
            "burst_no", F.sum("starts_burst").over(by_ip.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        .select(F.col("source_ip").alias("a_ip"), F.col("bucket").alias("a_bucket"), "burst_no")
    )
    assigned = per_user.join(
        numbered, per_user["source_ip"].eqNullSafe(numbered["a_ip"]) & (per_user["bucket"] == numbered["a_bucket"])
    )
    bursts = assigned.groupBy("source_ip", "burst_no").agg(
        F.min("first_time").alias("burst_start"),
        F.max("last_time").alias("burst_end"),
        F.sum("attempts").alias("attempts"),
        F.count_distinct("username").alias("distinct_users"),
    )
    return bursts.select(
        "source_ip",
        "burst_start",
        "burst_end",
        F.col("attempts").cast("long").alias("attempts"),
        F.col("distinct_users").cast("long").alias("distinct_users"),
    )


def login_success_after_failures(auth: DataFrame, lookback_minutes: int = 5) -> DataFrame:
    """Successful logins preceded by failed logins from the same address in the
    ``lookback_minutes`` before them (the success's own instant excluded).

    Per address, in order of time, each success asks twice how many failures
    came before: at its own time and at the start of its lookback. The
    difference is its answer, so the work grows with the number of rows only,
    however busy an address is. Rows are dealt by address and lookback-wide
    bucket; a failure also goes to the next bucket, which then holds every
    failure that its successes can look back to.
    """
    window_us = lookback_minutes * MICROS_PER_MINUTE
    rows = timed(auth.where(F.col("source_ip").isNotNull() & (is_failed() | is_success()))).select(
        "source_ip",
        F.when(is_success(), F.col("username")).alias("username"),
        "event_time",
        F.unix_micros("event_time").alias("us"),
        is_failed().alias("failure"),
    )
    home = bucket_index("event_time", window_us)

    def place(bucket: Column, at: Column, sign: int) -> Column:
        return F.struct(bucket.alias("bucket"), at.alias("at"), F.lit(sign).alias("sign"))

    us = F.col("us")
    placed = rows.withColumn(
        "place",
        F.explode(
            F.when(F.col("failure"), F.array(place(home, us, 0), place(home + 1, us, 0))).otherwise(
                F.array(place(home, us, 1), place(home, us - window_us, -1))
            )
        ),
    ).select("source_ip", "username", "event_time", "failure", "place.*")
    earlier = Window.partitionBy("source_ip", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    counted = placed.withColumn("failures", F.count(F.when(F.col("failure"), F.lit(1))).over(earlier))
    # Successes that are equal in all columns share an answer; each is returned.
    answers = (
        counted.where(~F.col("failure"))
        .groupBy("source_ip", "bucket", "username", "event_time")
        .agg(F.sum(F.col("sign") * F.col("failures")).alias("total"), F.count_if(F.col("sign") == 1).alias("copies"))
        .where(F.col("total") > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    )
    return answers.select(
        "source_ip",
        "username",
        F.col("event_time").alias("success_time"),
        F.call_function("div", "total", "copies").cast("long").alias("prior_failures"),
    )
