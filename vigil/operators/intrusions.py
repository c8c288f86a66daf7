"""Likely break-ins: logins that worked after the same address was blocked and refused."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.buckets import MICROS_PER_HOUR, bucket_index
from vigil.operators.auth import is_success, timed
from vigil.topics import AUTH, FIREWALL, GATEWAY

COUNTS = ("blocked", "failed", "requests", "errors")


def _events(log: DataFrame, address: str, **counted: Column) -> DataFrame:
    """Per address and instant, how many events of each kind ``log`` has."""
    rows = timed(log.where(F.col(address).isNotNull()))
    kinds = [F.count_if(counted.get(kind, F.lit(False))).alias(kind) for kind in COUNTS]
    return rows.groupBy(F.col(address).alias("source_ip"), "event_time").agg(*kinds)


def intrusion_chains(silvers: dict[str, DataFrame], hours: int = 1) -> DataFrame:
    """Successful logins with at least one blocked connection and one failed login
    from their address in the ``hours`` before, and the API requests and errors
    from it in the ``hours`` from the login on.

    Each login asks for the events so far at three times: when its lookback
    starts, at the login, and when its lookahead ends. The differences are its
    counts, so the work grows with the number of rows, not of pairs. Events are
    first counted per address and instant. Then they are dealt to their own
    span of ``hours`` and to both neighbours, so a span holds all that its
    logins can ask for.
    """
    span = hours * MICROS_PER_HOUR
    auth, firewall, gateway = (silvers[spec.topic] for spec in (AUTH, FIREWALL, GATEWAY))
    events = reduce(
        DataFrame.unionByName,
        [
            _events(firewall.where(FIREWALL.flag()), FIREWALL.address, blocked=F.lit(True)),
            _events(auth.where(AUTH.flag()), AUTH.address, failed=F.lit(True)),
            _events(gateway, GATEWAY.address, requests=F.lit(True), errors=GATEWAY.flag()),
        ],
    )
    us, home = F.unix_micros("event_time"), bucket_index("event_time", span)
    dealt = events.select(
        "source_ip", F.explode(F.array(home - 1, home, home + 1)).alias("bucket"), us.alias("at"), *COUNTS
    )
    logins = (
        timed(auth.where(is_success() & F.col("source_ip").isNotNull()))
        .groupBy("source_ip", "username", "event_time")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    asked = logins.withColumn("step", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).select(
        "*", home.alias("bucket"), (us + F.col("step") * span).alias("at")
    )
    earlier = Window.partitionBy("source_ip", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    so_far = dealt.unionByName(asked, allowMissingColumns=True).select(
        "source_ip", "username", "event_time", "copies", "step", *[F.sum(kind).over(earlier).alias(kind) for kind in COUNTS]
    )

    def between(kind: str, start: int, end: int) -> Column:
        sign = F.when(F.col("step") == end, 1).when(F.col("step") == start, -1).otherwise(0)
        return F.sum(sign * F.coalesce(kind, F.lit(0))).cast("long")

    return (
        so_far.where(F.col("step").isNotNull())
        .groupBy("source_ip", "username", "event_time", "copies")
        .agg(
            between("blocked", -1, 0).alias("blocked_before"),
            between("failed", -1, 0).alias("failed_before"),
            between("requests", 0, 1).alias("requests_after"),
            between("errors", 0, 1).alias("errors_after"),
        )
        .where("blocked_before > 0 AND failed_before > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select(
            "source_ip",
            "username",
            F.col("event_time").alias("login_time"),
            "blocked_before",
            "failed_before",
            "requests_after",
            "errors_after",
        )
    )
