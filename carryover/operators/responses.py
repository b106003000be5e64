"""Analyses of the log of create responses from load runs.

The log is append-only and arrives out of order: a response can be
delivered twice, and some arrive days late, after answers of later runs.
Every analysis first collapses exact repeats (rows equal in every column
are one response), then groups by key or run with partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import descending_text_key, error_class

KEY = ["object", "source_table", "key_value"]


def distinct_responses(log: DataFrame) -> DataFrame:
    """Each response once, however often it was delivered."""
    return log.distinct()


def final_outcomes(log: DataFrame) -> DataFrame:
    """One final outcome per ``(object, source_table, key_value)``.

    A key that succeeded in any response is a success, with the id and
    errors of its latest success by ``sent_at`` (ties: greatest id).
    Otherwise it is a failure with the errors of its latest failure (ties:
    latest ``received_at``, then the smallest errors text).  Arrival order
    plays no part, so a late failure never overrides a success.  All of it
    is one aggregate: ``max`` of a struct whose fields sort in that order.
    """
    r = distinct_responses(log)
    rank = F.struct(
        F.col("success").alias("success"),
        F.col("sent_at").alias("sent_at"),
        F.when(F.col("success"), F.col("id")).alias("id_order"),
        F.when(~F.col("success"), F.col("received_at")).alias("received_order"),
        F.when(~F.col("success"), descending_text_key(F.to_json(F.col("errors")))).alias("errors_order"),
        F.col("id").alias("id"),
        F.col("errors").alias("errors"),
    )
    return (
        r.groupBy(*KEY)
        .agg(
            F.max(rank).alias("_best"),
            F.count(F.lit(1)).alias("attempts"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .select(
            *KEY,
            F.col("_best.success").alias("success"),
            F.when(F.col("_best.success"), F.col("_best.id")).alias("id"),
            F.col("_best.errors").alias("errors"),
            "attempts",
            "last_sent_at",
        )
    )


def run_summary(log: DataFrame) -> DataFrame:
    """Per run: its object and source, responses, successes, failures and times."""
    r = distinct_responses(log)
    return r.groupBy("run_id").agg(
        F.min("object").alias("object"),
        F.min("source_table").alias("source_table"),
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("success"), 1)).alias("succeeded"),
        F.count(F.when(~F.col("success"), 1)).alias("failed"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("received_at").alias("last_received_at"),
    )


def failure_reasons(log: DataFrame) -> DataFrame:
    """Failed creates by error class, with keys affected and later successes.

    A key of a class counts as later succeeded when it has a success sent
    after one of its failures of that class, i.e. after the earliest one.
    """
    r = distinct_responses(log)
    fails = r.filter(~F.col("success")).withColumn("error_class", error_class(F.col("errors")))
    per_key = fails.groupBy("error_class", *KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("sent_at").alias("first_fail")
    )
    last_ok = r.filter(F.col("success")).groupBy(*KEY).agg(F.max("sent_at").alias("last_ok"))
    joined = per_key.join(last_ok, KEY, "left")
    return joined.groupBy("error_class").agg(
        F.sum("n").alias("failures"),
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("last_ok") > F.col("first_fail"), 1)).alias("later_succeeded"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds with microseconds between two times without a zone, whatever the session's zone."""

    def in_day(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("SECOND"), t)

    return F.datediff(end, start).cast("bigint") * 86_400 + in_day(end) - in_day(start)


def late_responses(log: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Responses answered more than ``threshold_seconds`` after sending.

    ``overtaken`` tells whether a response of a later run was received
    first.  Per run only the earliest receipt matters, and a suffix minimum
    over runs (one row per run, a small window) answers that for every late
    response with one join on ``run_id``.
    """
    r = distinct_responses(log)
    delay = seconds_between(F.col("sent_at"), F.col("received_at"))
    late = r.filter(delay > F.lit(threshold_seconds)).withColumn(
        "delay_seconds", F.floor(delay).cast("bigint")
    )
    first_rx = r.groupBy("run_id").agg(F.min("received_at").alias("first_rx"))
    later = Window.orderBy(F.col("run_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = first_rx.withColumn("later_first_rx", F.min("first_rx").over(later)).select("run_id", "later_first_rx")
    return late.join(after, "run_id", "left").select(
        "run_id",
        "key_value",
        "success",
        "sent_at",
        "received_at",
        "delay_seconds",
        F.coalesce(F.col("later_first_rx") < F.col("received_at"), F.lit(False)).alias("overtaken"),
    )


def double_loads(log: DataFrame) -> DataFrame:
    """Keys for which more than one record was created."""
    ok = distinct_responses(log).filter(F.col("success") & F.col("id").isNotNull())
    per_id = ok.groupBy(*KEY, "id").agg(F.min("sent_at").alias("sent"))
    return (
        per_id.groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.count(F.lit(1)).alias("records"),
            F.min("sent").alias("first_created"),
        )
        .filter(F.col("records") > 1)
    )


def latency_quantiles(log: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of seconds from send to answer.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so the cost does not grow with the number of responses; the value
    returned is an actual latency whose rank is within ``1/accuracy`` of
    the exact one.
    """
    r = distinct_responses(log)
    lat = seconds_between(F.col("sent_at"), F.col("received_at")).cast("double")
    qarr = F.array(*[F.lit(q) for q in qs])
    est = r.select(lat.alias("latency")).agg(F.percentile_approx("latency", qarr, accuracy).alias("v"))
    return est.select(
        F.inline(F.arrays_zip(qarr.alias("q"), F.col("v").alias("latency_seconds")))
    ).select(F.col("q").cast("double"), F.col("latency_seconds").cast("double"))
