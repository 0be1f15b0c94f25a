"""Looking back: outages of pipelines, accesses without a grant, what drove
anomalies, what recommendations saved, and who pays for a month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.columns import as_date, cents, to_datetime
from costscope.operators.access import is_active, is_admin
from costscope.operators.monitoring import unique_runs
from costscope.operators.pricing import once_per_record, price_is_valid, priced_active_usage, tagged_usage

DRIVER_KEY = ["workspace_id", "cluster_id", "compute_type"]


def pipeline_outages(logs: DataFrame, now: str | dt.datetime, limit_hours: float = 2.0) -> DataFrame:
    """One row per outage: from a pipeline's first failed run to its next success.

    A failed run and the success that ends its outage have the same number of
    successes before them. These are counted within each day and added up over
    days, so a pipeline that runs very often is not sorted in one task.
    """
    runs = unique_runs(logs).filter(F.col("status").isin("failed", "success")).withColumn("day", F.to_date("start_time"))
    success = F.when(F.col("status") == "success", 1).otherwise(0)
    per_day = runs.groupBy("pipeline_name", "day").agg(F.sum(success).alias("successes"))
    days_before = Window.partitionBy("pipeline_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_day.select("pipeline_name", "day", F.coalesce(F.sum("successes").over(days_before), F.lit(0)).alias("earlier"))
    that_day = Window.partitionBy("pipeline_name", "day").orderBy("start_time", "log_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (runs.withColumn("before", F.coalesce(F.sum(success).over(that_day), F.lit(0)))
              .join(earlier, ["pipeline_name", "day"]).withColumn("before", F.col("before") + F.col("earlier")))
    failed = F.col("status") == "failed"
    first = F.min(F.when(failed, F.struct("start_time", "log_id", "error_message"))).alias("first")
    outages = (placed.groupBy("pipeline_name", "before")
               .agg(first, F.count(F.when(failed, 1)).alias("failed_runs"), F.max(F.when(~failed, F.col("start_time"))).alias("recovered_at"))
               .filter("failed_runs > 0"))
    until = F.coalesce("recovered_at", F.lit(to_datetime(now)))
    hours = (F.unix_micros(until) - F.unix_micros("first.start_time")) / 3.6e9
    return outages.select("pipeline_name", F.col("first.log_id").alias("first_log_id"), F.col("first.start_time").alias("started_at"),
                          "recovered_at", "failed_runs", hours.alias("outage_hours"), (hours <= limit_hours).alias("within_limit"),
                          F.col("first.error_message").alias("error_message"))


def unauthorized_access(audit: DataFrame, perms: DataFrame) -> DataFrame:
    """Accesses to projects for which the user held no active grant at that time.

    Grants become periods: one per grant of a project until the next one, and per
    user the times with any admin grant and with an active one. An access falls
    into at most one period of either kind, so joins by user and time never repeat it.
    """
    admin = F.coalesce(is_admin(), F.lit(False))
    pair = Window.partitionBy("user_id", "project_id").orderBy("granted_at")
    # of grants at the same time an active one counts, then an admin one
    grants = (perms.groupBy("user_id", "project_id", "granted_at").agg(F.max(F.struct(is_active().alias("active"), admin.alias("admin"))).alias("g"))
              .select("user_id", "project_id", "granted_at", "g.*", F.lead("granted_at").over(pair).alias("until")))
    ends = F.explode(F.array(F.struct(F.col("granted_at").alias("at"), F.lit(1).alias("step")),
                             F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))).alias("end")
    steps = (grants.filter("admin").select("user_id", "active", ends).filter("end.at is not null").groupBy("user_id", F.col("end.at").alias("at"))
             .agg(F.sum("end.step").alias("any_step"), F.sum(F.when(F.col("active"), F.col("end.step")).otherwise(0)).alias("active_step")))
    user = Window.partitionBy("user_id").orderBy("at")
    admins = steps.select(F.col("user_id").alias("admin_id"), F.col("at").alias("admin_from"), F.lead("at").over(user).alias("admin_until"),
                          (F.sum("any_step").over(user) > 0).alias("any_admin"), (F.sum("active_step").over(user) > 0).alias("active_admin"))
    own = grants.select(F.col("user_id").alias("holder"), F.col("project_id").alias("held"), F.col("granted_at").alias("held_from"),
                        F.col("until").alias("held_until"), F.col("active").alias("held_active"))

    def during(start: str, end: str) -> F.Column:
        return (F.col("accessed_at") >= F.col(start)) & (F.col(end).isNull() | (F.col("accessed_at") < F.col(end)))

    accesses = audit.filter("user_id is not null and resource_id is not null")
    known = (accesses.join(own, (F.col("user_id") == F.col("holder")) & (F.col("resource_id") == F.col("held")) & during("held_from", "held_until"), "left")
             .join(admins, (F.col("user_id") == F.col("admin_id")) & during("admin_from", "admin_until"), "left"))
    allowed = F.coalesce("held_active", F.lit(False)) | F.coalesce("active_admin", F.lit(False))
    some = F.col("holder").isNotNull() | F.coalesce("any_admin", F.lit(False))
    return known.filter(~allowed).select(
        "audit_id", "user_id", F.col("resource_id").alias("project_id"), "action", "resource_type", "accessed_at",
        F.when(some, "inactive_grant").otherwise("no_grant").alias("reason"))


def anomaly_cost_drivers(anomalies: DataFrame, valid_usage: DataFrame, days: int = 7) -> DataFrame:
    """Per anomaly, each cluster's cost of that day against its daily mean of the ``days`` before, largest change first.

    All anomalies of a project and day have the same drivers, so these are found
    and ranked once and meet the anomalies last. A day's cost is passed on to the
    days that look back on it where the cluster's rows already lie together.
    """
    looked_at, driver = ["project_id", "usage_date"], ["project_id", *DRIVER_KEY]
    daily = valid_usage.groupBy(*driver, F.col("usage_date").alias("day")).agg(F.sum("dbu_cost").alias("cost"))
    dates = F.explode(F.sequence("day", F.date_add("day", days))).alias("usage_date")
    that_day = F.col("day") == F.col("usage_date")
    zero = F.lit(0).cast("decimal(18,2)")
    costs = (daily.repartition(*driver).select("*", dates).groupBy(*looked_at, *DRIVER_KEY)
             .agg(F.coalesce(cents(F.sum(F.when(that_day, F.col("cost")))), zero).alias("day_cost"),
                  F.coalesce(cents(F.sum(F.when(~that_day, F.col("cost"))).cast("decimal(28,8)") / F.lit(days)), zero).alias("usual_cost"))
             .withColumn("change", (F.col("day_cost") - F.col("usual_cost")).cast("decimal(18,2)")))
    rank = F.rank().over(Window.partitionBy(*looked_at).orderBy(F.abs("change").desc()))
    ranked = costs.join(anomalies.select(*looked_at).distinct(), looked_at).withColumn("driver_rank", rank.cast("long"))
    return (anomalies.select("anomaly_id", *looked_at).join(ranked, looked_at)
            .select("anomaly_id", *looked_at, *DRIVER_KEY, "day_cost", "usual_cost", "change", "driver_rank"))


def recommendation_savings(recommendations: DataFrame, valid_usage: DataFrame, infra_daily: DataFrame,
                           as_of: str | dt.date, days: int = 7) -> DataFrame:
    """Mean daily cost of a recommendation's project before and after it was implemented.

    The day itself belongs to neither side, and days from ``as_of`` on are not over yet.
    """
    spent = (valid_usage.select("project_id", F.col("usage_date").alias("day"), F.col("dbu_cost").alias("cost"))
             .unionByName(infra_daily.select("project_id", F.col("usage_date").alias("day"), F.col("infra_exact").cast("decimal(24,8)").alias("cost")))
             .groupBy("project_id", "day").agg(F.sum("cost").alias("cost")))
    done = (recommendations.filter("status = 'implemented' and implemented_at is not null")
            .withColumn("on", F.to_date("implemented_at"))
            .withColumn("days_after", F.least(F.lit(days), F.greatest(F.lit(0), F.date_diff(as_date(as_of), F.col("on")) - 1)).cast("int")))
    dates = F.explode(F.sequence(F.date_sub("on", days), F.date_add("on", days))).alias("day")
    before, after = F.col("day") < F.col("on"), (F.col("day") > F.col("on")) & (F.col("day") < as_date(as_of))
    total = lambda side: F.coalesce(F.sum(F.when(side, F.col("cost"))), F.lit(0)).cast("decimal(28,8)")
    kept = ["recommendation_id", "project_id", "recommendation_type", "potential_savings", "days_after"]
    sums = (done.select(*kept, "on", dates).join(spent, ["project_id", "day"], "left").groupBy(*kept)
            .agg(total(before).alias("before"), total(after).alias("after")))
    return sums.select(
        *kept[:4], cents(F.col("before") / F.lit(days)).alias("cost_before"), "days_after",
        F.when(F.col("days_after") > 0, cents(F.col("after") / F.greatest("days_after", F.lit(1)))).alias("cost_after"),
    ).withColumn("realized_savings", (F.col("cost_before") - F.col("cost_after")).cast("decimal(18,2)"))


def cluster_owners(usage: DataFrame) -> DataFrame:
    """(cluster_id, owner): the project that most of a cluster's records name, the smallest id if equal."""
    named = once_per_record(tagged_usage(usage).select("record_id", "cluster_id", billed_project().alias("project_id"))).filter(
        "cluster_id is not null and project_id is not null")
    return (named.groupBy("cluster_id", "project_id").agg(F.count(F.lit(1)).alias("records"))
            .groupBy("cluster_id").agg(F.min(F.struct(-F.col("records"), "project_id")).project_id.alias("owner")))


def billed_project() -> F.Column:
    """The project id without spaces around it and in lower case; an empty one is missing."""
    return F.nullif(F.lower(F.trim("project_id")), F.lit(""))


def monthly_chargeback(usage: DataFrame, config: DataFrame, infra_export: DataFrame) -> DataFrame:
    """Each month's compute and infra money per project.

    Usage without a project goes to the owner of its cluster; what has none
    either is billed to the null project, so all money appears once. Usage is
    summed per cluster and month before owners are looked up.
    """
    keys = [F.trunc("usage_date", "month").alias("month"), billed_project().alias("project_id")]
    priced = priced_active_usage(usage, config, untagged=True).filter(price_is_valid())
    spent = (priced.groupBy(*keys, "cluster_id").agg(F.sum("dbu_cost").alias("dbu"), F.min("team").alias("team"))
             .join(cluster_owners(usage), "cluster_id", "left"))
    inferred = F.col("project_id").isNull() & F.col("owner").isNotNull()
    compute = spent.select("month", F.coalesce("project_id", "owner").alias("project_id"), "team", "dbu", F.when(inferred, F.col("dbu")).alias("inferred"))
    infra = infra_export.filter("infra_cost >= 0").select(*keys, F.col("infra_cost").alias("infra"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,8)")
    return (compute.unionByName(infra, allowMissingColumns=True).groupBy("month", "project_id")
            .agg(F.min("team").alias("team"), total("dbu").alias("dbu"), total("inferred").alias("inferred"), total("infra").alias("infra"))
            .select("month", "project_id", "team", cents("dbu").alias("dbu_cost"), cents("inferred").alias("inferred_cost"),
                    cents("infra").alias("infra_cost"), cents(F.col("dbu") + F.col("infra")).alias("total_cost")))
