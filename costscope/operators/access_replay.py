"""Work through access requests one after another, as if each took effect at once.

Whether a request counts depends on the administrators of that moment, and those
change with earlier requests. Only requests about pairs that can hold an admin
grant of somebody who also makes requests have that effect. Their decisions are
settled first, in turns: each turn derives from the present decisions when every
requester was an administrator, and decides anew. A decision depends on earlier
requests only, so each turn makes at least the next request in time final, and
when nothing changes all of them are. All other requests then follow at once,
and each user and project is folded on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.operators.access import PERMISSION_COLUMNS, is_active, is_admin, permission_state
from costscope.session import written

PAIR = ["user_id", "project_id"]
BEFORE_ALL = "0001-01-01 00:00:00"


def _moment(at: str, request: str) -> F.Column:
    """Place in time; requests of the same time follow one another by id."""
    return F.struct(F.col(at).alias("at"), F.col(request).alias("id"))


def admin_periods(admin_grants: DataFrame, decided: DataFrame) -> DataFrame:
    """(admin, since, until): when each user held an active admin grant on any project.

    ``admin_grants`` has the pairs that start as active admin grants, ``decided``
    the requests about such pairs with ``accepted``. An accepted request sets
    whether its pair is an active admin grant, whatever was there before. The
    period excludes the request that begins it and includes the one that ends it.
    """
    start = admin_grants.select(*PAIR, F.lit(True).alias("holds"), F.struct(
        F.lit(BEFORE_ALL).cast("timestamp").alias("at"), F.lit("").alias("id")).alias("moment"))
    grants_admin = (F.col("request_type") == "grant") & F.coalesce(is_admin(), F.lit(False))
    events = start.unionByName(decided.filter("accepted").select(*PAIR, grants_admin.alias("holds"), _moment("requested_at", "request_id").alias("moment")))
    before = F.coalesce(F.lag("holds").over(Window.partitionBy(*PAIR).orderBy("moment")), F.lit(False))
    step = F.col("holds").cast("int") - before.cast("int")
    changes = events.withColumn("step", step).filter("step != 0").groupBy("user_id", "moment").agg(F.sum("step").alias("step"))
    in_time = Window.partitionBy("user_id").orderBy("moment")
    return (changes.select(F.col("user_id").alias("admin"), F.col("moment").alias("since"), F.lead("moment").over(in_time).alias("until"),
                           F.sum("step").over(in_time).alias("grants"))
            .filter("grants > 0").drop("grants"))


def _decided(requests: DataFrame, periods: DataFrame) -> DataFrame:
    """``requests`` with ``accepted``: whether the requester was an administrator at that moment."""
    moment = _moment("requested_at", "request_id")
    during = ((F.col("requested_by") == F.col("admin")) & (F.col("since") < moment)
              & (F.col("until").isNull() | (moment <= F.col("until"))))
    known = F.col("admin").isNotNull() & F.col("request_type").isin("grant", "revoke")
    return requests.drop("accepted").join(periods, during, "left").withColumn("accepted", known).drop("admin", "since", "until")


def decide_requests(state: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request with ``accepted``, given the permission state before the first."""
    requesters = requests.select(F.col("requested_by").alias("user_id")).distinct()
    admin_grants = written(state.filter(is_active() & is_admin()).select(*PAIR).join(requesters, "user_id", "left_semi"), "admin-grants")
    made = requests.filter((F.col("request_type") == "grant") & is_admin()).select(*PAIR)
    pairs = admin_grants.union(made).distinct().join(requesters, "user_id", "left_semi")
    decisive = requests.join(pairs, PAIR, "left_semi")
    decisive = written(_decided(decisive, admin_periods(admin_grants, decisive.limit(0).withColumn("accepted", F.lit(False)))), "decisions")
    while True:
        again = _decided(decisive.withColumnRenamed("accepted", "was"), admin_periods(admin_grants, decisive))
        again = written(again, "decisions")
        decisive = again.drop("was")
        if again.filter("accepted != was").isEmpty():
            return _decided(requests, admin_periods(admin_grants, decisive))


def fold_requests(state: DataFrame, decided: DataFrame) -> DataFrame:
    """The permission state after all accepted requests.

    Per user and project only the last grant, the time of the first one and the
    kind of the last request matter, so a pair with very many requests is
    aggregated before the shuffle. Revoking a grant that does not exist changes nothing.
    """
    moment, grants = _moment("requested_at", "request_id"), F.col("request_type") == "grant"
    asked = decided.filter("accepted").groupBy(*PAIR).agg(
        F.max_by(F.struct(F.coalesce("permission_level", F.lit("read")).alias("level"), "requested_by"), F.when(grants, moment)).alias("last_grant"),
        F.min(F.when(grants, F.col("requested_at"))).alias("first_granted"), F.max_by(grants, moment).alias("ends_active"))
    granted, exists = F.col("first_granted").isNotNull(), F.col("in_state").isNotNull()
    return (state.withColumn("in_state", F.lit(True)).join(asked, PAIR, "full").filter(exists | granted).select(
        *PAIR,
        F.when(granted, F.col("last_grant.level")).otherwise(F.col("permission_level")).alias("permission_level"),
        F.when(exists, F.col("granted_at")).otherwise(F.col("first_granted")).alias("granted_at"),
        F.when(granted, F.col("last_grant.requested_by")).otherwise(F.col("granted_by")).alias("granted_by"),
        F.coalesce("ends_active", "is_active").alias("is_active")))


def replay_requests(perms: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The next permission table and every request with its outcome.

    Requests take effect one after another, by time and then by id. One counts
    only if its requester then holds an active admin grant on any project, so
    administrators made or unmade by earlier requests are taken into account.
    Cutting the requests at any moment and replaying both parts in turn gives
    the same table.
    """
    state = permission_state(perms)
    decided = written(decide_requests(state, requests), "decided-requests")
    outcome = F.when(F.col("accepted"), "accepted").otherwise("rejected")
    reason = (F.when(F.col("accepted"), F.concat("requested_by", F.lit(" was an administrator")))
              .when(~F.coalesce(F.col("request_type").isin("grant", "revoke"), F.lit(False)), "unknown kind of request")
              .otherwise(F.concat("requested_by", F.lit(" held no active admin grant"))))
    outcomes = decided.select("request_id", "request_type", *PAIR, "requested_by", "requested_at", outcome.alias("outcome"), reason.alias("reason"))
    return fold_requests(state, decided).select(*PERMISSION_COLUMNS), outcomes
