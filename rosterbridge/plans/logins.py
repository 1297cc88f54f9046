"""Assign logins to new users, resolving collisions between name-based logins with numeric suffixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, lower, regexp_replace

from rosterbridge.operators.joins import anti_join, flag_present, lookup, semi_join
from rosterbridge.operators.ranking import nulls_last, number_rows
from rosterbridge.operators.reshape import union_by_name
from rosterbridge.sinks.scratch import materialize_all


def assign_unique_logins(
    new_users: DataFrame, lms_users: DataFrame, email_domain: str
) -> DataFrame:
    """Assign each new user a ``login_id`` that is unique across LMS accounts and other new users.

    An available login goes to the lowest user id that requests it. The remaining users, in id
    order, get their stem with the lowest numeric suffix (from 2) that is not in use or requested.
    """
    requests, existing_logins = materialize_all(
        new_users.groupBy("user_id").agg(F.min("login_id").alias("login_id")),
        lms_users.select(lower("login_id").alias("login_id")).dropna().distinct(),
    )
    granted = anti_join(
        requests.groupBy("login_id").agg(F.min("user_id").alias("user_id")),
        existing_logins,
    )
    requests = flag_present(requests, granted.select("user_id"), "granted")

    domain_suffix = f"@{email_domain}".lower()
    stem = regexp_replace("login_id", rf"[0-9]*\Q{domain_suffix}\E\z", "").alias("stem")
    unassigned_users = requests.filter(~col("granted")).select("user_id", stem)
    reserved_logins = existing_logins.union(requests.select("login_id")).select(
        "login_id", stem
    )
    reserved_logins = semi_join(
        reserved_logins, unassigned_users.select("stem")
    ).distinct()
    # A stem needs at most one suffix per unassigned user and reserved login. Numbering their union
    # both ranks the users and generates enough candidates, however common the stem is.
    ranked = number_rows(
        union_by_name([unassigned_users, reserved_logins]),
        ["stem"],
        nulls_last("user_id"),
        "place",
        "all",
    )
    candidates = ranked.select(
        "stem",
        col("place").alias("order"),
        concat("stem", col("place") + 1, lit(domain_suffix)).alias("login_id"),
    )
    available_logins = anti_join(candidates, ranked.select("login_id"))
    available_logins = number_rows(
        available_logins, ["stem"], ["order"], "place", "all"
    )
    assigned_logins = (
        ranked.drop("login_id").dropna().join(available_logins, ["stem", "place"])
    )

    requested_logins = requests.withColumnRenamed("login_id", "requested_login")
    return lookup(
        requested_logins,
        assigned_logins.select("user_id", "login_id"),
        ["user_id"],
        "left",
    ).select(
        "user_id",
        "requested_login",
        coalesce("login_id", "requested_login").alias("login_id"),
        col("login_id").isNotNull().alias("renumbered"),
    )
