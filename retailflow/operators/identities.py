"""Persons behind devices and accounts: whoever was signed in on a device belongs to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.parse import whole_number
from retailflow.operators.graph import connected_components
from retailflow.sinks.tables import stored


def _member(mid: Column | None, user: Column | None) -> Column:
    """A device or a user as a node; users come first, by number, so each person's root is the smallest."""
    return F.struct(F.lit(user is None).alias("is_device"), (F.lit(0).cast("bigint") if user is None else user).alias("user"),
                    (F.lit("") if mid is None else mid).alias("mid"))


def identify_persons(lines: DataFrame) -> DataFrame:
    """Every device and signed-in user with the person it belongs to.

    ``lines`` has ``mid`` and ``uid``.  Devices and users that any chain of sign-ins
    connects are one person, named by the smallest user id; a device that nobody signed in
    on is a person of its own, with a null ``person_id``.  Only the distinct sightings are
    linked, so a busy device costs no more than a quiet one.
    """
    seen = stored(lines.select("mid", whole_number(F.col("uid")).alias("user")).distinct(), "sightings")
    device, user = _member(F.col("mid"), None), _member(None, F.col("user"))
    roots = connected_components(seen.where("user is not null").select(device.alias("a"), user.alias("b")))
    members = seen.select(device.alias("node")).unionByName(seen.where("user is not null").select(user.alias("node")))
    members = members.distinct().join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = stored(members, "persons")
    persons = members.groupBy("root").agg(F.count_if("node.is_device").alias("devices"),
                                          F.count_if(~F.col("node.is_device")).alias("users"))
    return members.join(persons, "root").select(
        F.when(F.col("node.is_device"), "device").otherwise("user").alias("kind"),
        F.when(F.col("node.is_device"), F.col("node.mid")).otherwise(F.col("node.user").cast("string")).alias("identity"),
        F.when(~F.col("root.is_device"), F.col("root.user")).alias("person_id"), "devices", "users")
