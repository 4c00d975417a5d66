"""Reports on profiles and the visitor index built from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.contacts import parse_degrees, email_key, phone_key
from tidemill.functions.times import (
    approximate_age,
    calendar_age,
    hour_start,
    leading_date,
)
from tidemill.operators.graphs import connected_components
from tidemill.operators.joins import LookupTable
from tidemill.operators.merging import sum_by_key
from tidemill.operators.profiles import AGE_LIMIT, filter_indexable, message_profiles
from tidemill.operators.records import with_column_no_pushdown
from tidemill.operators.scans import OrderedRows
from tidemill.storage import cut_lineage

TRACKED_FIELDS = ("age", "cell", "country", "email", "first", "state", "uscity")

DASHBOARD_LEVELS = {
    "country_state": ["country", "state"],
    "country_age": ["country", "age_band"],
    "country": ["country"],
    "age": ["age_band"],
    "all": [],
}


def ingestion_funnel(messages: DataFrame) -> DataFrame:
    """Count messages and profiles per hour by ingestion outcome: malformed, dropped, inserted or updated."""
    decoded = with_column_no_pushdown(messages, "found", message_profiles())
    exploded = decoded.select(
        hour_start(),
        F.col("found").isNull().alias("is_malformed"),
        F.posexplode_outer("found"),
    )
    is_profile = F.col("pos").isNotNull()
    passes_age_filter = F.coalesce(F.col("col.res.dob.age") > AGE_LIMIT, F.lit(False))
    username = F.col("col.res.login.username")

    key_counts = exploded.groupBy(
        "hour_start", F.when(passes_age_filter, username).alias("key")
    ).agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("messages"),
        F.count_if("is_malformed").alias("malformed"),
        F.count_if(is_profile).alias("profiles"),
        F.count_if(is_profile & ~passes_age_filter).alias("age_dropped"),
        F.count_if(passes_age_filter & username.isNull()).alias("no_key"),
    )
    is_indexed = F.col("key").isNotNull()
    is_first_hour = F.col("hour_start") == F.min("hour_start").over(
        Window.partitionBy("key")
    )
    metrics = key_counts.withColumn(
        "inserted", (is_indexed & is_first_hour).cast("int")
    )
    metrics = metrics.withColumn(
        "updated",
        F.when(is_indexed, F.col("profiles") - F.col("inserted")).otherwise(0),
    )
    return sum_by_key(metrics.drop("key"), ["hour_start"])


def build_change_log(
    profiles: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return one row per index upsert, with its ``version`` and the tracked fields it ``changed``."""
    upserts = filter_indexable(profiles).select(
        "custid", "log_position", "arrived_at", F.struct(*fields).alias("new")
    )
    ordered = OrderedRows.in_ranges(upserts, ["custid"], ["log_position"])
    versions = ordered.scan(
        running={"version": F.lit(1)}, previous={"old": F.col("new")}
    ).rows

    changed_fields = (
        F.when(~F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")), name)
        for name in fields
    )
    changes = versions.withColumn(
        "changed", F.when(F.col("version") > 1, F.concat_ws(",", *changed_fields))
    )
    change_type = (
        F.when(F.col("version") == 1, "insert")
        .when(F.col("changed") == "", "same")
        .otherwise("update")
    )
    return changes.select(
        "custid", "version", "arrived_at", change_type.alias("change_type"), "changed"
    )


def audit_ages(index: DataFrame, as_of: date) -> DataFrame:
    """Count index entries per country by age validation outcome.

    A ``false_alarm`` is a correct age that fails validation because the check assumes a 365-day year.
    """
    birth_date = F.col("birth_date")
    audit_date = F.lit(as_of)
    age = F.col("age")
    outcome = (
        F.when(birth_date.isNull(), "no_birth_date")
        .when(approximate_age(birth_date, audit_date) == age, "flag_valid")
        .when(calendar_age(birth_date, audit_date) == age, "false_alarm")
        .otherwise("wrong_age")
    )
    classified = index.withColumn("birth_date", leading_date(F.col("born"))).withColumn(
        "verdict", outcome
    )
    outcome_names = ("no_birth_date", "flag_valid", "false_alarm", "wrong_age")
    counts = (
        F.count_if(F.col("verdict") == name).alias(name) for name in outcome_names
    )
    return classified.groupBy("country").agg(F.count("*").alias("profiles"), *counts)


def dashboard_counts(index: DataFrame) -> DataFrame:
    """Compute the visitor count and mean age for each grouping set in ``DASHBOARD_LEVELS``, labelled by ``grain``."""
    dimensions = ["country", "state", "age_band"]
    with_age_band = index.withColumn(
        "age_band", F.col("age") - F.pmod("age", F.lit(10))
    )
    aggregated = with_age_band.groupingSets(
        list(DASHBOARD_LEVELS.values()), *dimensions
    ).agg(
        F.concat_ws(
            ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
        ).alias("grouped_by"),
        F.count("*").alias("visitors"),
        F.avg("age").alias("mean_age"),
    )
    grain_labels = (
        F.when(F.col("grouped_by") == ",".join(level), name)
        for name, level in DASHBOARD_LEVELS.items()
    )
    return aggregated.select(
        F.coalesce(*grain_labels).alias("grain"), *dimensions, "visitors", "mean_age"
    )


def parse_coordinates(index: DataFrame) -> DataFrame:
    """Parse latitude and longitude as numbers, dropping entries with missing or invalid coordinates."""
    coords = {
        "latitude": parse_degrees(F.col("latitude"), 90),
        "longitude": parse_degrees(F.col("longitude"), 180),
    }
    return index.withColumns(coords).dropna(subset=list(coords))


def aggregate_by_grid_cell(
    locations: DataFrame, cell_sizes: Sequence[int] = (1, 10)
) -> DataFrame:
    """Compute the visitor count and mean coordinates per square grid cell, for each cell size in degrees."""
    with_cell_size = locations.withColumn(
        "cell_degrees", F.explode(F.lit(list(cell_sizes)))
    )

    def floor_to_grid(axis: str) -> Column:
        whole_degrees = F.floor(axis)
        return (whole_degrees - F.pmod(whole_degrees, "cell_degrees")).cast("int")

    return with_cell_size.groupBy(
        "cell_degrees",
        floor_to_grid("latitude").alias("south"),
        floor_to_grid("longitude").alias("west"),
    ).agg(
        F.count("*").alias("visitors"),
        F.avg("latitude").alias("mean_latitude"),
        F.avg("longitude").alias("mean_longitude"),
    )


def resolve_identities(profiles: DataFrame) -> DataFrame:
    """Cluster usernames linked by shared emails or phone numbers.

    Return each username with its cluster ID (the smallest username in the cluster) and cluster size.
    """
    contact_keys = F.array(
        F.concat(F.lit("email:"), email_key(F.col("email"))),
        F.concat(F.lit("cell:"), phone_key(F.col("cell"))),
    )
    exploded = profiles.dropna(subset="custid").select(
        F.col("custid").alias("node"), F.explode(contact_keys).alias("contact")
    )
    contacts = cut_lineage(exploded.distinct())

    # Linking a contact's users to its smallest username gives the same components as linking all pairs.
    contact_stats = (
        contacts.dropna()
        .groupBy("contact")
        .agg(F.min("node").alias("b"), F.count("*").alias("users"))
    )
    edges = LookupTable(
        contact_stats.filter("users > 1").drop("users"), "contact"
    ).join(contacts)
    clusters = connected_components(edges.select(F.col("node").alias("a"), "b"))

    return (
        contacts.select("node")
        .distinct()
        .join(clusters, "node", "left")
        .select(
            F.col("node").alias("username"),
            F.coalesce("component", "node").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )
