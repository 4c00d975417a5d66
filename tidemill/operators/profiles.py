"""Flatten, clean and index nested profiles from web API responses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.contacts import format_geo_point, phone_number
from tidemill.functions.documents import json_documents
from tidemill.functions.times import (
    approximate_age,
    batch_start,
    leading_date,
    utc_date,
)
from tidemill.operators.logs import MESSAGE_ID, log_position
from tidemill.operators.merging import latest_by_key
from tidemill.operators.records import with_column_no_pushdown

# Profiles must report an age above this to be kept.
AGE_LIMIT = 25

# The response fields used downstream. The parser skips everything else.
RESPONSE_SCHEMA = """struct<
    results array<struct<
        name struct<first string>,
        location struct<city string, state string, country string,
                        coordinates struct<latitude string, longitude string>>,
        email string,
        login struct<username string>,
        dob struct<date string, age bigint>,
        cell string>>,
    info struct<page bigint>>"""

# The full profile schema, for the raw view. Unused numeric fields are read as strings.
FULL_RESPONSE_SCHEMA = """struct<
    results array<struct<
        gender string,
        name struct<title string, first string, last string>,
        location struct<street struct<number string, name string>,
                        city string, state string, country string, postcode string,
                        coordinates struct<latitude string, longitude string>,
                        timezone struct<offset string, description string>>,
        email string,
        login struct<uuid string, username string, password string, salt string,
                     md5 string, sha1 string, sha256 string>,
        dob struct<date string, age bigint>,
        registered struct<date string, age string>,
        phone string,
        cell string,
        id struct<name string, value string>,
        picture struct<large string, medium string, thumbnail string>,
        nat string>>,
    info struct<page bigint>>"""

# Maps each flattened column name to its path in the nested profile.
FLAT_FIELDS = {
    "first": "name.first",
    "uscity": "location.city",
    "state": "location.state",
    "country": "location.country",
    "latitude": "location.coordinates.latitude",
    "longitude": "location.coordinates.longitude",
    "email": "email",
    "custid": "login.username",
    "born": "dob.date",
    "age": "dob.age",
    "cell": "cell",
}

CURATED_SCHEMA = (
    "custid string, page bigint, cell string, first string, age bigint, email string, uscity string, "
    "coordinates string, cellnumber string, country string, state string, dobdt date, ageflag string, "
    "curdt date, curts timestamp"
)
CURATED_COLUMNS = [column.split()[0] for column in CURATED_SCHEMA.split(",")]


@cache
def message_profiles() -> Column:
    """Parse a message's profiles into ``page, res`` structs in source order; null if the message is malformed."""

    def with_page(document: Column) -> Column:
        page = document["info"]["page"].alias("page")
        profiles_with_page = F.transform(
            document["results"], lambda profile: F.struct(page, profile.alias("res"))
        )
        return F.coalesce(profiles_with_page, F.array())

    return F.flatten(
        F.transform(json_documents(F.col("msg_value"), RESPONSE_SCHEMA), with_page)
    )


def decode_profiles(messages: DataFrame) -> DataFrame:
    """Return one flattened row per profile, with its ``pos`` and ``page``. Malformed messages are dropped."""
    metadata_columns = [
        name for name in messages.columns if name not in ("msg_key", "msg_value")
    ]
    exploded = messages.select(
        *metadata_columns, F.posexplode(message_profiles()).alias("pos", "profile")
    )
    field_exprs = (
        f"profile.res.{path} AS {name}" for name, path in FLAT_FIELDS.items()
    )
    return exploded.selectExpr(*metadata_columns, "pos", "profile.page", *field_exprs)


def decode_raw_profiles(messages: DataFrame) -> DataFrame:
    """Return unfiltered profiles for inspection, with the source array, full struct and main fields flattened."""
    documents = messages.select(
        F.inline(json_documents(F.col("msg_value"), FULL_RESPONSE_SCHEMA))
    )
    exploded = documents.select(
        "results", F.explode("results").alias("res"), "info.page"
    )
    display_fields = (
        "cell",
        "first",
        "age",
        "email",
        "uscity",
        "latitude",
        "longitude",
        "country",
        "state",
    )
    field_exprs = (f"res.{FLAT_FIELDS[name]} AS {name}" for name in display_fields)
    return exploded.selectExpr(
        "*", *field_exprs, "res.location.timezone", "res.login.username"
    )


def extract_first_usernames(messages: DataFrame) -> DataFrame:
    """Return the first profile's ``username`` and the number of ``profiles`` for each well-formed message."""
    decoded = with_column_no_pushdown(messages, "found", message_profiles()).filter(
        F.col("found").isNotNull()
    )
    username = F.get("found", 0)["res"]["login"]["username"]
    return decoded.select(
        *MESSAGE_ID, username.alias("username"), F.array_size("found").alias("profiles")
    )


def filter_by_age(profiles: DataFrame) -> DataFrame:
    """Keep profiles whose reported age exceeds ``AGE_LIMIT``. Profiles with a null age are dropped."""
    return profiles.filter(F.col("age") > AGE_LIMIT)


def filter_indexable(profiles: DataFrame) -> DataFrame:
    """Keep profiles that pass the age filter and have a non-null key, and add their ``log_position``."""
    return filter_by_age(profiles).dropna(subset="custid").select("*", log_position())


def curate_profiles(profiles: DataFrame, clock: Column) -> DataFrame:
    """Add the cleaned fields of ``CURATED_SCHEMA``, validating each reported age as of the timestamp ``clock``."""
    with_dates = profiles.withColumns(
        {"dobdt": leading_date(F.col("born")), "curdt": utc_date(clock), "curts": clock}
    )
    age_matches = approximate_age(F.col("dobdt"), F.col("curdt")) == F.col("age")
    return with_dates.withColumns(
        {
            "coordinates": format_geo_point(F.col("latitude"), F.col("longitude")),
            "cellnumber": phone_number(F.col("cell")),
            "ageflag": F.when(age_matches, "valid").otherwise("invalid"),
        }
    )


def build_profile_index(profiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of the latest indexable profile for each username, by log position."""
    entries = filter_indexable(profiles).select("custid", *columns, "log_position")
    return latest_by_key(entries, ["custid"], ["log_position"]).drop("log_position")


def build_index_versions(
    profiles: DataFrame, columns: Sequence[str], batch_seconds: int
) -> DataFrame:
    """Return the latest indexable profile for each username and batch."""
    entries = filter_indexable(profiles).select(
        "custid", batch_start(batch_seconds), *columns, "log_position"
    )
    return latest_by_key(entries, ["custid", "batch_start"], ["log_position"]).drop(
        "log_position"
    )


def index_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the index that includes all batches starting at or before ``as_of``."""
    return latest_by_key(
        versions.filter(F.col("batch_start") <= F.lit(as_of)),
        ["custid"],
        ["batch_start"],
    )


def drop_old_versions(versions: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep only the versions that ``index_as_of`` needs for the cutoff or any later time."""
    is_old = F.col("batch_start") < F.lit(cutoff)
    return latest_by_key(versions.filter(is_old), ["custid"], ["batch_start"]).union(
        versions.filter(~is_old)
    )
