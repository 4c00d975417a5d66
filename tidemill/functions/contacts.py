"""Normalise phone numbers, email addresses and coordinates."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.text import plain_decimal


def phone_number(text: Column) -> Column:
    """Strip spaces, parentheses and hyphens from a phone number, preserving plus signs and dots."""
    return F.translate(text, " ()-", "")


def phone_key(text: Column) -> Column:
    """Normalise a phone number into a match key; null for empty or all-zero placeholders."""
    number = phone_number(text)
    return F.when(number.rlike("[^0]"), number)


def email_key(text: Column) -> Column:
    """Normalise an email address into a match key by trimming spaces and lowercasing A-Z; null if empty."""
    return F.nullif(
        F.translate(F.trim(text), ascii_uppercase, ascii_lowercase), F.lit("")
    )


def format_geo_point(latitude: Column, longitude: Column) -> Column:
    """Format a ``latitude,longitude`` geo-point string for search indexes; null if either input is null."""
    return F.concat(latitude, F.lit(","), longitude)


def parse_degrees(text: Column, max_degrees: int) -> Column:
    """Parse decimal degrees; null if malformed or outside ``[-max_degrees, max_degrees]``."""
    degrees = plain_decimal(text)
    return F.when(F.abs(degrees) <= max_degrees, degrees)
