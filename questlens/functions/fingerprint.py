"""Content-based fingerprints for events, which have no unique id."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    unhex,
    unix_micros,
)
from pyspark.sql.types import StructField

from questlens import schemas


def field_as_text(field: StructField) -> Column:
    """Cast a column to string so that distinct values produce distinct strings."""
    value = (
        unix_micros(field.name)
        if field.dataType == schemas.TIMESTAMP
        else col(field.name)
    )
    return value.cast("string")


def event_fingerprint() -> Column:
    """Return a SHA-256 digest of the eleven event fields, used as a 32-byte deduplication key.

    Each field is length-prefixed to keep field boundaries unambiguous and distinguish null from ''.
    """
    parts = []
    for text in map(field_as_text, schemas.EVENT):
        parts += [coalesce(octet_length(text), lit(-1)), text]
    return unhex(sha2(concat_ws(":", *parts), 256))
