"""Station documents: flattening, versions and new-station detection.

A station document nests a list of station elements. The operators explode
it into one row per element; all later work is on flat rows, grouped or
anti-joined by ``station_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.schemas import COORDINATE_TYPE

FLAT_COLUMNS = ["station_id", "capacity", "latitude", "longitude", "name", "address"]


def station_elements(feed: DataFrame, with_document: bool = False) -> DataFrame:
    """One row per element of ``data.stations``; null or empty lists give none.

    With ``with_document`` the element keeps its document's ``last_updated``
    text and the same value read as a number, ``document``.
    """
    doc = [F.col("last_updated"), F.col("last_updated").try_cast("long").alias("document")] if with_document else []
    exploded = feed.select(*doc, F.explode("data.stations").alias("_s"))
    extra = ["last_updated", "document"] if with_document else []
    return exploded.select(
        *extra,
        F.col("_s.station_id").alias("station_id"),
        F.col("_s.capacity").alias("capacity"),
        F.col("_s.lat").alias("latitude"),
        F.col("_s.lon").alias("longitude"),
        F.col("_s.name").alias("name"),
        F.col("_s.address").alias("address"),
    )


def flatten_stations(feed: DataFrame) -> DataFrame:
    """The six station columns of every listed element, repeats kept."""
    return station_elements(feed)


def distinct_stations(flat: DataFrame) -> DataFrame:
    """Distinct station rows (all six columns); not de-duplicated by id."""
    return flat.select(*FLAT_COLUMNS).distinct()


def unseen_station_ids(flat: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct non-null listed ids that are not stored (exact text match)."""
    listed = flat.select("station_id").where(F.col("station_id").isNotNull())
    return listed.subtract(existing.select("station_id"))


def new_stations(flat: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct listed rows whose id is not stored. Null ids are dropped first,
    because an anti-join keeps rows whose key is null."""
    rows = distinct_stations(flat.where(F.col("station_id").isNotNull()))
    return rows.join(existing.select("station_id"), "station_id", "left_anti").select(*FLAT_COLUMNS)


def to_stored_types(flat: DataFrame) -> DataFrame:
    """Cast flat feed rows to the stored station column types."""
    return flat.select(
        "station_id",
        F.col("capacity").cast("smallint").alias("capacity"),
        F.col("latitude").cast(COORDINATE_TYPE).alias("latitude"),
        F.col("longitude").cast(COORDINATE_TYPE).alias("longitude"),
        "name",
        "address",
    )


def station_versions(feed: DataFrame) -> DataFrame:
    """Every distinct version of each station with the documents listing it.

    ``first_seen``/``last_seen`` are the least and greatest numeric
    ``last_updated``; ``documents`` counts distinct documents.
    """
    elements = station_elements(feed, with_document=True).where(F.col("station_id").isNotNull())
    return elements.groupBy("station_id", "name", "capacity", "address", "latitude", "longitude").agg(
        F.min("document").alias("first_seen"),
        F.max("document").alias("last_seen"),
        F.countDistinct("document").alias("documents"),
    )


def newest_document(feed: DataFrame) -> DataFrame:
    """The feed rows of the newest document (greatest numeric ``last_updated``)."""
    newest = feed.select(F.max(F.col("last_updated").try_cast("long"))).scalar()
    return feed.where(F.col("last_updated").try_cast("long") == newest)
