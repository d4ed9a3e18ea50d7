"""Table rules checked before any write.

Parquet tables enforce neither NOT NULL, length limits nor keys, so the rules
the stored tables promise are checked here, row by row, with built-in
expressions. Each breaking row gets a ``violations`` array naming every broken
rule in a fixed order; rows breaking nothing are filtered out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.schemas import (
    SMALLINT_MAX,
    SMALLINT_MIN,
    STATION_ADDRESS_MAX,
    STATION_ID_MAX,
    STATION_NAME_MAX,
)

Rule = tuple[str, Column]


def ride_rules() -> list[Rule]:
    """Rules of the stored ride table, in reporting order."""
    return [
        ("started_at_null", F.col("started_at").isNull()),
        ("start_station_id_null", F.col("start_station_id").isNull()),
        ("start_station_id_too_long", F.length("start_station_id") > STATION_ID_MAX),
        ("end_station_id_too_long", F.length("end_station_id") > STATION_ID_MAX),
        ("start_date_null", F.col("start_date").isNull()),
    ]


def station_rules() -> list[Rule]:
    """Rules of the stored station table, in reporting order (key rule excluded)."""
    return [
        ("station_id_null", F.col("station_id").isNull()),
        ("station_id_too_long", F.length("station_id") > STATION_ID_MAX),
        ("name_null", F.col("name").isNull()),
        ("name_too_long", F.length("name") > STATION_NAME_MAX),
        ("address_too_long", F.length("address") > STATION_ADDRESS_MAX),
        ("capacity_out_of_range", ~F.col("capacity").between(SMALLINT_MIN, SMALLINT_MAX)),
        ("latitude_null", F.col("latitude").isNull()),
        ("longitude_null", F.col("longitude").isNull()),
    ]


def violations(rules: Sequence[Rule]) -> Column:
    """Array of the names of broken rules; a rule evaluating to null is not broken."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def check_constraints(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows breaking at least one rule, with their ``violations``."""
    return df.withColumn("violations", violations(rules)).where(F.size("violations") > 0)


def conflicting_keys(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Keys (with their group columns) whose rows disagree on ``values``.

    Disagreement is found with ``min`` and ``max`` of the value struct, which
    aggregate map-side, so even a key with a third of all rows is cheap.
    """
    v = F.struct(*values)
    return (
        df.where(F.col(keys[-1]).isNotNull())
        .groupBy(*keys)
        .agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
        .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(*keys)
    )


def check_station_elements(elements: DataFrame) -> DataFrame:
    """Station elements breaking a rule, including ``key_conflict``.

    ``elements`` holds ``last_updated`` plus the six flat columns. A key
    conflict is the same id listed by the same document with different values.
    """
    values = ["capacity", "latitude", "longitude", "name", "address"]
    conflicts = conflicting_keys(elements, ["last_updated", "station_id"], values).withColumn(
        "_conflict", F.lit(True)
    )
    flagged = elements.join(conflicts, ["last_updated", "station_id"], "left")
    rules = station_rules() + [("key_conflict", F.col("_conflict").isNotNull())]
    return check_constraints(flagged, rules).drop("_conflict")
