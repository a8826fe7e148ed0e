"""Lake upkeep: input validation, relational snapshots and an incrementally
maintained booking facts table.

Tables are written as versioned folders (``<table>/v=<run id>``) and a small
``_current`` pointer naming the live version.  Readers resolve the pointer,
so a new version replaces the old one at once, a failed write leaves the
live version untouched, and a reader never sees a half-written table.
Old versions stay for the operator's retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.params import FareParams
from farelens.plans.bookings import fare_facts
from farelens.session import scratch_path, written
from farelens.sources.schemas import RELATIONAL_TABLES
from farelens.sources.sinks import read_pointer, write_parquet, write_pointer
from farelens.sources.tables import Tables, read_table

CHILD_TABLES = (
    "app_bookingmodificationlog", "app_bookingfare", "app_bookingassigndetail", "settlements_driverearning",
    "app_cancellationlog", "app_bookingsummary", "dispatch_broadcastbooking",
)

# Optional spaces, optional sign, digits, optional fraction, nothing else.
_PARSEABLE_FARE = r"^ *[+-]?[0-9]+(\.[0-9]+)?$"


class InputValidationError(ValueError):
    """Raised when the relational inputs break a key constraint."""


def validation_checks(tables: Tables) -> DataFrame:
    """Violations per (table, check) over the relational inputs."""
    booking = tables.app_booking
    ids = booking.select(F.col("id").alias("booking_id"))

    def check(table: str, name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), "violations")

    def repeated(column: str) -> DataFrame:
        counts = booking.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit("app_booking").alias("table_name"), F.lit(f"duplicate_{'id' if column == 'id' else 'code'}")
            .alias("check_name"), "violations")

    users = tables.auth_user.select(F.col("id").alias("user_id"))
    parts = [
        repeated("id"), repeated("booking_id"),
        check("app_booking", "null_pickup", booking.where(F.col("pickup_datetime").isNull())),
        check("app_booking", "unknown_user", booking.join(users, "user_id", "left_anti")),
    ]
    for name in CHILD_TABLES:
        parts.append(check(name, "orphan_booking", getattr(tables, name).join(ids, "booking_id", "left_anti")))
    offers = tables.dispatch_broadcastbooking.select(F.col("id").alias("broadcast_booking_id"))
    parts.append(check("dispatch_incentivebookingbroadcast", "orphan_offer",
                       tables.dispatch_incentivebookingbroadcast.join(offers, "broadcast_booking_id", "left_anti")))
    log = tables.app_bookingmodificationlog
    bad_fare = (F.col("action") == "optional_fare") & (
        F.col("new_value").isNull() | ~F.col("new_value").rlike(_PARSEABLE_FARE))
    parts.append(check("app_bookingmodificationlog", "unparseable_fare", log.where(bad_fare)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def validate_relational_inputs(spark: SparkSession, base_dir: str, fail_on_duplicates: bool = True) -> DataFrame:
    """Data-quality checks before a run; raises ``InputValidationError`` when
    booking ids or codes repeat.  The result has one row per check, a fixed
    handful, so it is gathered to decide."""
    rows = validation_checks(Tables(spark, base_dir)).collect()
    if fail_on_duplicates:
        broken = [r for r in rows if r.check_name in ("duplicate_id", "duplicate_code") and r.violations > 0]
        if broken:
            raise InputValidationError(f"duplicate booking keys: {[(r.check_name, r.violations) for r in broken]}")
    return spark.createDataFrame(rows, "table_name string, check_name string, violations bigint")


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the live version of a versioned table, or None."""
    pointer = read_pointer(spark, f"{table_dir.rstrip('/')}/_current")
    return pointer.first().version if pointer is not None else None


def publish(df: DataFrame, table_dir: str) -> tuple[str, int]:
    """Write ``df`` as a new version of the table and point ``_current`` at it.

    Returns the version folder and the rows written.
    """
    from pyspark.sql import Observation

    spark = df.sparkSession
    folder = f"{table_dir.rstrip('/')}/v={uuid.uuid4().hex}"
    observed = Observation()
    write_parquet(df.observe(observed, F.count(F.lit(1)).alias("rows")), folder)
    write_pointer(spark.createDataFrame([(folder,)], "version string"), f"{table_dir.rstrip('/')}/_current")
    return folder, int(observed.get["rows"])


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no published version under {table_dir}")
    return spark.read.parquet(version)


def snapshot_tables(
    spark: SparkSession, reader: Callable[[str], DataFrame], target_dir: str,
    names: tuple[str, ...] = RELATIONAL_TABLES,
) -> DataFrame:
    """Copy each source table as it is into a new snapshot version.

    ``reader`` maps a table name to its DataFrame with the declared schema,
    e.g. ``farelens.sources.jdbc.jdbc_reader`` for a live database.
    """
    rows = []
    for name in names:
        source = reader(name)
        _, written = publish(source, f"{target_dir.rstrip('/')}/{name}")
        rows.append((name, written, len(source.columns)))
    return spark.createDataFrame(rows, "table_name string, rows bigint, columns int")


def snapshot_relational_tables(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Snapshot the ten relational tables of a lake folder (declared schemas)."""
    target_dir = target_dir or scratch_path(spark, "snapshots")
    return snapshot_tables(spark, lambda name: read_table(spark, base_dir, name), target_dir)


class TableSet:
    """Named input DataFrames with the attribute access of ``Tables``."""

    def __init__(self, frames: dict[str, DataFrame]):
        self._frames = frames

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self._frames[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    @classmethod
    def of(cls, tables: Tables) -> TableSet:
        return cls({name: getattr(tables, name) for name in (*RELATIONAL_TABLES, "booking_impression")})


# Tables that feed the booking facts and the column holding the booking id.
_FACT_INPUTS = {
    "app_booking": "id",
    "app_bookingmodificationlog": "booking_id",
    "app_bookingfare": "booking_id",
    "app_bookingassigndetail": "booking_id",
    "settlements_driverearning": "booking_id",
    "app_cancellationlog": "booking_id",
    "app_bookingsummary": "booking_id",
}


def changed_bookings(old: TableSet, new: TableSet) -> DataFrame:
    """Surrogate ids of bookings whose fact inputs differ between two states,
    including bookings of customers whose account rows changed."""
    parts = []
    for name, key in _FACT_INPUTS.items():
        before, after = getattr(old, name), getattr(new, name)
        diff = after.exceptAll(before).unionByName(before.exceptAll(after))
        parts.append(diff.select(F.col(key).alias("id")))
    users = new.auth_user.exceptAll(old.auth_user).unionByName(old.auth_user.exceptAll(new.auth_user))
    owners = new.app_booking.select("id", "user_id").unionByName(old.app_booking.select("id", "user_id"))
    parts.append(owners.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").select("id"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def _restricted(tables: TableSet, ids: DataFrame) -> TableSet:
    """The tables with only the given bookings and their log rows, stored so that each
    later join reads them instead of restricting them again.  The facts take no other
    row of the remaining tables."""
    frames = {name: getattr(tables, name) for name in (*RELATIONAL_TABLES, "booking_impression")}
    for name in ("app_booking", "app_bookingmodificationlog"):
        key = _FACT_INPUTS[name]
        frames[name] = written(frames[name].join(ids.select(F.col("id").alias(key)), key, "left_semi"), name)
    return TableSet(frames)


def build_facts_table(tables: TableSet, params: FareParams, table_dir: str) -> str:
    """Build the booking facts table from scratch; returns the version written."""
    folder, _ = publish(fare_facts(tables, params), table_dir)
    return folder


def merge_facts_table(old: TableSet, new: TableSet, params: FareParams, table_dir: str) -> str:
    """Bring the facts table from inputs ``old`` to inputs ``new``.

    Only bookings whose inputs changed are recomputed: they are updated,
    inserted, or deleted when they no longer qualify.  Every other row is
    carried over unchanged.  A merge with no changes republishes the same
    rows.
    """
    spark = new.app_booking.sparkSession
    # The ids are used several times, and finding them compares all tables.
    changed = written(changed_bookings(old, new), "changed")
    codes = (
        new.app_booking.select("id", "booking_id").unionByName(old.app_booking.select("id", "booking_id"))
        .join(changed, "id", "left_semi").select("booking_id")
    )
    current = read_current(spark, table_dir)
    kept = current.join(codes, "booking_id", "left_anti")
    recomputed = fare_facts(_restricted(new, changed), params)
    folder, _ = publish(kept.unionByName(recomputed), table_dir)
    return folder
