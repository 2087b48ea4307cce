"""Half-hourly generation: parsing landed JSON documents and the current-state table.

A landed document is either ``{"data": [...]}`` or a bare array of records.
Documents are applied in landing order (``fetched_at``, then ``doc_id``); each
replaces the row of every key it holds, even with an older ``publish_time``.
Inside one document the latest ``publish_time`` wins, ties by later position.
So per key the current row is the maximum of
``(fetched_at, doc_id, publish_time, position)``, found with one aggregation
that combines map-side instead of replaying documents one by one.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, functions as F

from gasledger.functions.gasday import gas_day_of_instant, local_day_half_hours
from gasledger.functions.parsing import iso_date, iso_instant, json_number
from gasledger.operators.writes import new_keys_only
from gasledger.specs import GAS_FIRED_FUELS, GENERATION, GENERATION_KEY

RECORD_SCHEMA = ("array<struct<settlementDate:string, settlementPeriod:string, fuelType:string, "
                 "generation:string, startTime:string, publishTime:string>>")
ENVELOPE_SCHEMA = f"struct<data:{RECORD_SCHEMA}>"
RECORD_COLUMNS = ["doc_id", "fetched_at", "position", "settlement_date", "settlement_period", "fuel_type",
                  "generation_mw", "start_time", "publish_time", "gas_day"]
STORED_COLUMNS = ["settlement_date", "settlement_period", "fuel_type", "generation_mw", "start_time",
                  "publish_time", "gas_day"]


def _records(body: Column) -> Column:
    bare = F.ltrim(body, F.lit(" \t\r\n")).startswith("[")
    return F.when(bare, F.from_json(body, RECORD_SCHEMA)).otherwise(F.from_json(body, ENVELOPE_SCHEMA).data)


def parse_generation_docs(docs: DataFrame) -> DataFrame:
    """One typed row per record of every document (both shapes), with its 1-based position."""
    exploded = docs.select("doc_id", "fetched_at", F.posexplode(_records(F.col("body"))).alias("pos", "r"))
    r = F.col("r")
    period = r.settlementPeriod
    return exploded.select(
        "doc_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"),
        iso_date(r.settlementDate).alias("settlement_date"),
        F.when(period.rlike(r"^[+-]?\d+$"), period.try_cast("int")).alias("settlement_period"),
        r.fuelType.alias("fuel_type"),
        json_number(r.generation).alias("generation_mw"),
        iso_instant(r.startTime).alias("start_time"),
        iso_instant(r.publishTime).alias("publish_time"),
    ).withColumn("gas_day", gas_day_of_instant("start_time"))


def gas_fired(records: DataFrame, fuels: tuple[str, ...] = GAS_FIRED_FUELS) -> DataFrame:
    """Records of gas-burning fuel types (exact, case-sensitive)."""
    return records.filter(F.col("fuel_type").isin(*fuels))


def current_readings(records: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Current row per (settlement_date, settlement_period, fuel_type): the last applied record."""
    order = order or ["fetched_at", "doc_id", "publish_time", "position"]
    carried = [c for c in STORED_COLUMNS if c not in GENERATION_KEY]
    payload = F.struct(*[F.col(c) for c in carried + [o for o in order if o not in carried]])
    return (records.groupBy(*GENERATION_KEY)
            .agg(F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("_r"))
            .select(*GENERATION_KEY, "_r.*"))


def upsert_readings(stored: DataFrame, incoming: DataFrame, now: Column | None = None) -> DataFrame:
    """Current-state upsert: incoming rows replace stored rows of the same key whole, NULLs included.

    ``stored`` carries lineage; matched keys keep their ``ingested_at``, every
    incoming row gets ``updated_at = now``.
    """
    now = now if now is not None else F.current_timestamp()
    # Keys match NULL-safely: a record without a period or fuel replaces itself on a rerun.
    first_seen = stored.select(*[F.col(k).alias(f"_{k}") for k in GENERATION_KEY], F.col("ingested_at").alias("_first"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in GENERATION_KEY])
    fresh = (incoming.select(*STORED_COLUMNS).join(first_seen, same, "left")
             .withColumn("ingested_at", F.coalesce(F.col("_first"), now)).withColumn("updated_at", now))
    kept = new_keys_only(stored, incoming, GENERATION_KEY)
    return kept.select(*GENERATION.columns).unionByName(fresh.select(*GENERATION.columns))


def energy_by_gas_day(readings: DataFrame, value_name: str = "energy_mwh") -> DataFrame:
    """Per (gas_day, fuel_type): reading count and energy (MW x 0.5 h) over non-NULL readings."""
    return (readings.groupBy("gas_day", "fuel_type")
            .agg(F.count(F.lit(1)).cast("int").alias("periods"),
                 F.sum(F.col("generation_mw") * 0.5).alias(value_name)))


def period_coverage(records: DataFrame) -> DataFrame:
    """Per (settlement_date, fuel_type): expected half hours (46/48/50), distinct valid periods present,
    distinct periods out of range, and whether the day is complete."""
    expected = local_day_half_hours("settlement_date")
    p = F.col("settlement_period")
    in_range = (p >= 1) & (p <= F.col("expected"))
    return (records.withColumn("expected", expected)
            .groupBy("settlement_date", "fuel_type")
            .agg(F.max("expected").alias("expected"),
                 F.count_distinct(F.when(in_range, p)).cast("int").alias("present"),
                 F.count_distinct(F.when(~in_range, p)).cast("int").alias("out_of_range"))
            .withColumn("complete", (F.col("present") == F.col("expected")) & (F.col("out_of_range") == 0)))


def revision_counts(records: DataFrame) -> DataFrame:
    """Per half-hour reading: documents carrying it, distinct (publish_time, generation) versions
    (NULL counted as a value) and the latest publish time."""
    version = F.struct(F.coalesce(F.col("publish_time").cast("string"), F.lit("\u0000")),
                       F.coalesce(F.col("generation_mw").cast("string"), F.lit("\u0000")))
    return (records.groupBy(*GENERATION_KEY)
            .agg(F.count_distinct("doc_id").cast("int").alias("docs"),
                 F.count_distinct(version).cast("int").alias("versions"),
                 F.max("publish_time").alias("last_publish_time")))
