"""Generation queries: landed documents to typed records, the current gas-fired table,
energy per gas day and coverage checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from gasledger.functions.gasday import wall_clock, gas_day_of_wall_clock
from gasledger.operators import generation as gen
from gasledger.plans.inputs import utc
from gasledger.sources import landed as src
from gasledger.specs import GENERATION

#: Documents landed before this instant form the stored table in the upsert example.
UPSERT_CUT = utc(2026, 3, 31)


def records(spark: SparkSession, folder: str) -> DataFrame:
    return gen.parse_generation_docs(src.generation_docs(spark, folder))


def parse_generation_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every landed generation document, all fuel types, with its gas day."""
    return records(spark, folder).select(*gen.RECORD_COLUMNS)


def gas_fired_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Gas-fired (CCGT, OCGT) records with the stored generation columns."""
    return gen.gas_fired(records(spark, folder)).select("doc_id", "position", *gen.STORED_COLUMNS)


def current_gas_fired(spark: SparkSession, folder: str, fetched_before: dt.datetime | None = None) -> DataFrame:
    docs = src.generation_docs(spark, folder)
    if fetched_before is not None:
        docs = docs.filter(F.col("fetched_at") < F.lit(fetched_before))
    return gen.current_readings(gen.gas_fired(gen.parse_generation_docs(docs)))


def refresh_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state half-hourly gas-fired generation after applying every landed document."""
    now = F.current_timestamp()
    return (current_gas_fired(spark, folder).withColumn("ingested_at", now).withColumn("updated_at", now)
            .select(*GENERATION.columns))


def upsert_generation(spark: SparkSession, folder: str, cut: dt.datetime = UPSERT_CUT) -> DataFrame:
    """The stored table (documents before ``cut``) after upserting all later documents' records."""
    stored = refresh_generation_before(spark, folder, cut)
    later = gen.gas_fired(records(spark, folder)).filter(F.col("fetched_at") >= F.lit(cut))
    incoming = gen.current_readings(later, ["fetched_at", "publish_time", "position", "doc_id"])
    return gen.upsert_readings(stored, incoming)


def refresh_generation_before(spark: SparkSession, folder: str, cut: dt.datetime) -> DataFrame:
    now = F.current_timestamp()
    return (current_gas_fired(spark, folder, cut).withColumn("ingested_at", now).withColumn("updated_at", now)
            .select(*GENERATION.columns))


def fuel_mix_by_gas_day(spark: SparkSession, folder: str) -> DataFrame:
    """Electricity energy per gas day for every fuel type from the current readings."""
    return gen.energy_by_gas_day(gen.current_readings(records(spark, folder)))


def generation_period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Missing or impossible half-hour periods per settlement date and fuel."""
    return gen.period_coverage(records(spark, folder))


def generation_revision_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and distinct published versions per half-hour reading."""
    return gen.revision_counts(records(spark, folder))


def assign_gas_day(spark: SparkSession, folder: str) -> DataFrame:
    """Local wall-clock time and gas day of each distinct generation start time."""
    starts = records(spark, folder).select("start_time").distinct()
    return (starts.withColumn("local_time", wall_clock("start_time"))
            .withColumn("gas_day", gas_day_of_wall_clock("local_time")))


#: Reference SQL (DuckDB): generation records of both document shapes.
GENERATION_RECORDS_CTES = r"""
docs AS (
  SELECT doc_id, fetched_at,
    CASE WHEN ltrim(body) LIKE '[%' THEN json_extract(body, '$[*]') ELSE json_extract(body, '$.data[*]') END AS recs
  FROM generation_docs),
raw AS (
  SELECT doc_id, fetched_at, unnest(recs) AS rec, generate_subscripts(recs, 1) AS position FROM docs),
records AS (
  SELECT doc_id, fetched_at, CAST(position AS INTEGER) AS position,
    TRY_CAST(rec->>'settlementDate' AS DATE) AS settlement_date,
    TRY_CAST(rec->>'settlementPeriod' AS INTEGER) AS settlement_period,
    rec->>'fuelType' AS fuel_type,
    CASE WHEN regexp_full_match(rec->>'generation', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
         THEN CAST(rec->>'generation' AS DOUBLE) END AS generation_mw,
    TRY_CAST(rec->>'startTime' AS TIMESTAMPTZ) AS start_time,
    TRY_CAST(rec->>'publishTime' AS TIMESTAMPTZ) AS publish_time,
    CAST(timezone('Europe/London', TRY_CAST(rec->>'startTime' AS TIMESTAMPTZ)) - INTERVAL 6 HOUR AS DATE) AS gas_day
  FROM raw),
current_all AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY settlement_date, settlement_period, fuel_type
      ORDER BY fetched_at DESC, doc_id DESC, publish_time DESC NULLS LAST, position DESC) AS rn
    FROM records) WHERE rn = 1),
current_gas AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY settlement_date, settlement_period, fuel_type
      ORDER BY fetched_at DESC, doc_id DESC, publish_time DESC NULLS LAST, position DESC) AS rn
    FROM records WHERE fuel_type IN ('CCGT', 'OCGT')) WHERE rn = 1)
"""

PARSE_GENERATION_DOCS_SQL = "WITH " + GENERATION_RECORDS_CTES + "SELECT * FROM records"
GAS_FIRED_GENERATION_SQL = ("WITH " + GENERATION_RECORDS_CTES + "SELECT doc_id, position, settlement_date, "
                            "settlement_period, fuel_type, generation_mw, start_time, publish_time, gas_day "
                            "FROM records WHERE fuel_type IN ('CCGT', 'OCGT')")
REFRESH_GENERATION_SQL = ("WITH " + GENERATION_RECORDS_CTES + "SELECT settlement_date, settlement_period, "
                          "fuel_type, generation_mw, start_time, publish_time, gas_day FROM current_gas")
UPSERT_GENERATION_SQL = "WITH " + GENERATION_RECORDS_CTES + r""",
stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY settlement_date, settlement_period, fuel_type
      ORDER BY fetched_at DESC, doc_id DESC, publish_time DESC NULLS LAST, position DESC) AS rn
    FROM records WHERE fuel_type IN ('CCGT', 'OCGT') AND fetched_at < TIMESTAMPTZ '2026-03-31 00:00:00+00')
  WHERE rn = 1),
incoming AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY settlement_date, settlement_period, fuel_type
      ORDER BY fetched_at DESC, publish_time DESC NULLS LAST, position DESC, doc_id DESC) AS rn
    FROM records WHERE fuel_type IN ('CCGT', 'OCGT') AND fetched_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00')
  WHERE rn = 1)
SELECT settlement_date, settlement_period, fuel_type, generation_mw, start_time, publish_time, gas_day
FROM incoming
UNION ALL
SELECT settlement_date, settlement_period, fuel_type, generation_mw, start_time, publish_time, gas_day
FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM incoming i WHERE i.settlement_date IS NOT DISTINCT FROM s.settlement_date
    AND i.settlement_period IS NOT DISTINCT FROM s.settlement_period AND i.fuel_type IS NOT DISTINCT FROM s.fuel_type)
"""
FUEL_MIX_BY_GAS_DAY_SQL = ("WITH " + GENERATION_RECORDS_CTES + "SELECT gas_day, fuel_type, "
                           "CAST(count(*) AS INTEGER) AS periods, sum(generation_mw * 0.5) AS energy_mwh "
                           "FROM current_all GROUP BY gas_day, fuel_type")
GENERATION_PERIOD_COVERAGE_SQL = "WITH " + GENERATION_RECORDS_CTES + r""",
days AS (
  SELECT settlement_date, fuel_type, settlement_period,
    CAST((epoch(timezone('Europe/London', CAST(settlement_date + 1 AS TIMESTAMP)))
          - epoch(timezone('Europe/London', CAST(settlement_date AS TIMESTAMP)))) / 1800 AS INTEGER) AS expected
  FROM records)
SELECT settlement_date, fuel_type, max(expected) AS expected,
  CAST(count(DISTINCT settlement_period) FILTER (WHERE settlement_period BETWEEN 1 AND expected) AS INTEGER) AS present,
  CAST(count(DISTINCT settlement_period) FILTER (WHERE NOT settlement_period BETWEEN 1 AND expected) AS INTEGER)
    AS out_of_range,
  count(DISTINCT settlement_period) FILTER (WHERE settlement_period BETWEEN 1 AND expected) = max(expected)
    AND count(DISTINCT settlement_period) FILTER (WHERE NOT settlement_period BETWEEN 1 AND expected) = 0 AS complete
FROM days GROUP BY settlement_date, fuel_type
"""
GENERATION_REVISION_COUNTS_SQL = ("WITH " + GENERATION_RECORDS_CTES + "SELECT settlement_date, settlement_period, "
                                  "fuel_type, CAST(count(DISTINCT doc_id) AS INTEGER) AS docs, "
                                  "CAST(count(DISTINCT (publish_time, generation_mw)) AS INTEGER) AS versions, "
                                  "max(publish_time) AS last_publish_time FROM records "
                                  "GROUP BY settlement_date, settlement_period, fuel_type")
ASSIGN_GAS_DAY_SQL = ("WITH " + GENERATION_RECORDS_CTES + "SELECT DISTINCT start_time, "
                      "timezone('Europe/London', start_time) AS local_time, "
                      "CAST(timezone('Europe/London', start_time) - INTERVAL 6 HOUR AS DATE) AS gas_day FROM records")
