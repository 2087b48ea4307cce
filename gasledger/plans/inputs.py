"""Shared inputs of the named queries: typed lines and the revision log of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from gasledger.operators import catalogue as cat
from gasledger.operators import observations as obs
from gasledger.operators.joins import broadcast_bounded
from gasledger.operators.revisions import build_log, latest_landed
from gasledger.sources import landed as src
from gasledger.specs import COLLECTED_CATEGORIES


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines of every usable landed file (all items, repeats kept)."""
    return obs.parse_observations(src.landed_readings(spark, folder), src.catalogue(spark, folder))


def active_lines(spark: SparkSession, folder: str, fetched_before: dt.datetime | None = None,
                 fetched_from: dt.datetime | None = None, only: DataFrame | None = None,
                 categories: tuple[str, ...] = COLLECTED_CATEGORIES) -> DataFrame:
    """Typed lines of usable files for relevant items of ``categories``, optionally cut by landing time (UTC) or to items of ``only``.

    The cuts are applied to whole files: a file holds one item and lands at one instant.
    """
    landed = src.landed_readings(spark, folder)
    if only is not None:
        wanted = only.select("pubob_id").distinct()
        landed = landed.join(broadcast_bounded(wanted, obs.MAX_BROADCAST_ITEMS), "pubob_id", "left_semi")
    if fetched_before is not None:
        landed = landed.filter(F.col("fetched_at") < F.lit(fetched_before))
    if fetched_from is not None:
        landed = landed.filter(F.col("fetched_at") >= F.lit(fetched_from))
    items = src.catalogue(spark, folder)
    lines = obs.parse_observations(landed, items)
    collected = broadcast_bounded(cat.active_items(items, categories).select("pubob_id"), obs.MAX_BROADCAST_ITEMS)
    return lines.join(collected, "pubob_id", "left_semi")


def revision_log(spark: SparkSession, folder: str, fetched_before: dt.datetime | None = None) -> DataFrame:
    """The revision log the refresh builds from everything landed (before a cut, if given)."""
    return build_log(active_lines(spark, folder, fetched_before))


def latest(spark: SparkSession, folder: str, only: DataFrame | None = None) -> DataFrame:
    """Latest revision of every figure (without flagging the other rows), or of the items of ``only``."""
    return latest_landed(active_lines(spark, folder, only=only))


def utc(*args: int) -> dt.datetime:
    """A UTC instant for cut-offs and clocks."""
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


#: Reference SQL (DuckDB, tables as views under their names): common table
#: expressions that build typed lines, usable files, the revision log and its
#: latest rows. Queries' reference SQL starts with ``WITH`` + these.
REVISION_LOG_CTES = r"""
lines AS (
  SELECT file_id, line_no, pubob_id, fetched_at, quality_indicator,
    CASE WHEN regexp_full_match(applicable_for, '\d{2}/\d{2}/\d{4}')
         THEN CAST(try_strptime(applicable_for, '%d/%m/%Y') AS DATE) END AS gas_day,
    CASE WHEN regexp_full_match(applicable_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(applicable_at, '%d/%m/%Y %H:%M:%S')
         WHEN regexp_full_match(applicable_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
           THEN try_strptime(applicable_at, '%d/%m/%Y %H:%M') END AS applicable_at,
    CASE WHEN regexp_full_match(generated_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(generated_time, '%d/%m/%Y %H:%M:%S')
         WHEN regexp_full_match(generated_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
           THEN try_strptime(generated_time, '%d/%m/%Y %H:%M') END AS generated_time,
    CASE WHEN regexp_full_match(value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
         THEN CAST(regexp_extract(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE) END AS value_raw
  FROM gas_readings_landed),
bad_files AS (
  SELECT DISTINCT file_id FROM lines WHERE gas_day IS NULL OR applicable_at IS NULL),
parsed AS (
  SELECT l.file_id, l.line_no, l.pubob_id, l.fetched_at, l.gas_day, l.applicable_at, l.generated_time,
    l.value_raw, i.native_unit AS unit_raw,
    l.value_raw / CASE regexp_replace(lower(i.native_unit), '[^a-z0-9]', '', 'g')
      WHEN 'kwh' THEN 11160000.0 WHEN 'kwhd' THEN 11160000.0
      WHEN 'gwh' THEN 11.16 WHEN 'gwhd' THEN 11.16 WHEN 'gwhday' THEN 11.16
      WHEN 'mcm' THEN 1.0 WHEN 'mcmd' THEN 1.0 WHEN 'mscm' THEN 1.0 WHEN 'mscmd' THEN 1.0 END AS value_mcm,
    l.quality_indicator
  FROM lines l LEFT JOIN gas_items i ON l.pubob_id = i.pubob_id
  WHERE l.file_id NOT IN (SELECT file_id FROM bad_files)),
active AS (
  SELECT pubob_id, key_name, category, native_unit, frequency FROM gas_items
  WHERE relevant AND category IN ('Demand', 'Supplies', 'Storage', 'Linepack', 'Price', 'LNG', 'Weather',
                                  'Operating Margins', 'Balancing', 'Shrinkage')),
active_lines AS (
  SELECT * FROM parsed WHERE pubob_id IN (SELECT pubob_id FROM active)),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY gas_day, pubob_id, applicable_at, generated_time
                               ORDER BY fetched_at, file_id, line_no) AS first_rn
  FROM active_lines),
log AS (
  SELECT gas_day, pubob_id, value_raw, unit_raw, value_mcm, applicable_at, generated_time, quality_indicator,
    fetched_at AS first_fetched_at,
    row_number() OVER (PARTITION BY gas_day, pubob_id
                       ORDER BY applicable_at DESC, generated_time DESC NULLS LAST) = 1 AS is_latest
  FROM firsts WHERE first_rn = 1),
latest AS (
  SELECT * FROM log WHERE is_latest)
"""
