"""Declared schemas, natural keys and the default gas-market configuration.

Every table has a fixed column order and declared types; writes conform rows to
these schemas (missing columns become NULL, extras are dropped).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its schema, natural key, write mode and partition column."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    mode: str  # "append" (revision log) or "upsert" (current state)
    partition: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, D, DT, TS, NTZ, B, I, L = (T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType(),
                              T.TimestampNTZType(), T.BooleanType(), T.IntegerType(), T.LongType())

LINEAGE = (("ingested_at", TS), ("updated_at", TS))

# ---------------------------------------------------------------- landed inputs
CATALOGUE_FIELDS = (("pubob_id", S), ("key_name", S), ("category", S), ("native_unit", S),
                    ("description", S), ("relevant", B), ("value_type", S), ("frequency", S),
                    ("publication_time", S))
CATALOGUE_ATTRIBUTES = [n for n, _ in CATALOGUE_FIELDS[1:]]

LANDED_SCHEMAS = {
    "gas_items": _schema(*CATALOGUE_FIELDS),
    "gas_item_updates": _schema(*CATALOGUE_FIELDS, ("delivered_at", TS), ("line_no", I)),
    "gas_readings_landed": _schema(("file_id", L), ("line_no", I), ("pubob_id", S), ("fetched_at", TS),
                                   ("applicable_for", S), ("applicable_at", S), ("value", S),
                                   ("generated_time", S), ("quality_indicator", S)),
    "generation_docs": _schema(("doc_id", L), ("fetched_at", TS), ("body", S)),
    "balance_rules": _schema(("component", S), ("side", S), ("mode", S), ("tier", I), ("pubob_id", S)),
    "drilldown_sites": _schema(("drill_group", S), ("pubob_id", S), ("label", S)),
    "storage_sites": _schema(("pubob_id", S), ("site", S), ("direction", S)),
    "gas_item_files": _schema(("file_id", L), ("pubob_id", S), ("fetched_at", TS), ("body", S)),
}

# ---------------------------------------------------------------- stored tables
CATALOGUE = TableSpec("dim_national_gas_item", _schema(*CATALOGUE_FIELDS, *LINEAGE), ("pubob_id",), "upsert")

GENERATION = TableSpec(
    "elexon_generation_hh",
    _schema(("settlement_date", DT), ("settlement_period", I), ("fuel_type", S), ("generation_mw", D),
            ("start_time", TS), ("publish_time", TS), ("gas_day", DT), *LINEAGE),
    ("settlement_date", "settlement_period", "fuel_type"), "upsert", partition="settlement_date")

REVISION_LOG = TableSpec(
    "national_gas_daily",
    _schema(("gas_day", DT), ("pubob_id", S), ("value_raw", D), ("unit_raw", S), ("value_mcm", D),
            ("applicable_at", NTZ), ("generated_time", NTZ), ("quality_indicator", S), ("is_latest", B),
            ("gas_day_start_utc", TS), ("gas_day_end_utc", TS), *LINEAGE),
    ("gas_day", "pubob_id", "applicable_at", "generated_time"), "append", partition="gas_day")

DAILY_BALANCE = TableSpec(
    "daily_balance",
    _schema(("gas_day", DT), ("total_supply_mcm", D), ("total_demand_mcm", D), ("balance_mcm", D),
            ("status", S), ("complete", B), *LINEAGE),
    ("gas_day",), "upsert", partition="gas_day")

COMPONENT_BREAKDOWN = TableSpec(
    "component_breakdown",
    _schema(("gas_day", DT), ("component", S), ("side", S), ("volume_mcm", D), *LINEAGE),
    ("gas_day", "component"), "upsert", partition="gas_day")

STORED_TABLES = {s.name: s for s in (CATALOGUE, GENERATION, REVISION_LOG, DAILY_BALANCE, COMPONENT_BREAKDOWN)}

REVISION_KEY = list(REVISION_LOG.key)
FIGURE_KEY = ["gas_day", "pubob_id"]
GENERATION_KEY = list(GENERATION.key)
#: Order in which landed lines arrive: the first landed line of a revision wins.
LANDING_ORDER = ["fetched_at", "file_id", "line_no"]

# ---------------------------------------------------------------- configuration
#: Catalogue categories whose relevant items the refresh collects.
COLLECTED_CATEGORIES = ("Demand", "Supplies", "Storage", "Linepack", "Price", "LNG", "Weather",
                        "Operating Margins", "Balancing", "Shrinkage")

#: Energy content used for conversions: gigawatt hours per million cubic metres.
GWH_PER_MCM = 11.16

#: Divisors that turn a value in a normalised unit spelling into mcm.
UNIT_DIVISORS = {
    "kwh": 11_160_000.0, "kwhd": 11_160_000.0,
    "gwh": GWH_PER_MCM, "gwhd": GWH_PER_MCM, "gwhday": GWH_PER_MCM,
    "mcm": 1.0, "mcmd": 1.0, "mscm": 1.0, "mscmd": 1.0,
}

#: The gas day runs from 06:00 to 06:00 on the Europe/London wall clock.
GAS_DAY_ZONE = "Europe/London"
GAS_DAY_START_HOUR = 6

#: Balance above this is a surplus, below its negative a deficit (mcm).
STATUS_THRESHOLD_MCM = 2.0

#: Look-back of the regular landing run, in gas days.
LOOKBACK_DAYS = 3

#: Fuel types that burn gas.
GAS_FIRED_FUELS = ("CCGT", "OCGT")

#: Component modes accepted in balance rules.
COMPONENT_MODES = ("sum", "sign_positive", "sign_negative")

# Component, group and item names the reports refer to.
SUBTERMINAL_COMPONENT = "Subterminal entry (UKCS + Norway)"
POWER_COMPONENT = "Power generation"
UKCS_GROUP = "UKCS production"
NORWAY_LABEL = "Norway (Langeled)"
OTHER_ENTRY_GROUP = "Other entry sites"
STORAGE_WITHDRAWAL_GROUP = "Storage withdrawal"
EXPORTS_GROUP = "Interconnector exports"
STORAGE_INJECTION_GROUP = "Storage injection"
POWER_GROUP = "Power generation"
ZONE_DEMAND_GROUP = "Residential/commercial"
NORWAY_ITEM = "PUBOB452"
EXPORTS_TOTAL_ITEM = "PUBOBJ1020"
STORAGE_INJECTION_TOTAL_ITEM = "PUBOBJ1016"
LINEPACK_OPENING_ITEM = "PUBOB693"
LINEPACK_CLOSING_ITEM = "PUBOB694"

# Catalogue key-name patterns and label affixes.
STORAGE_PREFIX = "OUT_"
POWER_PREFIX = "nts_energy_offtaken_"
POWER_SUFFIX = "_nts_power_station"
POWER_PATTERN = r"(?i)nts_energy_offtaken.*power_station"
POWER_EXCLUDE = r"(?i)meter"
ZONE_DEMAND_PATTERN = r"^N?DM_[A-Z]{2}\z"
