"""The Silver input contract: which wire fields arrive, what they become.

The contract is metadata (one row per wire field, a few dozen rows), read from
the ``contract_fields`` table and held on the driver to build expressions.
The default below repeats the published contract so that jobs and tests can
run without the table.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    wire: str
    column: str
    dtype: str  # "int" or "string"
    required: bool = False
    key_position: int | None = None
    ordinal: int = 0


@dataclass(frozen=True)
class Contract:
    fields: tuple[Field, ...]
    upper_case: tuple[str, ...] = ("carrier_code", "origin_code", "dest_code")
    row_num_wire: str = "_row_num"
    extra: tuple[Field, ...] = field(default=())

    @property
    def wire_fields(self) -> list[str]:
        return [f.wire for f in self.fields]

    @property
    def flight_fields(self) -> list[Field]:
        """The flight fields, without the producer's row number."""
        return [f for f in self.fields if f.wire != self.row_num_wire]

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]

    @property
    def flight_columns(self) -> list[str]:
        return [f.column for f in self.flight_fields]

    @property
    def required(self) -> list[Field]:
        return [f for f in self.fields if f.required]

    @property
    def key_columns(self) -> list[str]:
        keyed = sorted((f for f in self.fields if f.key_position), key=lambda f: f.key_position)
        return [f.column for f in keyed]

    @property
    def int_fields(self) -> list[Field]:
        return [f for f in self.fields if f.dtype == "int"]

    def by_wire(self, wire: str) -> Field:
        for f in self.fields:
            if f.wire == wire:
                return f
        raise KeyError(wire)

    def with_field(self, new: Field) -> "Contract":
        """A contract extended by one promoted field (such as YEAR)."""
        ordinal = max(f.ordinal for f in self.fields) + 1
        return replace(self, fields=self.fields + (replace(new, ordinal=new.ordinal or ordinal),))


def contract_from_table(df: DataFrame) -> Contract:
    """Read the contract from a ``contract_fields`` DataFrame (a few dozen rows)."""
    rows = df.select("wire_field", "column_name", "data_type", "required",
                     "key_position", "ordinal").orderBy("ordinal").collect()
    return Contract(tuple(
        Field(r.wire_field, r.column_name, r.data_type, bool(r.required),
              r.key_position, r.ordinal) for r in rows))


# The published flight contract: wire name, Silver column, type, required,
# business-key position.  Order is the contract order.
_DEFAULT = [
    ("MONTH", "month", "int", True, 1),
    ("DAY_OF_MONTH", "day_of_month", "int", False, 2),
    ("DAY_OF_WEEK", "day_of_week", "int", False, None),
    ("OP_UNIQUE_CARRIER", "carrier_code", "string", False, 3),
    ("TAIL_NUM", "tail_num", "string", False, None),
    ("OP_CARRIER_FL_NUM", "flight_num", "int", False, 4),
    ("ORIGIN_AIRPORT_ID", "origin_airport_id", "int", False, None),
    ("ORIGIN", "origin_code", "string", True, 5),
    ("ORIGIN_CITY_NAME", "origin_city", "string", False, None),
    ("DEST_AIRPORT_ID", "dest_airport_id", "int", False, None),
    ("DEST", "dest_code", "string", True, 6),
    ("DEST_CITY_NAME", "dest_city", "string", False, None),
    ("CRS_DEP_TIME", "crs_dep_time", "int", False, 7),
    ("DEP_TIME", "dep_time", "int", False, None),
    ("DEP_DELAY_NEW", "dep_delay_minutes", "int", False, None),
    ("DEP_DEL15", "dep_delayed_15", "int", False, None),
    ("DEP_TIME_BLK", "dep_time_block", "string", False, None),
    ("CRS_ARR_TIME", "crs_arr_time", "int", False, None),
    ("ARR_TIME", "arr_time", "int", False, None),
    ("ARR_DELAY_NEW", "arr_delay_minutes", "int", False, None),
    ("ARR_TIME_BLK", "arr_time_block", "string", False, None),
    ("CANCELLED", "cancelled", "int", False, None),
    ("CANCELLATION_CODE", "cancellation_code", "string", False, None),
    ("CRS_ELAPSED_TIME", "crs_elapsed_minutes", "int", False, None),
    ("ACTUAL_ELAPSED_TIME", "actual_elapsed_minutes", "int", False, None),
    ("DISTANCE", "distance_miles", "int", False, None),
    ("DISTANCE_GROUP", "distance_group", "int", False, None),
    ("CARRIER_DELAY", "carrier_delay_minutes", "int", False, None),
    ("WEATHER_DELAY", "weather_delay_minutes", "int", False, None),
    ("NAS_DELAY", "nas_delay_minutes", "int", False, None),
    ("SECURITY_DELAY", "security_delay_minutes", "int", False, None),
    ("LATE_AIRCRAFT_DELAY", "late_aircraft_delay_minutes", "int", False, None),
    ("_row_num", "source_row", "string", False, None),
]

DEFAULT_CONTRACT = Contract(tuple(
    Field(w, c, t, r, k, i) for i, (w, c, t, r, k) in enumerate(_DEFAULT, start=1)))

# Lineage columns carried from the log into Bronze and Silver.
LINEAGE = ["eh_enqueued_time", "eh_offset", "eh_partition_id", "ingest_ts"]
# The columns Gold drops from a Silver row.
NON_FACT = ["origin_airport_id", "origin_city", "dest_airport_id", "dest_city"]
