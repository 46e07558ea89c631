"""Declared record and table schemas of every job.

All columns are nullable: no source declares a required field.  64-bit
integers and doubles are used throughout, because the warehouse types the
jobs load into (INTEGER, FLOAT) are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS, DT, B, BIN, I = (
    T.StringType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
    T.BooleanType(),
    T.BinaryType(),
    T.IntegerType(),
)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One JSON access-log record (log load, branch, traffic jobs).
ACCESS_LOG = struct(
    ("ip", S),
    ("user_id", S),
    ("lat", D),
    ("lng", D),
    ("timestamp", S),
    ("http_request", S),
    ("http_response", L),
    ("num_bytes", L),
    ("user_agent", S),
)
ACCESS_LOG_KEYS = [f.name for f in ACCESS_LOG.fields]

# Access log without user_agent: the table the branch job appends to.
SMALL_RESPONSE_LOG = struct(*[(f.name, f.dataType) for f in ACCESS_LOG.fields if f.name != "user_agent"])

# Access log stored by UTC event day.
ACCESS_LOG_BY_DAY = struct(*[(f.name, f.dataType) for f in ACCESS_LOG.fields], ("event_date", DT))

USER_TRAFFIC = struct(
    ("user_id", S),
    ("page_views", L),
    ("total_bytes", L),
    ("max_bytes", L),
    ("min_bytes", L),
)

MINUTE_TRAFFIC = struct(("page_views", L), ("timestamp", S))

# One broker message as published: created_at is text like 05/Mar/2026:01:02:03.
MESSAGE = struct(("created_at", S), ("tweet_id", S), ("tweep_id", S), ("text", S), ("user", S))

FLAGGED_MESSAGE = struct(
    ("created_at", TS),
    ("tweet_id", S),
    ("text", S),
    ("user", S),
    ("flagged", B),
)

# Headerless comma-separated ride point, in field order.
RIDE_POINT = struct(
    ("ride_id", S),
    ("point_idx", L),
    ("latitude", D),
    ("longitude", D),
    ("timestamp", TS),
    ("meter_reading", D),
    ("meter_increment", D),
    ("ride_status", S),
    ("passenger_count", L),
)
RIDE_FIELDS = [f.name for f in RIDE_POINT.fields]
RIDE_POINT_BY_DAY = struct(*[(f.name, f.dataType) for f in RIDE_POINT.fields], ("event_date", DT))

# Flights as CSV type inference types them (clock times lose leading zeros).
FLIGHTS_INFERRED = struct(
    ("date", DT),
    ("airlines", I),
    ("flight_number", I),
    ("origin", S),
    ("destination", S),
    ("departure", I),
    ("departure_delay", D),
    ("arrival", I),
    ("arrival_delay", D),
    ("air_time", D),
    ("distance", D),
)

# Flights under a declared schema: codes and clock times stay text.
FLIGHTS_DECLARED = struct(
    ("date", DT),
    ("airlines", S),
    ("flight_number", S),
    ("origin", S),
    ("destination", S),
    ("departure", S),
    ("departure_delay", D),
    ("arrival", S),
    ("arrival_delay", D),
    ("air_time", D),
    ("distance", D),
)

AIRLINES_INFERRED = struct(("code", I), ("description", S))


PLAYERS = struct(
    ("id", S),
    ("player_api_id", S),
    ("player_name", S),
    ("player_fifa_api_id", S),
    ("birthday", S),
    ("height", S),
    ("weight", S),
)

# The 35 numeric ratings of an attribute snapshot, in file order.
RATING_COLUMNS = [
    "overall_rating", "potential", "crossing", "finishing", "heading_accuracy",
    "short_passing", "volleys", "dribbling", "curve", "free_kick_accuracy",
    "long_passing", "ball_control", "acceleration", "sprint_speed", "agility",
    "reactions", "balance", "shot_power", "jumping", "stamina", "strength",
    "long_shots", "aggression", "interceptions", "positioning", "vision",
    "penalties", "marking", "standing_tackle", "sliding_tackle", "gk_diving",
    "gk_handling", "gk_kicking", "gk_positioning", "gk_reflexes",
]

PLAYER_ATTRIBUTES = struct(
    ("id", S),
    ("player_fifa_api_id", S),
    ("player_api_id", S),
    ("date", S),
    *[(c, S) for c in RATING_COLUMNS[:2]],
    ("preferred_foot", S),
    ("attacking_work_rate", S),
    ("defensive_work_rate", S),
    *[(c, S) for c in RATING_COLUMNS[2:]],
)

# The selected-players table leads with the join key.
SELECTED_PLAYERS = struct(
    ("player_api_id", S),
    ("id", S),
    ("player_name", S),
    ("player_fifa_api_id", S),
    ("birthday", S),
    ("height", S),
    ("weight", S),
    ("weighted_score", D),
)



def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, e.g. ```a` bigint, `b` string``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
