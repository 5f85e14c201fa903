"""Fixed record schemas and the rule constants of the control job."""

from __future__ import annotations

from pyspark.sql import types as T

# Vehicle reading: one per vehicle present, per simulated second.
VEHICLE_FIELDS = [
    ("timestep", T.FloatType()),
    ("id", T.StringType()),
    ("type", T.StringType()),
    ("waiting", T.FloatType()),
    ("lane", T.StringType()),
    ("pos", T.FloatType()),
    ("speed", T.FloatType()),
    ("ts", T.TimestampNTZType()),
]

# Lane reading: one per lane, per simulated second, empty lanes included.
LANE_FIELDS = [
    ("timestep", T.FloatType()),
    ("id", T.StringType()),
    ("maxspeed", T.FloatType()),
    ("meanspeed", T.FloatType()),
    ("occupancy", T.FloatType()),
    ("vehicle_count", T.FloatType()),
    ("ts", T.TimestampNTZType()),
]

VEHICLE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in VEHICLE_FIELDS])
LANE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LANE_FIELDS])
VEHICLE_COLUMNS = [n for n, _ in VEHICLE_FIELDS]
LANE_COLUMNS = [n for n, _ in LANE_FIELDS]

# Names of the two raw streams in the stream store.
VEHICLE_STREAM = "vehicleStream"
LANE_STREAM = "laneStream"

# Rule constants of the control job.
SPEED_LIMIT = 14.0  # m/s; a reading must be strictly faster
LOOKBACK_STEPS = 10  # trailing steps the speeding rule looks at
STOP_DURATION = 10.0  # steps a stopped vehicle stays stopped
CLOSE_HOLD_STEPS = 20  # steps a congested lane stays closed
CLOSED_CLASS = "passenger"  # vehicle class a congested lane is closed to
HALT_SPEED = 0.1  # m/s; slower than this counts as standing still
VEHICLE_LENGTH = 5.0  # m; default length for occupancy estimates

# Clock: step 0 is labelled 2024-01-01 00:00:00.  The label is the base epoch
# plus the step plus a fixed shift, in seconds, read as a zone-free timestamp.
BASE_EPOCH = 1704096000
SHIFT_SECONDS = -28800
TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Search-index names of the two document exports.
VEHICLE_INDEX = ("vehicle", "VehicleTable")
LANE_INDEX = ("lane", "LaneTable")
