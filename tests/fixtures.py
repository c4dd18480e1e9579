"""The small golden fixture: invented tracks, users and plays with known KPI results.

All rows are made up for the tests. They include an exact duplicate track, a
track in two genres with a joint artist, tracks dropped for a missing value,
a repeated user, an unknown user and track, incomplete plays, and plays on both
sides of an hour and a day boundary.
"""

from pyspark.sql import SparkSession

TRACKS_SCHEMA = "track_id string, artists string, track_genre string, duration_ms bigint, popularity bigint, album string"
USERS_SCHEMA = "user_id bigint, user_name string"
STREAMS_SCHEMA = "user_id bigint, track_id string, listen_time string"

TRACKS = [
    ("t1", "Ava", "pop", 200000, 80, "a1"),
    ("t1", "Ava", "pop", 200000, 80, "a1"),
    ("t2", "Bo, Jr.", "pop", 100000, 50, "a2"),
    ("t3", "Cy;Di", "rock", 300000, 60, "a3"),
    ("t3", "Cy;Di", "indie", 300000, 60, "a3"),
    ("t4", "Ed", "jazz", 240000, 40, None),
    ("t5", "Flo", "rock", 180000, 30, "N/A"),
]
USERS = [(1, "u1"), (2, "u2"), (3, "u3"), (3, "u3"), (4, None)]
STREAMS = [
    (1, "t1", "2024-06-25 10:00:00"),
    (1, "t1", "2024-06-25 10:00:00"),
    (2, "t2", "2024-06-25 10:30:00"),
    (4, "t4", "2024-06-25 10:59:59"),
    (2, "t3", "2024-06-25 11:00:00"),
    (9, "t2", "2024-06-25 11:10:00"),
    (1, "t5", "2024-06-25 11:20:00"),
    (None, "t1", "2024-06-25 11:30:00"),
    (1, "t1", None),
    (3, "t1", "2024-06-25 23:59:59"),
    (1, "t2", "2024-06-26 00:00:00"),
    (2, "t1", "2024-06-26 00:05:00"),
    (2, "t9", "2024-06-26 00:10:00"),
]

DAILY = [
    ("2024-06-25", "indie", 1.0, 300000.0, 60.0, "t3"),
    ("2024-06-25", "pop", 6.0, 166666.66666666666, 70.0, "t1"),
    ("2024-06-25", "rock", 1.0, 300000.0, 60.0, "t3"),
    ("2024-06-26", "pop", 2.0, 150000.0, 65.0, "t1"),
]
HOURLY = [
    ("2024-06-25", 10.0, 3.0, 0.75, "Ava"),
    ("2024-06-25", 11.0, 3.0, 0.75, "Cy;Di"),
    ("2024-06-25", 23.0, 1.0, 0.5, "Ava"),
    ("2024-06-26", 0.0, 2.0, 1.0, "Ava"),
]


def golden(spark: SparkSession, streams=None, users=None, users_schema=USERS_SCHEMA, streams_schema=STREAMS_SCHEMA):
    return {
        "tracks": spark.createDataFrame(TRACKS, TRACKS_SCHEMA),
        "users": spark.createDataFrame(USERS if users is None else users, users_schema),
        "streams": spark.createDataFrame(STREAMS if streams is None else streams, streams_schema),
    }
