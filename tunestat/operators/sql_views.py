"""DuckDB SQL for the cleaned and enriched views, used as reference queries in tests.

Each constant is plain SQL over tables registered under their own names
(tracks, users, streams, ...). KPI reference queries build on these views.
"""

from __future__ import annotations

from ..functions.missing import MISSING_TOKENS
from ..schemas import STREAMS, TRACKS

TOKEN_LIST_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _present_sql(schema) -> str:
    parts = []
    for f in schema.fields:
        parts.append(f"{f.name} IS NOT NULL")
        if f.dataType.typeName() == "string":
            parts.append(f"{f.name} NOT IN ({TOKEN_LIST_SQL})")
    return " AND ".join(parts)


# Distinct complete catalog rows.
CLEAN_TRACKS_SQL = f"SELECT DISTINCT * FROM tracks WHERE {_present_sql(TRACKS)}"

# Complete plays with wall-clock date and hour.
CLEAN_STREAMS_SQL = (
    "SELECT user_id, track_id, listen_time, ms_played, platform, "
    "CAST(listen_time AS DATE) AS date, CAST(hour(listen_time) AS INTEGER) AS hour "
    f"FROM streams WHERE {_present_sql(STREAMS)}"
)


def enriched_sql(plays_sql: str) -> str:
    """Plays (any query with user_id and track_id) left-joined to clean tracks, then to all users rows."""
    return f"""
WITH ct AS ({CLEAN_TRACKS_SQL}), p AS ({plays_sql})
SELECT p.*, ct.track_name, ct.artists, ct.album_name, ct.track_genre, ct.popularity, ct.duration_ms,
       ct.explicit, u.user_name, u.user_age, u.user_country, u.signup_time
FROM p LEFT JOIN ct ON p.track_id = ct.track_id LEFT JOIN users u ON p.user_id = u.user_id
"""


# Clean plays left-joined to clean tracks, then to all users rows.
ENRICHED_PLAYS_SQL = enriched_sql(CLEAN_STREAMS_SQL)


def _required_columns_sql() -> str:
    from ..schemas import REQUIRED_COLUMNS

    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, EXISTS (SELECT 1 FROM information_schema.columns "
        f"WHERE table_name = '{t}' AND column_name = '{c}') AS present"
        for t, cols in REQUIRED_COLUMNS.items() for c in cols
    ]
    return "\nUNION ALL ".join(parts)


# Reference SQL (DuckDB): whether each required column exists in its table.
CHECK_REQUIRED_COLUMNS_SQL = _required_columns_sql()
