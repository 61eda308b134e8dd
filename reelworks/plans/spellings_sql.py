"""DuckDB SQL for detecting and normalizing spelling variants."""

from reelworks.plans.audit_sql import ROW_KEYS
from reelworks.plans.loading_sql import LOAD_INBOX
from reelworks.policy import AWARD_BONUS, PLAN_PRICES

# Columns to check in each table, as "path" or "path:pool", where "[]" selects array elements. Columns in the same pool
# share canonical spellings; the pool defaults to the column name.
_POOLED_COLUMNS = {
    "countries": "country first_language blocked_containers[]:container_id servers[].server_id",
    "films": "film_id origin_country:country director_id genres[] actors[].actor_id wins[].win_id wins[].award",
    "film_files": """file_id film_id container_id cached_on[]:server_id
        audio_languages[]:first_language subtitle_languages[]:first_language""",
    "subscribers": "user_id default_card_id:card_id cards[].card_id devices[].device_id due_plan:plan_name",
    "payments": "user_id card_id plan_name",
    "reviews": "film_id user_id",
    "connections": "device_id user_id",
    "viewings": "device_id file_id server_id",
    "purchases": "user_id default_card_id:card_id card_id plan_name",
}

# Column specs in the same format for each typed feed (preceded by its ID column) and each inbox message kind.
_FEED_COLUMNS = {
    "play_requests": ("request_id", "user_id device_id film_id"),
    "playback_events": ("event_id", "device_id server_id file_id"),
    "purchases": ("purchase_id", _POOLED_COLUMNS["purchases"]),
}
_MESSAGE_FIELDS = {
    "review": _POOLED_COLUMNS["reviews"],
    "win": "win_id film_id award",
    "payment": _POOLED_COLUMNS["payments"],
    "due": "user_id plan_name",
    "film": f"{_POOLED_COLUMNS['films']} files[].file_id files[].container_id",
}

# Columns of each warehouse key, by source table. The dues key is omitted: it only collides if the subscriber key does.
_KEYS = {
    "countries": ["country", "country blocked_containers[]", "servers[].server_id"],
    "films": [
        "film_id",
        "film_id genres[]",
        "film_id actors[].actor_id",
        "actors[].actor_id",
        "wins[].win_id",
    ],
    "film_files": [
        "file_id",
        "file_id audio_languages[]",
        "file_id subtitle_languages[]",
        "file_id cached_on[]",
    ],
    "subscribers": ["user_id", "cards[].card_id", "devices[].device_id"],
    "payments": ["user_id paid_on"],
    "reviews": ["film_id user_id"],
    "connections": ["conn_ts device_id"],
    "viewings": ["view_ts conn_ts device_id"],
}


def _column_name(path: str) -> str:
    return path.split(".")[-1].removesuffix("[]")


def _value_sql(path: str) -> str:
    return f"unnest({path.replace('[]', ')')}" if "[]" in path else path


def _occurrences_sql(table: str, path: str, pool: str = "") -> str:
    row_id_sql = (
        f"'{table}', {ROW_KEYS.get(table) or f'{_FEED_COLUMNS[table][0]}::VARCHAR'}"
    )
    return f"SELECT {row_id_sql}, '{_column_name(path)}', {_value_sql(path)}, '{pool or _column_name(path)}' FROM {table}"


def _message_occurrences_sql(kind: str, path: str, pool: str = "") -> str:
    value_sql = f"json_extract_string(payload, '$.{path.replace('[]', '[*]')}')"
    occurrence_sql = f"'{_column_name(path)}', {f'unnest({value_sql})' if '[]' in path else value_sql}, '{pool or _column_name(path)}'"
    return f"SELECT 'inbox', msg_id::VARCHAR, {occurrence_sql} FROM sound WHERE kind = '{kind}'"


def _conflicts_sql(table: str, paths: list[str]) -> str:
    key_parts_sql = ", ".join(f"{_value_sql(path)}::VARCHAR" for path in paths)
    return f"""
    SELECT '{table}', row_key, unnest({list(map(_column_name, paths))}), unnest(parts)
    FROM (FROM (SELECT {ROW_KEYS[table]} AS row_key, [{key_parts_sql}] AS parts FROM {table})
          QUALIFY count(DISTINCT parts) OVER (PARTITION BY [rtrim(lower(part), ' ') FOR part IN parts]) > 1)"""


def _rejected_rows_sql(table: str, key: list[str]) -> str:
    normalized_key_sql = ", ".join(
        f"rtrim(lower({column}::VARCHAR), ' ')" for column in key
    )
    key_changed_sql = f"row_key IN (SELECT row_key FROM variants WHERE table_name = '{table}' AND column_name IN {key})"
    return f"""
    SELECT '{table}', row_key
    FROM (SELECT *, {key_changed_sql} AS is_moved
          FROM (SELECT DISTINCT {", ".join(key)}, {ROW_KEYS[table]} AS row_key FROM {table}))
    QUALIFY row_number() OVER (PARTITION BY {normalized_key_sql} ORDER BY is_moved, {", ".join(key)}) > 1"""


VARIANT_SPELLINGS = f"""
WITH uses (table_name, row_key, column_name, spelling, pool) AS (
    {" UNION ".join(_occurrences_sql(table, *column.split(":")) for table in _POOLED_COLUMNS for column in _POOLED_COLUMNS[table].split())}),
clashing (table_name, row_key, column_name, spelling) AS (
    {" UNION ".join(_conflicts_sql(table, key.split()) for table, keys in _KEYS.items() for key in keys)}),
usual AS (
    SELECT pool, spelling, first(spelling) OVER matching AS canonical FROM uses GROUP BY pool, spelling
    WINDOW matching AS (PARTITION BY pool, rtrim(lower(spelling), ' ') ORDER BY count(*) DESC, spelling))
SELECT table_name, row_key, column_name, spelling, canonical, clashing.row_key IS NOT NULL AS clashes
FROM uses JOIN usual USING (pool, spelling) LEFT JOIN clashing USING (table_name, row_key, column_name, spelling)
WHERE spelling <> canonical
"""

_LOADED_SPELLINGS = f"""
uses (table_name, row_key, column_name, spelling, pool) AS (
    {" UNION ".join(_occurrences_sql(table, *column.split(":")) for table in _KEYS for column in _POOLED_COLUMNS[table].split())}),
official (pool, name) AS (
    SELECT 'award', unnest({list(AWARD_BONUS)}) UNION ALL SELECT 'plan_name', unnest({list(PLAN_PRICES)}))
"""

SPELLING_CORRECTIONS = f"""
WITH {_LOADED_SPELLINGS},
usual AS (
    SELECT pool, spelling, first(spelling) OVER matching AS most_used FROM uses GROUP BY pool, spelling
    WINDOW matching AS (PARTITION BY pool, rtrim(lower(spelling), ' ') ORDER BY count(*) DESC, spelling)),
variants AS (
    SELECT table_name, row_key, column_name, spelling, coalesce(name, most_used) AS canonical
    FROM uses JOIN usual USING (pool, spelling)
    LEFT JOIN official ON official.pool = uses.pool AND lower(name) = rtrim(lower(spelling), ' ')
    WHERE spelling <> coalesce(name, most_used)),
losers (table_name, row_key) AS ({" UNION ".join(_rejected_rows_sql(table, keys[0].split()) for table, keys in _KEYS.items())})
SELECT variants.*, losers.row_key IS NOT NULL AS refused FROM variants LEFT JOIN losers USING (table_name, row_key)
"""

FEED_VARIANTS = f"""
WITH {_LOADED_SPELLINGS},
sound AS MATERIALIZED (FROM inbox WHERE msg_id IN (SELECT msg_id FROM ({LOAD_INBOX}) WHERE status = 'ok')),
arrived (table_name, row_key, column_name, spelling, pool) AS (
    {" UNION ".join(_occurrences_sql(feed, *column.split(":")) for feed in _FEED_COLUMNS for column in _FEED_COLUMNS[feed][1].split())} UNION
    {" UNION ".join(_message_occurrences_sql(kind, *path.split(":")) for kind in _MESSAGE_FIELDS for path in _MESSAGE_FIELDS[kind].split())}),
candidates AS (
    SELECT pool, name AS spelling, 0 AS age, 0 AS n FROM official
    UNION ALL SELECT pool, spelling, 1, count(*) FROM uses GROUP BY pool, spelling
    UNION ALL SELECT pool, spelling, 2, count(*) FROM arrived GROUP BY pool, spelling),
chosen AS (
    SELECT DISTINCT pool, spelling, first(spelling) OVER matching AS canonical FROM candidates
    WINDOW matching AS (PARTITION BY pool, rtrim(lower(spelling), ' ') ORDER BY age, n DESC, spelling))
SELECT table_name, row_key, column_name, spelling, canonical FROM arrived JOIN chosen USING (pool, spelling)
WHERE spelling <> canonical
"""
