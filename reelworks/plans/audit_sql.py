"""DuckDB reference queries for the integrity checks, using the default run date."""

ROW_KEYS = {
    "countries": "country",
    "films": "film_id",
    "film_files": "file_id",
    "subscribers": "user_id",
    "payments": "user_id || '|' || paid_on",
    "reviews": "film_id || '|' || user_id",
    "connections": "conn_ts || '|' || device_id",
    "viewings": "view_ts || '|' || conn_ts || '|' || device_id",
}


def _build_violations_sql(*checks: tuple[str, str, str]) -> str:
    return "\nUNION ".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, {ROW_KEYS[table]} AS row_key FROM {table} t WHERE {violation_sql}"
        for table, rule, violation_sql in checks
    )


CHECK_PRIMARY_KEYS = f"""
WITH keys (table_name, row_key) AS (
    SELECT 'payments', {ROW_KEYS["payments"]} FROM payments
    UNION ALL SELECT 'reviews', {ROW_KEYS["reviews"]} FROM reviews
    UNION ALL SELECT 'connections', {ROW_KEYS["connections"]} FROM connections
    UNION ALL SELECT 'viewings', {ROW_KEYS["viewings"]} FROM viewings
    UNION ALL SELECT 'film_genres', film_id || '|' || unnest(genres) FROM films
    UNION ALL SELECT 'film_cast', film_id || '|' || unnest(actors).actor_id FROM films)
SELECT table_name, row_key, count(*) AS n_rows FROM keys GROUP BY ALL HAVING count(*) > 1
"""

CHECK_LOOKUP_KEYS = """
WITH versions (table_name, row_key, details) AS (
    SELECT 'containers', container_id, (video_codec, audio_codec)::VARCHAR FROM film_files
    UNION SELECT 'video_formats', video_codec, (video_quality, resolution)::VARCHAR FROM film_files
    UNION SELECT 'audio_formats', audio_codec, audio_quality::VARCHAR FROM film_files
    UNION SELECT 'plans', plan_name, resolution FROM payments
    UNION SELECT 'actors', entry.actor_id, entry::VARCHAR FROM (SELECT unnest(actors) AS entry FROM films)
    UNION SELECT 'cards', entry.card_id, entry::VARCHAR FROM (SELECT unnest(cards) AS entry FROM subscribers)
    UNION SELECT 'devices', entry.device_id, entry::VARCHAR FROM (SELECT unnest(devices) AS entry FROM subscribers))
SELECT table_name, row_key, count(*) AS n_versions FROM versions
WHERE row_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

_SERVERS = "(SELECT unnest(servers).server_id FROM countries)"
_CARDS = "(SELECT unnest(cards).card_id FROM subscribers)"

CHECK_FOREIGN_KEYS = _build_violations_sql(
    ("film_files", "film_id", "film_id NOT IN (SELECT film_id FROM films)"),
    ("reviews", "film_id", "film_id NOT IN (SELECT film_id FROM films)"),
    ("reviews", "user_id", "user_id NOT IN (SELECT user_id FROM subscribers)"),
    ("payments", "user_id", "user_id NOT IN (SELECT user_id FROM subscribers)"),
    ("connections", "user_id", "user_id NOT IN (SELECT user_id FROM subscribers)"),
    ("payments", "card_id", f"card_id IS NOT NULL AND card_id NOT IN {_CARDS}"),
    ("subscribers", "default_card_id", f"default_card_id NOT IN {_CARDS}"),
    (
        "connections",
        "device_id",
        "device_id NOT IN (SELECT unnest(devices).device_id FROM subscribers)",
    ),
    ("viewings", "file_id", "file_id NOT IN (SELECT file_id FROM film_files)"),
    ("viewings", "server_id", f"server_id IS NOT NULL AND server_id NOT IN {_SERVERS}"),
    ("film_files", "cached_on", f"NOT list_has_all(ARRAY{_SERVERS}, cached_on)"),
    (
        "viewings",
        "connection",
        "(conn_ts, device_id) NOT IN (SELECT (conn_ts, device_id) FROM connections)",
    ),
)

_NULLABLE_BUT_REQUIRED = {
    "films": "title origin_country description director_id",
    "film_files": "video_codec video_quality resolution audio_codec audio_quality",
    "subscribers": "first_name last_name email",
    "payments": "card_id resolution",
    "reviews": "score description",
    "connections": "ip lon lat",
}
_TEXT_COLUMNS = {
    "countries": "country first_language",
    "films": "film_id title origin_country description director_id",
    "film_files": "file_id film_id container_id video_codec resolution audio_codec",
    "subscribers": "user_id first_name last_name email default_card_id due_plan",
    "payments": "user_id card_id plan_name resolution",
    "reviews": "film_id user_id description",
    "connections": "device_id user_id ip",
    "viewings": "device_id file_id server_id",
}

CHECK_REQUIRED = _build_violations_sql(
    *(
        (table, f"null:{column}", f"{column} IS NULL")
        for table, columns in _NULLABLE_BUT_REQUIRED.items()
        for column in columns.split()
    ),
    *(
        (
            table,
            f"length:{column}",
            f"length({column}) > {3000 if column == 'description' else 50}",
        )
        for table, columns in _TEXT_COLUMNS.items()
        for column in columns.split()
    ),
)

CHECK_RANGES = _build_violations_sql(
    ("reviews", "score", "score < 0 OR score > 10"),
    ("film_files", "size_mb", "size_mb < 1"),
    ("film_files", "video_quality", "video_quality < 1 OR video_quality > 5"),
    ("film_files", "audio_quality", "audio_quality < 1 OR audio_quality > 5"),
    ("countries", "lat", "abs(lat) > 90"),
    ("countries", "lon", "abs(lon) > 180"),
    ("connections", "lat", "abs(lat) > 90"),
    ("connections", "lon", "abs(lon) > 180"),
    (
        "subscribers",
        "expiry_year",
        "len(list_filter(cards, lambda c: c.expiry_year < 0)) > 0",
    ),
    (
        "subscribers",
        "expiry_month",
        "len(list_filter(cards, lambda c: c.expiry_month < 0 OR c.expiry_month > 12)) > 0",
    ),
    ("payments", "amount", "amount NOT IN (5, 10, 12.5, 15, 20)"),
    ("connections", "conn_end", "conn_end < conn_ts"),
    ("viewings", "view_end", "view_end < view_ts"),
)

_ROW_DATES = _build_violations_sql(
    ("films", "release_year", "release_year > 2024"),
    ("payments", "paid_on", "paid_on > DATE '2024-03-30'"),
    ("subscribers", "due_on", "due_on <= DATE '2024-03-30'"),
)

CHECK_DATES = f"""
{_ROW_DATES}
UNION SELECT 'films', 'won_on', win.win_id FROM (SELECT unnest(wins) AS win FROM films)
WHERE win.won_on > DATE '2024-03-30'
"""

INTEGRITY_AUDIT = f"""
WITH violations AS (
    SELECT 'primary_key' AS check_name, table_name, 'duplicate' AS rule, row_key FROM ({CHECK_PRIMARY_KEYS})
    UNION ALL SELECT 'foreign_key', * FROM ({CHECK_FOREIGN_KEYS})
    UNION ALL SELECT 'required', * FROM ({CHECK_REQUIRED})
    UNION ALL SELECT 'range', * FROM ({CHECK_RANGES})
    UNION ALL SELECT 'date', * FROM ({CHECK_DATES}))
SELECT check_name, table_name, rule, count(*) AS n_violations, min(row_key) AS first_key FROM violations GROUP BY ALL
"""

_CONTAINERS = "(SELECT container_id FROM film_files WHERE video_codec IS NOT NULL)"
_PLANS = "('wisp', 'glow', 'halo', 'flare', 'nova')"

CHECK_LOOKUP_LINKS = _build_violations_sql(
    ("film_files", "container_id", f"container_id NOT IN {_CONTAINERS}"),
    (
        "countries",
        "blocked_containers",
        f"NOT list_has_all(ARRAY{_CONTAINERS}, blocked_containers)",
    ),
    ("payments", "plan_name", f"plan_name NOT IN {_PLANS}"),
    ("subscribers", "due_plan", f"due_on IS NOT NULL AND due_plan NOT IN {_PLANS}"),
)

_RECORDS = {
    "actors": ("unnest(actors) AS e FROM films", "actor_id first_name last_name"),
    "award_wins": ("unnest(wins) AS e FROM films", "win_id won_on award category"),
    "cards": (
        "unnest(cards) AS e FROM subscribers",
        "card_id expiry_year expiry_month card_type network",
    ),
    "devices": (
        "unnest(devices) AS e FROM subscribers",
        "device_id category resolution aspect_ratio",
    ),
}

CHECK_FOLDED_RECORDS = "\nUNION ".join(
    f"""SELECT '{table}' AS table_name, if(e.{field} IS NULL, 'null:{field}', 'length:{field}') AS rule,
           e.{fields.split()[0]} AS row_key
    FROM (SELECT {source_sql}) WHERE e.{field} IS NULL OR length(e.{field}::VARCHAR) > 50"""
    for table, (source_sql, fields) in _RECORDS.items()
    for field in fields.split()
)


def _has_violation_sql(table: str, key: str, rule_filter: str = "true") -> str:
    return f"({key}) IN (SELECT row_key FROM faults WHERE table_name = '{table}' AND {rule_filter})"


def _build_table_spec(table: str, rule_filter: str = "true") -> tuple[str, str, str]:
    return (
        f"* FROM {table}",
        ROW_KEYS[table],
        _has_violation_sql(table, ROW_KEYS[table], rule_filter),
    )


def _build_nested_spec(
    parent_table: str, array_expr: str, violation_sql: str = "false"
) -> tuple[str, str, str]:
    return (
        f"{ROW_KEYS[parent_table]} AS owner, unnest({array_expr}) AS e FROM {parent_table}",
        "(owner, e)",
        violation_sql,
    )


# Maps each table to (source SQL, key, violation predicate, foreign keys). Referenced tables must be listed first.
_CONSTRAINT_SPECS = {
    "countries": (*_build_table_spec("countries", "rule <> 'blocked_containers'"), {}),
    "films": (*_build_table_spec("films", "rule <> 'won_on'"), {}),
    "actors": (
        _RECORDS["actors"][0],
        "e.actor_id",
        _has_violation_sql("actors", "e.actor_id"),
        {},
    ),
    "devices": (
        _RECORDS["devices"][0],
        "e.device_id",
        _has_violation_sql("devices", "e.device_id"),
        {},
    ),
    "cards": (
        _RECORDS["cards"][0],
        "e.card_id",
        f"{_has_violation_sql('cards', 'e.card_id')} OR e.expiry_year < 0 OR e.expiry_month NOT BETWEEN 0 AND 12",
        {},
    ),
    "servers": (
        "country, unnest(servers) AS e FROM countries",
        "e.server_id",
        "false",
        {"countries": "country"},
    ),
    "blocked_containers": (
        *_build_nested_spec(
            "countries", "blocked_containers", f"e NOT IN {_CONTAINERS}"
        ),
        {"countries": "owner"},
    ),
    "award_wins": (
        "film_id, unnest(wins) AS e FROM films",
        "e.win_id",
        f"{_has_violation_sql('award_wins', 'e.win_id')} OR e.won_on > DATE '2024-03-30'",
        {"films": "film_id"},
    ),
    "film_genres": (*_build_nested_spec("films", "genres"), {"films": "owner"}),
    "film_cast": (
        *_build_nested_spec("films", "[a.actor_id FOR a IN actors]", "length(e) > 50"),
        {"films": "owner", "actors": "e"},
    ),
    "film_files": (
        *_build_table_spec("film_files", "rule <> 'cached_on'"),
        {"films": "film_id"},
    ),
    "file_audio": (
        *_build_nested_spec("film_files", "audio_languages"),
        {"film_files": "owner"},
    ),
    "file_subtitles": (
        *_build_nested_spec("film_files", "subtitle_languages"),
        {"film_files": "owner"},
    ),
    "server_cache": (
        *_build_nested_spec("film_files", "cached_on", f"e NOT IN {_SERVERS}"),
        {"film_files": "owner", "servers": "e"},
    ),
    "subscribers": (
        *_build_table_spec("subscribers", "NOT regexp_matches(rule, 'due|expiry')"),
        {"cards": "default_card_id"},
    ),
    "payments_due": (
        "* FROM subscribers WHERE due_on IS NOT NULL",
        "user_id",
        _has_violation_sql("subscribers", "user_id", "contains(rule, 'due_')"),
        {"subscribers": "user_id"},
    ),
    "payments": (
        *_build_table_spec("payments"),
        {"subscribers": "user_id", "cards": "card_id"},
    ),
    "reviews": (
        *_build_table_spec("reviews"),
        {"films": "film_id", "subscribers": "user_id"},
    ),
    "connections": (
        *_build_table_spec("connections"),
        {"subscribers": "user_id", "devices": "device_id"},
    ),
    "viewings": (
        *_build_table_spec("viewings", "NOT contains(rule, 'server_id')"),
        {"film_files": "file_id", "connections": ROW_KEYS["connections"]},
    ),
}


def _build_validation_cte(
    table: str,
    source_sql: str,
    key: str,
    violation_sql: str,
    foreign_keys: dict[str, str],
) -> str:
    parent_rejected_sql = "".join(
        f" OR ({foreign_key}) IN (SELECT id FROM judged_{parent} WHERE refused)"
        for parent, foreign_key in foreign_keys.items()
    )
    return f"""judged_{table} AS MATERIALIZED (
    SELECT {key} AS id, bool_or(({violation_sql}) IS TRUE) AS broken, bool_or(({violation_sql}{parent_rejected_sql}) IS TRUE) AS refused
    FROM (SELECT {source_sql}) GROUP BY 1)"""


ENFORCE_CONSTRAINTS = (
    "WITH faults AS MATERIALIZED ("
    + "\nUNION ".join(
        [
            CHECK_FOREIGN_KEYS,
            CHECK_LOOKUP_LINKS,
            CHECK_REQUIRED,
            CHECK_FOLDED_RECORDS,
            CHECK_RANGES,
            CHECK_DATES,
        ]
    )
    + "),\n"
    + ",\n".join(
        _build_validation_cte(table, *spec) for table, spec in _CONSTRAINT_SPECS.items()
    )
    + "\nUNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) FILTER (NOT refused) AS n_kept, count(*) FILTER (broken) AS n_broken,
       count(*) FILTER (refused AND NOT broken) AS n_dependent
FROM judged_{table}""" for table in _CONSTRAINT_SPECS)
)
