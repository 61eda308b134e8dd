"""DuckDB reference queries for the export and inbox loading jobs, using the default run date."""

_KEYS = {
    "countries": "country FROM countries",
    "films": "film_id FROM films",
    "film_files": "file_id FROM film_files",
    "subscribers": "user_id FROM subscribers",
    "payments": "(user_id, paid_on) FROM payments",
    "reviews": "(film_id, user_id) FROM reviews",
    "connections": "(conn_ts, device_id) FROM connections",
    "viewings": "(view_ts, conn_ts, device_id) FROM viewings",
    "payments_due": "user_id FROM subscribers WHERE due_on IS NOT NULL",
    "actors": "unnest(actors).actor_id FROM films",
    "award_wins": "unnest(wins).win_id FROM films",
    "servers": "unnest(servers).server_id FROM countries",
    "cards": "unnest(cards).card_id FROM subscribers",
    "devices": "unnest(devices).device_id FROM subscribers",
    "film_genres": "(film_id, unnest(genres)) FROM films",
    "film_cast": "(film_id, unnest(actors).actor_id) FROM films",
    "file_audio": "(file_id, unnest(audio_languages)) FROM film_files",
    "file_subtitles": "(file_id, unnest(subtitle_languages)) FROM film_files",
    "server_cache": "(file_id, unnest(cached_on)) FROM film_files",
    "blocked_containers": "(country, unnest(blocked_containers)) FROM countries",
}

LOAD_WAREHOUSE = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_in, count(DISTINCT row_key) AS rows_written
    FROM (SELECT {keys}) t(row_key)"""
    for table, keys in _KEYS.items()
)


def _json_text(field: str, doc: str = "doc") -> str:
    return f"(CASE WHEN json_type({doc}, '${field}') NOT IN ('OBJECT', 'ARRAY') THEN ({doc} ->> '${field}') END)"


def _json_number(field: str, data_type: str, doc: str = "doc") -> str:
    text = _json_text(field, doc)
    numeric_text = rf"CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN {text} END"
    if data_type == "INT":
        return f"try_cast(try_cast({numeric_text} AS DECIMAL(38,0)) AS INT)"
    return f"(CASE WHEN isfinite(try_cast({numeric_text} AS DOUBLE)) THEN try_cast({numeric_text} AS {data_type}) END)"


def _json_date(field: str, doc: str = "doc") -> str:
    text = _json_text(field, doc)
    return rf"(CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') THEN try_cast({text} AS DATE) END)"


def _json_boolean(field: str) -> str:
    return (
        f"(CASE {_json_text(field)} WHEN 'true' THEN true WHEN 'false' THEN false END)"
    )


def _json_array(field: str, element_expr: str) -> str:
    elements = f"json_extract(doc, '${field}[*]')"
    return f"(CASE WHEN json_type(doc, '${field}') = 'ARRAY' THEN list_transform({elements}, lambda e: {element_expr}) END)"


MESSAGES = """
SELECT msg_id, received_at, kind, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS doc
FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM inbox)
"""

TYPED_REVIEWS = f"""
SELECT msg_id, {_json_text(".film_id")} AS film_id, {_json_text(".user_id")} AS user_id, {_json_number(".score", "DOUBLE")} AS score,
       {_json_text(".description")} AS description, {_json_number(".upvotes", "INT")} AS upvotes,
       {_json_number(".downvotes", "INT")} AS downvotes
FROM ({MESSAGES}) WHERE kind = 'review' AND doc IS NOT NULL
"""

VALIDATED_REVIEWS = f"""
SELECT *, CASE WHEN film_id IS NULL OR user_id IS NULL OR score IS NULL OR description IS NULL
                    OR upvotes IS NULL OR downvotes IS NULL THEN 'bad_field'
               WHEN length(film_id) > 50 OR length(user_id) > 50 OR length(description) > 3000 THEN 'too_long'
               WHEN score < 0 OR score > 10 THEN 'out_of_range' ELSE 'ok' END AS status
FROM ({TYPED_REVIEWS})
"""

_TEXT_VALIDATION_CASES = """
WHEN list_count(texts) < len(texts) THEN 'bad_field'
WHEN list_max(list_transform(texts, lambda text: length(text))) > 50 THEN 'too_long'
"""

VALIDATED_WINS = f"""
SELECT *, [win_id, film_id, award, category] AS texts,
       CASE WHEN won_on IS NULL THEN 'bad_field' {_TEXT_VALIDATION_CASES}
            WHEN won_on > DATE '2024-03-30' THEN 'bad_date' ELSE 'ok' END AS status
FROM (SELECT msg_id, {_json_text(".win_id")} AS win_id, {_json_text(".film_id")} AS film_id, {_json_date(".won_on")} AS won_on,
             {_json_text(".award")} AS award, {_json_text(".category")} AS category
      FROM ({MESSAGES}) WHERE kind = 'win' AND doc IS NOT NULL)
"""

VALIDATED_PAYMENTS = f"""
SELECT *, [user_id, card_id, plan_name] AS texts,
       CASE WHEN paid_on IS NULL OR amount IS NULL THEN 'bad_field' {_TEXT_VALIDATION_CASES}
            WHEN paid_on > DATE '2024-03-30' THEN 'bad_date' ELSE 'ok' END AS status
FROM (SELECT msg_id, {_json_text(".user_id")} AS user_id, {_json_date(".paid_on")} AS paid_on,
             {_json_number(".amount", "DECIMAL(10,2)")} AS amount, {_json_text(".card_id")} AS card_id,
             {_json_text(".plan_name")} AS plan_name
      FROM ({MESSAGES}) WHERE kind = 'payment' AND doc IS NOT NULL)
"""

VALIDATED_DUES = f"""
SELECT *, CASE WHEN due_on IS NULL OR amount IS NULL THEN 'bad_field' {_TEXT_VALIDATION_CASES}
               WHEN due_on <= DATE '2024-03-30' THEN 'bad_date' ELSE 'ok' END AS status
FROM (SELECT msg_id, [{_json_text(".user_id")}, {_json_text(".plan_name")}] AS texts, {_json_date(".due_on")} AS due_on,
             {_json_number(".amount", "DECIMAL(10,2)")} AS amount
      FROM ({MESSAGES}) WHERE kind = 'due' AND doc IS NOT NULL)
"""

VALIDATED_FILMS = f"""
SELECT *, flatten([[film_id, title, origin_country, director_id], genres, actor_ids, first_names, last_names,
                   win_ids, awards, categories, file_ids, container_ids]) AS texts,
       CASE WHEN description IS NULL OR release_year IS NULL OR duration IS NULL OR rating IS NULL
                 OR is_exclusive IS NULL OR is_preview IS NULL
                 OR genres IS NULL OR actor_ids IS NULL OR win_ids IS NULL OR file_ids IS NULL
                 OR list_count(win_dates) < len(win_dates) OR list_count(sizes) < len(sizes) THEN 'bad_field'
            {_TEXT_VALIDATION_CASES}
            WHEN length(description) > 3000 THEN 'too_long'
            WHEN list_min(sizes) < 1 THEN 'out_of_range'
            WHEN release_year > 2024 OR list_max(win_dates) > DATE '2024-03-30' THEN 'bad_date' ELSE 'ok' END AS status
FROM (SELECT msg_id, {_json_text(".film_id")} AS film_id, {_json_text(".title")} AS title,
             {_json_text(".origin_country")} AS origin_country, {_json_text(".director_id")} AS director_id,
             {_json_text(".description")} AS description, {_json_number(".release_year", "INT")} AS release_year,
             {_json_number(".duration", "INT")} AS duration, {_json_number(".rating", "DOUBLE")} AS rating,
             {_json_boolean(".is_exclusive")} AS is_exclusive, {_json_boolean(".is_preview")} AS is_preview,
             {_json_array(".genres", _json_text("", "e"))} AS genres,
             {_json_array(".actors", _json_text(".actor_id", "e"))} AS actor_ids,
             {_json_array(".actors", _json_text(".first_name", "e"))} AS first_names,
             {_json_array(".actors", _json_text(".last_name", "e"))} AS last_names,
             {_json_array(".wins", _json_text(".win_id", "e"))} AS win_ids,
             {_json_array(".wins", _json_date(".won_on", "e"))} AS win_dates,
             {_json_array(".wins", _json_text(".award", "e"))} AS awards,
             {_json_array(".wins", _json_text(".category", "e"))} AS categories,
             {_json_array(".files", _json_text(".file_id", "e"))} AS file_ids,
             {_json_array(".files", _json_number(".size_mb", "INT", "e"))} AS sizes,
             {_json_array(".files", _json_text(".container_id", "e"))} AS container_ids
      FROM ({MESSAGES}) WHERE kind = 'film' AND doc IS NOT NULL)
"""

LOAD_INBOX = f"""
WITH verdicts AS (
    SELECT msg_id, status FROM ({VALIDATED_REVIEWS})
    UNION ALL SELECT msg_id, status FROM ({VALIDATED_WINS})
    UNION ALL SELECT msg_id, status FROM ({VALIDATED_PAYMENTS})
    UNION ALL SELECT msg_id, status FROM ({VALIDATED_DUES})
    UNION ALL SELECT msg_id, status FROM ({VALIDATED_FILMS}))
SELECT msg_id, kind, CASE WHEN kind NOT IN ('review', 'win', 'payment', 'due', 'film') THEN 'unknown_kind'
                          WHEN doc IS NULL THEN 'malformed' ELSE status END AS status
FROM ({MESSAGES}) LEFT JOIN verdicts USING (msg_id)
"""

APPEND_PAYMENTS = f"""
SELECT msg_id, user_id, paid_on, amount,
       CASE WHEN EXISTS (FROM payments p WHERE p.user_id = m.user_id AND p.paid_on = m.paid_on) THEN 'key_exists'
            WHEN msg_id > min(msg_id) OVER (PARTITION BY user_id, paid_on) THEN 'key_repeated'
            ELSE 'appended' END AS status
FROM (FROM ({VALIDATED_PAYMENTS}) WHERE status = 'ok') m
"""

APPEND_DUES = f"""
SELECT msg_id, texts[1] AS user_id, due_on, amount,
       CASE WHEN texts[1] IN (SELECT user_id FROM subscribers WHERE due_on IS NOT NULL) THEN 'key_exists'
            WHEN msg_id > min(msg_id) OVER (PARTITION BY texts[1]) THEN 'key_repeated'
            ELSE 'appended' END AS status
FROM (FROM ({VALIDATED_DUES}) WHERE status = 'ok')
"""
