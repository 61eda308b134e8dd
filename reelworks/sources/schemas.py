"""Table schemas and primary keys."""

CONNECTION_KEY = ["conn_ts", "device_id"]
VIEW_KEY = ["view_ts", "conn_ts", "device_id"]

EXPORTED_TABLES = {
    "countries": {
        "country": "string",
        "lon": "double",
        "lat": "double",
        "first_language": "string",
        "blocked_containers": "array<string>",
        "servers": "array<struct<server_id:string,max_capacity:int,total_bandwidth:int,free_bandwidth:int>>",
    },
    "films": {
        "film_id": "string",
        "title": "string",
        "release_year": "int",
        "origin_country": "string",
        "description": "string",
        "duration": "int",
        "is_exclusive": "boolean",
        "is_preview": "boolean",
        "rating": "double",
        "director_id": "string",
        "genres": "array<string>",
        "actors": "array<struct<actor_id:string,first_name:string,last_name:string>>",
        "wins": "array<struct<win_id:string,won_on:date,award:string,category:string>>",
    },
    "film_files": {
        "file_id": "string",
        "film_id": "string",
        "size_mb": "int",
        "container_id": "string",
        "video_codec": "string",
        "video_quality": "int",
        "resolution": "string",
        "audio_codec": "string",
        "audio_quality": "int",
        "audio_languages": "array<string>",
        "subtitle_languages": "array<string>",
        "cached_on": "array<string>",
    },
    "subscribers": {
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "default_card_id": "string",
        "cards": "array<struct<card_id:string,expiry_year:int,expiry_month:int,card_type:string,network:string>>",
        "devices": "array<struct<device_id:string,category:string,resolution:string,aspect_ratio:string>>",
        "due_on": "date",
        "due_amount": "decimal(10,2)",
        "due_plan": "string",
    },
    "payments": {
        "user_id": "string",
        "paid_on": "date",
        "amount": "decimal(10,2)",
        "card_id": "string",
        "plan_name": "string",
        "resolution": "string",
    },
    "reviews": {
        "film_id": "string",
        "user_id": "string",
        "score": "double",
        "description": "string",
        "upvotes": "int",
        "downvotes": "int",
    },
    "connections": {
        "conn_ts": "timestamp_ntz",
        "device_id": "string",
        "user_id": "string",
        "ip": "string",
        "conn_end": "timestamp_ntz",
        "lon": "double",
        "lat": "double",
    },
    "viewings": {
        "view_ts": "timestamp_ntz",
        "conn_ts": "timestamp_ntz",
        "device_id": "string",
        "view_end": "timestamp_ntz",
        "file_id": "string",
        "server_id": "string",
        "logged_at": "timestamp_ntz",
    },
}

FEEDS = {
    "play_requests": {
        "request_id": "bigint",
        "user_id": "string",
        "conn_ts": "timestamp_ntz",
        "device_id": "string",
        "ip": "string",
        "conn_end": "timestamp_ntz",
        "lon": "double",
        "lat": "double",
        "film_id": "string",
        "view_ts": "timestamp_ntz",
    },
    "playback_events": {
        "event_id": "bigint",
        "view_ts": "timestamp_ntz",
        "conn_ts": "timestamp_ntz",
        "device_id": "string",
        "server_id": "string",
        "file_id": "string",
        "kind": "string",
        "event_ts": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "purchases": {
        "purchase_id": "bigint",
        "requested_at": "timestamp_ntz",
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "default_card_id": "string",
        "card_id": "string",
        "expiry_year": "int",
        "expiry_month": "int",
        "card_type": "string",
        "network": "string",
        "plan_name": "string",
        "quoted_price": "decimal(10,2)",
    },
    "inbox": {
        "msg_id": "bigint",
        "received_at": "timestamp_ntz",
        "kind": "string",
        "payload": "string",
    },
}

COLUMNS = EXPORTED_TABLES | FEEDS

PRIMARY_KEYS = {
    "countries": ["country"],
    "films": ["film_id"],
    "film_files": ["file_id"],
    "subscribers": ["user_id"],
    "payments": ["user_id", "paid_on"],
    "reviews": ["film_id", "user_id"],
    "connections": CONNECTION_KEY,
    "viewings": VIEW_KEY,
    "payments_due": ["user_id"],
    "actors": ["actor_id"],
    "award_wins": ["win_id"],
    "servers": ["server_id"],
    "cards": ["card_id"],
    "devices": ["device_id"],
    "film_genres": ["film_id", "genre"],
    "film_cast": ["film_id", "actor_id"],
    "file_audio": ["file_id", "language"],
    "file_subtitles": ["file_id", "language"],
    "server_cache": ["file_id", "server_id"],
    "blocked_containers": ["country", "container_id"],
}

# Keys of all loaded tables: the twenty above, plus the user-card and user-device bridges needed by audits and erasures.
LOADED_KEYS = PRIMARY_KEYS | {
    "card_holders": ["user_id", "card_id"],
    "device_holders": ["user_id", "device_id"],
}

# Exported tables that may contain duplicates. As in the feeds, rows with the same key are identical in every column.
FACT_TABLES = ("payments", "reviews", "connections", "viewings")


def ddl(table: str) -> str:
    """Return the schema of an exported table or feed as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )
