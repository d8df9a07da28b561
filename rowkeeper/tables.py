"""Table definitions for the posts, users and comments model used by the built-in jobs."""

from dataclasses import replace

from rowkeeper.schema import (
    Dataset,
    Field,
    Table,
    UniqueRule,
    build_export_table,
    build_change_feed_table,
)


def _text(name: str, max_length: int | None = None) -> Field:
    return Field(name, "string", max_length)


def _bigint(name: str) -> Field:
    return Field(name, "bigint")


def _business_fields(max_title_length: int) -> tuple[Field, ...]:
    return (
        _bigint("post_id"),
        _bigint("user_id"),
        _text("user_name", 256),
        _text("user_email", 256),
        _text("title", max_title_length),
        _text("body"),
        Field("comment_count", "int"),
    )


# Business columns of an enriched post, in the order used to compute its row hash.
BUSINESS_COLUMNS = tuple(field.name for field in _business_fields(256))

POSTS = Table(
    "posts_raw",
    (
        _bigint("id"),
        _bigint("user_id"),
        _text("title", 512),
        _text("body"),
        _text("ingested_run_id", 64),
        _bigint("ingested_at_epoch_ms"),
    ),
    key="id",
    run_column="ingested_run_id",
)

USERS = Table(
    "users_raw",
    (
        _bigint("id"),
        _text("name", 256),
        _text("username", 256),
        _text("email", 256),
        _text("phone", 256),
        _text("website", 256),
        _text("address_street", 256),
        _text("address_suite", 256),
        _text("address_city", 256),
        _text("address_zipcode", 256),
        _text("address_geo_lat", 256),
        _text("address_geo_lng", 256),
        _text("company_name", 256),
        _text("company_catch_phrase", 256),
        _text("company_bs", 256),
        _text("ingested_run_id", 256),
        _bigint("ingested_at_epoch_ms"),
    ),
    key="id",
    run_column="ingested_run_id",
)

COMMENTS = Table(
    "comments_raw",
    (
        _bigint("id"),
        _bigint("post_id"),
        _text("name", 512),
        _text("email", 256),
        _text("body"),
        _text("ingested_run_id", 64),
        _bigint("ingested_at_epoch_ms"),
    ),
    key="id",
    run_column="ingested_run_id",
)

STAGE = Table(
    "posts_enriched_stage",
    (
        *_business_fields(256),
        _text("row_hash", 64),
        _text("load_run_id", 64),
        _bigint("load_at_epoch_ms"),
    ),
    run_column="load_run_id",
    unique=(UniqueRule("run_post", ("load_run_id", "post_id")),),
    not_null=(*BUSINESS_COLUMNS, "row_hash", "load_run_id", "load_at_epoch_ms"),
    group_by="load_run_id",
)

SNAPSHOT = Table(
    "posts_enriched_snapshot",
    (
        *_business_fields(512),
        _text("loaded_run_id", 64),
        _bigint("loaded_at_epoch_ms"),
        _text("row_hash", 64),
    ),
    key="post_id",
    run_column="loaded_run_id",
)

HISTORY = Table(
    "posts_enriched_history",
    (
        _bigint("id"),
        *_business_fields(256),
        _text("row_hash", 64),
        _text("valid_from_run_id", 64),
        _bigint("valid_from_epoch_ms"),
        Field("is_current", "boolean"),
    ),
    key="id",
    run_column="valid_from_run_id",
    unique=(
        UniqueRule("post_hash", ("post_id", "row_hash")),
        UniqueRule("current_post", ("post_id",), where="is_current"),
    ),
    group_by="is_current",
)

RUN_LOG = Table(
    "etl_run_log",
    (
        _bigint("id"),
        _text("run_id", 64),
        _text("status", 16),
        Field("started_at", "timestamp"),
        Field("finished_at", "timestamp"),
        _text("message"),
    ),
    key="id",
    unique=(UniqueRule("run_id", ("run_id",)),),
)

# Run log shared by multiple loaders, and the start and finish events they report to it.
FLEET_RUN_LOG = replace(RUN_LOG, name="fleet_run_log")
RUN_EVENTS = Table(
    "run_events",
    (
        _bigint("event_id"),
        _text("run_id"),
        _text("kind"),
        Field("event_at", "timestamp"),
        _text("status"),
        _text("message"),
    ),
)

RAW_TABLES = (POSTS, USERS, COMMENTS)
LOAD_TABLES = (*RAW_TABLES, STAGE, SNAPSHOT, HISTORY, RUN_LOG)

# Tables to migrate: all load tables except staging. Their order sets the export's column order.
PUBLISHED = (POSTS, COMMENTS, USERS, SNAPSHOT, HISTORY, RUN_LOG)

POST_RECORDS = Dataset("posts", POSTS, ("id", "userId", "title", "body"), keep="first")
USER_RECORDS = Dataset(
    "users",
    USERS,
    (
        "id",
        "name",
        "username",
        "email",
        "phone",
        "website",
        "address.street",
        "address.suite",
        "address.city",
        "address.zipcode",
        "address.geo.lat",
        "address.geo.lng",
        "company.name",
        "company.catchPhrase",
        "company.bs",
    ),
    keep="last",
)
COMMENT_RECORDS = Dataset(
    "comments", COMMENTS, ("id", "postId", "name", "email", "body"), keep="last"
)
DATASETS = (POST_RECORDS, USER_RECORDS, COMMENT_RECORDS)

# Landed HTTP responses. Responses that share a run id make up one fetch.
API_RESPONSES = Table(
    "api_responses",
    (
        _bigint("response_id"),
        _text("run_id"),
        _text("dataset"),
        _text("url"),
        Field("http_status", "int"),
        Field("fetched_at", "timestamp"),
        _text("body"),
    ),
)

# Quarantined responses and records. `pos` is null when the entire response is invalid.
QUARANTINE = Table(
    "quarantine",
    (
        _bigint("response_id"),
        Field("pos", "int"),
        _text("run_id"),
        _text("dataset"),
        _text("text"),
        _text("reason"),
    ),
    bucket_by="response_id",
)

# Enriched rows that failed staging validation, stored in full once per violated rule.
REJECTED_POSTS = Table(
    "posts_enriched_rejected",
    (*STAGE.fields, _text("column_name"), _text("rule")),
    group_by="load_run_id",
)

# The run that processed each response: the run that fetched it, unless the response arrived late.
RUN_RESPONSES = Table(
    "etl_run_responses",
    (_bigint("response_id"), _text("fetch_id"), _text("run_id")),
    run_column="run_id",
    bucket_by="response_id",
)

# Metrics for every completed load, including loads that rejected their input.
RUN_COUNTS = Table(
    "etl_run_counts",
    (
        _text("run_id", 64),
        _bigint("unsound_responses"),
        _bigint("invalid_records"),
        _bigint("posts_received"),
        _bigint("posts_inserted"),
        _bigint("posts_skipped"),
        _bigint("users_received"),
        _bigint("users_affected"),
        _bigint("comments_received"),
        _bigint("comments_affected"),
        _bigint("staged_rows"),
        _bigint("snapshot_rows"),
        _bigint("history_rows"),
        _bigint("purged_rows"),
        _bigint("overlong_values"),
        _bigint("rejected_rows"),
    ),
)

# Combined export of the published tables from the target database.
TARGET_ROWS = build_export_table("target_rows", PUBLISHED)

CHANGE_FEED = build_change_feed_table("change_feed", PUBLISHED)

# Column definitions from both databases; `side` is 'source' or 'target'.
SCHEMA_MANIFEST = Table(
    "schema_manifest",
    (
        _text("side"),
        _text("table_name"),
        _text("column_name"),
        Field("ordinal_position", "int"),
        _text("data_type"),
        Field("max_length", "int"),
        Field("is_nullable", "boolean"),
        _text("column_default"),
        Field("is_identity", "boolean"),
        _text("key_type"),
        _text("constraint_name"),
    ),
)

# Replication offset and source id sequence state for each table.
SYNC_STATE = Table(
    "sync_state",
    (
        _text("table_name"),
        _text("state_code"),
        _bigint("applied_seq"),
        _text("sequence_name"),
        _bigint("sequence_last"),
        Field("sequence_called", "boolean"),
    ),
)

# Warehouse id sequences: the last value of each and whether that value has been allocated.
ID_SEQUENCES = Table(
    "id_sequences",
    (
        _text("table_name"),
        _text("sequence_name"),
        _bigint("sequence_last"),
        Field("sequence_called", "boolean"),
    ),
)
