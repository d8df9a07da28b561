"""DuckDB reference SQL for the functions in `ingestion`.

DuckDB's JSON parser accepts trailing commas and NaN, keeps the first of any duplicate keys and
normalizes numbers. These queries are only valid for payloads unaffected by those behaviors.
"""

# Field mappings: dataset, JSON path, raw column and maximum length (-1 marks an id column).
_FIELDS = """fields(dataset, path, column_name, room) AS (VALUES
    ('posts', 'id', 'id', -1), ('posts', 'userId', 'user_id', -1),
    ('posts', 'title', 'title', 512), ('posts', 'body', 'body', NULL),
    ('comments', 'id', 'id', -1), ('comments', 'postId', 'post_id', -1),
    ('comments', 'name', 'name', 512), ('comments', 'email', 'email', 256),
    ('comments', 'body', 'body', NULL),
    ('users', 'id', 'id', -1), ('users', 'name', 'name', 256),
    ('users', 'username', 'username', 256), ('users', 'email', 'email', 256),
    ('users', 'phone', 'phone', 256), ('users', 'website', 'website', 256),
    ('users', 'address.street', 'address_street', 256),
    ('users', 'address.suite', 'address_suite', 256),
    ('users', 'address.city', 'address_city', 256),
    ('users', 'address.zipcode', 'address_zipcode', 256),
    ('users', 'address.geo.lat', 'address_geo_lat', 256),
    ('users', 'address.geo.lng', 'address_geo_lng', 256),
    ('users', 'company.name', 'company_name', 256),
    ('users', 'company.catchPhrase', 'company_catch_phrase', 256),
    ('users', 'company.bs', 'company_bs', 256))"""

_RECORD_METADATA = "response_id, pos, run_id, fetched_at, fetch_no, fetch_ms"


def records(fetch_order: str = "min(fetched_at)") -> str:
    """Build the fetch, response, record and validation CTEs, numbering fetches by `fetch_order`."""
    return f"""{_FIELDS},
    required AS (SELECT DISTINCT dataset, split_part(path, '.', 1) AS key_name FROM fields),
    fetches AS (
        SELECT run_id, min(fetched_at) AS fetch_at,
            floor(epoch_us(fetch_at) / 1000)::BIGINT AS fetch_ms,
            row_number() OVER (ORDER BY {fetch_order}, run_id) AS fetch_no
        FROM api_responses GROUP BY run_id),
    parsed AS (
        SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc,
            json_extract(doc, '$[*]') AS items
        FROM (SELECT DISTINCT * FROM api_responses)),
    responses AS (
        SELECT *, CASE
            WHEN http_status IS NULL THEN 'transport_error'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN json_type(doc) <> 'ARRAY' THEN 'not_a_list'
            WHEN len(items) = 0 THEN 'empty_list'
            WHEN list_distinct(json_type(doc, '$[*]')) <> ['OBJECT'] THEN 'non_object_element'
            ELSE 'ok' END AS verdict
        FROM parsed),
    records AS (
        SELECT response_id, run_id, dataset, fetched_at, fetch_no, fetch_ms,
            (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS r
        FROM responses JOIN fetches USING (run_id)
        WHERE verdict = 'ok' AND dataset IN ('posts', 'users', 'comments')),
    problems AS (
        SELECT response_id, pos, run_id, dataset, column_name, CASE
            WHEN json_type(r, '$.' || path) IS NULL THEN 'missing'
            WHEN v IS NULL THEN 'null'
            WHEN room = -1 THEN CASE
                WHEN NOT regexp_full_match(v, '-?[0-9]+') OR try_cast(v AS BIGINT) IS NULL
                THEN 'not_an_integer' END
            WHEN length(v) > room THEN 'too_long' END AS problem
        FROM (SELECT *, r ->> ('$.' || path) AS v FROM records JOIN fields USING (dataset))
        WHERE problem IS NOT NULL),
    valid AS MATERIALIZED (FROM records ANTI JOIN problems USING (response_id, pos)),
    new_posts AS (
        SELECT (r ->> 'id')::BIGINT AS id, (r ->> 'userId')::BIGINT AS user_id,
            r ->> 'title' AS title, r ->> 'body' AS body, {_RECORD_METADATA}
        FROM valid WHERE dataset = 'posts'),
    new_comments AS (
        SELECT (r ->> 'id')::BIGINT AS id, (r ->> 'postId')::BIGINT AS post_id,
            r ->> 'name' AS name, r ->> 'email' AS email, r ->> 'body' AS body, {_RECORD_METADATA}
        FROM valid WHERE dataset = 'comments'),
    new_users AS (
        SELECT (r ->> 'id')::BIGINT AS id, r ->> 'name' AS name, r ->> 'username' AS username,
            r ->> 'email' AS email, r ->> 'phone' AS phone, r ->> 'website' AS website,
            r ->> '$.address.street' AS address_street, r ->> '$.address.suite' AS address_suite,
            r ->> '$.address.city' AS address_city, r ->> '$.address.zipcode' AS address_zipcode,
            r ->> '$.address.geo.lat' AS address_geo_lat,
            r ->> '$.address.geo.lng' AS address_geo_lng,
            r ->> '$.company.name' AS company_name,
            r ->> '$.company.catchPhrase' AS company_catch_phrase,
            r ->> '$.company.bs' AS company_bs, {_RECORD_METADATA}
        FROM valid WHERE dataset = 'users')"""


RECORDS = records()


def raw_table_sql(
    dataset: str,
    order_by: str = "fetch_no, response_id, pos",
    epoch_ms: str = "fetch_ms",
) -> str:
    """Build SQL for a loaded raw table, keeping the first row per id for posts, else the latest."""
    direction = "ASC" if dataset == "posts" else "DESC"
    return f"""
    SELECT * EXCLUDE ({_RECORD_METADATA}) FROM (
        FROM {dataset}_raw UNION ALL BY NAME
        SELECT *, run_id AS ingested_run_id, {epoch_ms} AS ingested_at_epoch_ms FROM new_{dataset})
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY (pos IS NOT NULL, {order_by}) {direction}) = 1"""


CHECK_RESPONSES = f"""WITH {RECORDS}
    SELECT response_id, run_id, dataset, verdict,
        CASE WHEN verdict IN ('empty_list', 'non_object_element', 'ok') THEN len(items)::INT END
            AS element_count
    FROM responses"""

SPLIT_RECORD_KEYS = f"""WITH {RECORDS}
    SELECT response_id, pos, run_id, dataset,
        coalesce(array_to_string(list_sort(list_distinct(json_keys(r))), ','), '') AS key_names
    FROM records"""

FETCH_PROFILE_COUNTS = f"""WITH {RECORDS}
    SELECT run_id, dataset, count(*) AS response_count,
        count(*) FILTER (verdict = 'ok') AS sound_responses,
        coalesce(sum(len(items)) FILTER (verdict = 'ok'), 0)::BIGINT AS record_count,
        arg_min(coalesce(array_to_string(list_sort(list_distinct(json_keys(items[1]))), ','), ''),
            response_id) FILTER (verdict = 'ok') AS first_keys
    FROM responses GROUP BY ALL"""

API_KEY_DRIFT = f"""WITH {RECORDS},
    members AS (
        SELECT run_id, dataset, r, count(*) OVER (PARTITION BY run_id, dataset) AS dataset_records,
            unnest(list_distinct(json_keys(r))) AS key_name
        FROM records)
    SELECT run_id, dataset, key_name,
        CASE json_type(r, '/' || replace(replace(key_name, '~', '~0'), '/', '~1'))
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
        count(*) AS record_count, dataset_records, is_listed IS NOT NULL AS is_required
    FROM members LEFT JOIN (SELECT *, true AS is_listed FROM required) USING (dataset, key_name)
    GROUP BY ALL"""

CHECK_REQUIRED_KEYS = f"""WITH {RECORDS}
    SELECT response_id, pos, dataset, string_agg(key_name, ',' ORDER BY key_name) AS missing_keys
    FROM records JOIN required USING (dataset)
    WHERE NOT list_contains(json_keys(r), key_name) GROUP BY ALL"""

CHECK_NESTED_OBJECTS = f"""WITH {RECORDS},
    objects(object_path, needed) AS (VALUES
        ('address', ['city', 'geo', 'street', 'suite', 'zipcode']),
        ('company', ['bs', 'catchPhrase', 'name']),
        ('address.geo', ['lat', 'lng'])),
    looked_at AS (
        SELECT *, json_type(r, '$.' || object_path) AS kind,
            json_keys(r, '$.' || object_path) AS present
        FROM records, objects WHERE dataset = 'users'),
    compared AS (
        SELECT *, list_filter(needed, lambda k: NOT list_contains(present, k)) AS absent
        FROM looked_at)
    SELECT response_id, pos, object_path,
        CASE WHEN kind = 'OBJECT' THEN 'missing_keys' ELSE 'not_an_object' END AS problem,
        CASE WHEN kind = 'OBJECT' THEN array_to_string(absent, ',') END AS missing_keys
    FROM compared WHERE kind <> 'OBJECT' OR (kind = 'OBJECT' AND len(absent) > 0)"""

CHECK_RECORD_VALUES = f"""WITH {RECORDS}
    SELECT response_id, pos, dataset, column_name, problem
    FROM problems WHERE problem <> 'missing'"""

EXPLAIN_FAILED_FETCHES = rf"""WITH {RECORDS},
    keys AS (
        SELECT dataset, path, column_name FROM fields
        UNION ALL SELECT 'users', unnest(['address', 'address.geo', 'company']), NULL),
    causes(cause, gravity) AS (VALUES ('missing_keys', 1), ('not_an_object', 2), ('null', 3),
        ('not_an_integer', 4), ('too_long', 5)),
    findings AS (
        SELECT response_id, pos, path, CASE
            WHEN json_type(r, '$.' || path) IS NULL THEN 'missing_keys'
            WHEN column_name IS NOT NULL THEN problem
            WHEN json_type(r, '$.' || path) <> 'OBJECT' THEN 'not_an_object' END AS cause
        FROM records JOIN keys USING (dataset)
        LEFT JOIN problems USING (response_id, pos, column_name)
        WHERE json_type(r, regexp_replace('$.' || path, '\.\w+$', '')) = 'OBJECT'),
    faults AS (
        SELECT response_id, NULL::INT AS pos, verdict AS cause, NULL::VARCHAR AS paths
        FROM responses WHERE verdict <> 'ok'
        UNION ALL (
            SELECT response_id, pos, cause, string_agg(path, ',' ORDER BY path)
            FROM findings JOIN causes USING (cause) GROUP BY response_id, pos, cause, gravity
            QUALIFY gravity = min(gravity) OVER (PARTITION BY response_id, pos)))
    SELECT run_id, dataset, cause, count(*) OVER alike AS fault_count, response_id, url, pos,
        paths AS fields,
        row_number() OVER (PARTITION BY run_id ORDER BY pos IS NOT NULL,
            CASE dataset WHEN 'posts' THEN 1 WHEN 'users' THEN 2 WHEN 'comments' THEN 3 ELSE 4 END,
            response_id, pos) = 1 AS stops_run
    FROM faults JOIN responses USING (response_id)
    WINDOW alike AS (PARTITION BY run_id, dataset, cause)
    QUALIFY row_number() OVER (alike ORDER BY response_id, pos) = 1"""

IGNORED_POST_EDITS = f"""WITH {RECORDS},
    latest AS (
        SELECT DISTINCT ON (id) * FROM new_posts
        ORDER BY id, fetch_no DESC, response_id DESC, pos DESC)
    SELECT id, run_id,
        concat_ws(',', CASE WHEN n.body <> p.body THEN 'body' END,
            CASE WHEN n.title <> p.title THEN 'title' END,
            CASE WHEN n.user_id <> p.user_id THEN 'user_id' END) AS changed_columns,
        n.user_id AS new_user_id, n.title AS new_title, n.body AS new_body
    FROM latest n JOIN posts_raw p USING (id) WHERE changed_columns <> ''"""

_TYPED = f"WITH {RECORDS} SELECT * EXCLUDE (run_id, fetched_at, fetch_no, fetch_ms)"
MAP_POSTS = f"{_TYPED} FROM new_posts"
FLATTEN_USERS = f"{_TYPED} FROM new_users"
MAP_COMMENTS = f"{_TYPED} FROM new_comments"

INSERT_NEW_POSTS = f"WITH {RECORDS} {raw_table_sql('posts')}"
UPSERT_USERS = f"WITH {RECORDS} {raw_table_sql('users')}"
UPSERT_COMMENTS = f"WITH {RECORDS} {raw_table_sql('comments')}"
