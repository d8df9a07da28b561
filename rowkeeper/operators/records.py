"""Validate JSON records against their dataset schemas and flatten them into typed columns.

A record is *valid* if every declared path has a non-null value, its ids are 64-bit integers (quoted
or not), and no string exceeds its column's maximum length. Keys are case-sensitive and unknown keys
are ignored. A non-string value in a string field is read as its JSON text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from rowkeeper.functions import json_text
from rowkeeper.functions.literals import quoted, quoted_list
from rowkeeper.operators.keyed import last_per_key
from rowkeeper.operators.responses import (
    RECORD_ORDER,
    evaluate_once,
    explode_records,
    filter_by_datasets,
    required_keys_sql,
    with_fetch_time,
)
from rowkeeper.schema import Dataset, Field

# Causes of record validation errors, most severe first.
ERROR_CAUSES = ("missing_keys", "not_an_object", "null", "not_an_integer", "too_long")


def _members_column(path: str) -> str:
    """Return the name of the column holding the parsed members of the object at `path`."""
    return f"`_in_{path.replace('.', '/')}`"


def _value_sql(path: str) -> str:
    """Build SQL for the tagged JSON value at `path`."""
    parent, _, key = path.rpartition(".")
    return json_text.get_member(_members_column(parent), key) if path else "record"


def _is_present_sql(path: str) -> str:
    parent, _, key = path.rpartition(".")
    return json_text.has_key(_value_sql(parent), key)


def _with_members(records: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Parse each declared object in a record once, one nesting level at a time."""
    objects_by_depth: dict[int, dict[str, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for dataset in datasets:
        for path, keys in dataset.objects.items():
            objects_by_depth[len(path.split(".")) if path else 0][path] += keys
    for _, objects in sorted(objects_by_depth.items()):
        member_exprs = (
            f"{json_text.parse_members(_value_sql(path), dict.fromkeys(keys))} AS {_members_column(path)}"
            for path, keys in objects.items()
        )
        records = records.selectExpr("*", *member_exprs)
    return records


def _typed_value_sql(path: str, field: Field) -> str:
    converters = {"string": json_text.text_of, "bigint": json_text.integer_of}
    if field.type not in converters:
        raise ValueError(
            f"{field.name}: JSON values can only fill string and bigint columns"
        )
    return converters[field.type](_value_sql(path))


def _value_error_sql(path: str, field: Field) -> str:
    """Build SQL for a field's validation error, which is null if the value is valid."""
    cases = [
        f"WHEN {_value_sql(path)} IS NULL THEN if({_is_present_sql(path)}, 'null', 'missing')"
    ]
    if field.type == "bigint":
        cases.append(
            f"WHEN {_typed_value_sql(path, field)} IS NULL THEN 'not_an_integer'"
        )
    if limit := field.max_length:
        # Check byte length first: it is cheaper than counting code points, and most values pass.
        cases.append(f"WHEN octet_length({_value_sql(path)}) <= {limit} THEN NULL")
        cases.append(
            f"WHEN length({_typed_value_sql(path, field)}) > {limit} THEN 'too_long'"
        )
    return f"CASE {' '.join(cases)} END"


def _with_validation_errors(
    records: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Add `faults`, a list like 'id:not_an_integer,title:null' that is empty for a valid record."""
    cases = []
    for dataset in datasets:
        field_errors = ", ".join(
            f"concat({quoted(field.name + ':')}, {_value_error_sql(path, field)})"
            for path, field in dataset.fields.items()
        )
        cases.append(f"WHEN {quoted(dataset.name)} THEN concat_ws(',', {field_errors})")
    errors_sql = evaluate_once(f"CASE dataset {' '.join(cases)} END")
    return _with_members(records, datasets).selectExpr("*", f"{errors_sql} AS faults")


def parse_records(responses: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Parse and validate responses for loading, in one pass and without a shuffle.

    Returns one row per record, plus one row with a null `pos` per invalid response. A valid record
    has its typed values in a struct column named after its dataset. All other rows have the
    rejected `text` and a `reason`. The columns of `responses` pass through, except for `body`.
    """
    names = quoted_list(dataset.name for dataset in datasets)
    records = explode_records(responses, keep_unsound=True)
    validated = _with_validation_errors(
        records.filter(f"pos IS NULL OR dataset IN ({names})"), datasets
    )
    struct_exprs = []
    for dataset in datasets:
        values = ", ".join(
            f"{_typed_value_sql(path, f)} AS `{f.name}`"
            for path, f in dataset.fields.items()
        )
        is_valid = f"dataset = {quoted(dataset.name)} AND faults = ''"
        struct_exprs.append(
            f"if({is_valid}, struct({values}), NULL) AS `{dataset.name}`"
        )
    return validated.selectExpr(
        *(f"`{name}`" for name in responses.columns if name != "body"),
        "pos",
        "if(pos IS NULL, verdict, nullif(faults, '')) AS reason",
        f"if(pos IS NULL OR faults = '', unsound_body, {json_text.untag_literals('record')}) AS text",
        *struct_exprs,
    )


def valid_rows(parsed: DataFrame, dataset: Dataset, *extra_exprs: str) -> DataFrame:
    """Flatten one dataset's valid records from `parse_records` and append `extra_exprs`."""
    valid_df = parsed.filter(f"dataset = {quoted(dataset.name)} AND reason IS NULL")
    return valid_df.selectExpr(f"`{dataset.name}`.*", *extra_exprs)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid responses and invalid records from `parse_records`."""
    return parsed.filter("reason IS NOT NULL")


def _missing_keys_sql(required_keys: str, tagged_json: str) -> str:
    return f"array_join(sort_array(array_except({required_keys}, {json_text.key_names(tagged_json)})), ',')"


def check_required_keys(responses: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Find records missing required top-level keys. A key with a null value counts as present."""
    missing_keys = _missing_keys_sql(required_keys_sql(datasets), "record")
    return (
        explode_records(filter_by_datasets(responses, datasets))
        .selectExpr("response_id", "pos", "dataset", f"{missing_keys} AS missing_keys")
        .filter("missing_keys != ''")
        .distinct()
    )


def check_nested_objects(responses: DataFrame, dataset: Dataset) -> DataFrame:
    """Find declared nested objects that are not JSON objects or are missing required keys.

    If the nested object's own key is absent, the error is reported only on its parent.
    """
    check_exprs = []
    for path, keys in dataset.objects.items():
        if path:
            missing_keys = _missing_keys_sql(
                f"array({quoted_list(keys)})", _value_sql(path)
            )
            check_exprs.append(
                f"struct({quoted(path)} AS object_path, {missing_keys} AS missing_keys, "
                f"{_is_present_sql(path)} AS is_present)"
            )
    if not check_exprs:
        raise ValueError(f"dataset {dataset.name} declares no nested objects")
    return (
        _with_members(
            explode_records(filter_by_datasets(responses, [dataset])), [dataset]
        )
        .selectExpr("response_id", "pos", f"inline(array({', '.join(check_exprs)}))")
        .filter("is_present AND missing_keys IS DISTINCT FROM ''")
        .selectExpr(
            "response_id",
            "pos",
            "object_path",
            "if(missing_keys IS NULL, 'not_an_object', 'missing_keys') AS problem",
            "missing_keys",
        )
        .distinct()
    )


def check_values(responses: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Find values that are present but invalid: nulls, malformed ids and over-length strings."""
    return (
        _with_validation_errors(
            explode_records(filter_by_datasets(responses, datasets)), datasets
        )
        .filter("faults != ''")
        .selectExpr(
            "response_id",
            "pos",
            "dataset",
            "explode(str_to_map(faults)) AS (column_name, problem)",
        )
        .filter("problem != 'missing'")
        .distinct()
    )


def error_order_sql(datasets: Sequence[Dataset]) -> str:
    """Build a SQL sort key in load order: response errors first, then record errors by dataset."""
    names = quoted_list(dataset.name for dataset in datasets)
    rank = f"array_position(array({names}, dataset), dataset)"
    return f"struct(pos IS NOT NULL, {rank}, response_id, pos)"


def error_message_sql(reason_sql: str) -> str:
    """Build SQL for an error message that combines `reason_sql` with the error's location."""
    status = "concat('(HTTP ', http_status, ')')"
    record = "concat('in record ', pos)"
    return f"concat_ws(' ', {reason_sql}, {record}, 'of response', response_id, 'from', url, {status})"


def _error_causes_sql(dataset: Dataset) -> str:
    """Build SQL listing a record's errors, each with its `rank` in ERROR_CAUSES and its `path`."""
    errors_by_path = {
        path: f"replace(str_to_map(faults)[{quoted(field.name)}], 'missing', 'missing_keys')"
        for path, field in dataset.fields.items()
    }
    for path in filter(None, dataset.objects):
        error = f"if({_is_present_sql(path)}, 'not_an_object', 'missing_keys')"
        errors_by_path[path] = (
            f"if({json_text.is_object(_value_sql(path))}, NULL, {error})"
        )
    entries = []
    for path, error in errors_by_path.items():
        parent_is_object = json_text.is_object(_value_sql(path.rpartition(".")[0]))
        rank = f"if({parent_is_object}, array_position(array({quoted_list(ERROR_CAUSES)}), {error}), NULL)"
        entries.append(f"struct({rank} AS rank, {quoted(path)} AS path)")
    return f"sort_array(filter(array({', '.join(entries)}), entry -> entry.rank > 0))"


def summarize_errors(responses: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Count errors by fetch, dataset and `cause`, and locate the first occurrence of each.

    Each record is assigned the first applicable cause in ERROR_CAUSES, and `fields` lists its paths
    with that cause. Paths nested under a missing key or a non-object are ignored. `stops_run` flags
    the first error in each fetch.
    """
    names = quoted_list(dataset.name for dataset in datasets)
    records = explode_records(responses, keep_unsound=True)
    validated = _with_validation_errors(
        records.filter(f"pos IS NULL OR dataset IN ({names})"), datasets
    )
    cases = " ".join(
        f"WHEN dataset = {quoted(d.name)} THEN {_error_causes_sql(d)}" for d in datasets
    )
    causes = evaluate_once(f"CASE WHEN pos IS NULL THEN NULL {cases} END")
    errors = (
        validated.filter("pos IS NULL OR faults != ''")
        .selectExpr("*", f"{causes} AS causes")
        .selectExpr(
            "run_id",
            "dataset",
            f"coalesce(elt(int(causes[0].rank), {quoted_list(ERROR_CAUSES)}), verdict) AS cause",
            "response_id",
            "pos",
            "url",
            "http_status",
            "array_join(filter(causes, cause -> cause.rank = causes[0].rank).path, ',') AS fields",
        )
    )
    first_error = expr(
        "min(struct(response_id, url, pos, fields, http_status)) AS first"
    )
    error_rank = (
        f"row_number() OVER (PARTITION BY run_id ORDER BY {error_order_sql(datasets)})"
    )
    return (
        errors.distinct()
        .groupBy("run_id", "dataset", "cause")
        .agg(count("*").alias("fault_count"), first_error)
        .selectExpr("* EXCEPT (first)", "first.*")
        .selectExpr("*", f"{error_rank} = 1 AS stops_run")
    )


def find_ignored_updates(
    responses: DataFrame, stored: DataFrame, dataset: Dataset
) -> DataFrame:
    """Find stored rows whose latest valid record differs, with its values as `new_<column>`."""
    key = dataset.table.key
    columns = [field.name for field in dataset.fields.values() if field.name != key]
    parsed = parse_records(
        filter_by_datasets(with_fetch_time(responses), [dataset]), [dataset]
    )
    latest = last_per_key(
        valid_rows(parsed, dataset, *RECORD_ORDER), [key], RECORD_ORDER
    )
    renamed = latest.withColumnsRenamed({name: f"new_{name}" for name in columns})
    changed_sql = ", ".join(
        f"if(`{c}` <=> `new_{c}`, NULL, {quoted(c)})" for c in sorted(columns)
    )
    return (
        renamed.join(stored.select(key, *columns), key)
        .selectExpr(
            key,
            "run_id",
            f"concat_ws(',', {changed_sql}) AS changed_columns",
            *(f"`new_{name}`" for name in columns),
        )
        .filter("changed_columns != ''")
    )
