"""Factories for test API records and responses. All names, addresses and text are synthetic."""

import json
from datetime import UTC, datetime, timedelta

NOON = datetime(2025, 4, 1, 12, tzinfo=UTC)


def post(post_id, user_id=1, title=None):
    title = title or f"t{post_id}"
    return {"id": post_id, "userId": user_id, "title": title, "body": f"b{post_id}"}


def make_comment(comment_id, post_id):
    return {
        "id": comment_id,
        "postId": post_id,
        "name": "n",
        "email": "c@example.test",
        "body": "",
    }


def user(user_id=1, name="Ada"):
    address = {
        "street": "s",
        "suite": "1",
        "city": "c",
        "zipcode": "00",
        "geo": {"lat": 1, "lng": 2},
    }
    return {
        "id": user_id,
        "name": name,
        "username": "ada",
        "email": "ada@example.test",
        "phone": "555-0100",
        "website": "example.test",
        "address": address,
        "company": {"name": "n", "catchPhrase": "p", "bs": "b"},
    }


def response(response_id, dataset, body, run_id="fetch", hour=0, status=200):
    """Build an API response row, serializing the body to JSON unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    url = f"https://api.example.test/{dataset}"
    return (
        response_id,
        run_id,
        dataset,
        url,
        status,
        NOON + timedelta(hours=hour),
        body_text,
    )


def fetch(run_id, hour, **records):
    """Build one response row for each dataset passed as a keyword argument."""
    return [
        response(10 * hour + n, dataset, body, run_id, hour)
        for n, (dataset, body) in enumerate(records.items())
    ]


def make_change(seq, op, table, row_key=None, **columns):
    """Build a change feed row."""
    timestamps = {"committed_at": NOON, "received_at": NOON + timedelta(seconds=seq)}
    return {
        "seq": seq,
        "op": op,
        "table_name": table.name,
        "row_key": row_key,
        **timestamps,
        **columns,
    }
