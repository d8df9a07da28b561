"""Small random tables that cover the data model's edge cases. All values are synthetic.

Low cardinality makes ties, recurring hashes and duplicate keys common. Keys are sparse and include
negative values and values above 2**53. The change feed has many truncates, and unused columns hold
arbitrary values.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from rowkeeper import Dataset, Field, Table
from rowkeeper import tables as model
from rowkeeper.operators.monitoring import CANARY_PREFIX
from tests.support import save

ALL_TABLES = (
    *model.LOAD_TABLES,
    model.API_RESPONSES,
    model.TARGET_ROWS,
    model.CHANGE_FEED,
    model.SCHEMA_MANIFEST,
    model.SYNC_STATE,
    model.FLEET_RUN_LOG,
    model.RUN_EVENTS,
)

KEYS = [
    *range(-3, 14),
    -1001,
    255,
    256,
    999,
    1000,
    2**32,
    2**53 + 1,
    2**53 + 2,
    -(2**62),
]
TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "a||b",
    "null",
    "é",
    "e\u0301",
    "\U0001f600",
    "~1~",
    "{}",
]
TEXTS += ['q"\\', "\\u001F", "\x1f\x0b\n\t\x7f", "x" * 257, "\U0001f600" * 256]
RUNS = ["r1", "r2", "r3", "R3", "r4", "it's", "\U0001f600", "\uff5e"]
STATUSES = ["SUCCESS", "FAILED", "STARTED", "success", "SUCCESS "]
EPOCH_MS = [
    1_740_787_200_000 + days * 86_400_000 for days in (-40, -28, -14, -1, 0, 1, 14)
]
START = datetime(2025, 3, 1, tzinfo=UTC)


class _EdgeCaseGenerator(random.Random):
    def instant(self) -> datetime:
        return START + timedelta(
            hours=self.randrange(4), microseconds=self.choice([0, 1, 250_000])
        )

    def value(self, field: Field) -> object:
        if field.name.endswith("run_id"):
            return self.choice(RUNS)
        if field.name.endswith("epoch_ms"):
            return self.choice(EPOCH_MS)
        by_name = {"row_hash": ["h1", "h2", "H2"], "status": STATUSES}
        by_type = {
            "string": TEXTS,
            "bigint": KEYS,
            "int": [0, 1, 2],
            "boolean": [True, False],
        }
        choices = by_name.get(field.name) or by_type.get(field.type)
        return self.choice(choices) if choices else self.instant()

    def row(self, table: Table, null_rate: float = 0, **overrides: object) -> dict:
        row = {
            f.name: None if self.random() < null_rate else self.value(f)
            for f in table.fields
        }
        row |= overrides
        if "row_hash" in row and self.random() < 0.2:
            hash_input = "||".join(
                str(row[column]) for column in model.BUSINESS_COLUMNS
            )
            row["row_hash"] = hashlib.sha256(hash_input.encode()).hexdigest()
        return row

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows)
        return rows

    def stored(self) -> dict[Table, list[dict]]:
        tables = {
            table: [
                self.row(table, **{table.key: key}) for key in self.sample(KEYS, 18)
            ]
            for table in (*model.RAW_TABLES, model.SNAPSHOT)
        }
        for row in tables[model.SNAPSHOT][:3]:
            row["row_hash"] = None
        history = [
            self.row(model.HISTORY, id=key) for key in self.sample(range(-5, 2000), 60)
        ]
        for version, row in zip(history[:9], tables[model.SNAPSHOT]):
            version |= {column: row[column] for column in model.BUSINESS_COLUMNS}
        stage = [
            self.row(model.STAGE, load_run_id=run_id, post_id=key)
            for run_id in RUNS
            for key in self.sample(KEYS, 14)
        ]
        return tables | {
            model.HISTORY: history,
            model.STAGE: self.with_copies(stage),
            model.RUN_LOG: self.run_log(),
        }

    def run_log(self) -> list[dict]:
        run_ids = RUNS[1:] + [f"{CANARY_PREFIX}{n}" for n in range(7)]
        rows = [
            self.row(
                model.RUN_LOG,
                id=key,
                run_id=run_id,
                message=self.choice([None, "done"]),
            )
            for key, run_id in zip(self.sample(KEYS, len(run_ids)), run_ids)
        ]
        for row in rows:
            if row["status"] == "SUCCESS":
                row["started_at"] = START
        return rows

    def run_events(self) -> list[dict]:
        run_ids = [*RUNS, None, "", "new", "new ", "\U0001f600" * 64, "x" * 65]
        rows = [
            self.row(model.RUN_EVENTS, event_id=event_id, run_id=self.choice(run_ids))
            | {"kind": self.choice(["start", "finish", "Start"])}
            | {"message": self.choice([None, "", "done"])}
            for event_id in range(200)
        ]
        return self.with_copies(rows)

    def target(self, source_tables: dict[Table, list[dict]]) -> list[dict]:
        rows = [self.row(model.TARGET_ROWS, table_name="posts_archive")]
        in_sync_table = self.choice(model.PUBLISHED)
        for table in model.PUBLISHED:
            source = {row[table.key]: row for row in source_tables[table]}
            for key in source if table == in_sync_table else self.sample(KEYS, 20):
                copied_columns = table.data_columns if key in source else []
                if table != in_sync_table and self.random() < 0.4:
                    copied_columns = [
                        column for column in copied_columns if self.random() < 0.8
                    ]
                source_values = {
                    column: source[key][column] for column in copied_columns
                }
                random_row = self.row(
                    model.TARGET_ROWS, 0.3, table_name=table.name, row_key=key
                )
                rows.append(random_row | source_values)
        return rows

    def feed(self) -> list[dict]:
        truncatable_tables = self.sample([table.name for table in model.LOAD_TABLES], 4)
        rows = []
        for seq in self.sample(range(-20, 3000), 450):
            table = self.choice(model.LOAD_TABLES).name
            may_truncate = table in truncatable_tables and seq < 2000
            committed_at = self.instant()
            lag_us = self.choice([-5, 0, 3_000_000, 3_000_001, self.randrange(10**10)])
            row = self.row(model.CHANGE_FEED, 0.1, seq=seq, table_name=table)
            row["committed_at"] = committed_at
            row["op"] = self.choice("IIIIUUUUUDDDiM" + "T" * may_truncate)
            row["received_at"] = committed_at + timedelta(microseconds=lag_us)
            row["run_id"] = self.choice(
                [CANARY_PREFIX + "x", CANARY_PREFIX.title(), None]
            )
            row["name"], row["email"] = self.choice(["n", "N", None]), self.choice(
                ["e", "e", ""]
            )
            rows.append(row)
        return self.with_copies(rows)

    def record(self, dataset: Dataset, inject_errors: bool) -> dict:
        record: dict = {
            self.choice(["extra", "Title", "~id"]): self.choice([None, [1], True, 1.5])
        }
        for path, field in dataset.fields.items():
            *parents, key = path.split(".")
            node = record
            for parent in parents:
                node = node.setdefault(parent, {})
            if field.type == "bigint":
                node[key] = self.choice([int, int, str])(self.choice(KEYS))
            else:
                node[key] = self.choice(
                    [t for t in TEXTS if len(t) <= 256] + [404, 1.5, False]
                )
        for _ in range(self.randrange(3) if inject_errors else 0):
            nested = [
                value for value in record.values() if isinstance(value, dict) and value
            ]
            node = self.choice([record, *nested])
            key = self.choice(list(node))
            node[key] = self.choice(
                [None, "x" * 513, 1.5, "+1", str(2**63), {}, '{"lat": 1}']
            )
            if self.random() < 0.3:
                del node[key]
        return record

    def responses(self) -> list[dict]:
        bad_bodies = [
            "",
            "[]",
            "null",
            "{}",
            "[{}] x",
            "[{'id': 1}]",
            '["{}"]',
            "[{}, null]",
            None,
        ]
        ids = iter(self.sample(range(1000), 100))
        rows = []
        for index, run_id in enumerate(["f0", "f'1", "f2", "f3", "F3"]):
            for dataset in model.DATASETS * 3:
                records = [
                    self.record(dataset, index == 1) for _ in range(self.randint(1, 7))
                ]
                row = {
                    "response_id": next(ids),
                    "run_id": run_id,
                    "dataset": dataset.name if self.random() < 0.9 else "Posts",
                    "url": f"https://api.example.test/{self.randrange(20)}",
                    "http_status": self.choice([200, 399]),
                    "fetched_at": self.instant() + timedelta(days=min(index, 3)),
                    "body": json.dumps(
                        records, ensure_ascii=not index, indent=index % 2 or None
                    ),
                }
                if index == 2 and self.random() < 0.7:
                    row["http_status"] = self.choice([200, 200, 200, 200, 400, None])
                    row["body"] = self.choice(bad_bodies)
                rows.append(row)
        return self.with_copies(rows)

    def manifest(self) -> list[dict]:
        rows = []
        for table in model.LOAD_TABLES:
            for position, field in enumerate(table.fields, 1):
                column_def = {
                    "table_name": table.name,
                    "column_name": field.name,
                    "ordinal_position": position,
                    "data_type": field.type,
                    "max_length": self.choice(
                        [field.max_length, field.max_length, 0, 1]
                    ),
                    "is_nullable": self.random() < 0.3,
                    "is_identity": False,
                    "key_type": "p" if field.name in (table.key, "email") else None,
                }
                rows += [column_def | {"side": side} for side in ("source", "target")]
        for row in self.sample(rows, 6):
            row |= self.choice([{"is_identity": True}, {"column_default": ""}])
        self.choice(rows).update(key_type="u", constraint_name="other")
        self.choice(rows).update(column_name="renamed")
        return [*rows, rows[0] | {"side": "standby", "data_type": "other"}]

    def sync_state(self) -> list[dict]:
        table_names = [table.name for table in model.PUBLISHED] + ["posts_archive"]
        return [
            self.row(
                model.SYNC_STATE,
                0.2,
                table_name=name,
                state_code=self.choice("idfsrR"),
                applied_seq=self.choice([None, 700, 1500, 2500]),
            )
            for name in self.sample(table_names, 6)
        ]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    generator = _EdgeCaseGenerator(seed)
    source_tables = generator.stored()
    rows_by_table = source_tables | {
        model.TARGET_ROWS: generator.target(source_tables),
        model.CHANGE_FEED: generator.feed(),
        model.API_RESPONSES: generator.responses(),
        model.SCHEMA_MANIFEST: generator.manifest(),
        model.SYNC_STATE: generator.sync_state(),
        model.FLEET_RUN_LOG: generator.run_log(),
        model.RUN_EVENTS: generator.run_events(),
    }
    for table, rows in rows_by_table.items():
        save(output_dir / f"{table.name}.parquet", table, rows)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for table in ALL_TABLES:
        save(output_dir / f"{table.name}.parquet", table, [])
    return str(output_dir)
