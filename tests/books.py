"""Small synthetic loan books for tests. Malformed values are intentional."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanrisk.functions.csv_cells import MISSING_TOKENS
from loanrisk.schema import ACCOUNTS, DEPOSITS, EXPORTS, NUMERIC_FEATURES, PAYMENTS

Tables = dict[str, list[dict]]

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_NODE_TYPE = pa.struct(
    {
        "feature": _TEXT,
        "category": _TEXT,
        "threshold": pa.float64(),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "leaf_value": pa.float64(),
    }
)


def _double_fields(names) -> dict:
    return dict.fromkeys(names, pa.float64())


SCHEMAS = {
    "relations": {"row_ord": _LONG, "person_key": _LONG, "account_key": _LONG},
    "accounts": {
        "row_ord": _LONG,
        "account_key": _LONG,
        **_double_fields(ACCOUNTS.numbers),
    },
    "deposits": {
        "row_ord": _LONG,
        "person_key": _LONG,
        **_double_fields(DEPOSITS.numbers),
    },
    "payments": {
        "row_ord": _LONG,
        "account_key": _LONG,
        **_double_fields(PAYMENTS.numbers),
    },
    "persons": {
        "row_ord": _LONG,
        "person_key": _LONG,
        "marital_status": _TEXT,
        "gender": _TEXT,
        "branch": pa.int32(),
        "remark": _TEXT,
    },
    "csv_lines": {
        "line_id": _LONG,
        "folder": _TEXT,
        "file_name": _TEXT,
        "line_text": _TEXT,
    },
    "account_updates": {
        "update_id": _LONG,
        "account_key": _LONG,
        "changed_at": _TIME,
        "is_closed": pa.bool_(),
        **_double_fields(ACCOUNTS.numbers),
    },
    "score_requests": {
        "request_id": _LONG,
        "requested_at": _TIME,
        "account_key": _LONG,
        **_double_fields(NUMERIC_FEATURES),
        "marital_status": _TEXT,
        "gender": _TEXT,
    },
    "forest_trees": {
        "tree_id": _LONG,
        "model_name": _TEXT,
        "nodes": pa.list_(_NODE_TYPE),
    },
}

GENDERS = (None, "", "F", "M", "m", "M ", "m__2", "I", "ı", "İ")
MARITAL_STATUSES = (
    None,
    "single",
    "Single",
    "n.d.",
    "a`b",
    'said "no", twice',
    "séparé",
    "😀",
    "￮",
)

_TREE_MODEL_NAMES = ["plain", "private"] * 6 + ["third"]
_MALFORMED_NUMBERS = "12,50|EUR 40|na| NA| |1e999|inf|1d|0x10|١٢|1\t|.".split("|")
_EDGE_CASE_NUMBERS = (
    " 7 ",
    "+3",
    "-0",
    "1e3",
    "2.5E-1",
    ".5",
    "5.",
    "007",
    "99999999999999999999",
)


def write_tables(data_dir: Path, tables: Tables) -> str:
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_empty_tables() -> Tables:
    return {name: [] for name in SCHEMAS}


def make_edge_case_tables(seed: int) -> Tables:
    """Build tables with null/duplicate keys, NaN/inf, confusable categories and malformed CSVs."""
    rng = random.Random(seed)
    start = datetime(2025, 1, 1)

    def random_key():
        # Person and account keys share a value range, and jobs must never mix them up.
        return None if rng.random() < 0.08 else rng.randrange(-5, 55)

    def random_numbers(columns):
        special_values = (None, math.nan, math.inf, -math.inf, 0.0)
        values = {
            name: (
                rng.choice(special_values)
                if rng.random() < 0.2
                else float(rng.randrange(-4, 30))
            )
            for name in columns
        }
        if "repay_frequency" in values:
            values["repay_frequency"] = 0.1
            values["total_balance"] = 1e6 + rng.random()
        if "delay_days" in values and rng.random() < 0.3:
            values["delay_days"] = 28.0
        return values

    def random_categories():
        return {
            "gender": rng.choice(GENDERS),
            "marital_status": rng.choice(MARITAL_STATUSES),
        }

    def add_duplicates(rows):
        rows += [dict(row) for row in rng.sample(rows, len(rows) // 10)]
        rng.shuffle(rows)
        return rows

    def make_export(count, make_row):
        rows = add_duplicates([make_row() for _ in range(count)])
        positions = rng.sample(range(-20, 5 * len(rows)), len(rows))
        return [row | {"row_ord": position} for row, position in zip(rows, positions)]

    def random_timestamp(days):
        return start + timedelta(
            hours=12 * rng.randrange(2 * days), microseconds=-rng.randrange(2)
        )

    updates = [
        {
            "update_id": update_id,
            "account_key": random_key(),
            "changed_at": random_timestamp(2),
        }
        | {"is_closed": rng.random() < 0.2, **random_numbers(ACCOUNTS.numbers)}
        | ({"delay_days": 33.0} if update_id % 10 == 0 else {})
        for update_id in range(60)
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": random_timestamp(5),
            "account_key": random_key(),
        }
        | random_numbers(NUMERIC_FEATURES)
        | (
            random_categories()
            if request_id % 7
            else {"gender": "unseen", "marital_status": "SINGLE"}
        )
        for request_id in range(50)
    ]
    return {
        "relations": make_export(
            80, lambda: {"person_key": random_key(), "account_key": random_key()}
        ),
        "accounts": make_export(
            90,
            lambda: {"account_key": random_key(), **random_numbers(ACCOUNTS.numbers)},
        ),
        "deposits": make_export(
            60, lambda: {"person_key": random_key(), **random_numbers(DEPOSITS.numbers)}
        ),
        "payments": make_export(
            90,
            lambda: {"account_key": random_key(), **random_numbers(PAYMENTS.numbers)},
        ),
        "persons": make_export(
            90,
            lambda: {
                "person_key": random_key(),
                "branch": random_key(),
                **random_categories(),
            },
        ),
        "csv_lines": _make_csv_lines(rng),
        "account_updates": add_duplicates(updates),
        "score_requests": add_duplicates(requests),
        "forest_trees": [
            {
                "tree_id": tree_id,
                "model_name": name,
                "nodes": make_random_tree(rng, name, tree_id % 5),
            }
            for tree_id, name in zip(
                rng.sample(range(40), len(_TREE_MODEL_NAMES)), _TREE_MODEL_NAMES
            )
        ],
    }


def make_learnable_tables(seed: int) -> Tables:
    """Build the edge-case tables plus 3,000 loans where delinquency correlates with high fees."""
    rng = random.Random(seed)
    tables = make_edge_case_tables(seed)
    positions = itertools.count(10_000)

    def add_row(
        table: str, key: int, numeric_columns: Sequence[str] = (), **overrides
    ) -> None:
        noise = {name: rng.choice([None, *range(30)]) for name in numeric_columns}
        keys = {"row_ord": next(positions), "account_key": key, "person_key": key}
        tables[table].append(keys | noise | overrides)

    for key in range(100, 3_100):
        is_delinquent = rng.random() < 0.2
        delay, fees = (
            (28, rng.gauss(800, 150))
            if is_delinquent
            else (0, max(rng.gauss(0, 200), 0))
        )
        add_row("relations", key)
        add_row(
            "accounts", key, ACCOUNTS.numbers, delay_days=delay, overdue_expenses=fees
        )
        add_row(
            "persons",
            key,
            gender=rng.choice(GENDERS),
            marital_status=rng.choice(MARITAL_STATUSES),
        )
        for _ in range(rng.randrange(3)):
            add_row("deposits", key, DEPOSITS.numbers)
        for _ in range(rng.randrange(9)):
            add_row("payments", key, PAYMENTS.numbers)
    return tables


def make_random_tree(rng: random.Random, model_name: str, max_depth: int) -> list[dict]:
    """Build a random unbalanced tree. A ``max_depth`` of 0 produces a single leaf."""
    nodes: list[dict] = []

    def build_subtree(remaining_depth: int) -> int:
        node: dict = {}
        nodes.append(node)
        node_index = len(nodes) - 1
        if remaining_depth == 0 or (node_index and rng.random() < 0.2):
            steps = 1 if model_name == "private" else 8
            node["leaf_value"] = rng.randrange(steps + 1) / steps
            return node_index
        if rng.random() < 0.3:
            node.update(
                feature="gender", category=rng.choice(GENDERS[1:]), threshold=0.5
            )
        else:
            node.update(
                feature=rng.choice(NUMERIC_FEATURES), threshold=rng.randrange(15)
            )
        node.update(
            right_node=build_subtree(remaining_depth - 1),
            left_node=build_subtree(remaining_depth - 1),
        )
        return node_index

    build_subtree(max_depth)
    return nodes


def _make_csv_lines(rng: random.Random) -> list[dict]:
    def format_cell(text: str) -> str:
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def random_value(column: str, is_numeric: bool) -> str:
        draw = rng.random()
        if column == "serial":
            return f" {rng.randrange(-9, 2**63)}"
        if draw < 0.08:
            return rng.choice(MISSING_TOKENS)
        if column.endswith("_key"):
            return rng.choice(["K-{}"] * 12 + ["k-{}", "K-{} "]).format(
                rng.randrange(25)
            )
        if not is_numeric:
            return rng.choice(
                [
                    *MARITAL_STATUSES[1:],
                    '"',
                    "back\\slash\\",
                    " NA ",
                    "x" * 20_000 + ",y",
                ]
            )
        if column == "delay_days" and draw > 0.65:
            return "1e20"
        if draw < 0.11:
            return rng.choice(_MALFORMED_NUMBERS)
        return (
            rng.choice(_EDGE_CASE_NUMBERS)
            if draw < 0.2
            else str(rng.randrange(2_000) / 4)
        )

    files = {
        ("notes", "readme.csv"): ["title,,pages", "x,,1"],
        ("notes", "header only.csv"): ["a,b"],
        ("notes", "blank.csv"): ["", "  "],
    }
    for folder in ("b", "B", "a b+c%20", "2025/01", "livraison_é", "_late=1", ""):
        for export in EXPORTS:
            header = [
                *export.needed,
                *rng.sample(["memo", "serial", "a,b"], rng.randrange(4)),
            ]
            rng.shuffle(header)
            if rng.random() < 0.15:
                header[0] = header[0].upper()
            lines = [" "] * rng.randrange(2) + [",".join(map(format_cell, header))]
            for _ in range(rng.randrange(16)):
                cells = [
                    format_cell(random_value(name, name in export.numbers))
                    for name in header
                ]
                cell_count = rng.choice(
                    [len(cells)] * 12 + [0, 1, len(cells) - 1, len(cells) + 1]
                )
                lines.append(",".join([*cells, ""][:cell_count]))
            if rng.random() < 0.9:
                files[folder, export.file_name] = lines

    file_keys = [file_key for file_key, lines in files.items() for _ in lines]
    rng.shuffle(file_keys)
    rows = [
        {"line_id": 3 * index, "folder": file_key[0], "file_name": file_key[1]}
        | {"line_text": files[file_key].pop(0)}
        for index, file_key in enumerate(file_keys)
    ]
    rng.shuffle(rows)
    return rows
