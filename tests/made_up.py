"""Small test input tables. All people, runs and files are synthetic, and much of the data is intentionally corrupt."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stayscore import hr
from stayscore.sources.tables import NODE_FIELDS, SHEET_COLUMNS, TABLES

NAN = math.nan
START_TIME = datetime(2025, 3, 29, 23, 30)

CATEGORY_LEVELS = {
    "gender": ["Male", "Female", "female", ""],
    "department": [
        "Care",
        "Care",
        "Care ",
        "care",
        "Café",
        "Café",
        "Intl. Trade",
        "R&D, `Labs`",
        "\U0001f600",
        "Ａ",
    ],
    "education": ["Bachelor", "Master", " Master", "O'Level\\"],
    "marital_status": ["Single", "Married", "SINGLE"],
    "job_role": ["Clerk", "Analyst", "Team Lead", "${spark.app.name}", "100%|x"],
    "over_time": ["Yes", "No", "No", "yes"],
    "business_travel": ["Never", "Often"],
}
SATISFACTION_VALUES = [
    *"1234" * 12,
    *[
        "5",
        '"3"',
        "'4'",
        '"7"',
        "7",
        "'\"2\"'",
        "\"'2'\"",
        ' "2" ',
        '" 4"',
        '""1""',
        '4"',
        "2.50",
        "+3.",
        ".5",
        "-1",
    ],
    *[
        "",
        " ",
        "high",
        "3\n",
        "\t3",
        "1e0",
        "3d",
        "NaN",
        "٣",
        "1.2.3",
        ".",
        "“3”",
        None,
    ],
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write(tables: dict[str, list[dict]], data_dir: Path) -> str:
    """Write every table to the data directory. Tables that are not provided are written empty."""
    for name in TABLES:
        write_file(name, tables.get(name, []), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_file(table_name: str, rows: list[dict], path: Path) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    nodes_type = pa.list_(
        pa.struct({name: _ARROW_TYPES[dtype] for name, dtype in NODE_FIELDS.items()})
    )
    schema = pa.schema(
        {
            name: _ARROW_TYPES.get(dtype, nodes_type)
            for name, dtype in TABLES[table_name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate every table with the edge cases that the jobs must handle."""
    rng = random.Random(7)
    run_ids = [
        "r-current",
        "r-a",
        "r-A",
        "r-a ",
        "",
        "r/slash",
        "r-deleted",
        "r-orphan",
    ]
    employees = [_generate_employee(rng, i) for i in range(240)]
    requests = [_generate_request(rng, i) for i in range(90)]
    return {
        "employees": employees,
        "scoring_rows": requests + requests[:6] + [requests[7]] * 40,
        "export_files": [
            {
                "file_id": file_id,
                "file_name": "site.csv",
                "delivered_at": START_TIME,
                "csv_text": text,
            }
            for file_id, text in enumerate(_generate_csv_texts())
        ],
        "holdout_scores": _generate_scores(rng, run_ids),
        "model_trees": [
            {
                "tree_id": 100 * run_index + tree_no,
                "run_id": run_id,
                "tree_no": tree_no,
                "nodes": generate_random_tree(rng, depth),
            }
            for run_index, run_id in enumerate(run_ids[:2])
            for tree_no, depth in enumerate([0, 1, 3, 4, 4])
        ],
        "experiments": [
            {
                "experiment_id": experiment_id,
                "experiment_name": name,
                "created_at": None,
            }
            for experiment_id, name in enumerate(
                ["leaver-risk", "Leaver-Risk", "leaver-risk ", "unused"], start=-1
            )
        ],
        "model_runs": [
            {
                "run_id": run_id,
                "experiment_id": 99 if run_id == "r-orphan" else run_index % 2 - 1,
                "run_status": rng.choice(["FINISHED", "FAILED"]),
                "lifecycle_stage": "deleted" if run_id == "r-deleted" else "active",
                "start_time": START_TIME + timedelta(microseconds=run_index // 3),
            }
            for run_index, run_id in enumerate(run_ids)
        ],
        "run_params": 2
        * [
            {
                "run_id": run_id,
                "param_name": name,
                "param_value": rng.choice(
                    [None, "", "None", "\t None\x0b\n", "none", " None", "tree"]
                ),
            }
            for run_id in [*run_ids, "r-unknown"]
            for name in ("model_name", "Model_Name", "max_depth", "f1_score")
        ],
        "run_metrics": [
            {
                "run_id": rng.choice([*run_ids, "r-unknown"]),
                "metric_name": rng.choice(
                    ["f1_score", "F1_score", "test_accuracy", "test_roc_auc"]
                ),
                "metric_value": rng.choice([None, NAN, 0.25, 0.5, 0.5, -1.0]),
                "step": rng.choice([-1, 0, 0, 7]),
                "logged_at": rng.choice([START_TIME, datetime(2999, 1, 1)]),
            }
            for _ in range(160)
        ],
        "job_calls": [
            {
                "call_id": call_id,
                "called_at": START_TIME,
                "job_name": rng.choice(["train", "evaluate", "score", "Score"]),
                "experiment_name": rng.choice(
                    [None, "", " ", "leaver-risk", "LEAVER-RISK", "new"]
                ),
                "model_uri": rng.choice(
                    [
                        None,
                        "",
                        "r-a",
                        "runs:/",
                        "runs://r-a",
                        "a/r-a",
                        *(f"runs:/{run_id}/model" for run_id in run_ids),
                    ]
                ),
            }
            for call_id in range(120)
        ],
    }


def generate_degenerate_tables() -> dict[str, list[dict]]:
    """Generate the edge case tables with some all-missing or constant columns and no positive labels."""
    tables = generate_edge_case_tables()
    overrides = {
        "monthly_income": NAN,
        "job_satisfaction": "high",
        "education": None,
        "department": None,
        "gender": "Male",
    }
    overrides |= {
        "distance_from_home": 0.1,
        "percent_salary_hike": 1e15,
        "attrition": "No",
        "hr_note": "kept",
    }
    tables["employees"] = [row | overrides for row in tables["employees"]]
    tables["scoring_rows"] = [
        row | {"target": 0, "age": None, "job_level": 0.1}
        for row in tables["scoring_rows"]
    ]
    tables["holdout_scores"] = [row | {"target": 0} for row in tables["holdout_scores"]]
    return tables


def generate_random_tree(rng: random.Random, max_depth: int) -> list[dict]:
    """Generate a valid decision tree over five features, with nodes in no particular order after the root."""
    thresholds = {
        "age": [30.0, 35.0, 41.5],
        "job_satisfaction": [2.0, 3.0],
        "monthly_income": [4000.0, 5000.0],
    }
    nodes = []

    def build_subtree(remaining_depth: int, cover: int) -> int:
        node_index = len(nodes)
        nodes.append({"cover": cover, "leaf_value": rng.uniform(-1, 1)})
        if remaining_depth and cover > 1 and (node_index == 0 or rng.random() < 0.85):
            feature = rng.choice([*thresholds, "over_time", "department"])
            yes_cover = rng.randint(1, cover - 1)
            split_condition = (
                {"threshold": rng.choice(thresholds[feature])}
                if feature in thresholds
                else {
                    "category": rng.choice(CATEGORY_LEVELS[feature]),
                }
            )
            no_child = build_subtree(remaining_depth - 1, cover - yes_cover)
            yes_child = build_subtree(remaining_depth - 1, yes_cover)
            children = {
                "yes_child": yes_child,
                "no_child": no_child,
                "missing_child": rng.choice([yes_child, no_child]),
            }
            nodes[node_index] = {
                "feature": feature,
                "gain": rng.uniform(1, 9),
                "cover": cover,
                **split_condition,
                **children,
            }
        return node_index

    build_subtree(max_depth, 1000)
    return nodes


def _generate_features(rng: random.Random) -> dict:
    tenure = rng.choice([*range(1, 12), 0, -2, 60])
    row = {
        "age": rng.choice([*range(24, 56), 0, 17, 18, 240]),
        hr.TENURE: tenure,
        "monthly_income": rng.choice(
            [round(rng.gauss(4500, 900), 2)] * 12 + [0, -300.5, 4e5]
        ),
        "distance_from_home": rng.choice(
            [round(rng.uniform(0.1, 20), 1)] * 12 + [0, -1]
        ),
        "job_level": rng.choice([1, 2, 2.5, 3]),
        "percent_salary_hike": rng.randint(8, 20),
        "performance_rating": rng.choice([3] * 9 + [4]),
        **{
            name: rng.randint(0, max(tenure, 0)) + (rng.random() < 0.1)
            for name in hr.TENURE_SPANS
        },
    }
    numeric_features = {
        name: rng.choice([float(value)] * 40 + [None, NAN])
        for name, value in row.items()
    }
    return numeric_features | {
        name: rng.choice(levels * 6 + [None])
        for name, levels in CATEGORY_LEVELS.items()
    }


def _generate_employee(rng: random.Random, index: int) -> dict:
    row = _generate_features(rng)
    has_left = rng.random() < (0.7 if row["over_time"] == "Yes" else 0.15)
    return row | {
        "employee_id": (index - 5) * 3_000_000_007,
        "job_satisfaction": SATISFACTION_VALUES[index % len(SATISFACTION_VALUES)],
        "attrition": rng.choice(
            ["Yes" if has_left else "No"] * 30 + [None, "yes", "Pending"]
        ),
        "bonus_amount": None if index % 2 else 10.0 * index,
        "hr_note": rng.choice([None] * 6 + ['line\n"break"', "it's", "“fancy”"]),
    }


def _generate_request(rng: random.Random, index: int) -> dict:
    return _generate_features(rng) | {
        "request_id": index - 3,
        "employee_id": rng.choice([None, *range(20)]),
        "as_of": rng.choice(
            [
                None,
                START_TIME,
                START_TIME + timedelta(hours=3),
                START_TIME - timedelta(days=400),
            ]
        ),
        "received_at": START_TIME + timedelta(hours=rng.randint(0, 900)),
        "job_satisfaction": rng.choice([1.0, 2.0, 3.0, 4.0, 2.5, None, NAN]),
        "job_role": rng.choice([*CATEGORY_LEVELS["job_role"], "Astronaut", None]),
        "department": rng.choice([*CATEGORY_LEVELS["department"], "Space", None]),
        "work_life_balance_score_dummy": rng.choice([1, 5, None]),
        "work_place_satisfaction_score_dummy": 3,
        "employee_engagement_level_dummy": rng.choice(["High", None]),
        "training_opportunities_bool_dummy": rng.choice([True, False, None]),
        "target": rng.choice([0, 0, 1, None, 2]),
    }


def _generate_scores(rng: random.Random, run_ids: list[str]) -> list[dict]:
    threshold_grid = [step / 99 for step in range(100)]
    edge_case_probs = [0.0, -0.0, 0.5, 0.3232, 1.0, 1.5, -0.5, None, NAN]
    rows = [
        (
            run_id,
            dataset,
            rng.choice([0, 0, 1, 1, None, 2]),
            rng.choice(
                [
                    rng.choice(edge_case_probs),
                    threshold,
                    math.nextafter(threshold, 0),
                    rng.random(),
                ]
            ),
        )
        for run_id in [*run_ids[:6], "r-unknown"]
        for dataset in ("train", "validation", "test", "Test")
        for threshold in rng.sample(threshold_grid, rng.choice([2, 15, 60]))
    ]
    for dataset in ("validation", "test"):
        rows += [
            ("r-deleted", dataset, 0, 1.0),
            ("r-orphan", dataset, 1, 0.7),
            ("r-tied", dataset, 1, 0.2),
            ("r-tied", dataset, 0, 0.2),
        ]
    rows += [
        ("r-deleted", "test", 1, 0.5),
        ("r-deleted", "test", 0, 0.499),
        ("r-below", "validation", 1, -1.0),
    ]
    columns = ("run_id", "dataset", "target", "prediction_prob")
    return [
        dict(
            zip(columns, row),
            employee_id=rng.choice([None, 1, 2]),
            scored_at=START_TIME,
        )
        for row in rows + rows[:30]
    ]


def _generate_csv_texts() -> list[str | None]:
    header = ",".join(SHEET_COLUMNS)
    valid_line = '7,41,6,5000.5,+3.,2,11,3,.5,1,-2,"""3""",Male,"Legal, Risk",Master,Single,Clerk,No,Never,Yes'
    return [
        None,
        "",
        "\n",
        header,
        f"{header}\r\n{valid_line}\r\n\r\n{valid_line}\r\n{header}\r\n{valid_line},extra\r\n1,2\r\n",
        "\n".join(
            [
                header,
                *(valid_line.replace("41", age) for age in ("forty", " 41", "4e1")),
                "," * 19,
                f" {valid_line}",
            ]
        ),
        'attrition,note,"age",age,Age\nYes,"a ""b"", c","30",x,y\nNo,"open,30,x,y\n"",,"",,\n   \nYes,a,b,c,"',
        "employee_id\n9223372036854775807\n9223372036854775808\n-0012\n+5\n5.0\n",
        'employee_id,gender\n"1",a\n1,b\n',
        "employee_id,gender\n,a\n,b\n",
        "employee_id,gender\n,a\n1,b\r\r\n1,b,c\n01,é\r",
    ]
