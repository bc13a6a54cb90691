"""Small test datasets and builders. All members, claims and pages are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from upliftspark.models.ensemble import Leaf, SplitCondition
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources.schemas import (
    CSV_HEADER_NAMES,
    DELIVERY_COLUMNS,
    LABELLED_INPUTS,
    SCORING_INPUTS,
    InputSpec,
    to_ddl,
)

END = datetime(2025, 7, 14)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

CODES = ["E11.9", "I10", "Z71.3", "J00", "e11.9", "I10 ", "", None]
URLS = [
    "https://own.example/diabetes/1",
    "https://own.example/hypertension",
    "http://care.example/weight/2",
    "https://news.example/sport/3",
    "https://own.example:443/recipes/4",
    "https://a.example//?to=https://clinic.example/nutrition/5",
    "HTTPS://own.example/diabetes/6",
    "https://vitals.example",
    None,
]
TEXTS = [
    "Know your HbA1c",
    'Two "DIETS",\r\ncompared\\',
    "blood  sugar",
    "Blood Pressure 🩺",
    " ",
    None,
]
TEXTS += ["Weekend news"] * 6


def make_tree(
    feature: str, threshold: float, left: list[Leaf] | float, right: list[Leaf] | float
):
    """Return a tree's leaves, given its root split and a subtree or leaf value for each child."""
    children = {True: left, False: right}
    return [
        Leaf((SplitCondition(feature, threshold, is_below), *leaf.path), leaf.value)
        for is_below, child in children.items()
        for leaf in (child if isinstance(child, list) else [Leaf((), child)])
    ]


# Sums of these leaf values are exact, and no sum is the negation of another. Opposite sums would
# give tied treatment effects, whose order would then depend on how each engine rounds exp().
LEAF_VALUE_UNIT = 2**-10
TREES = {
    1: make_tree(
        "days_since_signup",
        240.0,
        make_tree("outreach", 1.0, 769 * LEAF_VALUE_UNIT, -510 * LEAF_VALUE_UNIT),
        -1021 * LEAF_VALUE_UNIT,
    ),
    2: make_tree(
        "outreach",
        1.0,
        make_tree("total_sessions", 3.0, 251 * LEAF_VALUE_UNIT, 3 * LEAF_VALUE_UNIT),
        131 * LEAF_VALUE_UNIT,
    ),
    4: make_tree(
        "health_content_pct",
        0.5,
        make_tree("has_diabetes", 1.0, 67 * LEAF_VALUE_UNIT, 263 * LEAF_VALUE_UNIT),
        -127 * LEAF_VALUE_UNIT,
    ),
    5: make_tree(
        "app_and_web_declining",
        1.0,
        -241 * LEAF_VALUE_UNIT,
        make_tree("total_claims", 2.0, 277 * LEAF_VALUE_UNIT, 0.5),
    ),
}


def make_source_df(
    spark: SparkSession, source: InputSpec, records: Iterable[Sequence]
) -> DataFrame:
    """Build a source DataFrame from tuples whose second field is an ISO timestamp or None."""
    parsed_rows = (
        (key, timestamp and datetime.fromisoformat(timestamp), *rest)
        for key, timestamp, *rest in records
    )
    return create_small_dataframe(spark, parsed_rows, to_ddl(source.columns))


def make_deliveries_df(
    spark: SparkSession, files: Iterable[tuple[int, InputSpec, str]]
) -> DataFrame:
    rows = ((file_id, source.file_name, text) for file_id, source, text in files)
    return create_small_dataframe(spark, rows, to_ddl(DELIVERY_COLUMNS))


def write_parquet(
    path: Path, columns: Mapping[str, str], records: Iterable[Sequence]
) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    rows = [dict(zip(columns, record, strict=True)) for record in records]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_leaves(path: Path, trees: Mapping[int, Sequence[Leaf]]) -> None:
    leaf_rows = [
        {
            "tree_no": tree_no,
            "tests": [condition._asdict() for condition in leaf.path],
            "leaf_value": leaf.value,
        }
        for tree_no, leaves in trees.items()
        for leaf in leaves
    ]
    rows_with_ids = [
        {"leaf_id": leaf_id, **leaf} for leaf_id, leaf in enumerate(leaf_rows)
    ]
    pq.write_table(pa.Table.from_pylist(rows_with_ids), path)


def to_csv(source: InputSpec, records: Iterable[Sequence]) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(CSV_HEADER_NAMES.get(name, name) for name in source.columns)
    writer.writerows(records)
    return buffer.getvalue()


def make_synthetic_population(num_members: int, seed: int) -> list[list[tuple]]:
    """Generate a labelled roster and its logs, skewed so one member has a third of each log.

    Churn is high below 240 days of tenure, and outreach reduces it only in that segment. The logs
    include null IDs and timestamps, duplicates, unknown members and rows after the observation end.
    """
    rng = random.Random(seed)
    member_ids = [2**40 + 7 * index for index in range(num_members)]
    roster = []
    for member_id in member_ids:
        tenure_days = rng.randrange(-2, 600)
        outreach = int(rng.random() < 0.45)
        signup = END - timedelta(tenure_days, hours=rng.choice([0, 0, 13]))
        churn = int(
            rng.random() < (0.75 - 0.45 * outreach if tenure_days < 240 else 0.08)
        )
        roster.append(
            (member_id, None if rng.random() < 0.02 else signup, churn, outreach)
        )

    def make_log(
        num_rows: int, num_days: int, *column_choices: Sequence
    ) -> list[tuple]:
        records = []
        for _ in range(num_rows):
            member_id = rng.choices(
                [member_ids[0], rng.choice(member_ids), None, -5], [33, 63, 2, 2]
            )[0]
            event_time = END + timedelta(days=2, hours=-rng.randrange(1, 24 * num_days))
            records.append(
                (
                    member_id,
                    None if rng.random() < 0.02 else event_time,
                    *map(rng.choice, column_choices),
                )
            )
        return records + records[::20]

    return [
        roster,
        make_log(5 * num_members, 16),
        make_log(4 * num_members, 500, CODES),
        make_log(6 * num_members, 15, URLS, TEXTS, TEXTS),
    ]


def write_data(
    output_dir: Path, labelled: Sequence[list[tuple]], scoring: Sequence[list[tuple]]
) -> str:
    """Write both populations as Parquet tables and CSV deliveries, along with a stored model."""
    scoring = [[member[:2] for member in scoring[0]], *scoring[1:]]
    files = []
    for source, records in zip(
        (*LABELLED_INPUTS, *SCORING_INPUTS), (*labelled, *scoring), strict=True
    ):
        write_parquet(output_dir / f"{source.table}.parquet", source.columns, records)
        files += [
            (source.file_name, to_csv(source, records[part::2])) for part in (0, 1)
        ]
    delivery_rows = ((file_id, *file) for file_id, file in enumerate(files))
    write_parquet(output_dir / "csv_files.parquet", DELIVERY_COLUMNS, delivery_rows)
    write_leaves(output_dir / "model_leaves.parquet", TREES)
    return str(output_dir)


def write_synthetic_data(output_dir: Path) -> str:
    return write_data(
        output_dir,
        make_synthetic_population(1200, seed=1),
        make_synthetic_population(300, seed=2),
    )
