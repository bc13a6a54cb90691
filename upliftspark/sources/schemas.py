"""Table names, CSV file names and schemas of the eight inputs."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from upliftspark.errors import InputError

MEMBER_COLUMNS = {"member_id": "bigint", "signup_date": "timestamp_ntz"}
LABELLED_MEMBER_COLUMNS = MEMBER_COLUMNS | {"churn": "int", "outreach": "int"}
APP_USAGE_COLUMNS = {"member_id": "bigint", "ts": "timestamp_ntz"}
CLAIM_COLUMNS = {
    "member_id": "bigint",
    "diagnosis_date": "timestamp_ntz",
    "icd_code": "string",
}
WEB_VISIT_COLUMNS = {
    "member_id": "bigint",
    "ts": "timestamp_ntz",
    "url": "string",
    "title": "string",
    "description": "string",
}
DELIVERY_COLUMNS = {"file_id": "bigint", "file_name": "string", "csv_text": "string"}

# Maps table column names to CSV header names where they differ.
CSV_HEADER_NAMES = {"ts": "timestamp"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class InputSpec:
    """The table name, CSV file name and schema of a roster or event log."""

    table: str
    file_name: str
    columns: Mapping[str, str]

    @property
    def time_column(self) -> str:
        return next(
            name for name, dtype in self.columns.items() if dtype == "timestamp_ntz"
        )


class PopulationInputs(NamedTuple):
    """The four inputs that describe one population."""

    roster: InputSpec
    app_usage: InputSpec
    claims: InputSpec
    web_visits: InputSpec

    @property
    def name(self) -> str:
        return "labelled" if "churn" in self.roster.columns else "scoring"


class Population(NamedTuple):
    """A roster with one row per member, and its three event logs."""

    roster: DataFrame
    app_usage: DataFrame
    claims: DataFrame
    web_visits: DataFrame


LABELLED_INPUTS = PopulationInputs(
    InputSpec("churn_labels", "train/churn_labels.csv", LABELLED_MEMBER_COLUMNS),
    InputSpec("app_usage", "train/app_usage.csv", APP_USAGE_COLUMNS),
    InputSpec("claims", "train/claims.csv", CLAIM_COLUMNS),
    InputSpec("web_visits", "train/web_visits.csv", WEB_VISIT_COLUMNS),
)
SCORING_INPUTS = PopulationInputs(
    InputSpec("scoring_members", "test/test_members.csv", MEMBER_COLUMNS),
    InputSpec("scoring_app_usage", "test/test_app_usage.csv", APP_USAGE_COLUMNS),
    InputSpec("scoring_claims", "test/test_claims.csv", CLAIM_COLUMNS),
    InputSpec("scoring_web_visits", "test/test_web_visits.csv", WEB_VISIT_COLUMNS),
)
ALL_INPUTS = (*LABELLED_INPUTS, *SCORING_INPUTS)


def get_inputs_by_name(table_names: Collection[str]) -> list[InputSpec]:
    """Return the named inputs in ``ALL_INPUTS`` order. Raises ``InputError`` for unknown names."""
    unknown = sorted(set(table_names) - {source.table for source in ALL_INPUTS})
    if unknown:
        raise InputError(f"Unknown inputs: {unknown}")
    return [source for source in ALL_INPUTS if source.table in table_names]
