"""Point-in-time feature snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.features.app import app_features, daily_sessions
from upliftspark.features.claims import claims_features, diagnoses
from upliftspark.features.matrix import assemble_feature_matrix
from upliftspark.features.web import daily_visits, web_features
from upliftspark.functions.dates import on_or_before
from upliftspark.functions.sql import literal, project
from upliftspark.runtime import map_concurrently, materialize
from upliftspark.sources import files
from upliftspark.sources.schemas import Population
from upliftspark.sources.store import Store, Table

AS_OF = "as_of"


class History:
    """A population with daily app and web rollups, computed once and reused across as-of dates."""

    def __init__(
        self, population: Population, rules: FeatureRules = DEFAULT_RULES
    ) -> None:
        self._roster = population.roster
        self._claims = population.claims
        self._rules = rules
        rollups = [
            daily_sessions(population.app_usage),
            daily_visits(population.web_visits, rules),
        ]
        self._app_days, self._web_days = map_concurrently(
            self._roster.sparkSession, materialize, rollups
        )

    def features(self) -> DataFrame:
        """Build the feature matrix from all rows, with no as-of filter."""
        return _build_feature_matrix(
            self._roster, self._app_days, self._claims, self._web_days, self._rules
        )

    def features_as_of(self, as_of: date) -> DataFrame:
        """Build the feature matrix from rows dated on or before ``as_of``, the observation end.

        Log rows with a null timestamp are excluded. Members with a null signup date are kept.
        """
        date_filter = f"date <= {literal(as_of)}"
        return _build_feature_matrix(
            self._roster.filter(
                f"signup_date IS NULL OR {on_or_before('signup_date', as_of)}"
            ),
            self._app_days.filter(date_filter),
            self._claims.filter(on_or_before("diagnosis_date", as_of)),
            self._web_days.filter(date_filter),
            replace(self._rules, observation_end=as_of),
        )


def _build_feature_matrix(
    roster: DataFrame,
    app_days: DataFrame,
    claims: DataFrame,
    web_days: DataFrame,
    rules: FeatureRules,
) -> DataFrame:
    feature_groups = [
        app_features(app_days),
        claims_features(diagnoses(claims), rules),
        web_features(web_days, rules),
    ]
    return assemble_feature_matrix(roster, feature_groups, rules)


def backfill_features(
    population: Population,
    dates: Sequence[date],
    folder: str,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Write or overwrite only the snapshots for ``dates`` and return the full snapshot table."""
    history = History(population, rules)
    store = Store(population.roster.sparkSession, folder)

    def write_snapshot(as_of: date) -> None:
        store.append(
            Table(f"{AS_OF}={as_of}", is_snapshot=True), history.features_as_of(as_of)
        )

    map_concurrently(store.spark, write_snapshot, set(dates))
    store.commit()
    return read_snapshots(store.spark, folder)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot for each date as a single table partitioned by ``as_of``."""
    store = Store(spark, folder)
    partitions = [
        name
        for name in files.list_folder(spark, folder)
        if name.startswith(f"{AS_OF}=")
    ]
    latest_paths = [
        path
        for name in partitions
        for path in store.folders(Table(name, is_snapshot=True))
    ]
    snapshots = spark.read.option("basePath", folder).parquet(*latest_paths)
    return project(snapshots, f"DATE({AS_OF}) AS {AS_OF}", f"* EXCEPT ({AS_OF}, batch)")
