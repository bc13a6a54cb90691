"""Decide which members to contact, and how many. Run a command with --help for its options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from fractions import Fraction
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from upliftspark.config import (
    DEFAULT_CSV,
    DEFAULT_TRIAL,
    Budget,
    CsvRules,
    TrialDesign,
    parse_settings,
)
from upliftspark.errors import InputError, ModelError
from upliftspark.features.matrix import feature_matrix
from upliftspark.models.base import ChurnModel
from upliftspark.models.loading import load_model
from upliftspark.operators.targeting import outreach_list, value_members
from upliftspark.plans import incremental
from upliftspark.plans.full_run import run_training_and_targeting
from upliftspark.plans.ingest import load_exports
from upliftspark.plans.resumable import ResumableTargeting
from upliftspark.plans.targeting import run_shortlist, run_targeting
from upliftspark.plans.training import run_training
from upliftspark.plans.trial import OUTCOME_COLUMNS, evaluate_trial, plan_trial
from upliftspark.queries.catalog import QUERIES
from upliftspark.queries.common import resolve_model_path
from upliftspark.runtime import build_session
from upliftspark.sources.csv_folders import CsvInputs, read_deliveries
from upliftspark.sources.runs import current_run, publish, list_stale_runs
from upliftspark.sources.schemas import LABELLED_INPUTS, SCORING_INPUTS
from upliftspark.sources.store import Store
from upliftspark.sources.tables import (
    read_declared_columns,
    read_input,
    read_population,
)
from upliftspark.streaming import (
    csv_ingest,
    engagement,
    quality,
    reading,
    scoring,
    targeting,
)
from upliftspark.streaming.connectors import stream_deliveries, stream_input

Options = argparse.Namespace

POPULATIONS = {inputs.name: inputs for inputs in (LABELLED_INPUTS, SCORING_INPUTS)}
UPDATES = ("daily-sessions", "claims-features", "roster", "outreach-list")
STREAMS = (
    "sessions diagnoses visits topic-visits care-gaps log-quality effects csv".split()
)
EXPORTS = {
    "daily-sessions": incremental.stored_daily_sessions,
    "claims-features": incremental.stored_claims_features,
    "roster": incremental.stored_roster,
    "outreach-list": incremental.stored_outreach_list,
    "sessions": engagement.current_daily_sessions,
    "app-features": engagement.current_app_features,
    "web-features": engagement.current_web_features,
    "topic-visits": reading.current_topic_visits,
    "care-gaps": reading.current_care_gaps,
    "log-quality": quality.current_log_quality,
    "effects": scoring.current_effects,
    "csv-summary": csv_ingest.ingest_summary,
}


def run(spark: SparkSession, job: Options) -> None:
    """Fit the uplift model and publish it together with the outreach list."""
    run_training_and_targeting(
        spark, job.input, job.output, job.rules, job.settings, job.policy, job.format
    )


def train(spark: SparkSession, job: Options) -> None:
    """Fit the uplift model and publish it with its evaluation."""
    run_training(spark, job.input, job.output, job.rules, job.settings, job.format)


def target(spark: SparkSession, job: Options) -> None:
    """Publish the outreach list under a stored model."""
    model_path = resolve_model_path(job.input, job.model_path)
    arguments = (
        spark,
        job.input,
        model_path,
        job.output,
        job.rules,
        job.policy,
        job.format,
    )
    if job.resume:
        ResumableTargeting(*arguments).run()
    else:
        run_targeting(*arguments)


def shortlist(spark: SparkSession, job: Options) -> None:
    """Publish the best members that a budget allows, with a call sheet."""
    model_path = resolve_model_path(job.input, job.model_path)
    run_shortlist(
        spark,
        job.input,
        model_path,
        job.output,
        job.budget,
        job.rules,
        job.policy,
        job.format,
    )


def trial(spark: SparkSession, job: Options) -> None:
    """Publish the outreach list as a campaign with a random control group."""
    model_path = resolve_model_path(job.input, job.model_path)
    design = TrialDesign(job.control_share, job.seed)
    plan_trial(
        spark,
        job.input,
        model_path,
        job.output,
        design,
        job.rules,
        job.policy,
        job.format,
    )


def measure(spark: SparkSession, job: Options) -> None:
    """Publish the effect that a trial had, and its members as a labelled roster."""
    evaluate_trial(
        read_declared_columns(spark, job.outcomes, OUTCOME_COLUMNS),
        job.plan,
        job.output,
    )


def load(spark: SparkSession, job: Options) -> None:
    """Publish CSV exports, each from a path of its own, as typed tables."""
    rules = CsvRules(
        wide_spellings=job.wide_spellings, max_record_bytes=job.max_record_bytes
    )
    load_exports(spark, dict(job.path), job.output, rules)


def query(spark: SparkSession, job: Options) -> None:
    """Run a ready-made query, and show its first rows or publish all of them."""
    _show_or_publish(spark, job, QUERIES[job.name])


def export(spark: SparkSession, job: Options) -> None:
    """Show, or publish as plain Parquet, what update or stream keeps in the input folder."""
    _show_or_publish(spark, job, EXPORTS[job.name])


def _show_or_publish(
    spark: SparkSession, job: Options, function: Callable[..., DataFrame]
) -> None:
    offered = vars(job) | {"output": job.output and f"{job.output}/stored"}
    accepted = offered.keys() & inspect.signature(function).parameters.keys()
    result = function(spark, job.input, **{name: offered[name] for name in accepted})
    if job.output is None:
        result.show(50, truncate=False)
        return
    with publish(spark, job.output) as published:
        published.write_table(job.name, result)


def update(spark: SparkSession, job: Options) -> None:
    """Bring a stored table up to date from the batch in the input folder."""
    inputs = POPULATIONS[job.population]
    batch = job.batch or job.input
    match job.table:
        case "daily-sessions":
            log = read_input(spark, job.input, inputs.app_usage)
            incremental.merge_daily_sessions(log, batch, job.output)
        case "claims-features":
            log = read_input(spark, job.input, inputs.claims)
            incremental.upsert_claims_features(log, batch, job.output, job.rules)
        case "roster":
            incremental.upsert_roster(read_deliveries(spark, job.input), job.output)
        case "outreach-list":
            if job.rollups:
                roster = read_input(spark, job.input, inputs.roster)
                matrix = targeting.build_current_feature_matrix(
                    roster, job.rollups, job.rules
                )
            else:
                matrix = feature_matrix(
                    read_population(spark, job.input, inputs), job.rules
                )
            valued = value_members(
                matrix, _load_job_model(spark, job), job.policy.weights
            )
            new_list = outreach_list(valued, job.policy.cost_per_member)
            incremental.refresh_outreach_list(new_list, job.output)


def stream(spark: SparkSession, job: Options) -> None:
    """Keep a stored table current from the files that arrive in the input folder."""
    trigger = {"processingTime": job.every} if job.every else {"availableNow": True}
    _build_stream_writer(spark, job).trigger(**trigger).start().awaitTermination()


def _load_job_model(spark: SparkSession, job: Options) -> ChurnModel:
    return load_model(spark, resolve_model_path(job.input, job.model_path), job.rules)


def _build_stream_writer(spark: SparkSession, job: Options) -> DataStreamWriter:
    inputs = POPULATIONS[job.population]
    folder = job.output
    rules = job.rules
    live = partial(stream_input, spark, job.input)
    match job.table:
        case "sessions":
            return engagement.track_sessions(live(inputs.app_usage), folder)
        case "diagnoses":
            return targeting.track_diagnoses(live(inputs.claims), folder)
        case "visits":
            return engagement.track_visits(live(inputs.web_visits), folder, rules)
        case "topic-visits":
            roster = read_input(spark, job.input, inputs.roster)
            return reading.track_topic_visits(
                live(inputs.web_visits), roster, folder, rules
            )
        case "care-gaps":
            claims = live(inputs.claims)
            visits = live(inputs.web_visits)
            return reading.track_care_gaps(claims, visits, folder, rules)
        case "log-quality":
            return quality.track_log_quality(live(inputs.web_visits), folder)
        case "effects":
            model = _load_job_model(spark, job)
            features = scoring.prepare_log_features(
                spark, job.input, folder, inputs, rules
            )
            return scoring.score_member_stream(
                live(inputs.roster), features, model, folder, rules
            )
        case _:
            deliveries = stream_deliveries(spark, job.input)
            csv_rules = CsvInputs.of_folder(spark, job.input).rules
            return csv_ingest.ingest_deliveries(deliveries, folder, csv_rules)


def current(spark: SparkSession, job: Options) -> None:
    """Print the folder of the run that was last published."""
    published = current_run(spark, job.output)
    if published is None:
        raise InputError(f"No run has been published under {job.output}")
    print(published.folder)


def compact(spark: SparkSession, job: Options) -> None:
    """Rewrite what update or stream keeps as a single batch. Run it while neither is writing."""
    store = Store(spark, job.output)
    if not store.version:
        raise InputError(f"No batch has been stored under {job.output}")
    store.compact()


def stale(spark: SparkSession, job: Options) -> None:
    """Print the folders that no reader uses any more, for a retention policy to remove."""
    for folder in (
        *list_stale_runs(spark, job.output),
        *Store(spark, job.output).stale_batches(),
    ):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="upliftspark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable[[SparkSession, Options], None],
    ) -> argparse.ArgumentParser:
        summary = function.__doc__
        options = commands.add_parser(
            function.__name__, help=summary, description=summary
        )
        options.set_defaults(command=function)
        can_show = function in (query, export)
        options.add_argument(
            "--output", required=not can_show, help="the output folder"
        )
        return options

    def job(
        function: Callable[[SparkSession, Options], None],
    ) -> argparse.ArgumentParser:
        options = command(function)
        options.add_argument("--input", required=True, help="the data folder")
        options.add_argument(
            "--config", type=Path, help="a TOML file of rules and settings"
        )
        options.add_argument(
            "--observation-end", type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
        return options

    listing = (target, shortlist, trial)
    jobs = {each: job(each) for each in (run, train, *listing, query, update, stream)}
    loading = command(load)
    measuring = command(measure)
    job(export).add_argument("name", choices=EXPORTS)
    command(current)
    command(compact)
    command(stale)

    for function in (run, train, *listing):
        jobs[function].add_argument(
            "--format", choices=("auto", "tables", "csv"), default="auto"
        )
    for function in (run, *listing, query, update):
        jobs[function].add_argument(
            "--cost-per-member", type=float, help="in weighted uplift"
        )
    for function in (*listing, query, update, stream):
        jobs[function].add_argument(
            "--model",
            dest="model_path",
            help="default: model_leaves.parquet in the data folder",
        )
    for function, tables in ((update, UPDATES), (stream, STREAMS)):
        jobs[function].add_argument("table", choices=tables)
        jobs[function].add_argument(
            "--population", choices=POPULATIONS, default="scoring"
        )

    loading.add_argument(
        "--path", nargs=2, action="append", required=True, metavar=("INPUT", "PATH")
    )
    loading.add_argument(
        "--wide-spellings", action="store_true", help="admit 12.0 and ISO times"
    )
    loading.add_argument(
        "--max-record-bytes", type=int, default=DEFAULT_CSV.max_record_bytes
    )
    measuring.add_argument(
        "--plan", required=True, help="the output folder of the trial"
    )
    measuring.add_argument(
        "--outcomes", required=True, help="Parquet with member_id and churn"
    )
    jobs[shortlist].add_argument(
        "--members", type=int, help="list at most so many members"
    )
    jobs[shortlist].add_argument(
        "--share", type=Fraction, help="list at most this share, as 0.1"
    )
    jobs[trial].add_argument(
        "--control-share", type=Fraction, default=DEFAULT_TRIAL.control_share
    )
    jobs[trial].add_argument("--seed", type=int, default=DEFAULT_TRIAL.seed)
    jobs[query].add_argument(
        "--resamples",
        type=int,
        default=argparse.SUPPRESS,
        help="for outreach_list_stability",
    )
    jobs[target].add_argument(
        "--resume", action="store_true", help="store and reuse stages"
    )
    jobs[update].add_argument("--batch", help="the batch's name; default: its folder")
    jobs[update].add_argument(
        "--rollups",
        help="build the list from the streams sessions, diagnoses and visits kept here",
    )
    jobs[stream].add_argument(
        "--every", help="such as '5 minutes'; default: catch up and stop"
    )
    jobs[query].add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those below"
    )
    jobs[query].formatter_class = argparse.RawDescriptionHelpFormatter
    jobs[query].epilog = "\n".join(
        f"{name}\n    {f.__doc__}" for name, f in QUERIES.items()
    )
    return parser


def _add_settings(job: Options) -> None:
    """Read the settings file, if any, and let the command line's values take precedence."""
    job.rules, job.settings, job.policy = parse_settings(
        job.config.read_text() if job.config else ""
    )
    if job.observation_end is not None:
        job.rules = replace(job.rules, observation_end=job.observation_end)
    if getattr(job, "cost_per_member", None) is not None:
        job.policy = replace(job.policy, cost_per_member=job.cost_per_member)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    job = parser.parse_args(arguments)
    if job.command is shortlist:
        try:
            job.budget = Budget(job.members, job.share)
        except ValueError as error:
            parser.error(str(error))
    if "config" in job:
        _add_settings(job)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("upliftspark").setLevel(logging.INFO)
    try:
        job.command(build_session(), job)
    except (InputError, ModelError) as error:
        raise SystemExit(f"upliftspark: {error}") from error
