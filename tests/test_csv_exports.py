"""Tests for loading CSV files exported by other tools. All malformed values are synthetic."""

import gzip
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import to_csv, make_deliveries_df
from upliftspark.cli import main
from upliftspark.config import CsvRules
from upliftspark.errors import InputError
from upliftspark.plans.ingest import load_exports
from upliftspark.queries import targeting_sql
from upliftspark.queries.inputs import load_scoring_csv
from upliftspark.queries.targeting import (
    outreach_targeting,
    outreach_targeting_from_csv,
)
from upliftspark.sources import csv_records
from upliftspark.sources.runs import current_run
from upliftspark.sources.schemas import SCORING_INPUTS, InputSpec

LENIENT_RULES = CsvRules(wide_spellings=True)
TEN_AM = datetime(2025, 7, 1, 10)


def read_records(data_dir: str, source: InputSpec) -> list[tuple]:
    rows = pq.read_table(f"{data_dir}/{source.table}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def to_lenient_format(records: list[tuple]) -> list[tuple]:
    return [
        (None if member_id is None else f"{member_id}.0", ts and ts.isoformat(), *rest)
        for member_id, ts, *rest in records
    ]


@pytest.fixture
def exports(planted, tmp_path) -> dict[str, str]:
    """Write the scoring inputs with lenient formats and custom file names, some gzip-compressed."""
    names = ["members {new}.txt", "app [7].csv.gz", "a/b/claims", "visits 100%.gz"]
    for source, name in zip(SCORING_INPUTS, names, strict=True):
        data = to_csv(source, to_lenient_format(read_records(planted, source))).encode()
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    return {
        source.table: str(tmp_path / name)
        for source, name in zip(SCORING_INPUTS, names, strict=True)
    }


def test_lenient_parsing_is_lossless_and_opt_in(spark):
    valid_ids = {
        "12.0": 12,
        "-0.000": 0,
        f"{2**63 - 1}.0": 2**63 - 1,
        f"{-(2**63)}.00": -(2**63),
    }
    valid_times = {
        "2025-07-01T10:00:00": TEN_AM,
        "2025-07-01 10:00:00.5": TEN_AM.replace(microsecond=500_000),
    }
    valid_times["2025-07-01T10:00:00.000001"] = TEN_AM.replace(microsecond=1)
    invalid_ids = ["12.5", "12.", ".0", "12.0.0", "1e3", f"{2**63}.0"]
    invalid_times = [
        "2025-02-30T10:00:00",
        "2025-07-01T",
        "2025-07-01T10:00",
        "2025-07-01t10:00:00",
    ]
    invalid_times += [
        f"2025-07-01T10:00:00{suffix}" for suffix in (".", ".1234567", "Z", "+02:00")
    ]
    records = [(key, "") for key in (*valid_ids, *invalid_ids)] + [
        (1, ts) for ts in (*valid_times, *invalid_times)
    ]
    deliveries_df = make_deliveries_df(
        spark, [(1, SCORING_INPUTS.roster, to_csv(SCORING_INPUTS.roster, records))]
    )

    def parse_valid_records(rules: CsvRules):
        parsed_df = csv_records.parse_deliveries(deliveries_df, rules=rules)
        return csv_records.get_valid_records(parsed_df, SCORING_INPUTS.roster).drop(
            "file_id"
        )

    expected = [(key, None) for key in valid_ids.values()] + [
        (1, ts) for ts in valid_times.values()
    ]
    assert_same_rows(parse_valid_records(LENIENT_RULES), expected)
    assert parse_valid_records(CsvRules()).count() == 0


def test_load_exports_matches_source_tables_and_counts_rejected_records(
    spark, planted, exports, folder
):
    with open(exports["scoring_members"], "a") as roster_file:
        roster_file.write("12.5,\n")
    loaded_df = load_exports(spark, exports, folder, LENIENT_RULES)
    expected_counts = {}
    for source in SCORING_INPUTS:
        records, detail_columns = (
            read_records(planted, source),
            list(source.columns)[2:],
        )
        source_df = loaded_df.filter(f"input_name = '{source.table}'").select(
            "member_id", "ts", *detail_columns
        )
        assert_same_rows(
            source_df, [[None if v == "" else v for v in record] for record in records]
        )
        expected_counts[source.file_name] = (
            len(records),
            int(source is SCORING_INPUTS.roster),
        )

    run = current_run(spark, folder)
    report = run.read_report("chosen_csv_records")
    assert {
        row["file_name"]: (row["loaded_rows"], row["rejected_rows"]) for row in report
    } == expected_counts
    assert run.read_table("quarantine/chosen").first().record == "12.5,"


def test_load_command_is_strict_by_default(spark, exports, folder):
    command = ["load", "--output", folder]
    command += [
        arg for table, path in exports.items() for arg in ("--path", table, path)
    ]
    for options, expected_count in (([], 0), (["--wide-spellings"], 300)):
        main(command + options)
        assert (
            current_run(spark, folder).read_table("scoring_members").count()
            == expected_count
        )


def test_invalid_inputs_raise_without_publishing(spark, exports, tmp_path, folder):
    (tmp_path / "nothing").mkdir()
    error_cases = {
        "no path for .'scoring_members'": dict(list(exports.items())[1:]),
        "no path for .'churn_labels'": {},
        "Unknown inputs": exports | {"visits": "anywhere"},
        "Missing input: .*nowhere": exports | {"scoring_claims": f"{tmp_path}/nowhere"},
        "Missing input: no file": exports | {"scoring_claims": f"{tmp_path}/nothing"},
        "missing columns: timestamp": exports
        | {"scoring_app_usage": exports["scoring_claims"]},
    }
    for error_pattern, paths in error_cases.items():
        with pytest.raises(InputError, match=error_pattern):
            load_exports(spark, paths, folder, LENIENT_RULES)
    assert current_run(spark, folder) is None


def test_jobs_read_exports_configured_in_inputs_toml(spark, planted, exports, tmp_path):
    paths = exports | {"scoring_claims": "a/b/claims"}
    lines = [
        "wide_spellings = true",
        "[paths]",
        *(f'{k} = "{v}"' for k, v in paths.items()),
    ]
    (tmp_path / "inputs.toml").write_text("\n".join(lines))
    targets_df = outreach_targeting(
        spark, str(tmp_path), model_path=f"{planted}/model_leaves.parquet"
    )
    assert_matches_sql(targets_df, planted, targeting_sql.OUTREACH_TARGETING)

    (tmp_path / "inputs.toml").write_text("wide_spelings = true")
    with pytest.raises(InputError, match="wide_spelings"):
        load_scoring_csv(spark, str(tmp_path))


def test_plain_and_gzip_inputs_produce_same_records_and_targets(
    spark, planted, tmp_path
):
    results = []
    for name, encode in {"part.csv": bytes, "part.csv.gz": gzip.compress}.items():
        data_dir = tmp_path / name.replace(".", "_")
        for source in SCORING_INPUTS:
            Path(data_dir, source.file_name).mkdir(parents=True)
            text = to_csv(source, read_records(planted, source))
            Path(data_dir, source.file_name, name).write_bytes(encode(text.encode()))
        model_path = f"{planted}/model_leaves.parquet"
        targets_df = outreach_targeting_from_csv(
            spark, str(data_dir), model_path=model_path
        )
        assert_matches_sql(targets_df, planted, targeting_sql.OUTREACH_TARGETING)
        results.append(load_scoring_csv(spark, str(data_dir)).collect())
    assert len(results[0]) == sum(
        len(read_records(planted, source)) for source in SCORING_INPUTS
    )
    assert_same_rows(*results)
