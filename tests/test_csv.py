"""Tests for CSV ingestion. All malformed values and records are synthetic."""

import csv
import gzip
import io
import os
import random
from collections import Counter
from datetime import datetime
from itertools import product

import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, get_query_plan
from tests.samples import to_csv, make_deliveries_df
from upliftspark.config import DEFAULT_CSV, CsvRules
from upliftspark.errors import InputError
from upliftspark.functions import csv_text
from upliftspark.queries.inputs import load_scoring_csv
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources import csv_lines, csv_records
from upliftspark.sources.csv_folders import CsvInputs, read_csv_records
from upliftspark.sources.runs import current_run
from upliftspark.sources.schemas import LABELLED_INPUTS, SCORING_INPUTS

NOON = datetime(2025, 7, 1, 12)


def parse(spark, source, *texts: str):
    files = [(file_id, source, text) for file_id, text in enumerate(texts)]
    return csv_records.parse_deliveries(make_deliveries_df(spark, files))


def good(parsed_df, source):
    return csv_records.get_valid_records(parsed_df, source).drop("file_id")


def make_edge_case_visits(count: int) -> list[tuple]:
    rng = random.Random(11)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "é",
        "🩺",
        "NA ",
        "x",
        "\u2028",
    ]

    def random_text() -> str | None:
        return "".join(rng.choices(tokens, k=rng.randrange(6))) or None

    return [
        (member_id, NOON, random_text(), random_text(), random_text())
        for member_id in range(count)
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_round_trip_preserves_arbitrary_text(spark, quoting, line_end):
    visits = [*make_edge_case_visits(400), (-1, None, None, 'a"' * 100_000, None)]
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=quoting, lineterminator=line_end)
    writer.writerow(["description", "title", "url", "timestamp", "member_id", "note"])
    writer.writerows([*reversed(visit), "x"] for visit in visits)
    parsed_df = parse(
        spark, SCORING_INPUTS.web_visits, buffer.getvalue().removesuffix(line_end)
    )
    assert_same_rows(good(parsed_df, SCORING_INPUTS.web_visits), visits)


def test_null_tokens_match_exactly_and_mid_field_quotes_are_literal(spark):
    codes = {
        '"NA"': None,
        "N/A": None,
        "NULL": None,
        "null": None,
        "NaN": None,
        '""': None,
    }
    codes |= {"na": "na", " NA": " NA", '5" disk': '5" disk'}
    lines = "".join(f"{member_id},,{field}\n" for member_id, field in enumerate(codes))
    header = "\N{BYTE ORDER MARK}member_id,diagnosis_date,icd_code\n"
    assert_same_rows(
        good(
            parse(spark, SCORING_INPUTS.claims, header + lines, header),
            SCORING_INPUTS.claims,
        ),
        [(member_id, None, code) for member_id, code in enumerate(codes.values())],
    )


def test_custom_null_tokens_replace_defaults(spark):
    text = "member_id,diagnosis_date,icd_code\n1,?,NA\n"
    deliveries_df = make_deliveries_df(spark, [(1, SCORING_INPUTS.claims, text)])
    parsed_df = csv_records.parse_deliveries(
        deliveries_df, rules=CsvRules(null_tokens=["?"])
    )
    assert_same_rows(good(parsed_df, SCORING_INPUTS.claims), [(1, None, "NA")])


def test_invalid_values_are_rejected_and_reported(spark):
    valid_record = {
        "member_id": "-007",
        "signup_date": "2024-02-29",
        "churn": "1",
        "outreach": '"0"',
    }
    invalid_values = {
        "member_id": ["+1", " 1", "1.0", "1e3", str(2**63), "١", "1\n"],
        "signup_date": [
            "2025-02-29",
            "2025-7-1",
            "2025-07-01T10:00:00",
            "2025-07-01 24:00:00",
        ],
        "churn": ["", "NA", "2", "01"],
        "outreach": ["yes"],
    }
    cases = [
        (column, value) for column, values in invalid_values.items() for value in values
    ]
    records = [
        valid_record,
        *(valid_record | {column: f'"{value}"'} for column, value in cases),
    ]
    lines = [
        ",".join(valid_record),
        *(",".join(record.values()) for record in records),
        "+1,,0,yes",
    ]
    parsed_df = parse(spark, LABELLED_INPUTS.roster, "\n".join(lines))

    assert_same_rows(
        good(parsed_df, LABELLED_INPUTS.roster), [(-7, datetime(2024, 2, 29), 1, 0)]
    )
    assert csv_records.get_rejected_records(parsed_df).count() == len(cases) + 1
    assert_same_rows(
        csv_records.count_rejected_values(parsed_df).drop("file_id", "file_name"),
        [
            (column, value, 2 if value in ("+1", "yes") else 1)
            for column, value in cases
        ],
    )


def test_only_columns_in_input_schema_are_validated(spark):
    parsed_df = parse(
        spark,
        SCORING_INPUTS.roster,
        "churn,timestamp,member_id,signup_date\nmaybe,soon,1,\n",
    )
    assert_same_rows(good(parsed_df, SCORING_INPUTS.roster), [(1, None)])


def test_deduplicate_roster_keeps_latest_date_from_last_file_per_member(spark):
    header = "member_id,signup_date\n"
    first = "1,2025-05-01\n2,2025-05-01\n,2025-05-01"
    last = "1,2025-01-02\n1,\n1,2025-01-01\n2,NA"
    valid_df = csv_records.get_valid_records(
        parse(spark, SCORING_INPUTS.roster, header + first, header + last),
        SCORING_INPUTS.roster,
    )
    assert_same_rows(
        csv_records.deduplicate_roster(valid_df), [(1, datetime(2025, 1, 2)), (2, None)]
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, configure):
    input_dir = tmp_path / "my data" / SCORING_INPUTS.web_visits.file_name
    input_dir.mkdir(parents=True)
    visits = make_edge_case_visits(300)
    (input_dir / "a [1].csv").write_text(
        to_csv(SCORING_INPUTS.web_visits, visits), newline=""
    )
    (input_dir / "b.csv.gz").write_bytes(
        gzip.compress(
            b"\xef\xbb\xbfurl,title,member_id,timestamp,description\nu,t,-1,NA,d\nu,t\n"
        )
    )
    (input_dir / "c.csv").write_text(to_csv(SCORING_INPUTS.web_visits, []))
    (input_dir / "d.csv").write_text(
        to_csv(SCORING_INPUTS.web_visits, []) + '-2,,u,5" disk,d\r\n\r\n' * 200
    )
    configure("spark.sql.files.maxPartitionBytes", "1500")

    parsed_df = read_csv_records(
        spark, str(tmp_path / "my data"), [SCORING_INPUTS.web_visits]
    )
    expected = [
        *visits,
        (-1, None, "u", "t", "d"),
        *[(-2, None, "u", '5" disk', "d")] * 200,
    ]
    assert_same_rows(good(parsed_df, SCORING_INPUTS.web_visits), expected)
    assert_same_rows(
        csv_records.get_rejected_records(parsed_df).select("record", "problem"),
        [("u,t", "wrong number of fields")],
    )
    assert csv_records.count_records(parsed_df).first().files == 4


VISITS_HEADER = "member_id,timestamp,url,title,description\n"
VISITS = "1,2025-07-01,u,t,d\n" * 300


@pytest.fixture
def short_chunks(configure, monkeypatch):
    """Force records to span block and chunk boundaries in small files."""
    configure("spark.sql.files.maxPartitionBytes", "4000")
    # With an open cost of 0, Spark cannot split files with fewer bytes than the session has cores.
    configure("spark.sql.files.openCostInBytes", "1")
    monkeypatch.setattr("upliftspark.sources.csv_lines.LINES_PER_CHUNK", 3)


def parse_visits(spark, texts: list[str]):
    """Parse CSV texts from table rows, assigning IDs like the file reader, which skips empty files."""
    indexed_texts = enumerate(filter(None, texts), start=1)
    files = [
        (file_id, SCORING_INPUTS.web_visits, text) for file_id, text in indexed_texts
    ]
    return csv_records.parse_deliveries(make_deliveries_df(spark, files))


def assert_same_records(actual_df, expected_df) -> None:
    assert Counter(map(repr, actual_df.collect())) == Counter(
        map(repr, expected_df.collect())
    )


def read_visits(spark, base_dir, texts: list[str], rules: CsvRules = DEFAULT_CSV):
    """Write CSV texts to files and read them back. The files share an mtime, so IDs follow name order."""
    input_dir = base_dir / SCORING_INPUTS.web_visits.file_name
    input_dir.mkdir(parents=True, exist_ok=True)
    for index, text in enumerate(texts):
        (input_dir / f"{index:03}.csv").write_text(text, newline="")
        os.utime(input_dir / f"{index:03}.csv", (1_750_000_000,) * 2)
    inputs = CsvInputs({SCORING_INPUTS.web_visits.table: str(input_dir)}, rules)
    return inputs.read(spark, [SCORING_INPUTS.web_visits])


@pytest.mark.parametrize("from_files", [False, True])
def test_unmatched_quote_or_repeated_header_does_not_affect_other_records(
    spark, tmp_path, short_chunks, from_files
):
    literal_quote_record = '0,2025-07-01,u,waist 34",d\n'
    multiline_record = '0,2025-07-01,u,"\nt\n",d\n'
    counts_by_body = {
        literal_quote_record + VISITS: (301, 0),
        literal_quote_record
        + VISITS
        + multiline_record
        + VISITS
        + literal_quote_record: (603, 0),
        '0,2025-07-01,u,t,"oops\n' + VISITS: (301, 0),
        VISITS + VISITS_HEADER + VISITS: (600, 1),
        multiline_record * 300: (300, 0),
    }
    texts = [VISITS_HEADER + body for body in counts_by_body]
    parsed_df = (
        read_visits(spark, tmp_path, texts)
        if from_files
        else parse_visits(spark, texts)
    )
    assert_same_rows(
        csv_records.count_records(parsed_df, "file_id").drop("incomplete_files"),
        [
            (file_id, 1, *counts)
            for file_id, counts in enumerate(counts_by_body.values(), start=1)
        ],
    )


@settings(
    max_examples=2,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(seed=st.integers())
@example(seed=-38032).via("a folder with an empty file among the others")
@example(seed=15_127_479_328_840_335_360).via("a file of a few bytes")
def test_file_and_table_parsing_match_on_arbitrary_text(
    spark, tmp_path_factory, short_chunks, seed
):
    rng, texts = random.Random(seed), []
    tokens = [
        *'""",,,\n\n\n\rx\\🩺\ufeff',
        "1,,u,",
        '"\n',
        ',"',
        "\r\n",
        "1,,u,t,d\n" * 4,
    ]
    for size in [rng.randrange(60) for _ in range(60)] + [3_000] * 3:
        texts.append(
            rng.choice(["", *[VISITS_HEADER] * 3])
            + "".join(rng.choices(tokens, k=size))
        )
    base_dir = tmp_path_factory.mktemp("arbitrary")
    assert_same_records(read_visits(spark, base_dir, texts), parse_visits(spark, texts))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_single_line_records_use_native_csv_reader_without_shuffle(
    spark, tmp_path, short_chunks
):
    rng = random.Random(5)

    def random_field() -> str:
        text = "".join(rng.choices([*'""",\\ \t#\'🩺1', "NA"], k=rng.randrange(5)))
        is_unquoted = (
            "," not in text and not text.startswith('"') and rng.random() < 0.7
        )
        return text if is_unquoted else '"' + text.replace('"', '""') + '"'

    def make_csv(header: str, line_end: str) -> str:
        field_counts = rng.choices([0, 2, 4, 5, 5, 5, 5, 6, 6, 6, 7], k=2_000)
        lines = [
            ",".join(random_field() for _ in range(field_count))
            for field_count in field_counts
        ]
        lines += [
            ",".join(["1", "", random_field(), random_field(), random_field()])
            for _ in range(2_000)
        ]
        return line_end.join([header, *lines, header])

    header = VISITS_HEADER.strip()
    texts = [
        make_csv(header, "\n"),
        make_csv(f'{header},"a ""b"""', "\r\n"),
        make_csv("url,url,,x,y", "\n"),
    ]
    parsed_df = read_visits(spark, tmp_path, texts)
    plan = get_query_plan(parsed_df)
    assert plan.count("FileScan csv") == 2 and "hashpartitioning" not in plan
    assert "FileScan text" not in plan and "FileScan parquet" not in plan
    assert parsed_df.rdd.getNumPartitions() > 20
    assert_same_records(parsed_df, parse_visits(spark, texts))


@pytest.mark.parametrize("title", ["t", '"two\nlines"'])
def test_reads_gzip_file_larger_than_memory_when_decompressed(spark, tmp_path, title):
    path = tmp_path / SCORING_INPUTS.web_visits.file_name / "visits.csv.gz"
    path.parent.mkdir(parents=True)
    prefix = gzip.compress(f"{VISITS_HEADER}2,,u,{title},d\n".encode())
    path.write_bytes(
        prefix + gzip.compress(f"1,,u,t,{'d' * 20_000}\n".encode() * 500) * 50
    )
    assert path.stat().st_size < 2**20
    counts_df = csv_records.count_records(
        read_csv_records(spark, str(tmp_path), [SCORING_INPUTS.web_visits])
    )
    assert_same_rows(counts_df, [(1, 25_001, 0, 0)])


def test_oversized_record_raises_with_file_name(spark, tmp_path, short_chunks):
    for record in (f'1,,u,"{VISITS}",d', f"1,,u,t,{'d' * 5_000}"):
        texts = [VISITS_HEADER + VISITS, f"{VISITS_HEADER}{VISITS}{record}\n{VISITS}"]
        parsed_df = read_visits(
            spark, tmp_path, texts, CsvRules(max_record_bytes=len(record))
        )
        assert good(parsed_df, SCORING_INPUTS.web_visits).count() == 901
        with pytest.raises(
            InputError, match=f"001.csv has a record of {len(record):,} bytes"
        ):
            read_visits(
                spark, tmp_path, texts, CsvRules(max_record_bytes=len(record) - 1)
            )


@pytest.mark.parametrize("block_bytes", ["4000", "1m"])
def test_oversized_line_raises_at_any_position(spark, tmp_path, configure, block_bytes):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    long_line = VISITS.replace("\n", "\r") * 5
    prefix = VISITS_HEADER + VISITS
    for text in (
        long_line,
        f"{long_line}\n{VISITS}",
        f"{prefix}{long_line}\n{VISITS}",
        prefix + long_line,
    ):
        with pytest.raises(InputError, match=r"001.csv has a record of 2,000\+ bytes"):
            read_visits(
                spark, tmp_path, [prefix, text, ""], CsvRules(max_record_bytes=1_000)
            )


def test_line_larger_than_heap_raises_without_exhausting_memory(spark, tmp_path):
    with open(tmp_path / "visits.csv", "w") as file:
        file.write(VISITS_HEADER + VISITS)
        file.truncate(4 * 2**30)
    inputs = CsvInputs({SCORING_INPUTS.web_visits.table: str(tmp_path / "visits.csv")})
    with pytest.raises(
        InputError, match=r"visits.csv has a record of 33,554,432\+ bytes"
    ):
        inputs.read(spark, [SCORING_INPUTS.web_visits])


@pytest.mark.parametrize("tolerant", ["false", "true"])
def test_truncated_gzip_raises_with_file_name(spark, tmp_path, configure, tolerant):
    configure("spark.sql.files.ignoreCorruptFiles", tolerant)
    compressed = gzip.compress(
        to_csv(SCORING_INPUTS.web_visits, make_edge_case_visits(2_000)).encode()
    )
    (tmp_path / "day 1.csv.gz").write_bytes(compressed)
    (tmp_path / "day 2.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    with pytest.raises(InputError, match="day 2.csv.gz cannot be read to its end"):
        CsvInputs({SCORING_INPUTS.web_visits.table: str(tmp_path)}).read(
            spark, [SCORING_INPUTS.web_visits]
        )


def test_completeness_check_accepts_full_records_and_rejects_fragments(spark):
    complete_records = [
        "1,2025-07-01,u,t,d",
        '1,2025-07-01 10:00:00,u,"a, ""b""",d\r',
        '"2025-07-01","1"',
    ]
    fragments = ['1,2025-07-01,u,"a', 'b",2025-07-01,1', "so, on 2025-07-01, we", ""]
    lines_df = create_small_dataframe(
        spark, [(line,) for line in complete_records + fragments], "line string"
    )
    assert_same_rows(
        lines_df.filter(csv_text.looks_whole("line")),
        [(line,) for line in complete_records],
    )


@pytest.mark.usefixtures("as_on_a_cluster", "short_chunks")
@pytest.mark.parametrize(("max_broadcast", "shuffled_joins"), [(300, 1), (299, 2)])
def test_record_like_lines_skip_shuffle_but_can_belong_to_multiline_field(
    spark, tmp_path, monkeypatch, max_broadcast, shuffled_joins
):
    monkeypatch.setattr(
        "upliftspark.sources.csv_lines.MAX_BROADCAST_LINES", max_broadcast
    )
    texts = [
        f'{VISITS_HEADER}{VISITS}2,2025-07-01,u,"pasted:\n{VISITS}",d\n3,,u,t,d\n{VISITS}'
    ]
    parsed_df = read_visits(spark, tmp_path, texts)
    assert get_query_plan(parsed_df).count("SortMergeJoin") == shuffled_joins
    assert_same_rows(
        good(parsed_df, SCORING_INPUTS.web_visits)
        .groupBy("member_id", "title")
        .count(),
        [(1, "t", 600), (2, f"pasted:\n{VISITS}", 1), (3, "t", 1)],
    )


def test_window_functions_only_process_lines_in_or_adjacent_to_multiline_fields(
    spark, tmp_path, monkeypatch
):
    with_quote_state = csv_lines._with_quote_state
    window_inputs = {}

    def quote_state_spy(df, keys, order):
        window_inputs[order[-1]] = df
        return with_quote_state(df, keys, order)

    monkeypatch.setattr(csv_lines, "_with_quote_state", quote_state_spy)
    complete_records = VISITS + '1,2025-07-01,u,t,"d, quoted"\n' * 300
    texts = [
        f'{VISITS_HEADER}{complete_records}2,2025-07-01,u,t,"one\ntwo\nthree"\n{complete_records}'
    ]
    assert_same_records(read_visits(spark, tmp_path, texts), parse_visits(spark, texts))
    assert window_inputs["position"].count() == 4


def test_field_splitting_is_consistent_with_and_without_doubled_quotes(spark):
    texts = [
        "".join(chars) for size in range(8) for chars in product('",x\r', repeat=size)
    ]
    texts += ['"a\nb",c', 'a,"\r\n,"', '"🩺",é']
    records_df = create_small_dataframe(
        spark, [(t, f'"",{t}') for t in texts], "alone string, longer string"
    )
    original_fields, prefixed_fields = map(csv_text.fields_of, records_df.columns)
    assert (
        records_df.filter(
            f"concat(array(''), {original_fields}) != {prefixed_fields}"
        ).collect()
        == []
    )


def test_file_split_across_tasks_preserves_all_records(spark, tmp_path):
    filler_records = f"1,2025-07-01,u,t,{'d' * 900}\n" * 9_999
    text = f'{VISITS_HEADER}2,,u,waist 34",d\n{filler_records}3,,u,"a\nb",d\n4,,u,t,"oops\n{filler_records}'
    assert len(text) > DEFAULT_CSV.max_record_bytes
    parsed_df = read_visits(spark, tmp_path, [text])
    assert_same_rows(
        parsed_df.filter("status != 'header'")
        .groupBy("status", "member_id", "title")
        .count(),
        [
            ("good", 1, "t", 19_998),
            ("good", 2, 'waist 34"', 1),
            ("good", 3, "a\nb", 1),
            ("good", 4, "t", 1),
        ],
    )


def test_file_name_breaks_mtime_ties_regardless_of_directory(spark, tmp_path):
    for dir_name in ("here", "moved"):
        input_dir = tmp_path / dir_name / SCORING_INPUTS.roster.file_name
        input_dir.mkdir(parents=True)
        for index in range(1, 10):
            (input_dir / str(index)).write_text(
                f"member_id,signup_date\n7,2025-01-0{10 - index}\n"
            )
            os.utime(input_dir / str(index), (1_750_000_000,) * 2)
        parsed_df = read_csv_records(
            spark, str(tmp_path / dir_name), [SCORING_INPUTS.roster]
        )
        roster_df = csv_records.deduplicate_roster(
            csv_records.get_valid_records(parsed_df, SCORING_INPUTS.roster)
        )
        assert_same_rows(roster_df, [(7, datetime(2025, 1, 1))])


def test_file_ids_increase_with_mtime(spark, tmp_path):
    input_dir = tmp_path / SCORING_INPUTS.roster.file_name
    input_dir.mkdir(parents=True)
    for offset, file_name in enumerate("cadb"):
        (input_dir / file_name).write_text(f"member_id,signup_date\n{offset},\n")
        os.utime(input_dir / file_name, (1_750_000_000 + offset,) * 2)
    parsed_df = read_csv_records(spark, str(tmp_path), [SCORING_INPUTS.roster])
    records = sorted(
        csv_records.get_valid_records(parsed_df, SCORING_INPUTS.roster).collect()
    )
    assert [record.member_id for record in records] == [0, 1, 2, 3]


@pytest.fixture
def delivered(tmp_path):
    """Write one CSV file per scoring input. Only the roster has records: one valid, one invalid."""
    (tmp_path / "test").mkdir()
    for source in SCORING_INPUTS:
        records = [(1, NOON), ("one", NOON)] if source is SCORING_INPUTS.roster else []
        (tmp_path / source.file_name).write_text(to_csv(source, records), newline="")
    return tmp_path


def test_load_writes_typed_tables_quarantine_and_counts(spark, delivered, folder):
    assert load_scoring_csv(spark, str(delivered), folder).count() == 1
    run = current_run(spark, folder)
    for source in SCORING_INPUTS:
        assert dict(run.read_table(source.table).dtypes) == {
            "file_id": "bigint",
            **source.columns,
        }
    (rejected_row,) = run.read_table("quarantine/scoring").collect()
    assert (rejected_row.record, rejected_row.bad_values) == (
        f"one,{NOON}",
        [("member_id", "one")],
    )
    counts = [
        (row["loaded_rows"], row["rejected_rows"])
        for row in run.read_report("scoring_csv_records")
    ]
    assert sorted(counts) == [(0, 0), (0, 0), (0, 0), (1, 1)]


def test_missing_column_or_input_raises_without_publishing(spark, delivered, folder):
    claims_path = delivered / SCORING_INPUTS.claims.file_name
    claims_path.write_text("member_id,diagnosis_date\n")
    with pytest.raises(InputError, match="missing columns: icd_code"):
        load_scoring_csv(spark, str(delivered), folder)
    claims_path.write_text("")
    with pytest.raises(InputError, match="Missing input.*test_claims"):
        load_scoring_csv(spark, str(delivered), folder)
    assert current_run(spark, folder) is None
