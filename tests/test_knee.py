"""Tests for two-aggregation knee detection against a brute-force scan of the curve."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from upliftspark.operators.knee import is_selected_sql, find_knees
from upliftspark.runtime import create_small_dataframe


def make_members_df(spark, columns: list[list[int]]):
    """Build a DataFrame with the lists as columns ``v0``, ``v1``, ... and the row index as member ID."""
    records = [
        (i, *map(float, values)) for i, values in enumerate(zip(*columns, strict=True))
    ]
    schema = "member_id bigint" + "".join(f", v{i} double" for i in range(len(columns)))
    return create_small_dataframe(spark, records, schema)


@pytest.mark.parametrize(
    ("values", "found", "size"),
    [
        ([10, 8, 6, 1, 1, 1, 1, 1], True, 3),
        ([0, 0, 5, 0, 9, 0, 7, 0], True, 3),
        ([-1, -1, -4], True, 1),
        ([2, 2, 2, 2], False, 4),
        ([0, 0, 0], False, 3),
        ([5], False, 1),
        ([], False, 0),
    ],
)
def test_find_knees_on_known_curves(spark, values, found, size):
    knee = find_knees(make_members_df(spark, [values]), {"only": "v0"}).first()
    assert (knee.members, knee.knee_found, knee.outreach_size) == (
        len(values),
        found,
        size,
    )


def _equal_length_lists(length: int):
    values = st.lists(st.integers(-4, 9), min_size=length, max_size=length)
    return st.lists(values, min_size=6, max_size=6)


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(st.integers(2, 12).flatmap(_equal_length_lists))
def test_find_knees_matches_brute_force_with_ties_and_negative_values(spark, columns):
    members_df = make_members_df(spark, columns)
    knees = find_knees(members_df, {i: f"v{i}" for i in range(len(columns))}).collect()
    selection_exprs = [is_selected_sql(knee, f"v{knee.scenario}") for knee in knees]
    selection_masks = zip(
        *members_df.orderBy("member_id").selectExpr(*selection_exprs).collect(),
        strict=True,
    )

    for values, knee, mask in zip(columns, knees, selection_masks, strict=True):
        expected_size = brute_force.find_knee(values)
        expected_ids = sorted(
            range(len(values)), key=lambda member_id: -values[member_id]
        )[:expected_size]
        assert (knee.knee_found, knee.outreach_size) == (
            expected_size is not None,
            len(expected_ids),
        )
        assert knee.cutoff_value == values[expected_ids[-1]]
        assert knee.selected_value == sum(
            values[member_id] for member_id in expected_ids
        )
        assert [
            member_id for member_id, is_selected in enumerate(mask) if is_selected
        ] == sorted(expected_ids)
