"""Page dwell times are exact for any idle timeout and require few event shuffles."""

import re

import pytest

from brandloom.operators.page_dwell import measured_views
from brandloom.plans.dwell import DWELL_INPUTS
from brandloom.queries.loads import PAGE_DWELL_SQL
from tests.helpers import assert_matches_sql


def test_first_timestamps_require_no_extra_event_shuffle(odd_inputs, capsys):
    measured_views(*odd_inputs.require(*DWELL_INPUTS)).explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("event_id" in columns for columns in shuffles) == 2


@pytest.mark.parametrize("idle_seconds", [0, 1800, 200_000])
def test_dwell_times_match_reference_sql_for_edge_cases(
    odd_inputs, odd_dir, idle_seconds
):
    views = measured_views(*odd_inputs.require(*DWELL_INPUTS), idle_seconds)
    result_df = views.select(
        "event_id", "pcid", "brand", "measured_sec", "dwell", "source"
    )
    assert_matches_sql(
        result_df, PAGE_DWELL_SQL.replace("1800", str(idle_seconds)), odd_dir
    )
