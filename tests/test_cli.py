"""Tests for the command-line interface."""

import pytest

from duesight.cli import build_parser, main
from tests.support import day, values


def test_required_parameters_are_positional():
    args = build_parser().parse_args(
        ["backfill_days", "raw", "state", "2026-01-01", "2026-01-31"]
    )
    assert (args.state_dir, args.end) == ("state", day("2026-01-31"))


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("job", "message"),
    [("other", "Unknown streaming job"), ("latest_touch", "master folder")],
)
def test_invalid_stream_arguments_raise_descriptive_error(job, message):
    with pytest.raises(ValueError, match=message):
        main(["stream", "landing", "state", job])
