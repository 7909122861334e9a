"""The command-line entry point resolves queries by module and name."""

from __future__ import annotations

import pytest

from contrail.__main__ import resolve
from contrail.plans import flights, stream_jobs


def test_resolve_queries():
    assert resolve("flights.top_carriers_by_origin") is flights.top_carriers_by_origin
    assert resolve("stream_jobs.origin_carrier_board_job") is stream_jobs.origin_carrier_board_job
    with pytest.raises(SystemExit):
        resolve("top_carriers_by_origin")
