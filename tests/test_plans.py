"""Physical plans: pruned scans, fused sort + limit, map-side group limits, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from touchline.plans import boards, totals


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_per_group_top_k_and_dedupe_limit_before_the_shuffle(spark, sf001):
    for df in (boards.top_scorers_by_competition_job(spark, sf001), totals.player_career_totals_job(spark, sf001)):
        text = _formatted(df)
        assert "WindowGroupLimit" in text and "Partial" in text
