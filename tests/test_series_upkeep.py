"""Repaired counts, forecasts, hotspots and new editions, on rows made up for the test."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from epirank.plans import hotspots
from epirank.plans.forecasts import run_forecast_country_cases
from epirank.plans.series_repair import never_falling, run_repair_series_counts

ENTITIES = ["Province/State", "Country/Region", "Lat", "Long"]


# ------------------------------------------------------------ repair


def closest(counts):
    """The same sequence from its definition by means of runs: the greatest over all
    starts of the least over all ends."""
    mean = lambda a, b: Fraction(sum(counts[a : b + 1]), b + 1 - a)
    n = range(len(counts))
    return [float(max(min(mean(a, b) for b in n if b >= i) for a in n if a <= i)) for i in n]


def test_never_falling_is_the_closest_sequence():
    rng = random.Random(3)
    for size in list(range(8)) * 20 + [40]:
        counts = [rng.choice([0, 1, 5, 7, 2**62]) if size < 5 else rng.randrange(30) for _ in range(size)]
        assert never_falling(counts) == closest(counts)


# ------------------------------------------------------------ forecasts


# ------------------------------------------------------------ hotspots


def distance_km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


# ------------------------------------------------------------ editions
