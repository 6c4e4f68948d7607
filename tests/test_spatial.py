import math
import random

import pytest

from lanetide.functions.geo import EARTH_RADIUS_KM, GEOHASH_ALPHABET
from lanetide.operators.spatial import build_cell_locations, with_landmarks
from tests.comparing import assert_same_records, collect_records

LANDMARK_SCHEMA = "landmark_order bigint, landmark_type string, lat double, lon double"


def get_single_cell_features(table, sites, **options):
    cells = build_cell_locations(
        table([("not a geohash",)], "geohash string"), centre=(0, 0)
    )
    return with_landmarks(cells, table(sites, LANDMARK_SCHEMA), **options).first()


def test_proximity_scores_are_summed_and_ties_break_by_landmark_order(table):
    two_km = math.degrees(2 / EARTH_RADIUS_KM)
    cell = get_single_cell_features(
        table,
        [(5, "mall", 0.0, 0.0), (3, "transit", 0.0, 0.0), (1, "airport", 0.0, two_km)],
    )
    assert cell.landmark_prox_score == pytest.approx(2 + math.exp(-0.5))
    assert (
        cell.is_valid,
        cell.landmark_order,
        cell.nearest_landmark_type,
        cell.nearest_landmark_km,
    ) == (False, 3, "transit", 0)


@pytest.mark.parametrize("sites", [[], [(0, "mall", 0.0, 170.0)]])
def test_returns_defaults_when_no_landmark_is_in_range(table, sites):
    cell = get_single_cell_features(table, sites)
    assert (
        cell.landmark_prox_score,
        cell.landmark_order,
        cell.nearest_landmark_type,
        cell.nearest_landmark_km,
    ) == (0, None, "none", 9999)


def test_spatial_grid_search_matches_brute_force(table):
    """Cover cells in a city, across the date line, at a pole, and far from every landmark."""
    rng = random.Random(2)
    prefixes = ["w283", "w286", "xbpbp", "80000", "zzzz", "bpbp", "6", "h", "t", "w"]
    cells = build_cell_locations(
        table(
            [
                (prefix + "".join(rng.choices(GEOHASH_ALPHABET, k=3)),)
                for prefix in prefixes * 5
            ],
            "geohash string",
        )
    )
    city = [(3 + rng.random() / 2, 101.5 + rng.random() / 2) for _ in range(40)]
    sites = table(
        [
            (n, f"type{n}", *site)
            for n, site in enumerate([*city, city[0], (0.01, 179.999), (89.95, 10.0)])
        ],
        LANDMARK_SCHEMA,
    )
    actual, expected = (
        collect_records(with_landmarks(cells, sites, max_inline=limit))
        for limit in (0, 100)
    )
    assert {row["nearest_landmark_type"] for row in expected} >= {
        "none",
        "type41",
        "type42",
    }
    assert_same_records(actual, expected)
