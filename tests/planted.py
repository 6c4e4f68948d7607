"""Small synthetic test datasets in which demand depends on the cell, rush hours and rain."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import nan

BASE_DEMAND_BY_CELL = {
    f"w283f{letter}": 0.05 + 0.06 * index for index, letter in enumerate("hbgcfdje")
}


def _expected_demand(cell: str, hour: int, is_rainy: bool) -> float:
    return (
        BASE_DEMAND_BY_CELL[cell]
        + 0.25 * (hour in (7, 8, 9, 17, 18, 19))
        + 0.1 * is_rainy
    )


def generate_observations(num_rows: int = 600) -> list[tuple]:
    rng, rows = random.Random(11), []
    for row_id in range(num_rows):
        cell = rng.choice(list(BASE_DEMAND_BY_CELL))
        hour = rng.randrange(24)
        weather = rng.choice(["Sunny", "Rainy", None])
        demand = _expected_demand(cell, hour, weather == "Rainy") + rng.random() * 0.04
        clock = f"{hour}:{rng.choice(['00', '30'])}" if row_id % 97 else "--:--"
        road_attributes = (
            rng.choice(["Local", " Highway", None]),
            rng.choice([1, 2, None]),
            "Allowed",
            None,
        )
        rows.append(
            (
                row_id,
                cell,
                1 + row_id * 7 // num_rows,
                clock,
                demand,
                *road_attributes,
                rng.choice([None, nan, 12.0, 31.0]),
                weather,
            )
        )
    return rows


def requests() -> list[tuple]:
    """Return a night and a rush-hour request per cell, plus one row of only unseen, invalid or missing values."""
    valid_rows = [
        (cell, 8, clock, "Local", 2, "Allowed", "No", 20.0, "Sunny")
        for cell in BASE_DEMAND_BY_CELL
        for clock in ("3:00", "8:00")
    ]
    return [
        (row_id, *row)
        for row_id, row in enumerate(
            [*valid_rows, ("???", 99, "25:61", "Ferry", None, None, None, nan, "Hail")]
        )
    ]


def hourly_counts(num_rows: int = 600) -> list[tuple]:
    rng, rows = random.Random(12), []
    for row_id in range(num_rows):
        cell = rng.choice(list(BASE_DEMAND_BY_CELL))
        weather = rng.choice(["Clear", "Heavy Rain", None])
        ts = datetime(2025, 3, 3) + timedelta(hours=rng.randrange(14 * 24))
        vehicle_count = round(
            300 * _expected_demand(cell, ts.hour, weather == "Heavy Rain")
        ) + rng.randrange(10)
        rows.append(
            (
                row_id,
                cell,
                ts,
                vehicle_count,
                weather,
                rng.choice([None, nan, 25.0]),
                "primary",
                rng.choice([None, 2]),
            )
        )
    return rows


def hourly_requests() -> list[tuple]:
    valid_rows = [
        (cell, datetime(2025, 3, 18, hour), "Clear", 25.0, "primary", 2)
        for cell in BASE_DEMAND_BY_CELL
        for hour in (3, 8)
    ]
    return [
        (row_id, *row)
        for row_id, row in enumerate(
            [*valid_rows, ("???", datetime(2031, 1, 1), None, nan, "ferry", None)]
        )
    ]
