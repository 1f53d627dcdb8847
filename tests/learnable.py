"""Synthetic weighing history with learnable patterns, plus missing values, typos and outliers."""

import math
import random
from datetime import date, timedelta

from tests.builders import stored

# Item, product group, waste code, treatment method, material and energy recovery rate.
WASTE_TYPES = [
    ("Pahvi", "PAH", "15 01 01", "R3", 97, 3),
    ("Biojäte", "BIO", "20 01 08", "R3", 70, 28),
    ("Energiajäte", "ENE", "19 12 10", "R1", 0, 100),
    ("Metalli", "MET", "20 01 40", "R4", 98, 0),
    ("Asbesti", "AS", "17 06 05*", "D5", 0, 0),
    ("Jäteöljy", "VAA", "13 02 05*", "R9", 65, 30),
    ("Villa", "VI", "17 06 04", "D1", 5, 5),
]
EDGE_CASE_VALUES = {
    "nimike": [None, "", "Noutoerä", "😀"],
    "tuoteryhma": [None, " ", "pah "],
    "ewckoodi": [None, "*", "2001"],
    "materiaalihyotyaste": [None, "-5", "250"],
    "paino": [None, "0", "-1", "40"],
    "pvm": [None, date(1999, 1, 1), date(2031, 1, 1)],
    "asiakasnro": [None],
    "kasittelytapa": [None],
}


def generate_learnable_history(size=3000, seed=0):
    rng, rows = random.Random(seed), []
    for row_id in range(size):
        site = rng.randrange(60)
        day = rng.randrange(3 * 365)
        item, group, code, method, material_rate, energy_rate = rng.choice(
            [WASTE_TYPES[site % 7]] * 14 + WASTE_TYPES
        )
        values = {
            "asiakasnro": f"{site:04d}",
            "pvm": date(2022, 1, 1) + timedelta(day),
            "nimike": rng.choice([item, item.upper(), f"{item} {row_id} l"]),
            "tuoteryhma": group,
            "ewckoodi": code,
            "kasittelytapa": method,
            "materiaalihyotyaste": material_rate,
            "energiahyotyaste": energy_rate,
            "paino": f"{rng.uniform(0.5, 1.5) * (2 - math.cos(day / 365 * math.tau)):.3f}",
        }
        values |= {
            name: rng.choice(edge_cases)
            for name, edge_cases in EDGE_CASE_VALUES.items()
            if rng.random() < 0.05
        }
        rows.append(
            stored(
                "large" if site < 20 else f"t{site % 10}",
                row_id,
                f"e{row_id}",
                **values,
            )
        )
    return [*rows, stored("newcomer", 1, "e", pvm=date(2024, 12, 31))]
