"""Champion strength against a dense Newton solver."""

from __future__ import annotations

import math

import numpy as np
import pytest

from arenaflow.plans import strength
from arenaflow.sources import tables


def solved(matches, size):
    """Weights that minimise summed log-loss plus half their sum of squares; the intercept is free."""
    signs = np.array([m[0] for m in matches.values()])
    won = np.array([float(m[1]) for m in matches.values()])
    design, penalty, weights = np.c_[np.ones(len(won)), signs], np.r_[0, np.ones(size)], np.zeros(size + 1)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (chance - won) + penalty * weights
        weights -= np.linalg.solve((design.T * (chance * (1 - chance))) @ design + np.diag(penalty), slope)
    return weights[1:]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_weights_equal_a_dense_solver_and_add_up_to_zero(spark, request, folder):
    lake = tables.read_table(spark, request.getfixturevalue(folder), "lake_rows")
    rows = strength.complete_matches(lake).collect()
    place = {name: i for i, name in enumerate(sorted({r["champion_name"] for r in rows}))}
    matches = {}
    for r in rows:
        matches.setdefault(r["match_id"], (np.zeros(len(place)), r["blue_won"]))[0][place[r["champion_name"]]] += 1 if r["team_id"] == 100 else -1
    weights = solved(matches, len(place))
    found = {r["champion_name"]: r for r in strength.champion_strength(lake).collect()}
    assert {n: r["games"] for n, r in found.items()} == {n: sum(r["champion_name"] == n for r in rows) for n in place}
    assert all(math.isclose(found[n]["win_chance"], 100 / (1 + math.exp(-weights[i])), rel_tol=1e-6) for n, i in place.items())
    assert abs(sum(math.log(r["win_chance"] / (100 - r["win_chance"])) for r in found.values())) < 1e-6


def test_without_complete_matches_there_is_no_champion(spark, odd_dir):
    lake = tables.read_table(spark, odd_dir, "lake_rows")
    assert strength.champion_strength(lake.where("team_id = 100")).count() == 0
