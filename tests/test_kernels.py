"""The numpy helpers that run inside tasks."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.kernels import arrays, lattice, warp
from tests.support import geodesy, neighbours

eastings = st.floats(0, 700_000)
northings = st.floats(0, 1_300_000)
any_duration = settings(deadline=None)


@any_duration
@given(eastings, northings, st.sampled_from([32629, 32630, 32631]), st.floats(0, 6.3))
def test_a_mapping_is_within_a_millimetre_and_its_affine_within_its_error(
    x, y, srid, turn
):
    corner = np.array([x - x % 10_000]), np.array([y - y % 10_000])
    affine = np.array(
        [
            [10 * np.cos(turn), 10 * np.sin(turn), 5e5],
            [10 * np.sin(turn), -10 * np.cos(turn), 6e6],
        ]
    )
    exact = np.linalg.solve(
        affine[:, :2], geodesy.transform(x, y, 27700, srid) - affine[:, 2]
    )
    mappings = warp.fit_mappings(*corner, np.array([srid]), affine[None])
    east, north = x % 10_000 - 5000, y % 10_000 - 5000
    assert mappings[0] @ [
        1,
        east,
        north,
        east**2,
        east * north,
        north**2,
    ] == pytest.approx(exact, abs=1e-4)
    (on_grid,), (error,) = warp.linearise_mappings(mappings, *corner)
    assert np.abs(on_grid @ [*exact, 1] - (x, y)).max() <= error + 1e-3 < 5


def test_quantising_undoes_dequantising():
    raw = np.arange(-127, 128, dtype=np.int8)
    assert np.array_equal(arrays.quantise(arrays.dequantise(raw)), raw)
    assert np.isnan(arrays.dequantise(np.array([-128], np.int8), np.float32)).all()


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_each_node_finds_the_smallest_that_it_is_connected_to(links):
    roots = lattice.label_connected_components(
        20, *np.array(links, int).reshape(-1, 2).T
    )
    linked = {
        node: [end for link in links if node in link for end in link]
        for node in range(20)
    }
    for group in neighbours.connected_components(linked, linked.get):
        assert set(roots[group]) == {min(group)}
