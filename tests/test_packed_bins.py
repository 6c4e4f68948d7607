import numpy as np
import pytest

from lanetide.models.packed_bins import PackedLayout


def test_layout_sizes_each_feature_by_its_bin_count():
    layout = PackedLayout.of([2] * 12 + [32] * 10)
    assert (layout.width, layout.cells) == (2, 344)


@pytest.mark.parametrize("nodes", [1, 7, 600])
def test_packed_histograms_match_per_feature_histograms(nodes):
    rng = np.random.default_rng(0)
    sizes = [2, 32, 1, 300, 24, 5, 64, 2, 3]
    bins = np.array([rng.integers(size, size=2000) for size in sizes])
    layout = PackedLayout.of(sizes)
    node_ids = rng.integers(nodes, size=2000)
    residuals = np.rint(rng.normal(size=2000) * 1e9)
    packed = layout.pack(bins)
    assert (layout.unpack(packed, range(len(sizes))) == bins).all()

    batches = [
        (packed[:, part], node_ids[part], residuals[part])
        for part in (slice(0), slice(700), slice(700, None))
    ]
    actual = layout.histograms(nodes, batches)
    for feature, size in enumerate(sizes):
        expected = np.zeros((nodes, size), complex)
        np.add.at(expected, (node_ids, bins[feature]), 1 + 1j * residuals)
        assert (actual[:, layout.span(feature)] == expected).all()
