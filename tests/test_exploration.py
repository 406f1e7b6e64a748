"""Projection laws, sampling sizes and repeatability for the exploration jobs."""

import numpy as np

from ledgerlens.operators.split import sample_count


def test_sample_count_rounds_half_to_even():
    assert sample_count(100, 0.005) == 1
    assert sample_count(300, 0.005) == 2
    assert sample_count(2413, 0.005) == 12
    assert sample_count(0, 0.005) == 0
