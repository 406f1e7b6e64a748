"""The peer grid equals plain group statistics for every applicant."""

import numpy as np
import pytest

from ledgerlens.plans import applicant as app
from ledgerlens.plans.jobs import stacked_applicants


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_peer_grid(spark, request, which):
    table = stacked_applicants(spark, request.getfixturevalue(which))
    columns = ["SK_ID_CURR", *dict.fromkeys([*app.GRID_MEASURES, *app.PEER_MEAN[1], app.PEER_MEAN[2],
                                             *[k for keys in app.GRID_KEY_SETS for k in keys]])]
    table = table.select(*columns).distinct()
    rows = table.toPandas().sort_values(columns, ignore_index=True)
    found = app.add_peer_features(table).toPandas().sort_values(columns, ignore_index=True)
    assert list(found.columns) == columns + [app.PEER_MEAN[0]] + app.grid_names() and len(found) == len(rows)
    for keys in app.GRID_KEY_SETS:
        groups = rows.groupby(keys, dropna=True)
        for measure in app.GRID_MEASURES:
            for func in app.GRID_FUNCS:
                expected = groups[measure].transform(func).astype(float)
                actual = found[measure + "_".join(keys) + func].astype(float)
                np.testing.assert_allclose(actual, expected, rtol=1e-12, equal_nan=True)
