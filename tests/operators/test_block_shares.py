import numpy as np
import pandas as pd
import pyarrow as pa

from cohortcast.operators import newton
from tests.support import by_hand


def test_converges_with_triangular_hessians_when_features_are_zero_in_some_or_all_blocks():
    rng = np.random.default_rng(2)
    data = np.column_stack([rng.integers(0, 2, 30_000), rng.normal(size=(30_000, 7))])
    data[:, 2] = data[:20_000, 5] = 0
    tables = (
        pa.table({"block_no": [0] * len(chunk), "cells": chunk.tolist()})
        for chunk in np.split(data, [20_000])
    )
    blocks = pd.Series(
        [newton.pack_block(table)["block"][0].as_py() for table in tables]
    )
    trial = {"pass_weight": 1.0, "failure_weight": 2.0}

    state = pd.DataFrame(
        [{"accepted": np.zeros(8), "objective": np.inf, "candidate": np.zeros(8)}]
    )
    for _ in range(6):
        fits = [{"trial": trial, "candidate": state.candidate[0]}]
        partial_sums = [
            sums.tobytes()
            for (sums,) in newton.compute_block_sums(blocks, pd.Series([fits, fits]), 8)
        ]
        assert [len(packed) for packed in partial_sums] == [8 * (1 + 8 + 36)] * 2
        state = newton.advance_searches(
            state, pd.Series([0.5]), pd.Series([partial_sums])
        )

    features = np.column_stack([np.ones(len(data)), data[:, 1:]])
    labels = data[:, 0]
    np.testing.assert_allclose(
        state.accepted[0],
        by_hand.fit_logistic_regression(features, labels, 1 + labels, 0.5),
        atol=1e-9,
    )
