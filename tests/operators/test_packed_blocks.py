import numpy as np
import pandas as pd
import pyarrow as pa

from cohortcast.operators import newton


def test_packed_block_is_compact_lossless_and_order_independent():
    rng = np.random.default_rng(1)
    cells = np.column_stack(
        [rng.integers(0, 2, 2000), rng.integers(0, 100, (2000, 20)) / 7]
    )

    def pack_rows(rows):
        return newton.pack_block(
            pa.table({"block_no": [3] * len(rows), "cells": rows.tolist()})
        ).to_pylist()

    (row,) = pack_rows(cells)
    assert pack_rows(rng.permutation(cells)) == [row] and row["block_no"] == 3
    assert len(row["block"]) < cells.nbytes / 3

    fit_state = {
        "trial": {"pass_weight": 1.0, "failure_weight": 1.0},
        "candidate": np.zeros(21),
    }
    ((sums,),) = newton.compute_block_sums(
        pd.Series([row["block"]]), pd.Series([[fit_state]]), 21
    )
    np.testing.assert_allclose(sums[2:22], (0.5 - cells[:, 0]) @ cells[:, 1:])
