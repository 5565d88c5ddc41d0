"""Executor-side routines for logistic regression: per-block partial sums and Newton steps.

A block is a compressed array of rows, each holding the label followed by the features. A coefficient vector is the
intercept followed by one weight per feature. A trial has ``c``, ``pass_weight`` and ``failure_weight``. A solver state
(``search``) has the best coefficients so far (``accepted``), their ``objective``, the next ``candidate`` to evaluate,
and a ``converged`` flag.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The solver converges when every coefficient update is smaller than this. The final step is still applied, and
# since Newton's method converges quadratically, the remaining error is roughly the square of that step.
_STEP_TOLERANCE = 1e-6

# Near the optimum, objective values differ only by floating-point summation error.
_OBJECTIVE_TOLERANCE = 1e-11


def pack_block(rows: pa.Table) -> pa.Table:
    """Return the keys with all ``cells`` compressed into one ``block``, sorted so that row order cannot affect sums."""
    cells = pc.list_flatten(rows["cells"]).to_numpy()
    sorted_bytes = np.sort(cells.view(f"V{cells.nbytes // len(rows)}")).tobytes()
    block = len(sorted_bytes).to_bytes(8) + pa.compress(
        sorted_bytes, "zstd", asbytes=True
    )
    return (
        rows.drop_columns("cells").take([0]).append_column("block", pa.array([block]))
    )


def solve_blocks(
    blocks: pd.Series, trials: pd.Series, n_coefficients: int, max_steps: int
) -> pd.Series:
    """Fit each block's trials and return their final solver states."""
    return pd.Series(
        [
            _solve_trials(
                *_unpack_block(block, n_coefficients), block_trials, max_steps
            )
            for block, block_trials in zip(blocks, trials)
        ]
    )


def compute_block_sums(
    blocks: pd.Series, fits: pd.Series, n_coefficients: int
) -> pd.Series:
    """Compute each block's partial loss, gradient and upper Hessian triangle at each of its fits' candidates."""
    partial_sums = []
    upper_mask = _upper_triangle_mask(n_coefficients)
    for block, block_fits in zip(blocks, fits):
        design_matrix, failed = _unpack_block(block, n_coefficients)
        sums = (
            _compute_loss_and_derivatives(
                design_matrix, failed, fit["trial"], fit["candidate"]
            )
            for fit in block_fits
        )
        partial_sums.append(
            [
                np.concatenate([[loss], gradient, hessian[upper_mask]])
                for loss, gradient, hessian in sums
            ]
        )
    return pd.Series(partial_sums)


def add_parts(parts: pd.Series) -> pd.Series:
    """Reduce each list of serialised partial sums to its serialised total."""
    return pd.Series([_sum_partials(fit_parts).tobytes() for fit_parts in parts])


def advance_searches(
    searches: pd.DataFrame, c: pd.Series, parts: pd.Series
) -> pd.DataFrame:
    """Take one Newton step per solver state, given serialised partial sums covering all blocks of its group."""
    updated_states = []
    for state, fit_c, fit_parts in zip(searches.to_dict("records"), c, parts):
        sums = _sum_partials(fit_parts)
        n_coefficients = len(state["candidate"])
        hessian = np.empty((n_coefficients, n_coefficients))
        upper_mask = _upper_triangle_mask(n_coefficients)
        hessian[upper_mask] = hessian.T[upper_mask] = sums[n_coefficients + 1 :]
        updated_states.append(
            _take_newton_step(
                state, fit_c, sums[0], sums[1 : n_coefficients + 1], hessian
            )
        )
    return pd.DataFrame(updated_states)


def _sum_partials(parts: np.ndarray) -> np.ndarray:
    return sum(map(np.frombuffer, parts))


def _upper_triangle_mask(size: int) -> np.ndarray:
    return ~np.tri(size, k=-1, dtype=bool)


def _unpack_block(block: bytes, n_coefficients: int) -> tuple[np.ndarray, np.ndarray]:
    design_matrix = (
        np.frombuffer(pa.decompress(block[8:], int.from_bytes(block[:8]), "zstd"))
        .reshape(-1, n_coefficients)
        .copy()
    )
    failed = design_matrix[:, 0] == 1
    design_matrix[:, 0] = 1.0
    return design_matrix, failed


def _solve_trials(
    design_matrix: np.ndarray, failed: np.ndarray, trials: np.ndarray, max_steps: int
) -> list[dict]:
    states = []
    initial_coefficients = np.zeros(design_matrix.shape[1])
    for trial in trials:
        state = {
            "accepted": initial_coefficients,
            "objective": np.inf,
            "candidate": initial_coefficients,
            "converged": False,
        }
        for _ in range(max_steps):
            state = _take_newton_step(
                state,
                trial["c"],
                *_compute_loss_and_derivatives(
                    design_matrix, failed, trial, state["candidate"]
                ),
            )
            if state["converged"]:
                initial_coefficients = state["accepted"]
                break
        states.append(state)
    return states


def _compute_loss_and_derivatives(
    design_matrix: np.ndarray, failed: np.ndarray, trial: dict, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    sample_weights = np.where(failed, trial["failure_weight"], trial["pass_weight"])
    logits = design_matrix @ coefficients
    softplus = np.logaddexp(0.0, logits)
    probability = np.exp(logits - softplus)
    loss = sample_weights @ (softplus - logits * failed)
    gradient = (sample_weights * (probability - failed)) @ design_matrix
    weighted_matrix = (
        design_matrix
        * np.sqrt(sample_weights * probability * (1.0 - probability))[:, None]
    )
    return loss, gradient, weighted_matrix.T @ weighted_matrix


def _take_newton_step(
    state: dict, c: float, loss: float, gradient: np.ndarray, hessian: np.ndarray
) -> dict:
    candidate = state["candidate"]
    n_coefficients = len(candidate)
    penalty = np.full(n_coefficients, 1.0 / c)
    penalty[0] = 0.0
    objective = loss + penalty @ candidate**2 / 2
    backtracked_state = {**state, "candidate": (state["accepted"] + candidate) / 2}
    if not objective <= state["objective"] * (1 + _OBJECTIVE_TOLERANCE):
        return backtracked_state

    try:
        next_candidate = candidate - np.linalg.solve(
            hessian + np.diag(penalty), gradient + penalty * candidate
        )
    except np.linalg.LinAlgError:
        return backtracked_state
    converged = bool(np.abs(next_candidate - candidate).max() < _STEP_TOLERANCE)
    accepted = next_candidate if converged else candidate
    return {
        "accepted": accepted,
        "objective": objective,
        "candidate": next_candidate,
        "converged": converged,
    }
