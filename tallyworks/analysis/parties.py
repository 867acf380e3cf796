"""Cross-party vote correlations and vote transfer estimates from district results."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyworks.analysis.results import filter_latest_election
from tallyworks.errors import ConvergenceError
from tallyworks.operators.frames import local_frame
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.numbering import number_rows
from tallyworks.operators.statistics import pearson
from tallyworks.warehouse.schema import MUNICIPAL, PRESIDENTIAL

# The fit stops once its squared error is provably within this relative tolerance of the minimum.
TRANSFER_TOLERANCE = 1e-6
# At the iteration limit, the fit fails unless it meets this looser tolerance.
ACCEPTABLE_TRANSFER_TOLERANCE = 1e-3
MAX_TRANSFER_ITERATIONS = 200_000


def cross_election_correlation(results: DataFrame) -> DataFrame:
    """Correlate the latest municipal and presidential vote shares for every pair of parties.

    ``results`` must contain a single round. Each pair uses only districts where both parties ran.
    """
    municipal, presidential = (
        filter_latest_election(results, election_type).selectExpr(
            "district_code",
            f"party_label AS {prefix}_party",
            f"vote_share AS {prefix}_share",
        )
        for prefix, election_type in (
            ("municipal", MUNICIPAL),
            ("presidential", PRESIDENTIAL),
        )
    )
    return (
        municipal.join(presidential, "district_code")
        .groupBy("municipal_party", "presidential_party")
        .agg(
            count("*").alias("n_districts"),
            pearson("municipal_share", "presidential_share").alias("correlation"),
        )
    )


def runoff_transfers(results: DataFrame) -> DataFrame:
    """Estimate the share of each party's first-round votes that transferred to each finalist.

    ``results`` must contain a single election. Second-round votes are regressed on first-round
    votes over the districts that held both rounds. Spark aggregates the districts into a
    party-by-party Gram matrix, which is all the constrained fit needs.
    """
    round_results = results.filter("election_round IN (1, 2)")
    two_round_districts = (
        round_results.groupBy("district_code")
        .agg(expr("min(election_round) < max(election_round) AS held_both"))
        .filter("held_both")
    )
    round_results = round_results.join(
        two_round_districts, "district_code", "left_semi"
    )
    party_key = ["election_round", "party_label"]
    totals = round_results.groupBy(party_key).agg(F.sum("votes").alias("total"))
    party_index = number_rows(totals, "place", party_key)
    party_rows = sorted(party_index.collect(), key=lambda row: row.place)
    sources, finalists = (
        [row for row in party_rows if row.election_round == n] for n in (1, 2)
    )

    transfers = []
    if party_rows:
        n_districts = two_round_districts.count()
        joint_gram = _compute_gram_matrix(
            join_lookup(round_results, party_index, party_key), len(party_rows)
        )
        transfers = [
            (source.party_label, finalist.party_label, n_districts, source.total, rate)
            for source, rates in zip(
                sources, fit_transfer_rates(joint_gram, len(sources)).tolist()
            )
            for finalist, rate in zip(finalists, rates)
        ]
    return local_frame(
        results.sparkSession,
        transfers,
        "from_party string, to_party string, n_districts bigint, from_votes bigint, rate double",
    )


def fit_transfer_rates(
    joint_gram: np.ndarray, n_sources: int, max_steps: int = MAX_TRANSFER_ITERATIONS
) -> np.ndarray:
    """Find the ``R`` that minimizes ``|XR - Y|^2`` subject to ``R >= 0`` and row sums of at most 1.

    ``joint_gram`` is ``[X Y]^T [X Y]``. Uses accelerated projected gradient descent with adaptive
    restarts (O'Donoghue and Candes, 2015). Raises :class:`ConvergenceError` if the fit is not
    within the acceptable tolerance after ``max_steps`` iterations.
    """
    gram = joint_gram[:n_sources, :n_sources]
    cross_products = joint_gram[:n_sources, n_sources:]
    target_sum_squares = np.trace(joint_gram[n_sources:, n_sources:])
    # Scale the step size per party (diagonal preconditioning), or small parties converge too slowly.
    squared_norms = np.maximum(np.diag(gram), 1.0)
    lipschitz = max(
        np.linalg.norm(gram / np.sqrt(np.outer(squared_norms, squared_norms)), 2), 1.0
    )
    step_size = 1 / (lipschitz * squared_norms[:, None])

    rates = lookahead = np.zeros_like(cross_products)
    momentum_steps = 0
    for _ in range(max_steps):
        next_rates = _project_rates(
            lookahead - step_size * (gram @ lookahead - cross_products)
        )
        should_restart = (
            np.sum((lookahead - next_rates) / step_size * (next_rates - rates)) > 0
        )
        momentum_steps = 0 if should_restart else momentum_steps + 1
        rates, lookahead = next_rates, next_rates + momentum_steps / (
            momentum_steps + 3
        ) * (next_rates - rates)

        gradient = gram @ rates - cross_products
        loss = target_sum_squares + np.sum(rates * (gradient - cross_products))
        duality_gap = 2 * (
            np.sum(gradient * rates) - np.minimum(gradient.min(axis=1), 0).sum()
        )
        if min(duality_gap, loss) <= max(
            TRANSFER_TOLERANCE * loss, 1e-15 * target_sum_squares
        ):
            return rates
    if duality_gap > ACCEPTABLE_TRANSFER_TOLERANCE * (loss - duality_gap):
        raise ConvergenceError(
            f"The transfer fit may be {duality_gap:g} above the least error"
        )
    return rates


def _project_rates(rates: np.ndarray) -> np.ndarray:
    """Project each row onto the set of non-negative vectors that sum to at most 1."""
    sorted_rates = -np.sort(-rates, axis=1)
    thresholds = (sorted_rates.cumsum(axis=1) - 1) / np.arange(1, rates.shape[1] + 1)
    return np.maximum(rates - np.maximum(thresholds.max(axis=1, keepdims=True), 0), 0)


def _compute_gram_matrix(votes: DataFrame, size: int) -> np.ndarray:
    """Sum pairwise products of ``votes`` over districts into a Gram matrix indexed by ``place``."""
    left, right = (
        votes.selectExpr(
            "district_code", f"place AS {side}", f"double(votes) AS votes_{side}"
        )
        for side in "ab"
    )
    upper_triangle = (
        left.join(right, "district_code")
        .filter("a <= b")
        .groupBy("a", "b")
        .agg(expr("sum(votes_a * votes_b)"))
    )
    row_indices, col_indices, sums = (
        column.to_numpy() for column in upper_triangle.toArrow().columns
    )
    matrix = np.zeros((size, size))
    matrix[row_indices, col_indices] = matrix[col_indices, row_indices] = sums
    return matrix
