"""SQL expressions for the population stability index (PSI) and the Kolmogorov-Smirnov test."""

PSI_BINS = 10

# A PSI gets the status of the highest threshold it exceeds, or 'stable' if it exceeds none.
PSI_BANDS = ((0.25, "high_drift"), (0.1, "moderate_drift"), (0.05, "low_drift"))

# Enough iterations to narrow any range to two adjacent doubles at a bin edge.
_BISECTION_STEPS = 128


def bin_number(value: str, num_bins: int = PSI_BINS) -> str:
    """Return SQL for the value's equal-width bin index between columns ``lo`` and ``hi``; null if they are equal."""
    bin_index = f"floor(({value} - lo) / (hi - lo) * {num_bins})"
    return f"CASE WHEN lo < hi AND {value} IS NOT NULL THEN int(least({bin_index}, {num_bins - 1})) END"


def bin_lower_bound(bin_no: str) -> str:
    """Return SQL for the smallest double that ``bin_number`` assigns to the given bin or a higher one.

    ``lo + bin_no * width`` is subject to rounding error, which would put values on an edge in the wrong bin.
    Bisecting on the binning formula itself gives a consistent result for every value.
    """
    midpoint = "(span[0] + (span[1] - span[0]) / 2)"
    return f"""aggregate(sequence(1, {_BISECTION_STEPS}), array(lo, hi),
        (span, step) -> IF({bin_number(midpoint)} >= {bin_no}, array(span[0], {midpoint}), array({midpoint}, span[1])),
        span -> span[1])"""


def bin_counts(weight: str = "1", num_bins: int = PSI_BINS) -> str:
    """Return a SQL aggregate that builds an array of weighted row counts indexed by the ``bin_no`` column."""
    return f"array({', '.join(f'sum(IF(bin_no = {bin_no}, {weight}, 0))' for bin_no in range(num_bins))})"


def smoothed_bin_proportion(count: str, total: str, num_bins: int = PSI_BINS) -> str:
    """Return SQL for a bin's proportion with add-one smoothing, which avoids log(0) for empty bins."""
    return f"(({count} + 1) / ({total} + {num_bins}))"


def psi_contribution(reference_proportion: str, current_proportion: str) -> str:
    """Return SQL for a single bin's contribution to the PSI."""
    return f"({current_proportion} - {reference_proportion}) * ln({current_proportion} / {reference_proportion})"


def psi_status(psi: str) -> str:
    """Return SQL that maps a PSI value to its drift status."""
    when_clauses = " ".join(
        f"WHEN {psi} > {threshold}D THEN '{status}'" for threshold, status in PSI_BANDS
    )
    return f"CASE {when_clauses} ELSE 'stable' END"


def ks_p_value(statistic: str, n: str, m: str) -> str:
    """Return SQL for the asymptotic two-sided p-value for sample sizes n and m, using the Kolmogorov series.

    Below z = 0.2 the series converges slowly and the p-value is 1 to eleven digits.
    """
    z = f"({statistic} * sqrt(try_divide(double({n}) * {m}, {n} + {m})))"
    series = f"""aggregate(sequence(1, 100), 0D,
        (total, k) -> total + IF(k % 2 = 1, 2, -2) * exp(-2 * k * k * {z} * {z}),
        total -> IF(total < 1e-300, 0D, least(total, 1D)))"""
    return f"CASE WHEN {z} < 0.2D THEN 1D WHEN {z} IS NOT NULL THEN {series} END"
