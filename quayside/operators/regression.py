"""Least-squares linear regression for a small number of segments, fitted in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from quayside.functions.sql import exprs


@dataclass(frozen=True)
class SegmentedLinearModel:
    """Per-segment intercepts and feature coefficients, with a pooled fallback for other segments."""

    segment: str
    features: Sequence[str]
    pooled: Sequence[float]
    by_segment: dict[int, Sequence[float]]

    def prediction(self) -> str:
        """Return the model's prediction as a SQL expression."""

        def linear_sql(coefficients: Sequence[float]) -> str:
            terms = zip(coefficients, ["1", *self.features], strict=True)
            return " + ".join(
                f"{coefficient!r}D * {feature}" for coefficient, feature in terms
            )

        if not self.by_segment:
            return linear_sql(self.pooled)
        cases = " ".join(
            f"WHEN {key} THEN {linear_sql(coefs)}"
            for key, coefs in self.by_segment.items()
        )
        return f"CASE {self.segment} {cases} ELSE {linear_sql(self.pooled)} END"


def fit_segmented_regression(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    segment: str,
    segments: Sequence[int],
    prior_weight: int = 20,
) -> SegmentedLinearModel:
    """Regress `label` on `features` for each of `segments`. Labels and features must be non-null.

    Each fit includes `prior_weight` pseudo-observations averaged over the whole table, which
    shrinks small segments toward the pooled model. With empty input, the model predicts 0.
    """
    terms = ["1D", *(f"double({feature})" for feature in features)]
    moment_exprs = [
        f"sum({a} * {b})" for a in terms for b in [*terms, f"double({label})"]
    ]
    segment_key = f"IF({segment} IN ({', '.join(map(str, segments))}), {segment}, NULL)"
    moments = {
        key: np.reshape(sums, (len(terms), -1))
        for key, *sums in rows.groupBy(*exprs(segment_key))
        .agg(*exprs(*moment_exprs))
        .collect()
    }
    if not moments:
        return SegmentedLinearModel(segment, features, [0.0] * len(terms), {})

    def solve(normal_equations: np.ndarray) -> list[float]:
        return np.linalg.lstsq(
            normal_equations[:, :-1], normal_equations[:, -1], rcond=None
        )[0].tolist()

    pooled_moments = sum(moments.values())
    mean_moments = pooled_moments / pooled_moments[0, 0]
    by_segment = {
        key: solve(moments[key] + prior_weight * mean_moments)
        for key in segments
        if key in moments
    }
    return SegmentedLinearModel(segment, features, solve(pooled_moments), by_segment)
