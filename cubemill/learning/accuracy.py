"""Evaluate model estimates against held-out observations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx


@dataclass(frozen=True)
class HeldOutError:
    """Median absolute errors over the evaluated ``cells``; None if no cells were evaluated."""

    cells: int
    model: float | None
    baseline: float | None


def compute_held_out_error(
    df: DataFrame, estimate_col: str, baseline_col: str
) -> HeldOutError:
    """Compute each column's median absolute error against ``actual_value``.

    The medians are approximated with a fixed-size quantile sketch.
    """
    median_errors = (
        percentile_approx(F.abs(col(name) - col("actual_value")).cast("double"), 0.5)
        for name in (estimate_col, baseline_col)
    )
    eval_df = df.dropna(subset=["actual_value", baseline_col])
    return HeldOutError(*eval_df.agg(count("*"), *median_errors).first())
