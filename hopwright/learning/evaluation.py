"""Model evaluation on held-out rows, compared with a baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, when

from hopwright.plans.lineage import checkpoint_and_measure


@dataclass(frozen=True)
class Evaluation:
    """A model's predictions and its mean `metric` on the held-out set (None if that is empty)."""

    predictions: DataFrame
    metric: str
    n_held_out: int
    score: float | None
    baseline: float | None = None
    caveat: str | None = None

    def __str__(self) -> str:
        return (
            self._outcome()
            if self.caveat is None
            else f"{self._outcome()}; {self.caveat}"
        )

    def _outcome(self) -> str:
        if self.score is None:
            return f"Held-out {self.metric}: nothing to test on"
        baseline_text = (
            "" if self.baseline is None else f", baseline {self.baseline:.3f}"
        )
        return f"Held-out {self.metric}: {self.score:.3f}{baseline_text}, on {self.n_held_out} cases"


def evaluate(df: DataFrame, metric: str, score: Column, baseline: Column) -> Evaluation:
    """Average the per-row model and baseline scores over the rows flagged `held_out`."""
    held_out = col("held_out")
    predictions, metrics = checkpoint_and_measure(
        df,
        n_held_out=count_if(held_out),
        score=avg(when(held_out, score.cast("double"))),
        baseline=avg(when(held_out, baseline.cast("double"))),
    )
    return Evaluation(predictions, metric, **metrics)
