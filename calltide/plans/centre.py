"""Shared context for plans: call centre tables, active models and common pipeline steps."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from calltide.config import SCORED_TABLE
from calltide.models.registry import Registry
from calltide.operators.detector import Detector, flag_by_contamination
from calltide.operators.forest import IsolationForest
from calltide.operators.scoring import Scorer
from calltide.session import materialize_with_count
from calltide.sources.catalog import write_table
from calltide.sources.dataset import Dataset


class CallCentreContext(Dataset):
    """Call centre dataset whose models are loaded lazily and cached for the rest of the run."""

    @cached_property
    def registry(self) -> Registry:
        """The sentiment model registry."""
        return Registry(self["model_versions"], self["model_weights"])

    @cached_property
    def scorer(self) -> Scorer:
        """The scorer for the current sentiment model and its chunk width."""
        return Scorer.of(self.registry.current())

    @cached_property
    def forest(self) -> IsolationForest:
        """The stored Isolation Forest."""
        return IsolationForest.from_frame(self["detector_nodes"])

    @cached_property
    def detector(self) -> Detector:
        """The anomaly detector built from the stored forest, with its threshold calibrated on the calls table."""
        return Detector.calibrate(self.forest, self.scored())

    def scored(self) -> DataFrame:
        """Return the calls with sentiment scores and polarities, evaluated lazily."""
        return self.scorer.with_sentiment(self["calls"])

    def scored_once(self, *columns: str) -> tuple[DataFrame, int]:
        """Materialize the given columns of the scored calls for reuse and return them with the row count."""
        return materialize_with_count(self.scored().select(*columns))

    def flagged(self, *columns: str) -> DataFrame:
        """Return the given columns of the scored calls with anomaly flags from the stored forest."""
        return flag_by_contamination(
            self.forest.with_isolation(self.scored()).select(
                *columns, "isolation_score"
            )
        )

    def write_scored(self) -> None:
        """Write the scored table that the detection jobs use as input."""
        write_table(self.scorer.with_scores(self["calls"]), SCORED_TABLE, self.schema)
