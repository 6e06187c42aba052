"""Registry of versioned sentiment models, backed by two tables.

``model_versions`` has one row per version, with its artifact and optional ``SETTINGS`` columns. For a
transformer, the artifact is the path to its files; for any other model, it is a key into the word weights
in ``model_weights``. A job resolves its model once, so the whole run uses the same version.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow.compute as pc
from pyspark.sql import DataFrame

from calltide.config import CHUNK_WIDTH
from calltide.models.classifier import Classifier
from calltide.models.lexicon import Lexicon, Tokenizer
from calltide.models.transformer import Transformer
from calltide.session import collect_bounded

log = logging.getLogger(__name__)

BASE_ARTIFACT = "base"
# Stages eligible for serving. "None" is a literal stage name, not a null.
ACTIVE_STAGES = ("Production", "Staging", "None")

LEXICON, TRANSFORMER = "lexicon", "transformer"
SETTINGS = ("kind", "chunk_width", "max_tokens")

MAX_VERSIONS = 100_000
MAX_WEIGHTS = 5_000_000


class ModelNotFoundError(LookupError):
    """Raised when neither the requested model nor the base model has weights."""


@dataclass(frozen=True)
class LoadedModel:
    """A classifier and its registry metadata. ``version`` is None when falling back to the base model."""

    version: int | None
    artifact: str
    classifier: Classifier
    chunk_width: int = CHUNK_WIDTH


class Registry:
    """Resolves and loads model versions."""

    def __init__(self, versions: DataFrame, weights: DataFrame) -> None:
        self._versions = versions
        self._weights = weights

    @cached_property
    def _entries(self) -> dict[int, dict]:
        columns = [
            "model_version",
            "stage",
            "artifact",
            *(name for name in SETTINGS if name in self._versions.columns),
        ]
        rows = collect_bounded(
            self._versions.select(*columns), MAX_VERSIONS, "versions"
        )
        return {entry["model_version"]: entry for entry in rows.to_pylist()}

    def versions(self) -> list[int]:
        """Return all version numbers, including archived ones, in ascending order."""
        return sorted(self._entries)

    def next_version(self) -> int:
        """Return the version number to assign to the next registered model."""
        return max(self._entries, default=0) + 1

    def active_version(self, steps_back: int = 0) -> int | None:
        """Return the latest version in an active stage, or the active version ``steps_back`` before it."""
        active = [
            version
            for version in self.versions()
            if self._entries[version]["stage"] in ACTIVE_STAGES
        ]
        return active[-1 - steps_back] if steps_back < len(active) else None

    def current(self) -> LoadedModel:
        """Load the model that is currently serving."""
        return self.load(self.active_version())

    def previous(self) -> LoadedModel:
        """Load the previous active model, which is the rollback target."""
        return self.load(self.active_version(steps_back=1))

    def base(self) -> LoadedModel:
        """Load the pretrained base model, which does not need to be registered."""
        return self.load(None)

    def load(self, version: int | None) -> LoadedModel:
        """Load a version regardless of its stage, falling back to the base model if it cannot be loaded."""
        return self.load_all([version])[0]

    def load_all(self, versions: Sequence[int | None]) -> list[LoadedModel]:
        """Load several versions with their registered settings. Lexicons share one weights read and one tokenizer."""
        entries = [self._entries.get(version, {}) for version in versions]
        artifact_filter = self._weights["artifact"].isin(
            BASE_ARTIFACT, *(entry.get("artifact") for entry in entries)
        )
        weights = collect_bounded(
            self._weights.filter(artifact_filter), MAX_WEIGHTS, "model weights"
        )
        tokenizer = Tokenizer()

        def load_lexicon(artifact: str | None) -> Lexicon | None:
            weight_rows = weights.filter(pc.field("artifact") == artifact)
            if not len(weight_rows):
                return None
            return Lexicon(
                weight_rows["token"].combine_chunks(),
                weight_rows["weight"].to_numpy(),
                tokenizer=tokenizer,
            )

        def load_model(version: int | None, entry: dict) -> LoadedModel:
            loader = (
                self._transformer if entry.get("kind") == TRANSFORMER else load_lexicon
            )
            if classifier := loader(entry.get("artifact")):
                classifier = replace(
                    classifier,
                    max_tokens=entry.get("max_tokens") or classifier.max_tokens,
                )
                return LoadedModel(
                    version,
                    entry["artifact"],
                    classifier,
                    entry.get("chunk_width") or CHUNK_WIDTH,
                )
            if not (base_lexicon := load_lexicon(BASE_ARTIFACT)):
                raise ModelNotFoundError(
                    f"No weights for model version {version}, and no base model"
                )
            if version is not None:
                log.warning(
                    "Model version %s cannot be loaded; using the base model", version
                )
            return LoadedModel(None, BASE_ARTIFACT, base_lexicon)

        return [load_model(version, entry) for version, entry in zip(versions, entries)]

    def _transformer(self, artifact: str) -> Transformer | None:
        """Load the stored transformer, or return None if it cannot be read or run.

        Catches ``Exception`` because ONNX Runtime's errors have no narrower common base class.
        """
        try:
            transformer = Transformer.from_files(
                self._versions.sparkSession.read.parquet(artifact)
            )
            transformer.load()
        except (MemoryError, ImportError):
            raise
        except Exception as error:
            log.warning("The transformer in %s is unusable: %s", artifact, error)
            return None
        return transformer
