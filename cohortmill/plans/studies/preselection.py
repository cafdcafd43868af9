"""Subsets of large tables, prefiltered once per batch and shared by all its studies.

Prefiltering is only an optimisation: each study must still filter by its own codes, which must be a subset of those
retained by ``batch.SHARED_SCANS``.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class BatchSource:
    """Source passed to each study in a batch: the release folder and prefiltered DataFrames keyed by table name."""

    folder: str
    picked: Mapping[str, DataFrame]

    def __str__(self) -> str:
        return self.folder


def prefilter_diagnoses(diagnoses: DataFrame, source: str | BatchSource) -> DataFrame:
    """Return the batch's prefiltered diagnoses if available, otherwise ``diagnoses`` unchanged."""
    return _get_preselected_tables(source).get("diagnosis", diagnoses)


def prefilter_labs(labs: DataFrame, source: str | BatchSource) -> DataFrame:
    """Return the batch's prefiltered lab results if available, otherwise ``labs`` unchanged."""
    return _get_preselected_tables(source).get("lab_result", labs)


def _get_preselected_tables(source: str | BatchSource) -> Mapping[str, DataFrame]:
    return source.picked if isinstance(source, BatchSource) else {}
