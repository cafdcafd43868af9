"""Registry of built-in jobs, keyed by name. Each job module lists its jobs in ``__all__``."""

from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cohortmill.plans.analysis import (
    causal,
    databases,
    description,
    files,
    imports,
    inference,
    prediction,
    preparation,
    regression,
    survival,
)
from cohortmill.plans.studies import (
    als,
    als_analysis,
    areas,
    batch,
    biomarkers,
    blood_cultures,
    deliveries,
    diabetes,
    outcome_models,
)
from cohortmill.plans.warehouse import (
    cohorts,
    extracts,
    feasibility,
    measurements,
    quality,
)
from cohortmill.streaming import monitors

Job = Callable[..., DataFrame]


def _collect_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


# Jobs whose source is a data release.
BATCH_JOBS = {
    **_collect_jobs(
        als,
        als_analysis,
        blood_cultures,
        biomarkers,
        deliveries,
        diabetes,
        areas,
        batch,
        outcome_models,
    ),
    **_collect_jobs(feasibility, cohorts, quality, measurements, extracts),
    **_collect_jobs(
        files,
        preparation,
        description,
        inference,
        regression,
        prediction,
        survival,
        causal,
    ),
}

# Jobs whose source is the landing directory for a single table.
STREAMING_JOBS = _collect_jobs(monitors)

# Jobs whose source is a JDBC URL.
DATABASE_JOBS = _collect_jobs(databases)

# Jobs whose source is a text file or a directory of text files.
TEXT_JOBS = _collect_jobs(imports)

JOBS = BATCH_JOBS | STREAMING_JOBS | DATABASE_JOBS | TEXT_JOBS
