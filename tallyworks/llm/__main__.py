"""Run a corpus job from the command line: ``python -m tallyworks.llm JOB DATA_DIR``."""

import sys

from tallyworks.__main__ import main
from tallyworks.llm import jobs

JOBS = (
    jobs.license_scan,
    jobs.language_id,
    jobs.benchmark_contamination,
    jobs.repeated_passages,
    jobs.quality_filter,
    jobs.toxicity_grades,
    jobs.near_duplicates,
    jobs.packing_plan,
    jobs.quality_scores,
    jobs.repeated_windows,
)

if __name__ == "__main__":
    offered = {job.__name__: job for job in JOBS}
    sys.exit(
        main(
            offered=offered,
            purpose="Prepare a text corpus for language-model training.",
        )
    )
