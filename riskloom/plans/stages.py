"""Runner for pipelines whose stages persist their output, so an interrupted run can resume."""

import logging
from collections.abc import Callable, Mapping
from itertools import takewhile

from pyspark.sql import SparkSession

from riskloom.errors import MissingInputError
from riskloom.sources import storage

log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    base_dir: str,
    stages: Mapping[str, Callable[[], object]],
    only_stage: str | None,
    resume: bool,
) -> list[str]:
    """Run all stages in order, or just ``only_stage``. With ``resume``, skip completed stages.

    Starting a stage marks it and all downstream stages as incomplete, so layers from different runs
    are never mixed. Returns the names of the completed stages.
    """
    stage_names = list(stages)
    checkpoint_path = f"{base_dir}/finished_stages.txt"
    if only_stage is not None and only_stage not in stages:
        raise ValueError(
            f"there is no stage {only_stage!r}; the stages are {stage_names}"
        )
    checkpointed = (storage.read_text(spark, checkpoint_path) or "").split()
    completed = list(takewhile(checkpointed.__contains__, stage_names))

    for name in [only_stage] if only_stage else stage_names:
        if resume and name in completed:
            log.info("stage %s is already finished", name)
            continue
        upstream = stage_names[: stage_names.index(name)]
        if len(completed) < len(upstream):
            raise MissingInputError(
                f"the stage {name!r} needs the stage {stage_names[len(completed)]!r} to finish first"
            )
        log.info("running stage %s", name)
        storage.write_note(spark, checkpoint_path, "\n".join(upstream))
        stages[name]()
        completed = [*upstream, name]
        storage.write_note(spark, checkpoint_path, "\n".join(completed))
    return completed
