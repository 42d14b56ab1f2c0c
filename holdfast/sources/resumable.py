"""Checkpointing for multi-stage jobs, so interrupted runs can resume."""

import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from holdfast.sources.workspace import Workspace

log = logging.getLogger(__name__)


class ResumableRun:
    """Tracks a job's completed stages and the output versions they wrote.

    An unfinished run with the same settings resumes from the first stage that is incomplete or whose outputs
    another job has since replaced. If the previous run finished or the settings differ, all stages are recomputed.
    Stages replace their outputs, so rerunning one never duplicates rows.
    """

    def __init__(self, workspace: Workspace, job: str, **settings: Any):
        self._workspace = workspace
        self._record = f"progress/{job}"
        self._settings = json.loads(json.dumps(settings, default=str))
        previous_run = (
            workspace.load(self._record) if workspace.has(self._record) else None
        )
        can_resume = (
            previous_run
            and not previous_run["finished"]
            and previous_run["settings"] == self._settings
        )
        self._done: dict[str, dict] = {}
        for name, stage in previous_run["done"].items() if can_resume else ():
            if not all(map(self._is_current, stage["versions"].items())):
                break
            self._done[name] = stage

    def step(
        self, name: str, outputs: Sequence[str], action: Callable[[], object]
    ) -> None:
        """Run `action` unless the stage is already complete. `outputs` names the outputs that later stages read."""
        if name in self._done:
            log.info("Stage %s is already done", name)
        else:
            action()
            self._mark_done(
                name, {output: self._workspace.current(output) for output in outputs}
            )

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and write the table `name` if needed, then read it back. Rows are counted during the write."""
        if name in self._done:
            log.info("Stage %s is already done", name)
        else:
            write_metrics = Observation()
            version = self._workspace.write(
                name, build().observe(write_metrics, F.count("*").alias("n_rows"))
            )
            self._mark_done(name, {name: version}, **write_metrics.get)
        return self._workspace.read_version(self._done[name]["versions"][name])

    def n_rows(self, table: str) -> int:
        return self._done[table]["n_rows"]

    def finish(self) -> None:
        self._save(finished=True)

    def _is_current(self, output_version: tuple[str, str]) -> bool:
        output, version = output_version
        return (
            self._workspace.has(output) and self._workspace.current(output) == version
        )

    def _mark_done(self, name: str, versions: dict[str, str], **stats: int) -> None:
        self._done[name] = {"versions": versions, **stats}
        self._save(finished=False)

    def _save(self, finished: bool) -> None:
        self._workspace.save(
            self._record,
            {"settings": self._settings, "done": self._done, "finished": finished},
        )
