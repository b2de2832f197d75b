"""The output folder of a staged job, from which an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from signalmine.operators.dealing import small_task_conf
from signalmine.schemas import TableSpec
from signalmine.scratch import SHUFFLE_CLEANUP_CONF
from signalmine.session import with_defaults
from signalmine.sources.filesystem import exists, is_finished, record_or_verify_inputs
from signalmine.sources.stages import read_stage, write_stage


class RunFolder:
    """A run's output folder, with one subfolder per stage, named after its table spec.

    Finished stages are reused. Partial output is left in place, and retries write to ``NAME.2``,
    ``NAME.3`` and so on; :meth:`locate` resolves the path to use.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def locate(self, spec: TableSpec) -> str:
        """Return the path of the finished stage, or else the next unused path to write it to."""
        for attempt in count(1):
            folder = f"{self.path}/{spec.name}" + (f".{attempt}" if attempt > 1 else "")
            if is_finished(self.spark, folder) or not exists(self.spark, folder):
                return folder

    def is_finished(self, spec: TableSpec) -> bool:
        """Return whether any attempt finished writing the stage."""
        return is_finished(self.spark, self.locate(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the output of a finished stage."""
        if not self.is_finished(spec):
            raise FileNotFoundError(
                f"{self.path} holds no finished stage {spec.name!r}"
            )
        return read_stage(self.spark, self.locate(spec), spec)

    def stage(
        self, spec: TableSpec, build: Callable[..., DataFrame], *inputs: object
    ) -> DataFrame:
        """Return the stage's output, first writing ``build(*inputs)`` if it is not yet finished.

        If the stage was built from different files or settings, raise rather than return stale data.
        """
        folder = self.locate(spec)
        tables = (value for value in inputs if isinstance(value, DataFrame))
        with with_defaults(self.spark, small_task_conf(self.spark, *tables)):
            df = None if is_finished(self.spark, folder) else build(*inputs)
            # Record the inputs before writing, so that every finished stage has an input record.
            record_or_verify_inputs(self.spark, folder, *inputs)
            if df is not None:
                with with_defaults(self.spark, SHUFFLE_CLEANUP_CONF):
                    write_stage(df, folder, spec, claimed=True)
        return read_stage(self.spark, folder, spec)
