"""Checkpoint the output of each pipeline stage so that an interrupted run can resume."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.llm.frames import shuffle_cleanup
from funnelhouse.sources.storage import Folder

log = logging.getLogger(__name__)

_INPUT_MANIFEST_FILE = "input.txt"


class StageTables:
    """A checkpoint folder with one Parquet table per stage attempt, at ``STAGE/attempt-N``.

    Nothing is overwritten or deleted, and a stage is complete once Spark has committed its latest attempt. The
    folder is tied to one input path and rejects any other; input modified in place also needs a new folder.
    Concurrent runs are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, input_folder: str):
        self._spark = spark
        self._root = root.rstrip("/")
        self._folder = Folder(spark, root)
        self._resuming = True
        input_path = Folder(spark, input_folder).full_path()
        saved_path = self._folder.read_text(_INPUT_MANIFEST_FILE)
        if not saved_path:
            self._folder.write_text(_INPUT_MANIFEST_FILE, input_path)
        elif saved_path != input_path:
            raise ValueError(
                f"{root} holds the stages of {saved_path}; choose another folder for {input_path}"
            )

    def table(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Load the stage's checkpoint if it is complete, otherwise compute and write a new one.

        Call in pipeline order: once a stage is computed, all later stages are recomputed.
        """
        attempts = [name.removeprefix("attempt-") for name in self._folder.names(stage)]
        attempt = max(
            (int(number) for number in attempts if number.isdigit()), default=0
        )
        self._resuming = self._resuming and self._folder.exists(
            f"{stage}/attempt-{attempt}/_SUCCESS"
        )
        path = (
            f"{self._root}/{stage}/attempt-{attempt if self._resuming else attempt + 1}"
        )
        if not self._resuming:
            output_df = compute()
            with shuffle_cleanup(self._spark):
                output_df.write.parquet(path)
        checkpoint_df = self._spark.read.parquet(path)
        log.info("%s: %d rows in %s", stage, checkpoint_df.count(), path)
        return checkpoint_df
