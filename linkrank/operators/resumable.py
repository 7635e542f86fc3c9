"""Run both PageRank variants with checkpoints, so an interrupted run can resume from saved progress."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from linkrank.operators.pagerank import (
    DAMPING,
    ITERATIONS,
    get_variant_dampings,
    line_loop,
)
from linkrank.sources.versions import VersionedFolder

SAVE_INTERVAL = 5


class CheckpointMismatchError(ValueError):
    """Raised when existing checkpoints cannot be matched to the current input and parameters."""


class ResumableRun:
    """Computes the ideal variant and then the taxation variant, writing checkpoints under ``folder``.

    ``<folder>/<variant>`` is a folder versioned by iteration number; the version for the final iteration
    is the variant's rank table. ``<folder>/signature`` identifies the input and parameters.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        iterations: int = ITERATIONS,
        damping: float = DAMPING,
    ):
        if iterations < 1:
            raise ValueError("A resumable run needs at least one iteration.")
        self.iterations = iterations
        self.damping = damping
        self._signature = VersionedFolder(spark, f"{folder}/signature")
        self._saves = {
            variant: VersionedFolder(spark, f"{folder}/{variant}")
            for variant in get_variant_dampings()
        }

    def work(self, lines: DataFrame, budget: float = math.inf) -> dict[str, int]:
        """Resume from the latest checkpoint for at most ``budget`` iterations; return the number run per variant."""
        self._check_signature(lines)
        computed = dict.fromkeys(self._saves, 0)
        if self.is_finished():
            return computed
        with line_loop(lines, get_variant_dampings(self.damping)) as combined_loop:
            for variant, checkpoints in self._saves.items():
                loop, iteration = combined_loop.only(variant), max(
                    checkpoints.latest(), 0
                )
                while (
                    steps := min(
                        SAVE_INTERVAL,
                        self.iterations - iteration,
                        budget - sum(computed.values()),
                    )
                ) > 0:
                    ranks = loop.plan(
                        (
                            checkpoints.read().toDF("page_id", variant)
                            if iteration
                            else loop.start()
                        ),
                        steps,
                    )
                    iteration += steps
                    checkpoints.write(
                        ranks.select(
                            "page_id", col(variant).alias("page_rank")
                        ).dropna(),
                        iteration,
                    )
                    computed[variant] += steps
        return computed

    def is_finished(self) -> bool:
        """Return whether both final rank tables have been written."""
        return all(
            checkpoints.latest() == self.iterations
            for checkpoints in self._saves.values()
        )

    def ranks(self) -> DataFrame:
        """Return ``variant``, ``page_id`` and ``page_rank`` for the finished run."""
        if not self.is_finished():
            raise RuntimeError("The run is not finished; call work() again.")
        tables = [
            checkpoints.read().select(lit(name).alias("variant"), "*")
            for name, checkpoints in self._saves.items()
        ]
        return reduce(DataFrame.union, tables)

    def _check_signature(self, lines: DataFrame) -> None:
        # Summing line hashes is order-independent and, unlike XOR, does not cancel out duplicate lines.
        signature = lines.agg(
            count("*").alias("line_count"),
            F.sum(xxhash64("src", "dsts").cast("decimal(38, 0)")).alias("checksum"),
            lit(self.iterations).alias("iterations"),
            lit(self.damping).alias("damping"),
        )
        if self._signature.latest() < 0:
            if any(checkpoints.latest() >= 0 for checkpoints in self._saves.values()):
                raise CheckpointMismatchError(
                    "The saved progress does not say what it was made from."
                )
            self._signature.write(signature)
        elif (saved := self._signature.read().first()) != (
            current := signature.first()
        ):
            raise CheckpointMismatchError(
                f"Progress was saved for {saved.asDict()}, not for {current.asDict()}."
            )
