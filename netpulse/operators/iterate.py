"""The loop helper shared by the iterative graph operators.

A round is a DataFrame plan built from the previous round's result.  Between
rounds the result is materialised with a reliable ``checkpoint()`` into the
session's checkpoint folder (``spark.checkpoint.dir``), which cuts the lineage
so that plans stay small and a lost executor costs one round, not the whole
history.  Only convergence scalars (counts, minima) reach the driver."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from netpulse.session import checkpoint_root, scratch_path


class RoundLimitReached(RuntimeError):
    """An iterative operator hit its round limit before converging."""


@dataclass
class Rounds:
    """Counts rounds, cuts lineage and enforces a round limit.

    ``every`` > 1 keeps intermediate rounds cached and checkpoints only every
    ``every``-th round; lineage then spans at most ``every`` rounds."""

    spark: SparkSession
    name: str
    max_rounds: int = 10_000
    every: int = 1
    done: int = 0
    _cached: list[DataFrame] = field(default_factory=list)

    def __post_init__(self) -> None:
        checkpoint_root(self.spark)

    def tick(self) -> int:
        if self.done >= self.max_rounds:
            raise RoundLimitReached(f"{self.name}: no convergence after {self.max_rounds} rounds")
        self.done += 1
        return self.done

    def cut(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` and return a DataFrame that no longer depends on its lineage.

        The round is computed once into the cache, written from there to the
        checkpoint folder, and the checkpointed copy is kept cached for the next
        round; the previous round's copies are released."""
        staged = df.persist()
        if self.every <= 1 or self.done % self.every == 0:
            out = staged.checkpoint(eager=True).persist()
            staged.unpersist()
        else:
            staged.count()
            out = staged
        for old in self._cached:
            old.unpersist()
        self._cached = [out]
        return out

    def keep(self, df: DataFrame) -> DataFrame:
        """Like :meth:`cut`, for a side result that later rounds do not replace."""
        staged = df.persist()
        out = staged.checkpoint(eager=True)
        staged.unpersist()
        return out

    def hold(self, df: DataFrame) -> DataFrame:
        """Keep a small side result in memory until the next :meth:`cut` has used it."""
        self._cached.append(df.persist())
        return df

    def release(self) -> None:
        for old in self._cached:
            old.unpersist()
        self._cached.clear()


class Stored:
    """Writes small results between steps to a scratch folder of its own and reads them back.

    Unlike a checkpoint, a written table has a known size, so Spark itself decides which
    joins may broadcast it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.tables = spark, scratch_path(spark, name), 0

    def __call__(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
