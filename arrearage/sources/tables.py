"""The eight collection sources, read with their declared schemas."""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from arrearage.schemas import SOURCE_NAMES, SOURCES, columns_of


# Sources of up to this many rows are not counted case by case.
SMALL_SOURCE = 1_000_000


class SourceSchemaError(ValueError):
    """A source lacks a declared column."""


def source_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _checked_cast(c: str, typ: str, name: str):
    """``c`` cast to ``typ``; a non-null value that does not convert fails the job.

    Written with ``try_cast`` and ``raise_error`` so that the failure does not depend
    on the session's ANSI setting.
    """
    value = F.col(c).try_cast(typ)
    bad = F.col(c).isNotNull() & value.isNull()
    message = F.concat(F.lit(f"{name}.{c}: cannot read "), F.col(c).cast("string"), F.lit(f" as {typ}"))
    return F.when(bad, F.raise_error(message)).otherwise(value).alias(c)


def declare(df: DataFrame, name: str) -> DataFrame:
    """Project a raw frame onto the source's declared schema.

    Fails at once on a missing column or on a stored type that cannot be converted to
    the declared one at all; a value that cannot take the declared type fails the job
    when it is read instead of turning into null.  Extra columns are dropped, which
    lets the scan prune them.
    """
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wanted = columns_of(SOURCES[name])
    missing = [c for c, _ in wanted if c not in present]
    if missing:
        raise SourceSchemaError(f"{name}: missing column(s) {', '.join(missing)}")
    try:
        return df.select(*[F.col(c) if present[c] == t else _checked_cast(c, t, name) for c, t in wanted])
    except AnalysisException as err:
        raise SourceSchemaError(f"{name}: a stored type cannot become its declared type ({err})") from err


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source from ``{root}/{name}.parquet``, conformed to its declared schema."""
    return declare(spark.read.parquet(source_path(root, name)), name)


class Sources:
    """The eight input relations of a run.

    A source is opened on first use, so a query that needs two sources resolves only
    those two files.  Every frame is lazy.
    """

    def __init__(self, spark: SparkSession | None = None, root: str | None = None,
                 **frames: DataFrame) -> None:
        unknown = set(frames) - set(SOURCE_NAMES)
        if unknown:
            raise ValueError(f"unknown source(s): {', '.join(sorted(unknown))}")
        self._spark, self._root, self._frames = spark, root, dict(frames)
        self._largest: dict[str, int] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            if self._spark is None:
                raise AttributeError(f"source {name} was not given")
            self._frames[name] = read_source(self._spark, self._root, name)
        return self._frames[name]

    def largest_case(self, name: str) -> int:
        """A number of rows that no case of a source exceeds.

        That is the whole source while it is small, which its files' footers tell, and
        otherwise the largest case, counted once on the case ids.
        """
        if name not in self._largest:
            source = getattr(self, name)
            rows = source.count()
            if rows > SMALL_SOURCE:
                sizes = source.groupBy("case_id").agg(F.count(F.lit(1)).alias("n"))
                rows = sizes.agg(F.max("n")).first()[0]
            self._largest[name] = rows
        return self._largest[name]

    def items(self):
        return [(n, getattr(self, n)) for n in SOURCE_NAMES]


def read_sources(spark: SparkSession, root: str) -> Sources:
    """The sources under ``root``, each opened when a query first needs it."""
    return Sources(spark, root)


def load_counts(sources: Sources) -> DataFrame:
    """``(table_name, row_count)`` for every source, in one job.

    A row counts once all its declared columns could be read: the hash needs them all, so
    a value that can't take its declared type fails the job.

    Each count is a partial aggregate per scan task, so no rows move between
    executors; the eight one-row results are unioned.
    """
    rows = F.when(F.min(F.xxhash64("*")).isNull(), 0).otherwise(F.count(F.lit(1))).cast("bigint")
    parts = [df.agg(rows.alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
