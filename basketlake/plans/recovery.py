"""A drill for table rewrites: stop them at every change to stored files and see what is left."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.sources.tables import file_system, read_table, stored_files

REPORT = ("table_name string, stops int, rows_before long, rows_after long, broken_reads long, "
          "wrong_reruns long")
#: Rewrites the table at a path and calls the function that it is given before each change.
Rewrite = Callable[[str, Callable[[str], None]], object]


class Stopped(Exception):
    """Ends a rewrite as a crash would: nothing in the rewrite catches it."""


def contents(table: DataFrame) -> tuple[int, int | None]:
    """The number of rows and a checksum that does not depend on their order."""
    digest = F.xxhash64(F.struct(*[F.col(f"`{c}`") for c in table.columns])).cast("decimal(38,0)")
    count, total = table.agg(F.count("*"), F.sum(digest)).first()
    return count, total and int(total)


def _stop_at(change: int) -> Callable[[str], None]:
    """Lets ``change`` changes happen and stops before the next one."""
    left = iter(range(change))

    def before_change(name: str) -> None:
        if next(left, None) is None:
            raise Stopped(name)

    return before_change


def _copies(table: DataFrame, folder: str) -> Callable[[str], str]:
    """A function that puts an untouched copy of ``table`` in a new folder below ``folder``.

    The copy used before is moved there if a rewrite has left all its files as they were, under
    whatever name. Otherwise, the table is written again.
    """
    spark = table.sparkSession
    fs, at = file_system(spark, folder)
    files = None

    def copy(name: str) -> str:
        nonlocal files
        path = f"{folder}/{name}"
        for left in fs.listStatus(at(folder)) if files else ():
            used = f"{folder}/{left.getPath().getName()}"
            if stored_files(spark, used) == files and fs.rename(at(used), at(path)):
                return path
        table.write.parquet(path, compression="zstd")
        files = stored_files(spark, path)
        return path

    return copy


def interrupt_everywhere(table: DataFrame, folder: str, rewrite: Rewrite) -> tuple[int, ...]:
    """Run ``rewrite`` on untouched copies of the stored ``table`` below ``folder``, each time stopped
    one change later.

    Returns the number of stops, the rows before and after an undisturbed rewrite, the stops after
    which the table read neither as before nor as after it, and those after which a second run did not
    end in the undisturbed result. The last stop comes after all changes.
    """
    spark = table.sparkSession
    before, copy = contents(table), _copies(table, folder)
    changes: list[str] = []
    path = copy("undisturbed")
    rewrite(path, changes.append)
    after = contents(read_table(spark, path))
    broken = wrong = 0
    for stop in range(len(changes) + 1):
        path = copy(f"stopped-{stop}")
        try:
            rewrite(path, _stop_at(stop))
        except Stopped:
            pass
        broken += contents(read_table(spark, path)) not in (before, after)
        rewrite(path, lambda change: None)
        wrong += contents(read_table(spark, path)) != after
    return stop + 1, before[0], after[0], broken, wrong
