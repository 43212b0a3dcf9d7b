"""Versioned Parquet tables for loads and refreshes.

Layout below ``root``::

    <table>/g00001/00000-<tag>/   first segment of generation 1 (a replace)
    <table>/g00001/00001-<tag>/   an appended segment
    <table>/g00002/00000-<tag>/   a later replace: generation 2 supersedes 1

A segment counts once Spark's job commit has written its ``_SUCCESS``
marker, so a reader sees a table either before or after a write, never in
between: a replace becomes visible only when its whole new generation is
committed, and an append only when its segment is. Appends add a segment
instead of rewriting the table, so their cost grows with the batch, not the
table.

Every write carries a tag naming the batch and step that produced it. A
step whose tag is already committed is skipped, which makes reruns of an
interrupted load or refresh idempotent. A segment may also be a link
(``_LINK`` file holding one path a line) to Parquet data elsewhere, so that
existing tables can be attached without copying them.

History tables are stored in a folder for each month (``PARTS``), so that a query
on one month reads only its files, and months can be replaced without rewriting
the others: the new generation links the folders of all other months.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import DECLARED, TABLES
from .tables import Tables

#: The column by whose values a table is stored in folders.
PARTS = {"mcba": "month_of_stock", "sp99": "month_of_stock", "zmb25_history": "month_of_snapshot"}

_SEG = re.compile(r"^(\d{5})-(.+)$")
_GEN = re.compile(r"^g(\d{5})$")


def _safe(tag: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.=-]", "_", tag)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # --- file system helpers -------------------------------------------------

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def _write_text(self, path: str, text: str) -> None:
        """Write a marker file; it appears under its name only when complete."""
        part = f"{path}.part"
        out = self._fs.create(self._Path(part), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        self._fs.rename(self._Path(part), self._Path(path))

    def _read_lines(self, path: str) -> list[str]:
        stream = self._fs.open(self._Path(path))
        reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            return list(iter(reader.readLine, None))
        finally:
            reader.close()

    def _committed(self, seg_dir: str) -> bool:
        return self._exists(f"{seg_dir}/_SUCCESS") or self._exists(f"{seg_dir}/_LINK")

    # --- layout ----------------------------------------------------------------

    def _gens(self, table: str) -> list[int]:
        return sorted(int(m.group(1)) for n in self._children(f"{self.root}/{table}") if (m := _GEN.match(n)))

    def _segments(self, table: str, gen: int) -> list[tuple[int, str, str]]:
        gdir = f"{self.root}/{table}/g{gen:05d}"
        out = []
        for n in self._children(gdir):
            m = _SEG.match(n)
            if m:
                out.append((int(m.group(1)), m.group(2), f"{gdir}/{n}"))
        return sorted(out)

    def current_generation(self, table: str) -> int | None:
        """Latest generation whose first segment is committed."""
        for g in reversed(self._gens(table)):
            segs = self._segments(table, g)
            if segs and segs[0][0] == 0 and self._committed(segs[0][2]):
                return g
        return None

    def segment_paths(self, table: str) -> list[str]:
        """Folders that hold the table: whole segments, or months of them."""
        g = self.current_generation(table)
        return [] if g is None else self._paths_of(table, g)

    def _paths_of(self, table: str, g: int) -> list[str]:
        paths = []
        covers = f"{self.root}/{table}/g{g:05d}/_COVERS"
        if self._exists(covers):  # a compaction: what it didn't read still counts
            before, *covered = self._read_lines(covers)
            paths += [p for p in self._paths_of(table, int(before)) if p not in set(covered)]
        for _, _, d in self._segments(table, g):
            if self._exists(f"{d}/_LINK"):
                paths += self._read_lines(f"{d}/_LINK")
            elif self._exists(f"{d}/_SUCCESS"):
                parts = [f"{d}/{n}" for n in self._children(d) if n.startswith(f"{PARTS.get(table)}=")]
                paths += parts or [d]
        return paths

    def tags(self, table: str) -> set[str]:
        """Tags of every committed write of ``table``, all generations."""
        out = set()
        for g in self._gens(table):
            for _, tag, d in self._segments(table, g):
                if self._committed(d):
                    out.add(tag)
        return out

    def has(self, table: str, tag: str) -> bool:
        return _safe(tag) in self.tags(table)

    # --- reading -------------------------------------------------------------------

    def read(self, table: str) -> DataFrame:
        declared = DECLARED.get(table)
        return self._read_paths(table, self.segment_paths(table), declared.schema if declared else None)

    def _read_paths(self, table: str, paths: list[str], schema) -> DataFrame:
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"{table} has no committed content below {self.root}")
            return self.spark.createDataFrame([], schema)
        by_base: dict[str | None, list[str]] = {}
        for p in paths:  # a month's folder gives the value of its column only below its base
            base, _, name = p.rpartition("/")
            by_base.setdefault(base if name.startswith(f"{PARTS.get(table)}=") else None, []).append(p)
        frames = []
        for base, group in by_base.items():
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            frame = (reader if base is None else reader.option("basePath", base)).parquet(*group)
            frames.append(frame if schema is None else frame.select(*schema.names))
        return reduce(DataFrame.unionByName, frames)

    def tables(self) -> Tables:
        """The twelve tables as currently committed, as a :class:`Tables` view."""
        return Tables(self.spark, self.root, {n: self.read(n) for n in TABLES})

    # --- writing -------------------------------------------------------------------

    def _next_segment_dir(self, table: str, gen: int) -> int:
        segs = self._segments(table, gen)
        return segs[-1][0] + 1 if segs else 0

    def replace(self, table: str, df: DataFrame, tag: str) -> str:
        """Write ``df`` as a new generation; it becomes current once committed."""
        gens = self._gens(table)
        gen = (gens[-1] + 1) if gens else 1
        path = f"{self.root}/{table}/g{gen:05d}/00000-{_safe(tag)}"
        self._write(table, df, path)
        return path

    def _write(self, table: str, df: DataFrame, path: str) -> None:
        column = PARTS.get(table)
        if column is None:
            df.write.mode("errorifexists").parquet(path)
        else:  # rebalanced, so that a month is few files and a large one still several tasks
            df.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(path)

    def replace_parts(self, table: str, months: Collection[str], df: DataFrame, tag: str) -> None:
        """Replace whole months of a history table by the rows of ``df``, which
        holds no others. Readers see all old or all new months. Folders of other
        months are linked, not copied; only content that was attached from outside
        without such folders is rewritten, once."""
        column, schema = PARTS[table], DECLARED[table].schema
        folders, whole = [], []
        for p in self.segment_paths(table):
            name, _, value = p.rpartition("/")[2].partition("=")
            (folders if name == column and value else whole).append(p)
        if whole:
            rest = self._read_paths(table, whole, schema)
            df = df.unionByName(rest.where(~F.coalesce(F.col(column).isin(*months), F.lit(False))))
        kept = [p for p in folders if p.rpartition("=")[2] not in months]
        gen = (self._gens(table) or [0])[-1] + 1
        first = f"{self.root}/{table}/g{gen:05d}"
        self._write(table, df, f"{first}/00001-{_safe(tag)}")
        self._fs.mkdirs(self._Path(f"{first}/00000-{_safe(tag)}"))
        self._write_text(f"{first}/00000-{_safe(tag)}/_LINK", "".join(f"{p}\n" for p in kept))  # the switch

    def compact(self, table: str, rewrite: Callable[[DataFrame], DataFrame], tag: str) -> None:
        """Replace the table's rows by ``rewrite`` of them. Segments that a stream
        commits meanwhile, or even after the switch to the old generation, are not
        among the rows read and stay part of the table."""
        current, covered = self.current_generation(table), self.segment_paths(table)
        if current is None:
            return
        declared = DECLARED.get(table)
        rows = rewrite(self._read_paths(table, covered, declared.schema if declared else None))
        gen = (self._gens(table) or [0])[-1] + 1
        self._write_text(f"{self.root}/{table}/g{gen:05d}/_COVERS", "\n".join([str(current), *covered]))
        self._write(table, rows, f"{self.root}/{table}/g{gen:05d}/00000-{_safe(tag)}")

    def append(self, table: str, df: DataFrame, tag: str) -> str:
        """Add ``df`` as a new segment of the current generation."""
        gen = self.current_generation(table)
        if gen is None:
            return self.replace(table, df, tag)
        path = f"{self.root}/{table}/g{gen:05d}/{self._next_segment_dir(table, gen):05d}-{_safe(tag)}"
        self._write(table, df, path)
        return path

    def create_empty(self, table: str, tag: str) -> None:
        """Start a new, empty generation of ``table`` (no Spark job: a folder
        and its commit marker)."""
        gens = self._gens(table)
        gen = (gens[-1] + 1) if gens else 1
        d = f"{self.root}/{table}/g{gen:05d}/00000-{_safe(tag)}"
        self._fs.mkdirs(self._Path(d))
        self._write_text(f"{d}/_SUCCESS", "")

    def attach(self, table: str, source_path: str, tag: str) -> None:
        """Make existing Parquet data at ``source_path`` the table's new generation, without copying."""
        gens = self._gens(table)
        gen = (gens[-1] + 1) if gens else 1
        d = f"{self.root}/{table}/g{gen:05d}/00000-{_safe(tag)}"
        self._fs.mkdirs(self._Path(d))
        self._write_text(f"{d}/_LINK", source_path)

    # --- side outputs ------------------------------------------------------------

    def _outputs(self, name: str) -> list[tuple[int, str, str]]:
        base = f"{self.root}/_outputs/{name}"
        out = []
        for n in self._children(base):
            m = _SEG.match(n)
            if m:
                out.append((int(m.group(1)), m.group(2), f"{base}/{n}"))
        return sorted(out)

    def output(self, name: str, tag: str) -> str | None:
        """The latest committed output of that name and tag."""
        done = [d for _, t, d in self._outputs(name) if t == _safe(tag) and self._exists(f"{d}/_SUCCESS")]
        return done[-1] if done else None

    def output_done(self, name: str, tag: str) -> bool:
        return self.output(name, tag) is not None

    def new_output_path(self, name: str, tag: str) -> str:
        """Fresh folder for a side output (an export, an audit, a quarantine) of one step."""
        outs = self._outputs(name)
        seq = outs[-1][0] + 1 if outs else 0
        return f"{self.root}/_outputs/{name}/{seq:05d}-{_safe(tag)}"

    def latest_output(self, name: str) -> str | None:
        """The most recent committed output of that name."""
        for _, _, d in reversed(self._outputs(name)):
            if self._exists(f"{d}/_SUCCESS"):
                return d
        return None
