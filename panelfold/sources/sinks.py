"""Writing reports and tables.

A report target is replaced whole: Spark's overwrite removes what was there
and writes the header and rows.  An empty report is never written, so the
previous target stays in place.  A rerun writes the same content again.

Row counts come from an :class:`~pyspark.sql.Observation` attached to the
written plan, so counting does not run the query a second time.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfold.functions.text import q

# CSV writer options that keep cells as they are: no trimming, empty text
# written as nothing, quotes escaped by doubling, UTF-8.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}

OUTPUT_DIR_CONF = "spark.panelfold.outputDir"


def output_root(spark: SparkSession) -> str:
    """Folder where jobs put targets they are not given.

    Taken from ``spark.panelfold.outputDir``, else a folder under
    ``spark.checkpoint.dir``.  A local session without either gets a fresh
    temporary folder; a cluster session must set one of them, since a
    machine-local folder is not shared.
    """
    conf = spark.conf
    root = conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    ckpt = conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return os.path.join(ckpt, "panelfold-output")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="panelfold-")
    conf.set(OUTPUT_DIR_CONF, root)
    return root


def job_target(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The target of a job over one folder of tables, the same on every run, under :func:`output_root`."""
    digest = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), name, f"{os.path.basename(tables_dir.rstrip('/'))}-{digest}")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the output folder when it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(output_root(spark), "checkpoints")
    sc.setCheckpointDir(ckpt)
    return sc.getCheckpointDir()


def fresh_staging(spark: SparkSession) -> str:
    """A new folder in shared storage for rows that one run writes and reads again."""
    return os.path.join(checkpoint_dir(spark), "panelfold-stage", uuid.uuid4().hex)


@contextmanager
def passing_staging(spark: SparkSession) -> Iterator[str]:
    """A new folder like that of :func:`fresh_staging`, removed when the block that uses it ends."""
    folder = fresh_staging(spark)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Gives a session setting another value in the block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def write_report(
    df: DataFrame,
    target: str,
    header: dict[str, str] | None = None,
    format: str = "csv",
    as_text: bool = True,
    mode: str = "overwrite",
    check_empty: bool = True,
    **options: str,
) -> int:
    """Replaces ``target`` with the rows of ``df`` and returns how many were written.

    ``header`` maps column names to the written header text.  With
    ``as_text`` every cell is written as text and NULL as an empty cell.  An
    empty ``df`` writes nothing and returns 0, leaving the target as it was;
    callers that already know ``df`` has rows pass ``check_empty=False`` to
    skip that extra job.  ``format="table"`` saves into the catalog table
    named ``target``.
    """
    if check_empty and df.isEmpty():
        return 0
    header = header or {}
    exprs = []
    for f in df.schema.fields:
        cell = q(f.name)
        if as_text:
            if not isinstance(f.dataType, T.StringType):
                cell = f"CAST({cell} AS STRING)"
            cell = f"coalesce({cell}, '')"
        exprs.append(f"{cell} AS {q(header.get(f.name, f.name))}")
    out = df.selectExpr(*exprs)
    obs = Observation()
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode(mode)
    if format == "csv":
        writer = writer.options(**{**CSV_OPTIONS, **options})
    else:
        writer = writer.options(**options)
    if format == "table":
        writer.saveAsTable(target)
    else:
        writer.format(format).save(target)
    return int(obs.get["rows"])


def csv_field(text: str) -> str:
    """One CSV field: quoted, with quotes doubled, when it holds a comma, quote or line break."""
    if any(ch in text for ch in ',"\r\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


def csv_field_sql(expr: str) -> str:
    """SQL for one CSV field of a text expression, NULL written as an empty field."""
    v = f"coalesce({expr}, '')"
    needs = f"(instr({v}, ',') > 0 OR instr({v}, '\"') > 0 OR instr({v}, '\\n') > 0 OR instr({v}, '\\r') > 0)"
    return f"IF({needs}, concat('\"', replace({v}, '\"', '\"\"'), '\"'), {v})"


def write_csv_lines(
    rows: DataFrame, target: str, header: list[str], order_by: list[str], line: Callable[[DataFrame], DataFrame]
) -> int:
    """Replaces ``target`` with CSV text: the header line, then one line per row, ordered by ``order_by``.

    Rows are sorted ascending with NULLs last in a distributed sort.  ``line``
    turns the sorted rows into a frame with the finished line of each in
    ``_line``; a sort samples its input first, so building lines before it
    would build each twice.  The target is one CSV document split over part
    files: read in name order they give the header once, then the rows in
    order.  Returns the number of rows written, header excluded.
    """
    head = rows.sparkSession.createDataFrame([(",".join(csv_field(h) for h in header),)], "_line string")
    obs = Observation()
    body = line(rows.orderBy(*[F.col(q(c)).asc_nulls_last() for c in order_by])).select("_line")
    body = body.observe(obs, F.count(F.lit(1)).alias("rows"))
    head.coalesce(1).union(body).write.mode("overwrite").option("lineSep", "\n").text(target)
    return int(obs.get["rows"])
