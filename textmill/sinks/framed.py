"""Length-framed text outputs.

A framed record is ``<byte length>\\t<text>\\n``; the text may itself hold
line feeds, so a reader takes exactly that many bytes after the tab.

``write_framed_text`` leaves the layout to Spark.  ``write_framed_outputs``
writes one file for each output, under the output's own name, in two phases:
tasks write into a folder of this run, and only when all are done are the files
moved to their names.  A rerun thus replaces its outputs and leaves others as
they are, and a run that fails leaves nothing behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from textmill.functions.text import byte_length
from textmill.storage import opened, qualified


def write_framed_text(df: DataFrame, path: str, text: str = "content", partition_by: tuple[str, ...] = ()) -> None:
    """Write one framed record per non-empty row of ``text`` to the folder ``path`` (replaced).

    With ``partition_by``, each value of these columns has a folder of its own.
    """
    t = F.col(text)
    # Spark's text writer ends every row with a line feed, which completes the frame.
    framed = F.concat(byte_length(t).cast("string"), F.lit("\t"), t).alias("value")
    df.where(t.isNotNull() & (t != "")).select(*partition_by, framed).write.partitionBy(*partition_by).mode("overwrite").text(path)


@dataclass
class Written(WriterCommitMessage):
    """The files of one task: where each lies and the output it becomes."""

    files: list[tuple[str, str]]


class FramedWriter(DataSourceArrowWriter):
    """Writes rows (output, text); an output's rows must follow each other in one partition."""

    def __init__(self, root: str):
        self.root = root
        self.staging = f".writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = opened(self.root)
        store.create_dir(f"{root}/{self.staging}")
        files, stream = [], None
        for batch in iterator:
            for output, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()).to_pylist()):
                if not files or files[-1][1] != output:
                    if stream:
                        stream.close()
                    files.append((f"{self.staging}/{uuid.uuid4().hex}", output))
                    stream = store.open_output_stream(f"{root}/{files[-1][0]}", compression=None)
                stream.write(b"%d\t%b\n" % (len(text), text))
        if stream:
            stream.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = opened(self.root)
        for at, output in (file for message in messages if message for file in message.files):
            name = f"{root}/{output}"
            store.create_dir(name.rpartition("/")[0])
            store.move(f"{root}/{at}", name)
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        """Remove the folder of this run."""
        store, root = opened(self.root)
        if store.get_file_info(f"{root}/{self.staging}").type.name == "Directory":
            store.delete_dir(f"{root}/{self.staging}")


class FramedOutputs(DataSource):
    """Sink ``framed_outputs``: one length-framed file per output below a folder."""

    @classmethod
    def name(cls) -> str:
        return "framed_outputs"

    def writer(self, schema: StructType, overwrite: bool) -> FramedWriter:
        return FramedWriter(self.options["path"])


def file_name_of(value: str) -> F.Column:
    """A file name for every value of a column, null too: its bytes other than letters, digits, ``.``, ``-``, ``*`` and ``_`` written as %XX."""
    named = F.concat(F.lit("of-"), F.replace(F.url_encode(F.col(value)), F.lit("+"), F.lit("%20")))
    return F.coalesce(named, F.lit("null"))


def value_of_file_name(name: str) -> F.Column:
    """The value that ``file_name_of`` made a file name for."""
    return F.when(F.col(name) != "null", F.url_decode(F.substring(F.col(name), len("of-") + 1, F.length(name))))


def write_framed_outputs(df: DataFrame, root: str, output: str, text: str = "content", order: tuple[str, ...] = ()) -> None:
    """One framed text file per value of ``output``, at that path below ``root``.

    Records come in the ``order`` of further columns; null and empty texts are
    left out, and outputs without other texts aren't written.  A file is one
    sequence of bytes, so one task writes it, row by row.
    """
    spark = df.sparkSession
    spark.dataSource.register(FramedOutputs)
    if df.where(F.col(output).rlike(r"(^|/)\.{0,2}(/|$)")).limit(1).count():
        raise ValueError("an output must be a path below the folder, without empty, '.' or '..' parts")
    rows = df.where(F.col(output).isNotNull() & F.col(text).isNotNull() & (F.col(text) != ""))
    ordered = rows.repartition(output).sortWithinPartitions(output, *order)
    ordered.select(output, text).write.format("framed_outputs").mode("append").save(qualified(spark, root))
