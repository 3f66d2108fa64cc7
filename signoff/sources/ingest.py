"""Loading raw change extracts into tables, exactly once per input file.

Extract files are read with Structured Streaming's file source and a fixed
schema, and written with the file sink. The stream's checkpoint records
which files were loaded and the sink's log records which output files were
committed, so a load that stops part-way resumes where it stopped: every
input file lands exactly once, and repeated rows inside a file stay
repeated. ``availableNow`` processes everything present and then stops, so
the same code serves scheduled batch runs and continuous arrival.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signoff.session import file_system, stable_name
from signoff.sources.tables import SCHEMAS, TABLE_NAMES, read_table, table_path


def stream_files(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of table ``name``'s files at ``path`` (a folder, or one file).

    The stored schema is validated first, so a missing column or a changed
    type fails before anything is written. A folder with no files yet is
    accepted: the stream starts and waits for its first files.
    """
    try:
        read_table(spark, path, name)
    except AnalysisException as e:
        if "UNABLE_TO_INFER_SCHEMA" not in str(e) and "PATH_NOT_FOUND" not in str(e):
            raise
    # A file counts as new whatever its modification time, so one that arrives late is loaded too.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, full = file_system(spark, path)
    if fs.exists(full) and not fs.getFileStatus(full).isDirectory():
        # The file source watches folders; a single file is watched through its folder.
        reader = reader.option("pathGlobFilter", full.getName())
        path = full.getParent().toString()
    return reader.parquet(path)


def table_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The data files at ``path`` with their size and time, which tell a refreshed file from a known one."""
    fs, root = file_system(spark, path)
    files, found = fs.listFiles(root, True), {}
    while files.hasNext():
        f = files.next()
        if not f.getPath().getName().startswith(("_", ".")):
            found[f.getPath().toString()] = f"{f.getLen()} {f.getModificationTime()}"
    return found


def extract_version(spark: SparkSession, base: str, names=TABLE_NAMES) -> str:
    """A name for the extract files in ``base`` as they are now: it changes when a file is added or refreshed."""
    seen = [f"{file} {state}" for name in names for file, state in table_files(spark, table_path(base, name)).items()]
    return stable_name(*sorted(seen))


def load_stream_to_table(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append a stream to a Parquet table until all present input is loaded."""
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_change_tables(
    spark: SparkSession, source_base: str, target_base: str, names=TABLE_NAMES
) -> DataFrame:
    """Load each change table from ``source_base`` into ``target_base/<name>``.

    Returns one row per table with the rows in its source files and in its
    written table, and fails if they differ.
    """
    rows = []
    for name in names:
        source = table_path(source_base, name)
        target = f"{target_base}/{name}"
        load_stream_to_table(stream_files(spark, source, name), target, f"{target_base}/_checkpoints/{name}")
        read = read_table(spark, source, name).count()
        written = spark.read.schema(SCHEMAS[name]).parquet(target).count()
        if read != written:
            raise RuntimeError(f"{name}: {read} rows in the extract, {written} in the loaded table")
        rows.append((name, read, written))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def written_table(spark: SparkSession, target_base: str, name: str) -> DataFrame:
    """A table written by :func:`ingest_change_tables`, with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{target_base}/{name}").select(
        *[F.col(c) for c in SCHEMAS[name].fieldNames()]
    )
