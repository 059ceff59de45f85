"""Strict, line-by-line CSV parsing, so that a malformed line cannot affect other lines.

Spark's CSV reader repairs invalid quoting and skips blank lines, and column pruning changes which lines it treats
as malformed. This module reads files as text instead, which still splits large files across tasks, and either
accepts each line or tags it with a rejection reason.
"""

import io
import re
from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.clock import to_utc_time
from pedalflow.sources.folders import (
    File,
    resolve_hadoop_path,
    qualify_path,
    walk_files,
)
from pedalflow.sources.tables import small_table

NULL_MARKER = r"\N"
LINE_SCHEMA = "line_text string, source_file string, modified timestamp"

# Matches a quoted field, with quotes escaped by doubling, or an unquoted field that does not start with a quote.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
# Hidden paths that Spark's readers skip, and Hadoop's in-progress writes and checksum files.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^=/]*(/|$))")
_NON_DATA_PATH_PATTERN = re.compile(r"(^|/)(_temporary/|\.[^/]*\.crc$)|\._COPYING_$")


class CsvFolder:
    """Recursive reader for a folder of CSV files, regardless of file name. Files are identified by relative path.

    Lines end with LF or CRLF. Any other carriage return is treated as data.
    """

    def __init__(self, spark: SparkSession, path: str, fields: Sequence[str]):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.fields = fields

    def files(self) -> Iterator[File]:
        """List all non-empty data files without reading their contents."""
        return (
            file
            for file in walk_files(self.spark, f"{self.path}/")
            if not _NON_DATA_PATH_PATTERN.search(file.name)
        )

    def read(self, files: Sequence[File] | None = None) -> DataFrame:
        """Read the given files (all files by default) and parse them with `parse_lines`."""
        files = list(self.files()) if files is None else files
        paths = [
            escape_glob(f"{self.path}/{file.name}")
            for file in files
            if not is_hidden(file)
        ]
        lines = self.data_lines(self.spark.read.text(paths, lineSep="\n"))
        if hidden_files := list(filter(is_hidden, files)):
            lines = lines.union(
                self.hidden_lines(hidden_files).where("line_text != ''")
            )
        return parse_lines(lines, self.fields)

    def data_lines(self, text_df: DataFrame) -> DataFrame:
        """Convert a batch or streaming text source in this folder to `LINE_SCHEMA`, dropping headers and empty lines.

        Text sources have no line numbers, but each task reads its blocks sequentially and in order. A header is
        therefore the first row that a task reads from a file's first block. Only a block id and a flag per line
        are sent to Python to detect it; the text stays in the JVM and is not shuffled.
        """

        @F.pandas_udf("boolean")
        def is_data_line(
            batches: Iterator[tuple[pd.Series, pd.Series]],
        ) -> Iterator[pd.Series]:
            previous_block_id = 0
            for block_ids, has_text in batches:
                yield has_text & (
                    (block_ids == 0)
                    | (block_ids == block_ids.shift(fill_value=previous_block_id))
                )
                previous_block_id = block_ids.iloc[-1]

        lines = text_df.select(
            F.expr(
                r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
            ),
            self._name_below(F.col("_metadata.file_path")).alias("source_file"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.expr(
                "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS opening"
            ),
        )
        return lines.where(
            is_data_line.asNondeterministic()("opening", F.col("line_text") != "")
        ).drop("opening")

    def hidden_lines(self, files: Sequence[File]) -> DataFrame:
        """Read hidden files into `LINE_SCHEMA` using PyArrow on the executors. Headers are returned as empty lines."""
        folder_uri = quote(self.path, "/:@").replace("s3a://", "s3://", 1)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
            for file in (file for batch in batches for file in batch.to_pylist()):
                stream = file_system.open_input_stream(f"{folder}/{file['name']}")
                with io.TextIOWrapper(
                    stream, "utf-8", "replace", newline="\n"
                ) as reader:
                    reader.readline()
                    lines = [""]
                    while lines:
                        yield pa.RecordBatch.from_pylist(
                            [file | {"line": line} for line in lines]
                        )
                        lines = [
                            line.removesuffix("\n").removesuffix("\r")
                            for line in islice(reader, 10_000)
                        ]

        files_df = small_table(
            self.spark, files, "name string, modified_ms bigint"
        ).repartition(len(files))
        return files_df.mapInArrow(
            read_files, "name string, modified_ms bigint, line string"
        ).selectExpr(
            "line AS line_text",
            "name AS source_file",
            "timestamp_millis(modified_ms) AS modified",
        )

    def _name_below(self, uri: Column) -> Column:
        """Convert the percent-encoded file URI that Spark reports to a path relative to this folder."""
        folder_uri = resolve_hadoop_path(self.spark, f"{self.path}/")[1].toUri()
        prefix = f"{folder_uri.getRawAuthority() or ''}{folder_uri.getRawPath().rstrip('/')}/"
        name = F.substr(uri, F.instr(uri, prefix) + len(prefix))
        return F.when(
            name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
        ).otherwise(name)


def is_hidden(file: File) -> bool:
    """Return whether Spark's readers skip the file because a path component starts with an underscore or dot."""
    return bool(_HIDDEN_PATH_PATTERN.search(file.name))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def parse_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse `LINE_SCHEMA` rows into CSV fields.

    Returns the fields as strings, followed by source_file, landed_at (the file's modification time in UTC),
    line_text and reason. The reason is null for accepted lines; the field values of rejected lines are undefined.
    """
    cells_sql = f"""
        CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
             WHEN line_text || ',' RLIKE r'^(?:(?:{_FIELD_PATTERN}),)++\\z'
             THEN regexp_extract_all(line_text || ',', r'({_FIELD_PATTERN}),') END
    """
    reason_sql = f"""
        CASE WHEN cells IS NULL THEN 'a quoted field is unclosed or has text after its closing quote'
             WHEN size(cells) != {len(fields)} THEN 'expected {len(fields)} fields, found ' || size(cells) END
    """
    return (
        # Use explode so each line is split only once; a plain column would be recomputed in downstream filters.
        lines.selectExpr("*", f"explode(array({cells_sql})) AS cells").select(
            *(
                _cell_value(position).alias(field)
                for position, field in enumerate(fields)
            ),
            "source_file",
            to_utc_time("modified").alias("landed_at"),
            "line_text",
            F.expr(reason_sql).alias("reason"),
        )
    )


def accepted(lines: DataFrame) -> DataFrame:
    """Return the fields, source_file and landed_at of the well-formed lines."""
    return lines.where("reason IS NULL").drop("line_text", "reason")


def rejected(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their source file and rejection reason."""
    return lines.where("reason IS NOT NULL").select(
        "source_file", "line_text", "reason"
    )


def _cell_value(position: int) -> Column:
    cell = f"get(cells, {position})"
    return F.expr(f"""
        CASE WHEN startswith({cell}, '"') THEN replace(substr({cell}, 2, length({cell}) - 2), '""', '"')
             WHEN {cell} != '' AND {cell} != r'{NULL_MARKER}' THEN {cell} END
    """)


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite the folder with a single sorted CSV file with a header, in the dialect that `CsvFolder` reads.

    Intended for small tables of string columns. Spark's CSV writer cannot selectively quote the null marker.
    """

    def format_cell(column: str) -> Column:
        value = F.col(column)
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.coalesce(
            F.when(value.isin("", NULL_MARKER) | value.rlike(r'[",\r\n]'), quoted),
            value,
            F.lit(""),
        )

    header = small_table(
        df.sparkSession, [(0, ",".join(df.columns))], "part int, line string"
    )
    lines = header.union(
        df.select(F.lit(1), F.concat_ws(",", *map(format_cell, df.columns)))
    )
    lines.coalesce(1).orderBy("part", "line").select("line").write.mode(
        "overwrite"
    ).text(folder)


def read_export(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read an export written by `write_csv`. Unlike `CsvFolder`, this supports multiline values."""
    # Set nullValue to a sentinel that never occurs, so Spark reads only unquoted empty fields as null.
    return spark.read.csv(
        folder, schema, header=True, escape='"', multiLine=True, nullValue="\0null\0"
    )
