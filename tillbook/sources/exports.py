"""Read raw CSV exports whose headers vary between files, preserving line order.

Spark's CSV reader applies one column order to every file in a directory and does not track record positions, but
deduplication keeps the *first* record of each sale. The files are therefore read as text, in blocks (input splits).
A first pass finds each file's header and each block's offset, and later passes get them through a broadcast join.
The broadcast holds a file name and a few numbers per block, no more than the split list used to plan the scan, so
it always fits in memory. Large files are read in parallel, and the lines are neither copied nor shuffled.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    array_remove,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tillbook.functions.literals import literal
from tillbook.functions.parsing import MISSING_TOKENS
from tillbook.functions.text import header_name, without_bom
from tillbook.operators.columns import null_missing
from tillbook.schema import EXPORT_FIELDS
from tillbook.session import setting
from tillbook.sources.folders import Folder
from tillbook.sources.listing import DataFile, file_name_of, named_files, relative_path
from tillbook.workspace import pin

LINEAGE_COLUMNS = ("file_name", "line_no", "row_no")

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers avoid backtracking on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Size of the CSV reader's field buffer, which cannot grow dynamically.
_READER_MAX_COLUMNS = 1 << 20

_MIN_PARTITIONS_CONF_KEY = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class Export:
    """Parsed export files. ``rows`` holds the ``row_count`` data rows, excluding headers and blank lines.

    Each row has lineage columns: ``file_name``, ``line_no`` within the file, and ``row_no``, a global ordering by
    file name and line; ``file_end`` is the file's last ``row_no``. Requested fields are strings, and ``fields`` holds
    all parsed values if the row has more fields than its header. ``blocks`` has one metadata row per block read.
    """

    rows: DataFrame
    row_count: int
    blocks: DataFrame

    def numbered_records(self) -> DataFrame:
        """Return the well-formed records with ``record_no``, a 1-based sequence number within each file."""
        indexed = get_well_formed_records(self.rows).withColumn(
            "tick", monotonically_increasing_id()
        )
        counts = indexed.groupBy("block_id", "file_end").agg(
            count("*").alias("records"),
            F.max("tick").alias("last_tick"),
            F.min("row_no").alias("opening"),
        )
        running_count = F.sum("records").over(
            Window.partitionBy("file_end").orderBy("opening")
        )
        offsets = pin(
            counts.select(
                "block_id", (running_count - col("last_tick")).alias("offset")
            )
        ).frame
        with_offsets = indexed.join(broadcast(offsets), "block_id", "left")
        return with_offsets.withColumn("record_no", col("tick") + col("offset")).drop(
            "tick", "offset"
        )

    def faulty_files(self, files: Iterable[DataFile]) -> DataFrame:
        """Return ``file_name`` and ``problem`` for ignored ``files`` and for files with duplicate column names."""
        message = concat(
            lit("only the first column counts of those named "),
            array_join("colliding", ", "),
        )
        duplicate_headers = self.blocks.filter(
            "holds_header AND size(colliding) > 0"
        ).select("file_name", message)
        return find_ignored_files(self.rows.sparkSession, files).union(
            duplicate_headers
        )


def find_ignored_files(spark: SparkSession, files: Iterable[DataFile]) -> DataFrame:
    """Return ``file_name`` and ``problem`` for the hidden files that Spark's readers skip."""
    problem = lit("not read, because a name in its path starts with _ or .").alias(
        "problem"
    )
    return named_files(spark, (file.path for file in files if file.hidden)).select(
        "file_name", problem
    )


def get_well_formed_records(rows: DataFrame) -> DataFrame:
    """Return the export rows that have no more fields than their header."""
    return rows.filter(isnull("fields")).drop("fields")


def get_quarantined_records(rows: DataFrame) -> DataFrame:
    """Return the lineage columns and ``fields`` of export rows that have more fields than their header."""
    return rows.filter(isnotnull("fields")).select(*LINEAGE_COLUMNS, "fields")


@contextmanager
def open_exports(
    folder: Folder,
    multiline: bool = False,
    fields: Sequence[str] = EXPORT_FIELDS,
    na_tokens: Sequence[str] = MISSING_TOKENS,
    only: Collection[str] | None = None,
) -> Iterator[Export]:
    """Yield the exports under ``folder``, or ``only`` the given relative paths. Read them before the context exits.

    Every pass must use the same input splits, so the split size is fixed even if executors are added or removed.
    """
    spark = folder.spark
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_CONF_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    with setting(spark, _MIN_PARTITIONS_CONF_KEY, min_partitions):
        lines = scan_exports(spark.read, folder, multiline)
        yield parse_exports(
            lines if only is None else lines.filter(col("path").isin(*only)),
            fields,
            na_tokens,
        )


def scan_exports(
    reader: DataFrameReader | DataStreamReader, folder: Folder, multiline: bool = False
) -> DataFrame:
    """Read each ``line`` under ``folder`` (null if blank) with its relative ``path`` and ``block`` start offset.

    ``multiline`` allows line breaks in quoted fields. One task then reads a whole file, and each "line" is a record.
    """
    reader = reader.option("recursiveFileLookup", True)
    if multiline:
        # Only detect record boundaries: with one data column, wider records arrive as raw corrupt-record text.
        reader = reader.schema("alone string, text string").option(
            "columnNameOfCorruptRecord", "text"
        )
        rows = reader.csv(
            folder.path, multiLine=True, escape='"', maxColumns=_READER_MAX_COLUMNS
        )
        quoted = concat_ws(
            "", lit('"'), replace("alone", lit('"'), lit('""')), lit('"')
        )
        line = coalesce(
            btrim("text", lit("\r\n")), when(~trim("alone").eqNullSafe(""), quoted)
        )
    else:
        rows = reader.text(folder.path)
        line = when(trim("value") != "", col("value"))
    block_start = col("_metadata.file_block_start")
    return rows.select(
        relative_path(folder).alias("path"),
        block_start.alias("block"),
        line.alias("line"),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    parsed = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1), _unquote
    )
    return when(line.contains('"'), parsed).otherwise(split(line, ","))


def parse_exports(
    lines: DataFrame,
    fields: Sequence[str] = EXPORT_FIELDS,
    na_tokens: Sequence[str] = MISSING_TOKENS,
) -> Export:
    """Parse the output of ``scan_exports`` into rows.

    Blank lines are skipped, and each file's first non-blank line is its header. Columns are matched by normalized
    name: missing columns are null, unknown columns are ignored, and short records are padded with nulls.
    """
    # A task reads a block's lines in order, so their generated IDs (the tick column) are consecutive.
    indexed = lines.withColumns(
        {"tick": monotonically_increasing_id(), "block_id": xxhash64("path", "block")}
    )
    layout = pin(
        _compute_block_layout(indexed, fields),
        bindings=collect_set("binding"),
        body=F.sum("body_lines"),
    )
    mappings = literal(layout.metrics["bindings"], "array<array<int>>")
    layout_cols = [
        "block_id",
        "first_tick",
        "body_tick",
        "last_tick",
        "tick_to_row",
        "rows_before_file",
        "file_end",
    ]
    mapping_index = array_position(mappings, col("binding")) - 1
    blocks = layout.frame.select(
        "file_name", *layout_cols, mapping_index.alias("binding_no")
    )

    line_id = col("tick")
    row_no = col("tick") + col("tick_to_row")
    mapping = col("binding")
    is_data = when(
        line_id.between(col("first_tick"), col("last_tick")),
        line_id >= col("body_tick"),
    ).otherwise(
        raise_error(
            "the exports have changed, or were cut into other blocks, since they were opened"
        )
    )
    data_lines = (
        indexed.filter(isnotnull("line"))
        .join(broadcast(blocks), "block_id", "left")
        .filter(is_data)
    )
    parsed = data_lines.withColumns(
        {"fields": split_fields(col("line")), "binding": mappings[col("binding_no")]}
    )
    rows = parsed.select(
        "file_name",
        (row_no - col("rows_before_file")).alias("line_no"),
        row_no.alias("row_no"),
        "file_end",
        "block_id",
        *(
            get("fields", mapping[index]).alias(name)
            for index, name in enumerate(fields)
        ),
        when(size("fields") > mapping[len(fields)], col("fields")).alias("fields"),
    )
    if na_tokens:
        rows = null_missing(rows, fields, na_tokens)
    return Export(rows, layout.metrics["body"] or 0, layout.frame)


def _compute_block_layout(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per block with its line offsets and ``binding``: each field's index, then the header width."""
    non_blank_id = when(isnotnull("line"), col("tick"))
    # Including collect_set makes Spark use object hash aggregation, which avoids sorting the lines.
    blocks = lines.groupBy("block_id", "block").agg(
        collect_set("path")[0].alias("path"),
        count("line").alias("filled"),
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.min(non_blank_id).alias("opening_tick"),
        min_by("line", non_blank_id).alias("opening_line"),
    )

    # These windows process only one row per block. A header repeated across part files is counted as one line.
    with_headers = (
        blocks.coalesce(1)
        .withColumn("file_name", file_name_of(col("path")))
        .selectExpr(
            "*",
            "min_by(opening_line, if(filled > 0, block, NULL)) OVER (PARTITION BY path) AS header",
            "block <=> min(if(filled > 0, block, NULL)) OVER (PARTITION BY path) AS holds_header",
            "min(if(filled > 0, path, NULL)) OVER (PARTITION BY file_name) AS first_part",
        )
        .selectExpr(
            "*",
            "last_tick - first_tick + if(holds_header AND path > first_part, 0, 1) AS lines",
        )
    )
    layout = with_headers.selectExpr(
        "* EXCEPT (opening_line, first_part)",
        "if(holds_header, opening_tick + 1, first_tick) AS body_tick",
        "filled - if(holds_header, 1, 0) AS body_lines",
        "sum(lines) OVER (ORDER BY file_name, path, block) - last_tick AS tick_to_row",
        "sum(lines) OVER (ORDER BY file_name) AS file_end",
        "sum(lines) OVER (ORDER BY file_name) - sum(lines) OVER (PARTITION BY file_name) AS rows_before_file",
    ).withColumn(
        "header", transform(split_fields(without_bom(col("header"))), header_name)
    )

    field_names = literal(list(fields), "array<string>")
    column_indices = transform(
        field_names, lambda name: (array_position("header", name) - 1).cast("int")
    )
    duplicates = F.filter(
        field_names,
        lambda name: size("header") - size(array_remove("header", name)) > 1,
    )
    return layout.withColumns(
        {
            "binding": array_append(column_indices, size("header")),
            "colliding": duplicates,
        }
    )
