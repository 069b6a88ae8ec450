"""Lossless readers and writers for CSV files with a header row.

The dialect is RFC 4180. An unquoted empty field is null and a quoted one is an empty string; leading and trailing
spaces, quotes and line breaks are preserved. A source is a single ``NAME.csv`` file or a directory of that name
containing part files. Large files are split across tasks, even when they contain multiline fields.
"""

import csv
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    assert_true,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    floor,
    from_csv,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    rtrim,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from duesight.functions.measures import coalesce_zero
from duesight.functions.times import to_naive_utc
from duesight.operators.ordered import sum_preceding, with_row_number
from duesight.sources.schemas import (
    LOADED_TABLES,
    SCHEMAS,
    TEXT,
    TIME,
    Schema,
    business_columns,
    to_ddl,
)
from duesight.sources.storage import run_concurrently, glob, materialize

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty string as null unless nullValue is overridden, so it is set to a
# sentinel that appears in no source. Unquoted empty fields are null regardless of nullValue.
_READ_OPTIONS = {**_DIALECT, "mode": "FAILFAST", "nullValue": "\uffff<no value>\uffff"}
_WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# Gzip files are not splittable, so cap the number of records per part file.
_COMPRESSION = {"compression": "gzip", "maxRecordsPerFile": 200_000}

# Candidate types for schema inference, narrowest first.
_INFERRED_TYPES = ("int", "bigint", "double", "date", TIME, "boolean")
_TYPE_CANDIDATE_PATTERN = r"\A *([\d.+-]|NaN|Infinity|(?i:true|false))"
# Sort columns that restore source order, regardless of how the files were split.
_POSITION_COLUMNS = ["source_file", "split", "line"]


class SourceError(ValueError):
    """Raised when a raw source is missing or does not have its declared columns."""


def find_sources(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Return the path of every CSV source in ``source_dir``, keyed by source name."""
    return {
        path.rsplit("/", 1)[-1].removesuffix(".csv"): path
        for path in glob(spark, f"{source_dir}/*.csv")
    }


def require_sources(
    spark: SparkSession, source_dir: str, tables: Sequence[str]
) -> dict[str, str]:
    """Return the source path of each table, or raise :class:`SourceError` listing all missing sources."""
    paths = find_sources(spark, source_dir)
    missing_tables = [table for table in tables if table not in paths]
    if missing_tables:
        raise SourceError(
            f"{source_dir} has no CSV source for: {', '.join(missing_tables)}"
        )
    return {table: paths[table] for table in tables}


def _with_source_position(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        to_naive_utc(col("_metadata.file_modification_time")).alias("modified_at"),
    )


def _toggles_quoting() -> Column:
    """Return 1 if a line has an odd number of quotes, meaning it starts or ends a multiline record; otherwise 0."""
    return (octet_length("value") - octet_length(replace("value", lit('"')))) % 2


def _read_multiline_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each non-header record into a single ``value``, preserving line breaks inside fields.

    A line starts inside quotes if an odd number of preceding lines toggle quoting. Each split counts its own
    toggles and adds the totals of the preceding splits, so no task has to read a whole file.
    """
    split_keys = _POSITION_COLUMNS[:2]
    lines = _with_source_position(
        spark.read.text(list(paths), lineSep="\n")
    ).withColumn("toggles", _toggles_quoting())
    has_unclosed_quote = (
        F.sum("toggles").over(Window.partitionBy("source_file")) % 2 == 1
    )
    quote_error = raise_error(concat(lit("A quote is never closed in "), "source_file"))
    toggle_offset = when(has_unclosed_quote, quote_error).otherwise(
        coalesce_zero(
            sum_preceding("toggles").over("toggles", split_keys[:1], split_keys[1:])
        )
    )
    splits = (
        lines.groupBy(*split_keys)
        .agg(F.sum("toggles").alias("toggles"))
        .select(*split_keys, toggle_offset.alias("earlier"))
    )
    toggles_in_split = sum_preceding("toggles").over("toggles", split_keys, ["line"])
    line_ending_check = assert_true(
        ~col("value").rlike(r"\r."), "Records that span lines must end in LF or CRLF"
    ).isNull()
    is_header = when(
        (col("split") == 0) & col("in_split").isNull(), line_ending_check
    ).otherwise(False)
    data_lines = (
        lines.withColumn("in_split", toggles_in_split)
        .join(splits, split_keys)
        .filter(~is_header)
    )

    preceding_toggles = col("earlier") + coalesce_zero("in_split")
    is_single_line = (preceding_toggles % 2 == 0) & (col("toggles") == 0)
    sorted_lines = sort_array(collect_list(struct("split", "line", "value")))
    multiline_groups = data_lines.filter(~is_single_line).groupBy(
        "source_file", "modified_at", floor(preceding_toggles / 2)
    )
    start_position = (
        sorted_lines[0][name].alias(name) for name in _POSITION_COLUMNS[1:]
    )
    multiline_records = multiline_groups.agg(
        array_join(sorted_lines["value"], "\n").alias("value"), *start_position
    )
    columns = ["value", *_POSITION_COLUMNS, "modified_at"]
    records = (
        data_lines.filter(is_single_line)
        .select(*columns)
        .union(multiline_records.select(*columns))
    )
    return records.withColumn("value", rtrim("value", lit("\r"))).filter(
        trim("value") != ""
    )


def _read_fields(
    spark: SparkSession, paths: Sequence[str], n_columns: int, spans_lines: bool
) -> DataFrame:
    """Read records into a ``fields`` struct of numbered string fields, with source position and ``modified_at``."""
    names = [f"field_{index}" for index in range(n_columns)]
    schema = to_ddl(dict.fromkeys(names, TEXT))
    if spans_lines:
        options = {name: str(value) for name, value in _READ_OPTIONS.items()}
        records = _read_multiline_records(spark, paths)
        fields = from_csv("value", schema, options)
    else:
        records = _with_source_position(
            spark.read.options(**_READ_OPTIONS).csv(list(paths), schema)
        )
        fields = struct(*names)
    return records.select(fields.alias("fields"), *_POSITION_COLUMNS, "modified_at")


class CsvSource:
    """CSV files that share a header. The constructor scans them once to read it and detect multiline fields."""

    def __init__(self, spark: SparkSession, *paths: str):
        # Using collect_set on the two possible quote parities makes this a hash aggregate, which avoids a sort.
        files = (
            _with_source_position(spark.read.text(list(paths)))
            .groupBy("source_file")
            .agg(
                min_by("value", struct("split", "line")).alias("header"),
                array_contains(collect_set(_toggles_quoting()), 1).alias("spans_lines"),
            )
        )
        headers = (
            files.groupBy(translate("header", '"\ufeff', ""))
            .agg(*(F.max(name).alias(name) for name in files.columns))
            .take(2)
        )
        if len(headers) != 1:
            headers_by_file = {row.source_file: row.header for row in headers}
            raise SourceError(
                f"The files of {', '.join(paths)} must share one header, but have {headers_by_file}"
            )
        self.name = paths[0]
        self.columns = next(csv.reader([headers[0].header.removeprefix("\ufeff")]))
        self._records = _read_fields(
            spark, paths, len(self.columns), headers[0].spans_lines
        )

    def text(self) -> DataFrame:
        """Return the records as string columns named from the header."""
        return self._records.select("fields.*").toDF(*self.columns)

    def lacks_load_columns(self, table: str) -> bool:
        """Return whether the files omit the table's load metadata columns. Raise on any other header mismatch."""
        if self.columns not in (list(SCHEMAS[table]), business_columns(table)):
            raise SourceError(
                f"{self.name} has the header {self.columns}, but {table} needs {list(SCHEMAS[table])}"
            )
        return table in LOADED_TABLES and "load_seq" not in self.columns

    def declared_text(self, table: str) -> DataFrame:
        """Return the table's declared columns as strings, plus ``source_file``.

        Missing load metadata is derived: ``load_seq`` from file and record order, ``ingestion_at`` from the file's
        modification time. These values are valid for this read only; stateful jobs assign them once, at ingestion.
        """
        df = self._records.select("fields.*", *_POSITION_COLUMNS, "modified_at").toDF(
            *self.columns, *_POSITION_COLUMNS, "modified_at"
        )
        if self.lacks_load_columns(table):
            load_columns = {
                "load_seq": col("load_seq").cast(TEXT),
                "ingestion_at": col("modified_at").cast(TEXT),
            }
            df = with_row_number(df, _POSITION_COLUMNS, "load_seq").withColumns(
                load_columns
            )
        return df.select(*SCHEMAS[table], "source_file")


def infer_types(
    text_df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row with ``types``, the narrowest lossless type for each column, followed by ``extra_aggs``."""

    def build_type_mask(value: Column) -> Column:
        bits = (
            parse_as(value, data_type).isNotNull().cast("int") * 2**bit
            for bit, data_type in enumerate(_INFERRED_TYPES)
        )
        return when(value.rlike(_TYPE_CANDIDATE_PATTERN), sum(bits)).when(
            value != "", 0
        )

    def get_narrowest_type(type_mask: Column) -> Column:
        candidates = (
            when(type_mask.bitwiseAND(2**bit) > 0, data_type)
            for bit, data_type in enumerate(_INFERRED_TYPES)
        )
        return coalesce(*candidates, lit(TEXT))

    column_masks = expr(
        f"array({', '.join(f'bit_and(fits[{index}])' for index in range(len(columns)))})"
    )
    masks_df = text_df.withColumn("fits", transform(array(*columns), build_type_mask))
    return masks_df.agg(
        transform(column_masks, get_narrowest_type).alias("types"), *extra_aggs
    )


def read_folder(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Read every source in a directory with inferred types, for exploring feeds that have no declared schema."""

    def with_inferred_types(source: CsvSource) -> DataFrame:
        text_df = source.text().toDF(
            *(f"field_{index}" for index in range(len(source.columns)))
        )
        data_types = infer_types(text_df, text_df.columns).first()["types"]
        return cast_to_schema(text_df, dict(zip(text_df.columns, data_types))).toDF(
            *source.columns
        )

    return {
        name: with_inferred_types(CsvSource(spark, path))
        for name, path in find_sources(spark, source_dir).items()
    }


def read_source(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a source with its declared schema. The read fails if a value cannot be cast losslessly."""
    return cast_to_schema(CsvSource(spark, path).declared_text(table), SCHEMAS[table])


def load_sources(
    spark: SparkSession, source_dir: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Parse the named sources once and materialize them as Parquet, for jobs that read them repeatedly."""

    def load(path: str, table: str) -> DataFrame:
        return materialize(read_source(spark, path, table))

    paths = require_sources(spark, source_dir, tables)
    return run_concurrently(
        spark, {table: partial(load, path, table) for table, path in paths.items()}
    )


def cast_to_schema(
    text_df: DataFrame, schema: Schema, *extra_columns: Column
) -> DataFrame:
    """Cast string columns to ``schema`` and append ``extra_columns``. An invalid or lossy cast fails the read."""
    return text_df.select(
        *(
            _strict_cast(name, data_type).alias(name)
            for name, data_type in schema.items()
        ),
        *extra_columns,
    )


def _lossless_cast_pattern(data_type: str) -> str | None:
    """Return a regex for strings that cast losslessly to ``data_type``, or ``None`` if it has no pattern.

    Spark's casts are more permissive and silently drop time zone offsets or round fractions.
    """
    if decimal_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", data_type):
        return rf"[+-]?\d*(\.\d{{0,{decimal_match[1]}}}0*)?"
    date_pattern = r"\d{4}-\d\d?-\d\d?"
    return {
        **dict.fromkeys(["int", "bigint"], r"[+-]?\d+(\.0+)?"),
        "double": r"[+-]?([\d.]+([eE][+-]?\d+)?|NaN|Infinity)",
        "boolean": "(?i:true|false)",
        "date": rf"{date_pattern}([ T]00:00(:00(\.0+)?)?)?",
        TIME: rf"{date_pattern}([ T]\d\d?:\d\d(:\d\d(\.\d{{1,6}}0*)?)?)?",
    }.get(data_type)


def parse_as(text: Column, data_type: str) -> Column:
    """Cast a string column to a SQL type, returning null for invalid or lossy casts. Integers may end in ``.0``."""
    value = (
        substring_index(text, ".", 1) if data_type in ("int", "bigint") else text
    ).try_cast(data_type)
    pattern = _lossless_cast_pattern(data_type)
    return value if pattern is None else when(text.rlike(rf"\A *{pattern} *\z"), value)


def _strict_cast(name: str, data_type: str) -> Column:
    text = col(name)
    if data_type == TEXT:
        return text
    cast_error = raise_error(concat(lit(f"{name} is not a valid {data_type}: "), text))
    return when(text != "", coalesce(parse_as(text, data_type), cast_error))


def save_csv(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Create or overwrite a directory of CSV part files with headers, using gzip if ``compressed`` is true."""
    rows.write.mode("overwrite").options(
        **_WRITE_OPTIONS, **(_COMPRESSION if compressed else {})
    ).csv(path)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` with :func:`save_csv` and return them as read back from storage."""
    save_csv(rows, path)
    stored = _read_fields(
        rows.sparkSession, [path], len(rows.columns), spans_lines=True
    )
    return cast_to_schema(
        stored.select("fields.*").toDF(*rows.columns), dict(rows.dtypes)
    )
