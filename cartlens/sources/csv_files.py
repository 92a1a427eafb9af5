"""Read and write UTF-8 CSV with a header, quotes escaped by doubling and nulls as empty fields.

The same grammar applies regardless of file size or line endings. A quote opens a quoted field only
as its first character; elsewhere in an unquoted field it is a literal. A quoted field may contain
commas and line breaks, and must end at its closing quote. Records are terminated by LF or CRLF.
"""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartlens.functions.times import TIME_FORMAT
from cartlens.sources.scratch import create_session_dir, stage
from cartlens.sources.storage import require_replaceable, write_table

# Each record is assembled in a single task, so anything larger is treated as an unclosed quote.
MOST_RECORD_BYTES = 64 * 2**20

# Null representations used by spreadsheets, databases, statistics packages and C runtimes.
COMMON_NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
}
_STRICT = {"mode": "FAILFAST", "enforceSchema": "false"}

_OPENED_FIELD = '"(?:[^"]++|"")*+'
_FIELD = f'(?:{_OPENED_FIELD}"|(?!")[^,]*+)'
_WHOLE_RECORD = rf"\A(?:{_FIELD},)*+{_FIELD}\r?\z"
_ENDS_IN_QUOTES = rf"\A(?:{_FIELD},)*+{_OPENED_FIELD}\z"

# Match the next record in a file. Malformed text also matches, so `_parse_records` can reject it.
_LEADING_FIELDS = rf'(?:(?:{_OPENED_FIELD}"|(?!")[^,\n]*+),)*+'
_NEXT_RECORD = (
    rf"(?:\A\uFEFF)?+(?!\z)({_LEADING_FIELDS}(?:{_OPENED_FIELD})?+[^\n]*+)\n?"
)

# `from_csv` treats U+FFFF as a record terminator, so that character is escaped during parsing.
_ESCAPES = [(chr(0xFFFE), chr(0xFFFE) + "0"), (chr(0xFFFF), chr(0xFFFE) + "1")]


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer_types: bool = True,
    null_tokens: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file or directory. Without a schema, types are inferred or left as strings.

    A header that does not match the schema or a malformed record fails the query, so records are
    never silently dropped, split or misaligned. Fields matching `null_tokens`, such as NA, are also
    read as null. Schema inference ignores these tokens, so pass a schema when using them.

    Spark's multiline mode reads each file in a single task. Large or compressed files are therefore
    read line by line, and multiline records are reassembled. Small files are split into records by
    the task that reads them, using the same grammar and without a shuffle.
    """
    reader = spark.read.options(
        **_DIALECT, **_STRICT, header=True, inferSchema=infer_types
    )
    schema = schema or reader.csv(str(path), multiLine=True).schema
    if null_tokens:
        return cast_string_columns(
            read_csv_as_strings(spark, path, schema.names), schema, null_tokens
        )

    lines = spark.read.text(str(path), lineSep="\n")
    value = F.col("value")
    if lines.filter(~value.rlike(_WHOLE_RECORD) | value.rlike(r"(?s)\r.")).isEmpty():
        return reader.csv(str(path), schema=schema, multiLine=False)
    is_uncompressed = F.col("_metadata.file_name").endswith(".csv")
    is_small = is_uncompressed & (
        F.col("_metadata.file_size") <= _get_max_whole_file_bytes(spark)
    )
    records = _split_records(
        spark.read.text(str(path), wholetext=True).filter(is_small)
    )
    if not (large_file_lines := lines.filter(~is_small)).isEmpty():
        records = records.union(_merge_lines_into_records(large_file_lines))
    return _parse_records(records, schema)


def read_csv_as_strings(
    spark: SparkSession, path: str, columns: Iterable[str]
) -> DataFrame:
    """Read CSV with every column typed as a string."""
    string_schema = StructType([StructField(name, StringType()) for name in columns])
    return read_csv_table(spark, path, string_schema)


def cast_string_columns(
    df: DataFrame, schema: StructType, null_tokens: Collection[str]
) -> DataFrame:
    """Replace null tokens with null and cast the string columns to the schema's types."""
    cleaned = df.replace(list(null_tokens), None)
    return cleaned.select(
        *(cleaned[i].cast(field.dataType) for i, field in enumerate(schema))
    )


def write_csv(df: DataFrame, path: str, rows_per_file: int | None = None) -> None:
    """Write a directory of CSV files, each with a header, overwriting any previous output."""
    require_replaceable(df.sparkSession, path)
    size_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    df.write.mode("overwrite").options(**_DIALECT, **size_options, header=True).csv(
        str(path)
    )


def _get_max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the size limit for whole-file reads.

    The file must fit in one input partition, and is held in memory twice while it is split.
    """
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    partition_bytes = java_utils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    return min(partition_bytes, MOST_RECORD_BYTES // 2)


def _split_records(files: DataFrame) -> DataFrame:
    """Split each file's contents into one `value` per record, and flag the header."""
    records = F.posexplode(F.regexp_extract_all("value", F.lit(_NEXT_RECORD)))
    indexed = files.select(
        F.col("_metadata.file_path").alias("file"), records.alias("n", "value")
    )
    return indexed.select("file", "value", (F.col("n") == 0).alias("is_header"))


def _merge_lines_into_records(lines: DataFrame) -> DataFrame:
    """Concatenate each record's lines into one `value`, and flag each file's header."""
    # `Catalog` reuses the DataFrames it has loaded, so this data must outlive any scratch scope.
    annotated = write_table(
        _with_record_starts(lines), create_session_dir(lines.sparkSession)
    )
    fragments = annotated.filter(~F.col("is_whole")).groupBy("file", "start")
    sizes = fragments.agg(F.sum(F.octet_length("value")).alias("size"))
    if oversized := sizes.filter(F.col("size") > MOST_RECORD_BYTES).first():
        raise ValueError(
            f"{oversized.file} is malformed: a quoted field spans {oversized.size} bytes"
        )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    reassembled = fragments.agg(
        F.array_join(sorted_lines["value"], "\n"), F.bool_or("is_header")
    )
    single_line_records = annotated.filter("is_whole").select(
        "file", "value", "is_header"
    )
    return single_line_records.union(reassembled.drop("start"))


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add each line's position and, as `start`, the position of its record's first line.

    Whether a line ends inside quotes is evaluated for both possible initial quote states. Each line
    then either *resets* the state to a fixed value, *toggles* it or leaves it unchanged. The state
    after a line is therefore that of the latest reset, flipped by every subsequent toggle.
    """
    opens_quote = F.col("value").rlike(_ENDS_IN_QUOTES)
    stays_quoted = F.concat(F.lit('"'), "value").rlike(_ENDS_IN_QUOTES)
    indexed = lines.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        opens_quote.cast("int").alias("opens"),
        stays_quoted.cast("int").alias("stays_open"),
    )
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays_open")
    toggles = F.zeroifnull("toggles")
    state = (opens_quote + toggles).alias("state")
    state_reset = F.when(opens_quote == stays_quoted, F.struct("block", "line", state))
    starts_record = (F.zeroifnull("settled.state") + toggles) % 2 == 0
    start_position = F.when(starts_record, F.struct("block", "line"))

    annotated = _with_preceding_aggregate(
        stage(indexed), "toggles", F.sum, (opens_quote > stays_quoted).cast("int")
    )
    annotated = _with_preceding_aggregate(annotated, "settled", F.max, state_reset)
    annotated = _with_preceding_aggregate(annotated, "start", F.max, start_position)
    return annotated.select(
        "file",
        "block",
        "line",
        "value",
        F.isnull("start").alias("is_header"),
        (starts_record & (opens_quote == 0)).alias("is_whole"),
        F.coalesce(start_position, "start").alias("start"),
    )


def _with_preceding_aggregate(
    lines: DataFrame, name: str, agg_func: Callable[[Column], Column], value: Column
) -> DataFrame:
    """Add a running `F.sum` or `F.max` of `value` over the preceding lines of the same file.

    The aggregate of the preceding blocks is combined with a window over the current block, so no
    task has to process more than one block.
    """

    def build_preceding_window(order_col: str, *partition_cols: str):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    prior_blocks_agg = (
        agg_func(agg_func(value))
        .over(build_preceding_window("block", "file"))
        .alias("carried")
    )
    blocks = lines.groupBy("file", "block").agg(prior_blocks_agg)
    partials = F.col("carried"), agg_func(value).over(
        build_preceding_window("line", "file", "block")
    )
    combined = (
        F.greatest(*partials) if agg_func is F.max else sum(map(F.zeroifnull, partials))
    )
    return (
        lines.join(blocks, ["file", "block"]).withColumn(name, combined).drop("carried")
    )


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Validate quoting and file headers, then parse each record into columns."""

    def build_error(message: str) -> Column:
        return F.raise_error(
            F.concat("file", F.lit(f" {message}: "), F.left("value", F.lit(200)))
        )

    expected_header = ",".join(schema.names)
    header = F.translate("value", '\N{BYTE ORDER MARK}"\r', "")
    text = F.regexp_replace("value", r"\r\z", "")
    is_data = (
        F.when(
            ~F.col("value").rlike(_WHOLE_RECORD), build_error("has malformed quotes")
        )
        .when(~F.col("is_header"), text != "")
        .when(
            header != expected_header,
            build_error(f"lacks the header {expected_header}"),
        )
    )
    fields = F.from_csv(
        _apply_replacements(text, _ESCAPES), schema.toDDL(), _DIALECT | _STRICT
    )
    parsed = records.filter(is_data).select(fields.alias("fields")).select("fields.*")
    unescapes = [(escaped, original) for original, escaped in reversed(_ESCAPES)]
    string_cols = [name for name, dtype in parsed.dtypes if dtype == "string"]
    return parsed.withColumns(
        {name: _apply_replacements(F.col(name), unescapes) for name in string_cols}
    )


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
