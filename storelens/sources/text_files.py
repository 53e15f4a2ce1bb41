"""Readers for delimited text and labelled-line review files.

``MISSING_TOKENS`` are the values a text reader treats as missing. Reading keeps
every column as text first; typing happens later, from the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storelens.functions.numbers import parse_decimal_text
from storelens.functions.text import normalize_label, strip_ws
from storelens.sources.tables import ORDER_COLS, ORDER_FILE, ORDER_ROW, data_columns

# The standard missing-value tokens of a text reader (exact, case-sensitive).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

LABEL_PREFIX = "__label__"
POSITIVE_LABEL = "2"


def missing_token_to_null(c: Column) -> Column:
    return F.when(~c.isin(MISSING_TOKENS), c)


def missing_tokens_to_null(df: DataFrame, exclude=()) -> DataFrame:
    """In every string column, values equal to a missing token become null."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType) and field.name not in exclude:
            cols.append(missing_token_to_null(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str, encoding_errors: str = "replace", ordered: bool = False) -> DataFrame:
    """Read a CSV file, or a folder of them, with header rows; missing tokens become null.

    Every column is read as text (quoted newlines allowed); ``numeric_text_columns``
    and ``type_columns`` give columns their types from their values. With
    ``encoding_errors='ignore'`` undecodable bytes are dropped instead of kept as
    U+FFFD. With ``ordered`` the stored order is attached: file, then row in the file.

    Because of the quoted newlines one task reads a whole file, so a large export
    should come as many files.
    """
    df = (spark.read.option("header", True).option("multiLine", True)
          .option("escape", '"').option("inferSchema", False)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    order = [F.col("_metadata.file_path").alias(ORDER_FILE), F.monotonically_increasing_id().alias(ORDER_ROW)] if ordered else []
    columns = [F.col(f"`{c}`") for c in df.columns]
    if encoding_errors == "ignore":
        columns = [F.replace(c, F.lit("�"), F.lit("")).alias(name) for c, name in zip(columns, df.columns)]
    return missing_tokens_to_null(df.select(*columns, *order), exclude=ORDER_COLS)


def numeric_text_columns(df: DataFrame) -> list[str]:
    """Text columns whose values are all decimal numbers; a column without values is one of them.

    One aggregate looks at every value of every column.
    """
    names = [c for c in data_columns(df) if isinstance(df.schema[c].dataType, StringType)]
    if not names:
        return []
    others = df.agg(*[F.count_if(F.col(f"`{c}`").isNotNull() & parse_decimal_text(F.col(f"`{c}`"), currency=False).isNull())
                      .alias(f"n{i}") for i, c in enumerate(names)]).first()
    return [c for i, c in enumerate(names) if others[i] == 0]


def type_columns(df: DataFrame, numeric: list[str] | None = None) -> DataFrame:
    """The text columns ``numeric`` (by default those holding only numbers) as double."""
    numeric = set(numeric_text_columns(df) if numeric is None else numeric)
    return df.select(*[parse_decimal_text(F.col(f"`{c}`"), currency=False).alias(c) if c in numeric else F.col(f"`{c}`")
                       for c in df.columns])


def parse_review_lines(lines: DataFrame, raw: str = "raw") -> DataFrame:
    """Parse labelled lines ``__label__<n> <text>`` into ``text`` and ``sentiment``.

    Lines are stripped; empty lines, lines not starting with the label prefix and
    label-only lines are skipped. The text after the first space is kept as is.
    Label 2 is positive; any other label is negative. Other columns pass through.
    """
    line = strip_ws(F.col(raw))
    first_space = F.instr(line, " ")
    label = F.substr(line, F.lit(len(LABEL_PREFIX) + 1), first_space - F.lit(len(LABEL_PREFIX) + 1))
    others = [c for c in lines.columns if c != raw]
    parsed = lines.select(*others, line.alias("_line"), first_space.alias("_sp"), label.alias("_label"))
    return (parsed
            .filter(F.col("_line").startswith(LABEL_PREFIX) & (F.col("_sp") > 0))
            .select(*others,
                    F.substr(F.col("_line"), F.col("_sp") + 1).alias("text"),
                    F.when(F.col("_label") == POSITIVE_LABEL, "positive").otherwise("negative")
                    .alias("sentiment")))


def read_review_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a labelled-lines text file as ``line_no, text, sentiment``.

    ``line_no`` increases with the file's name and the position in it.
    """
    raw = (spark.read.text(path)
           .select(F.col("value").alias("raw"), F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_pos"))
           .orderBy("_file", "_start", "_pos"))
    return parse_review_lines(raw.select(F.monotonically_increasing_id().alias("line_no"), "raw"))


def select_labeled(df: DataFrame, text_col: str, label_col: str, keep=()) -> DataFrame:
    """Keep the text and label columns, drop rows missing either, normalise labels.

    Raises ``ValueError`` naming the available columns when a column is missing.
    """
    missing = [c for c in (text_col, label_col) if c not in df.columns]
    if missing:
        raise ValueError(f"Columns not found: {missing}. Available columns: {df.columns}")
    return (df.select(*keep, F.col(text_col), F.col(label_col))
            .dropna(subset=[text_col, label_col])
            .withColumn(label_col, normalize_label(F.col(label_col))))


def read_labeled(spark: SparkSession, path: str, text_col: str | None = None, label_col: str | None = None,
                 limit: int | None = None) -> tuple[DataFrame, str, str]:
    """Load labelled texts from a labelled-lines ``.txt`` file or a CSV file.

    A ``.txt`` suffix (any case) selects the labelled-lines reader and the columns
    ``text`` and ``sentiment``; otherwise the CSV must hold ``text_col`` and
    ``label_col``. Rows missing either are dropped and labels normalised. ``limit``
    keeps only the first accepted lines in file order (``None`` keeps all).
    Returns the table and the names of its text and label columns.
    """
    if path.lower().endswith(".txt"):
        df = read_review_lines(spark, path)
        if limit:
            df = df.orderBy("line_no").limit(limit)
        return select_labeled(df, "text", "sentiment", keep=["line_no"]), "text", "sentiment"
    df = read_csv(spark, path, encoding_errors="ignore")
    return select_labeled(df, text_col, label_col), text_col, label_col


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write with a header row, replacing ``path``; values are written untrimmed.

    ``single_file`` collapses the output to one file, meant for small reports.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
