"""Read and write tables as delimited text in one of two layouts. Both use ``\\N`` as the null marker.

``escaped`` has one tab-delimited record per line, with backslash escapes for tabs, line breaks and backslashes within
a field. Its files are splittable across tasks, and a corrupt line does not affect other records.

``quoted`` is multiline CSV as delivered by other systems, with line breaks inside quotes. Each file is read by a single
task, an unclosed quote consumes the records that follow it, and the literal string ``\\N`` is read as null.
"""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelworks.functions.fields import format_field, parse_field

NULL, DELIMITER = "\\N", "\t"
# Escape letter for each character that cannot appear literally. The byte order mark is included because readers strip a leading one.
ESCAPES = {"\t": "t", "\n": "n", "\r": "r", "\ufeff": "m"}


@dataclass(frozen=True)
class EscapedLines:
    """Reader and writer for the ``escaped`` layout."""

    charset: str

    def write(self, df: DataFrame, path: str) -> None:
        """Write a DataFrame of string columns to a new folder."""
        self.write_lines(self.lines(df), path)

    def lines(self, df: DataFrame) -> DataFrame:
        """Serialize each row's string columns into a single ``line`` column."""
        return df.select(
            F.concat_ws(DELIMITER, *map(_escape_column, df.columns)).alias("line")
        )

    def write_lines(self, lines: DataFrame, path: str) -> None:
        """Write lines to a new folder. Fails if a character cannot be encoded in the charset."""
        lines.select(F.encode("line", self.charset).cast("string")).write.text(path)

    def read(self, spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
        """Read records as string columns plus ``raw_text``, setting ``reason`` if a record cannot be split or decoded."""
        # The text source returns each line's raw bytes without decoding them.
        if self.charset.upper() == "UTF-8":
            decoded = F.make_valid_utf8("value")
            has_valid_encoding = F.is_valid_utf8("value")
        else:
            decoded = F.decode(F.col("value").cast("binary"), self.charset)
            has_valid_encoding = F.lit(True)
        lines = spark.read.text(path).withColumns(
            {"raw_text": decoded, "parts": F.split(decoded, DELIMITER)}
        )
        reason = F.when(F.size("parts") != len(columns), "malformed").when(
            ~has_valid_encoding, "unreadable"
        )
        fields = (
            _unescape_field(F.get("parts", index)).alias(name)
            for index, name in enumerate(columns)
        )
        return lines.select(*fields, "raw_text", reason.alias("reason"))


@dataclass(frozen=True)
class QuotedRecords:
    """Reader and writer for the ``quoted`` layout."""

    charset: str

    def write(self, df: DataFrame, path: str) -> None:
        """Write a DataFrame of string columns to a new folder."""
        df.write.options(**self._options).csv(path)

    def read(self, spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
        """Read records as string columns plus ``raw_text``, setting ``reason`` if a record is malformed.

        The CSV reader keeps the raw text of malformed records only. For the rest, it is reconstructed from the fields.
        """
        schema = ", ".join(f"{name} string" for name in [*columns, "corrupt"])
        df = spark.read.csv(
            path,
            schema,
            multiLine=True,
            columnNameOfCorruptRecord="corrupt",
            **self._options,
        )
        raw_text = F.coalesce("corrupt", F.to_csv(F.struct(*columns), self._options))
        reason = F.when(F.isnotnull("corrupt"), "malformed")
        return df.select(*columns, raw_text.alias("raw_text"), reason.alias("reason"))

    @property
    def _options(self) -> dict[str, str]:
        whitespace_options = dict.fromkeys(
            ["ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace"], "false"
        )
        return {
            "encoding": self.charset,
            "escape": '"',
            "nullValue": NULL,
        } | whitespace_options


LAYOUTS = {"escaped": EscapedLines, "quoted": QuotedRecords}
# Maps supported Python codec names to Spark charset names.
CHARSETS = {"utf-8": "UTF-8", "iso8859-1": "ISO-8859-1"}


def get_text_layout(name: str, charset: str) -> EscapedLines | QuotedRecords:
    """Return the named layout. ``charset`` may be any standard alias of UTF-8 or Latin-1."""
    if name not in LAYOUTS or codecs.lookup(charset).name not in CHARSETS:
        raise ValueError(
            f"a dump is {' or '.join(LAYOUTS)}, in {' or '.join(CHARSETS.values())}"
        )
    return LAYOUTS[name](CHARSETS[codecs.lookup(charset).name])


def cast_columns_to_text(df: DataFrame) -> DataFrame:
    """Format every column as a string."""
    return df.withColumns({field.name: format_field(field) for field in df.schema})


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse the string columns read by a layout into ``schema``. Valid records have null ``reason`` and ``raw_text``.

    A record is ``malformed`` if it has the wrong number of fields. It is ``unreadable`` if any field fails type
    conversion (listed in ``bad_columns``) or if it contains bytes that are invalid in its charset.
    """
    parsed_df = records.withColumn(
        "typed", F.struct(*(parse_field(field).alias(field.name) for field in schema))
    )
    failed_columns = (
        F.when(F.isnotnull(name) & F.isnull(f"typed.{name}"), name)
        for name in schema.names
    )
    return (
        parsed_df.withColumn(
            "bad_columns", F.when(F.isnull("reason"), F.concat_ws(",", *failed_columns))
        )
        .withColumn(
            "reason",
            F.coalesce("reason", F.when(F.col("bad_columns") != "", "unreadable")),
        )
        .select(
            "typed.*",
            "reason",
            "bad_columns",
            F.when(F.isnotnull("reason"), F.col("raw_text")).alias("raw_text"),
        )
    )


def _escape_column(name: str) -> Column:
    text = F.replace(name, F.lit("\\"), F.lit("\\\\"))
    for character, letter in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(f"\\{letter}"))
    return F.coalesce(text, F.lit(NULL))


def _unescape_field(field: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, letter in ESCAPES.items():
            segment = F.replace(segment, F.lit(f"\\{letter}"), F.lit(character))
        return segment

    # After splitting on escaped backslashes, every remaining backslash starts an escape sequence.
    text = F.array_join(F.transform(F.split(field, r"\\\\"), unescape_segment), "\\")
    return F.when(~field.contains("\\"), field).when(field != NULL, text)
