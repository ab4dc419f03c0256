"""CSV lines as typed records, bound by the names in each file's header.

Lines follow RFC 4180: fields are parted by commas, a field with a comma or
quote is quoted, and quotes inside it are doubled.  Quotes cut a line into
stretches that lie outside and inside quoted fields by turns, so one pass over
these both checks the quoting and finds the fields, however long they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlens.functions.text import trim_ws

END = "\u001f"  # parts the fields found; control characters are no CSV text
AMOUNT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def csv_fields(text: Column) -> Column:
    """The fields of a line without their quotes, or null if its quoting is wrong.

    One carriage return at the end is no data.
    """
    line = F.when(F.endswith(text, F.lit("\r")), F.left(text, F.length(text) - 1)).otherwise(text)
    parts = F.split(line, '"')
    last = F.size(parts) - 1

    def well_placed(part: Column, i: Column) -> Column:
        # Outside, a field begins or ends at a comma or at an end of the line, and
        # nothing at all between two quoted stretches is a doubled quote.
        return ((i % 2 == 1) | (part == "")
                | (((i == 0) | F.startswith(part, F.lit(",")))
                   & ((i == last) | F.endswith(part, F.lit(",")))))

    def value(part: Column, i: Column) -> Column:
        doubled = (part == "") & (i > 0) & (i < last)
        return (F.when(i % 2 == 1, part).when(doubled, '"')
                .otherwise(F.translate(part, ",", END)))

    good = ((last % 2 == 0) & ~F.contains(line, F.lit(END))
            & F.forall(F.transform(parts, well_placed), lambda ok: ok))
    return F.when(good, F.split(F.array_join(F.transform(parts, value), ""), END))


def with_headers(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, text, header, fields) of every line (file_name, line_no,
    text) after its file's first, which names the columns.

    A file's first line is kept too, with null ``fields`` and ``is_header`` set.
    Lines delivered more than once count once.
    """
    lines = lines.select("file_name", "line_no", "text").distinct()
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("_first"),
                                           F.min_by("text", "line_no").alias("_names"))
    names = F.transform(csv_fields(F.col("_names")), lambda c: F.lower(trim_ws(c)))
    is_header = F.col("line_no") == F.col("_first")
    return (lines.join(first.withColumn("header", names).drop("_names"), "file_name")
            .select("file_name", "line_no", "text", "header", is_header.alias("is_header"),
                    F.when(~is_header, csv_fields(F.col("text"))).alias("fields")))


def _typed(value: str, kind: T.DataType) -> Column:
    """A text column in its type, null where the text is no such value."""
    if isinstance(kind, T.DecimalType):
        text = trim_ws(value)
        return F.when(text.rlike(AMOUNT), text.try_cast(kind))
    if isinstance(kind, T.DateType):
        return F.when(F.col(value).rlike(DAY), F.col(value).try_cast(kind))
    return F.col(value).try_cast(kind)


def typed_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """(file_name, line_no, the columns of ``schema``, reason) from ``with_headers``.

    Columns are found by name, whatever their order; one that a file lacks is
    null, as are empty fields.  Amounts are rounded half up to their type.
    ``reason`` says why a line cannot be read, and is null if it can.
    """
    shape = (F.when(F.col("header").isNull(), "unreadable header")
             .when(F.col("fields").isNull(), "wrong quoting")
             .when(F.size("fields") != F.size("header"), "wrong number of fields"))
    found = records.select("file_name", "line_no", shape.alias("_shape"), *(
        F.nullif(F.get("fields", F.array_position("header", f.name) - 1), F.lit(""))
        .alias(f"_{f.name}") for f in schema.fields))
    typed = found.withColumns({f.name: _typed(f"_{f.name}", f.dataType) for f in schema.fields})
    unreadable = F.coalesce(*(
        F.when(F.col(f.name).isNull() & F.col(f"_{f.name}").isNotNull(), f"unreadable:{f.name}")
        for f in schema.fields))
    return typed.select("file_name", "line_no", *schema.names,
                        F.coalesce("_shape", unreadable).alias("reason"))
