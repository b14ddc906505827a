"""Parse CSV text into numbered records and fields.

Spark's CSV reader applies one header to all files, has no record numbers, does not distinguish '' from a missing
field, and lets one unclosed quote consume the following records. Records are therefore parsed with a regular
expression inside the JVM, using the same expression for files of every size.

The dialect: comma delimiters, LF or CRLF line endings, and double-quoted fields that may contain commas, line breaks
and doubled quotes. A field spans multiple lines only if it has a closing quote, directly before a comma or line
ending, within ``MAX_FIELD_LINES``. Any other unclosed quote is a literal character and affects only its own line.
Backslashes and quotes inside unquoted fields are also literal. A byte-order mark and empty lines are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.joins import prepare_lookup_table
from kerbline.operators.projection import with_column_no_pushdown
from kerbline.sources.scratch import checkpoint_rows, checkpoint_with_metrics

MAX_FIELD_LINES = 10_000
LINES_PER_CHUNK = 2**14

# All quantifiers are possessive, so matching never backtracks or overflows the stack on long fields.
_QUOTED_LINE = r'[^"\n]*+(?:""[^"\n]*+)*+'
_CONTINUATION_LINES = rf"(?:\n{_QUOTED_LINE}){{1,{MAX_FIELD_LINES - 1}}}+"
_LINE_END = r"\r?(?:\n|\z)"
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_CLOSING_QUOTE = rf'"(?=,|{_LINE_END})'
_STRIP_BOM_SQL = r"if(startswith(content, '\ufeff'), substr(content, 2), content)"


def _build_field_pattern(closing_pattern: str) -> str:
    return rf'(?:"{_QUOTED_LINE}(?:"|{_CONTINUATION_LINES}(?:{closing_pattern})))?+{_UNQUOTED_TEXT}'


def _build_record_pattern(field_pattern: str) -> str:
    return rf'[^"\r\n]++(?={_LINE_END})|(?!{_LINE_END}){field_pattern}(?:,{field_pattern})*+'


_FIELD_PATTERN = _build_field_pattern(_CLOSING_QUOTE)
_RECORD_PATTERN = _build_record_pattern(_FIELD_PATTERN)
# A quoted field that is still open at the end of a chunk may be closed in the next chunk.
_PARTIAL_RECORD_PATTERN = _build_record_pattern(
    _build_field_pattern(rf"{_CLOSING_QUOTE}|\z")
)


def split_fields(text: str) -> Column:
    """Split a record into an array of unquoted fields. An empty string gives an empty array."""
    fields = f"regexp_extract_all(concat({text}, ','), r'({_FIELD_PATTERN}),', 1)"
    is_quoted = """startswith(field, '"') AND endswith(field, '"') AND field != '"'"""
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return F.expr(f"""CASE WHEN {text} = '' THEN array()
                 WHEN contains({text}, '"') THEN transform({fields}, field -> if({is_quoted}, {unquoted}, field))
                 ELSE split({text}, ',') END""")


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` column parsed from each file's full ``content``. It is empty for a file with no records."""
    first_record = F.expr(f"regexp_extract({_STRIP_BOM_SQL}, r'{_RECORD_PATTERN}', 0)")
    return with_column_no_pushdown(
        files.withColumn("text", first_record), "header", split_fields("text")
    ).drop("text")


def parse_records_from_contents(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into one row per record: ``record_no`` (0 for the header), ``text``, ``fields``.

    Other columns are preserved. A file with no records still produces a header row with no fields.
    Requires no shuffle and supports streaming DataFrames.
    """
    return _split_records(files, _STRIP_BOM_SQL)


def _split_records(texts: DataFrame, content: str) -> DataFrame:
    passthrough_columns = [name for name in texts.columns if name != "content"]
    records_sql = f"posexplode_outer(regexp_extract_all({content}, r'{_RECORD_PATTERN}', 0)) AS (record_no, text)"
    numbered_records = texts.selectExpr(*passthrough_columns, records_sql).fillna(
        {"record_no": 0, "text": ""}
    )
    return with_column_no_pushdown(numbered_records, "fields", split_fields("text"))


def parse_records_from_lines(lines: DataFrame) -> DataFrame:
    """Parse records like :func:`parse_records_from_contents`, for files that are too large for one task.

    ``lines`` is an unshuffled scan with ``file_name``, ``block`` (the offset of the line's input split) and
    ``line``. Lines are grouped into chunks of bounded size. A trailing partial record carries over to the next
    chunk, and each chunk is then parsed like a small file. A filter on ``earlier_records`` prunes whole chunks.
    """
    # One task reads each block sequentially, so line numbers increase within a block, even on task retries.
    numbered_lines = lines.withColumn("line_no", F.monotonically_increasing_id())
    numbered_lines = numbered_lines.withColumn(
        "chunk", F.expr(f"struct(block, line_no div {LINES_PER_CHUNK})")
    )
    chunk_key = ["file_name", "chunk"]
    content_sql = r"concat(array_join(sort_array(collect_list(struct(line_no, line))).line, '\n'), '\n') AS content"
    chunks = checkpoint_rows(
        numbered_lines.repartition(*chunk_key)
        .groupBy(*chunk_key)
        .agg(F.expr(content_sql))
    )
    records_sql = "left(concat(received, content), length(received) + length(content) - length(handed_on))"
    return (
        _split_records(
            chunks.join(
                prepare_lookup_table(_resolve_chunk_carryover(chunks)), chunk_key
            ),
            records_sql,
        )
        .filter("text != '' OR is_last AND earlier_records = 0")
        .selectExpr(
            "file_name",
            "earlier_records + record_no AS record_no",
            "text",
            "fields",
            "earlier_records",
        )
    )


def _resolve_chunk_carryover(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's incoming (``received``) and outgoing (``handed_on``) carryover, and ``earlier_records``.

    Starts by assuming no carryover, then reparses chunks whose input differs from the previous chunk's output until
    the result converges. One extra pass is nearly always enough, and files without multiline fields need none.
    """
    chunk_key = ["file_name", "chunk"]
    file_window = Window.partitionBy("file_name").orderBy("chunk")
    window_columns = {
        "offered": F.lag("handed_on", default="").over(file_window),
        "earlier_records": F.sum("records").over(file_window) - F.col("records"),
        "is_last": F.lead("chunk").over(file_window).isNull(),
    }
    endings = _parse_chunk_endings(chunks.withColumn("received", F.lit("")))
    while True:
        carryover, has_stale = checkpoint_with_metrics(
            endings.withColumns(window_columns), F.expr("any(offered != received)")
        )
        if not has_stale:
            outgoing_sql = "if(is_last, '', handed_on) AS handed_on"
            return carryover.selectExpr(
                *chunk_key, "received", outgoing_sql, "earlier_records", "is_last"
            )
        stale_chunks = carryover.filter("offered != received").selectExpr(
            *chunk_key, "offered AS received"
        )
        resolved = carryover.filter("offered = received").select(*endings.columns)
        endings = resolved.union(
            _parse_chunk_endings(
                chunks.join(prepare_lookup_table(stale_chunks), chunk_key)
            )
        )


def _parse_chunk_endings(chunks: DataFrame) -> DataFrame:
    """Count each chunk's complete records and extract its trailing partial record.

    Only a partial record includes the chunk's final line break, which is how it is detected.
    """
    matches = F.expr(
        f"regexp_extract_all(concat(received, content), r'{_PARTIAL_RECORD_PATTERN}', 0)"
    )
    has_partial_record = r"coalesce(endswith(try_element_at(found, -1), '\n'), false)"
    return with_column_no_pushdown(chunks, "found", matches).selectExpr(
        "file_name",
        "chunk",
        "received",
        f"if({has_partial_record}, element_at(found, -1), '') AS handed_on",
        f"size(found) - int({has_partial_record}) AS records",
    )
