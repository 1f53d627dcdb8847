"""Parse the weighing system's CSV files, mapping columns by each file's own header.

Files are semicolon-delimited ISO-8859-1 with LF or CRLF line endings. A field starting with a double
quote is quoted and may contain semicolons, line breaks and doubled quotes. Empty lines are skipped.

Spark's CSV source maps the columns of all files by position, can't split a file with quoted line
breaks, and can't reject a whole file for one malformed record. This module instead extracts records
and fields with built-in regex functions and parses the blocks of a large file in parallel.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    expr,
    first,
    get,
    inline,
    isnull,
    lag,
    last,
    left,
    length,
    lit,
    map_filter,
    map_from_arrays,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from tarebook.columns import ADDITIONAL_FIELDS, ColumnList
from tarebook.operators.joins import join_null_safe
from tarebook.session import BLOCK_BYTES
from tarebook.sources.file_stores import FILE_COLUMNS, FileStore
from tarebook.storage.scratch import materialize

ENCODING = "ISO-8859-1"

_HEAD_BYTES = 2048
_OPENING_QUOTE = r'(?<![^;\n])"'
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_RECORD = rf'(?:[^"\r\n]++|{_OPENING_QUOTE}{_INSIDE_QUOTES}"?|"|\r(?!\n))++'
_FIELD = rf'\G((?:"{_INSIDE_QUOTES}")?+[^;]*+);'
_QUOTED_PART = rf'\A"({_INSIDE_QUOTES})"'
_ENDS_OUTSIDE_QUOTES = (
    rf'\A(?:[^"]++|{_OPENING_QUOTE}{_INSIDE_QUOTES}"|(?<=[^;\n])")*+\z'
)


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV files, keyed by ``drop_id``.

    ``files`` has each file's ``header_names`` and, if the file is invalid, its first ``defect``
    (``unreadable``, ``no_header``, ``open_quote`` or ``too_wide``) and the ``defect_row_no``.
    ``rows`` has the records of all files, with a 1-based ``row_no`` within each file.
    """

    files: DataFrame
    rows: DataFrame

    @property
    def defective(self) -> DataFrame:
        return self.files.filter(col("defect").isNotNull())

    @property
    def sound_rows(self) -> DataFrame:
        """Records from files with no defect."""
        return join_null_safe(
            self.rows,
            materialize(self.defective.select("drop_id")),
            ["drop_id"],
            "left_anti",
        )


def read_csv_files(store: FileStore, files: DataFrame, columns: ColumnList) -> CsvFiles:
    """Parse the given files, each of which must have a unique ``drop_id``.

    ``columns`` maps the relevant header names to output columns. For duplicate header names, the first
    occurrence is used. Missing columns, missing trailing fields and empty fields become null.
    """
    header = col("header")
    record = col("record")
    fields = col("fields")
    raw_names = columns.raw_names
    positions = transform(
        lit(list(raw_names)), lambda name: array_position(header, name).cast("int") - 1
    )
    records = (
        _read_record_chunks(store, files)
        .withColumn("header", _split_fields(col("header_record")))
        .withColumns({"positions": positions, "width": size(header)})
        .select(
            "drop_id",
            "unreadable",
            "records_before",
            "header",
            "positions",
            "width",
            posexplode_outer("records").alias("index", "record"),
        )
        .withColumns(
            {
                "row_no": col("records_before") + col("index"),
                "fields": _split_fields(record),
            }
        )
    )
    defect = (
        when(col("unreadable"), "unreadable")
        .when(record.isNull(), "no_header")
        .when(_ends_in_quotes(record), "open_quote")
        .when(size(fields) > col("width"), "too_wide")
    )
    values = [
        expr(f"nullif(get(fields, positions[{index}]), '') AS `{name}`")
        for index, name in enumerate(raw_names.values())
    ]
    if columns.keeps_further:
        unmapped_names = array_except(header, lit(list(raw_names)))
        unmapped_values = transform(
            unmapped_names,
            lambda name: get(fields, array_position(header, name).cast("int") - 1),
        )
        additional_fields = map_filter(
            map_from_arrays(unmapped_names, unmapped_values),
            lambda _, value: value != "",
        )
        values.append(additional_fields.alias(ADDITIONAL_FIELDS))
    header_names = when(col("row_no") == 0, fields)
    parsed = materialize(
        records.select(
            "drop_id",
            "row_no",
            header_names.alias("header_names"),
            defect.alias("defect"),
            *values,
        )
    )
    headers_and_defects = parsed.filter("row_no = 0 OR defect IS NOT NULL").withColumn(
        "finding",
        when(
            col("defect").isNotNull(),
            struct(col("row_no").alias("defect_row_no"), "defect"),
        ),
    )
    file_summaries = headers_and_defects.groupBy("drop_id").agg(
        F.max("header_names").alias("header_names"), F.min("finding").alias("finding")
    )
    return CsvFiles(
        file_summaries.select("drop_id", "header_names", "finding.*"),
        parsed.filter("row_no > 0").drop("header_names", "defect"),
    )


def read_headers(store: FileStore, files: DataFrame) -> DataFrame:
    """Return each file's ``header_names``, or null if the header is missing or has an unclosed quote.

    Only the first bytes of each file are read, unless the header extends beyond them.
    """
    heads = store.heads(files, _HEAD_BYTES).withColumn(
        "text", decode("content", ENCODING)
    )
    is_truncated = (length("content") == _HEAD_BYTES) & ~col("text").rlike(
        rf"\A(?:\r?\n)*+{_RECORD}\r?\n"
    )
    heads = materialize(
        heads.select(
            *files.columns,
            _first_record().alias("header_record"),
            is_truncated.alias("is_cut"),
        )
    )
    headers = heads.filter("is_cut IS NOT TRUE").select("drop_id", "header_record")
    if not (truncated := heads.filter("is_cut").select(*files.columns)).isEmpty():
        headers = headers.union(
            _read_record_chunks(*store.fetch(truncated))
            .filter("records_before = 0")
            .select(*headers.columns)
        )
    header = col("header_record")
    return headers.select(
        "drop_id",
        when(~_ends_in_quotes(header), _split_fields(header)).alias("header_names"),
    )


def _ends_in_quotes(text: Column) -> Column:
    return text.contains('"') & ~text.rlike(_ENDS_OUTSIDE_QUOTES)


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_PART, 1), lit('""'), lit('"'))
    suffix = regexp_replace(field, _QUOTED_PART, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def _split_fields(record: Column) -> Column:
    quoted_fields = regexp_extract_all(concat(record, lit(";")), lit(_FIELD), 1)
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(record, ";")
    )


def _first_record() -> Column:
    return regexp_substr("text", lit(_RECORD))


def _read_record_chunks(store: FileStore, files: DataFrame) -> DataFrame:
    """Read chunks of complete ``records``, each with its file's ``header_record`` and a ``records_before`` offset."""
    block_bytes = BLOCK_BYTES.of(files.sparkSession)
    files = files.select("drop_id", *FILE_COLUMNS)
    is_large = col("size_bytes") > block_bytes

    def read_text_blocks(selected_files: DataFrame) -> DataFrame:
        blocks = store.blocks(selected_files, block_bytes)
        return blocks.select(
            "drop_id", "block_no", decode("content", ENCODING).alias("text")
        )

    chunks = read_text_blocks(files.filter(~is_large)).select(
        "drop_id",
        "text",
        _first_record().alias("header_record"),
        lit(0).cast("bigint").alias("records_before"),
    )
    if not files.filter(is_large).isEmpty():
        aligned_chunks = materialize(
            _align_to_record_boundaries(
                materialize(read_text_blocks(files.filter(is_large)))
            )
        )
        chunks = chunks.unionByName(_with_header_and_offset(aligned_chunks))
    records = regexp_extract_all("text", lit(_RECORD), 0)
    return chunks.withColumns({"unreadable": isnull("text"), "records": records}).drop(
        "text"
    )


def _record_remainder_length() -> Column:
    """Return the remaining length of the current record, assuming ``text`` starts inside a quoted field."""
    return length(regexp_extract(concat(lit('"'), "text"), _RECORD, 0)) - 1


def _resolve_quote_states(blocks: DataFrame) -> DataFrame:
    """Determine whether each block starts inside quotes (``starts_open``) and where that record began (``owner``).

    Each block is scanned for both possible start states. If both give the same end state, the block resets
    the state; otherwise it preserves or toggles it. The per-file window thus needs only a few flags per block.
    """
    text = coalesce("text", lit(""))
    flags = blocks.select(
        "drop_id",
        "block_no",
        _ends_in_quotes(text).cast("int").alias("opens"),
        _ends_in_quotes(concat(lit('"'), text)).cast("int").alias("stays_open"),
        (_record_remainder_length() < length(text)).alias("outlasts_open_record"),
    )
    file_window = Window.partitionBy("drop_id").orderBy("block_no")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flips, opens = col("flips"), col("opens")
    flips_before_reset = F.max(when(opens == col("stays_open"), flips - opens)).over(
        file_window
    )
    record_start_block = when(
        ~col("starts_open") | col("outlasts_open_record"), col("block_no")
    )
    in_last_record = col("block_no") > F.max(record_start_block).over(full_window)
    return (
        flags.withColumn("flips", F.sum(opens).over(file_window))
        .withColumn(
            "ends_open", (flips - coalesce(flips_before_reset, lit(0))) % 2 == 1
        )
        .withColumn("starts_open", lag("ends_open", 1, False).over(file_window))
        .select(
            "drop_id",
            "block_no",
            "starts_open",
            F.max(record_start_block).over(preceding_window).alias("owner"),
            (in_last_record & last("ends_open").over(full_window)).alias(
                "never_closed"
            ),
        )
    )


def _align_to_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Reassemble each multiline record that spans blocks in the block where it starts.

    Blocks after an unclosed quote are not collected, since the block containing the opening quote
    is enough to flag the file as malformed.
    """
    remainder_length = when(col("starts_open"), _record_remainder_length()).otherwise(0)
    head = struct(col("owner").alias("piece_no"), left("text", "carried").alias("part"))
    tail = struct(
        col("block_no").alias("piece_no"),
        substr("text", col("carried") + 1).alias("part"),
    )
    parts = (
        blocks.join(_resolve_quote_states(blocks), ["drop_id", "block_no"])
        .filter("text IS NULL OR NOT never_closed")
        .withColumn("carried", remainder_length)
        .select("drop_id", "block_no", inline(array(head, tail)))
        .filter("piece_no IS NOT NULL AND (part IS NULL OR part != '' OR block_no = 0)")
    )
    merged_text = array_join(
        array_sort(collect_list(struct("block_no", "part")))["part"], ""
    )
    all_parts_read = count("part") == count("*")
    return parts.groupBy("drop_id", "piece_no").agg(
        when(all_parts_read, merged_text).alias("text")
    )


def _with_header_and_offset(chunks: DataFrame) -> DataFrame:
    """Add the file's header and the count of preceding records to each non-empty chunk.

    For a file with no records or with an unreadable chunk, keep a single chunk to report the defect.
    """
    file_window = Window.partitionBy("drop_id").orderBy("piece_no")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    record_count = col("records")
    chunk_no = col("piece_no")
    defect_chunk_no = coalesce(
        F.min(when(record_count.isNull(), chunk_no)).over(full_window),
        when(F.max(record_count).over(full_window) == 0, 0),
    )
    chunk_offsets = (
        chunks.select(
            "drop_id",
            "piece_no",
            regexp_count("text", lit(_RECORD)).alias("records"),
            _first_record().alias("first_record"),
        )
        .withColumn("telling_piece", defect_chunk_no)
        .filter(coalesce(chunk_no == col("telling_piece"), record_count > 0))
        .select(
            "drop_id",
            "piece_no",
            first("first_record").over(file_window).alias("header_record"),
            coalesce(
                F.sum(record_count).over(file_window) - record_count, lit(0)
            ).alias("records_before"),
        )
    )
    return chunks.join(chunk_offsets, ["drop_id", "piece_no"]).drop("piece_no")
