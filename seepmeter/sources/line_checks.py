"""Validate the lines of a delivery and parse them into typed records.

Spark's CSV reader accepts stray quotes, rounds excess decimal places and does not report a
record's source line, so lines are validated with regular expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import chain, count
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    forall,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructType

from seepmeter.plans.skew import SizeAwareLookup
from seepmeter.schemas import STAR_TABLES
from seepmeter.sources.delivery import FILE_KEY, LINE_POSITION_KEY, Delivery

# Validation verdicts in order of precedence: each line gets the first that applies.
BLANK = "blank"
HEADER = "header"
BAD_FILE = "bad_file"
BAD_SHAPE = "bad_shape"
MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"
LOADED = "loaded"
REJECTION_REASONS = (BAD_FILE, BAD_SHAPE, MISSING_KEY, BAD_VALUE)

MAX_EXTRA_COLUMNS = 2000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


class CsvLineValidator:
    """Validates the files of the given ``tables`` against their headers, which are read eagerly.

    A file is valid if line 1 exactly matches its table's header. With ``by_name``, each declared
    column must appear exactly once, in any order, and extra columns are kept as strings.
    """

    def __init__(
        self,
        delivery: Delivery,
        tables: Sequence[str] = tuple(STAR_TABLES),
        by_name: bool = False,
    ) -> None:
        self._delivery = delivery
        self._by_name = by_name
        first_lines_df = delivery.first_lines(col("table_name").isin(*tables))
        self._headers = SizeAwareLookup(
            _parse_valid_headers(first_lines_df, by_name), FILE_KEY
        )
        self._further = _resolve_extra_columns(self._headers.rows) if by_name else {}

    def check(self, table: str) -> DataFrame:
        """Validate a table's lines, returning a typed ``record`` if valid or else the ``raw_line``.

        Rows are keyed by ``LINE_POSITION_KEY``. The ``verdict`` treats every line as data, so
        headers are rejected because column names do not parse as dates or numbers.
        :meth:`not_loaded` reclassifies them afterwards.
        """
        schema = STAR_TABLES[table]
        lines_df = self._headers.join(
            self._delivery.lines(col("table_name") == table), "left"
        )
        positions = [
            col("places")[i] if self._by_name else i for i in range(len(schema))
        ]
        raw_values = [get("fields", position) for position in positions]
        verdict = (
            when(_is_blank(), BLANK)
            .when(col("header").isNull(), BAD_FILE)
            .when(~array_size("fields").eqNullSafe(array_size("header")), BAD_SHAPE)
            .when(raw_values[0] == "", MISSING_KEY)
            .when(_matches_schema_types(schema, raw_values), LOADED)
            .otherwise(BAD_VALUE)
        )
        declared_cols = (
            _empty_to_null(raw).try_cast(f.dataType).alias(f.name)
            for f, raw in zip(schema, raw_values)
        )
        extra_cols = (
            _empty_to_null(
                get("fields", array_position("header", key).cast("int") - 1)
            ).alias(name)
            for key, name in self._further.get(table, {}).items()
        )
        is_loaded = col("verdict") == LOADED
        return _with_non_inlined_column(
            _with_parsed_fields(lines_df), "verdict", verdict
        ).select(
            *LINE_POSITION_KEY,
            "verdict",
            when(~is_loaded, col("raw_line")).alias("raw_line"),
            when(is_loaded, struct(*declared_cols, *extra_cols)).alias("record"),
        )

    def strays(self) -> DataFrame:
        """Return lines of files matching no known table, like :meth:`check` without ``record``."""
        lines_df = self._delivery.lines(~col("table_name").isin(*STAR_TABLES))
        verdict = when(_is_blank(), BLANK).otherwise(BAD_FILE)
        return lines_df.select(*LINE_POSITION_KEY, verdict.alias("verdict"), "raw_line")

    def not_loaded(self, validated_df: DataFrame) -> DataFrame:
        """Return the lines that produced no record, with their ``line_no`` and final verdict."""
        numbered_df = self._delivery.numbered(
            validated_df.where(col("verdict") != LOADED), validated_df
        )
        is_header = (col("line_no") == 1) & (col("verdict") != BLANK)
        verdict = when(is_header, HEADER).otherwise(col("verdict"))
        return numbered_df.select(
            *FILE_KEY, "line_no", "raw_line", verdict.alias("verdict")
        )


def _parse_valid_headers(first_lines_df: DataFrame, by_name: bool) -> DataFrame:
    """Return each valid file's ``header`` and the positions (``places``) of its declared columns.

    Header entries are formatted as ``<occurrence>:<name>`` to disambiguate duplicate names.
    """
    table = col("table_name")
    names = col("fields")
    declared_names = coalesce(
        *(when(table == n, lit(s.names)) for n, s in STAR_TABLES.items())
    )

    def count_occurrences(values: Column, name: Column) -> Column:
        return array_size(values) - array_size(array_remove(values, name))

    def format_entry(name: Column, position: Column) -> Column:
        return concat_ws(
            ":", count_occurrences(F.slice(names, 1, position + 1), name), name
        )

    has_each_column_once = forall(
        declared_names, lambda name: count_occurrences(names, name) == 1
    )
    is_valid = (
        has_each_column_once
        if by_name
        else col("raw_line") == array_join(declared_names, ",")
    )
    positions = transform(
        declared_names, lambda name: array_position(names, name).cast("int") - 1
    )
    valid_df = _with_parsed_fields(first_lines_df).where(is_valid)
    return valid_df.select(
        *FILE_KEY,
        transform(names, format_entry).alias("header"),
        positions.alias("places"),
    )


def _resolve_extra_columns(headers_df: DataFrame) -> dict[str, dict[str, str]]:
    """Map each table's undeclared header entries to unique output column names.

    Spark column names are case-insensitive, so names that collide ignoring case get a numeric suffix.
    """
    entries_df = headers_df.select("table_name", explode("header")).distinct()
    declared_entries = {
        (table, f"1:{name}") for table, s in STAR_TABLES.items() for name in s.names
    }
    extra_entries = (
        set(map(tuple, entries_df.take(MAX_EXTRA_COLUMNS + len(declared_entries) + 1)))
        - declared_entries
    )
    if len(extra_entries) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the delivery has over {MAX_EXTRA_COLUMNS} undeclared columns"
        )
    extra_cols = {table: {} for table in STAR_TABLES}
    for table, entry in sorted(extra_entries):
        name = entry.partition(":")[2] or "unnamed"
        used_names = {
            used.lower()
            for used in (*STAR_TABLES[table].names, *extra_cols[table].values())
        }
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        extra_cols[table][entry] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
    return extra_cols


def _with_parsed_fields(lines_df: DataFrame) -> DataFrame:
    """Add a ``fields`` array of unquoted values, or null if the line's quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    line = col("raw_line")
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), transform(raw_fields, unquote)
    )
    return _with_non_inlined_column(lines_df, "fields", fields)


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once instead of in every filter that references it.

    Unlike a plain column, a generator's output is not inlined into downstream expressions.
    """
    return df.withColumn(name, explode(array(value)))


def _is_blank() -> Column:
    return coalesce(trim("raw_line") == "", lit(True))


def _empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def _matches_schema_types(schema: StructType, raw_values: Sequence[Column]) -> Column:
    """Check that every field is either empty or a plain literal of its declared type.

    A single regex validates all fields, because per-field checks would make the generated code too
    large for the JVM to compile. Casts are used only to range-check dates and integers.
    """
    typed_fields = [
        (f.dataType, raw)
        for f, raw in zip(schema, raw_values)
        if f.dataType != StringType()
    ]
    pattern = ",".join(
        f"(?>{_regex_for_type(data_type)}|)" for data_type, _ in typed_fields
    )
    matches_format = concat_ws(",", *(raw for _, raw in typed_fields)).rlike(
        rf"\A{pattern}\z"
    )
    range_checks = (
        (raw == "") | raw.try_cast(data_type).isNotNull()
        for data_type, raw in typed_fields
        if not isinstance(data_type, DecimalType)
    )
    return reduce(and_, range_checks, matches_format)


def _regex_for_type(data_type: DataType) -> str:
    match data_type:
        case DateType():
            return r"(?!0000)\d{4}-\d{2}-\d{2}"
        case DecimalType(precision=precision, scale=scale):
            return rf"-?0*\d{{1,{precision - scale}}}(?:\.\d{{1,{scale}}})?"
        case _:
            return r"-?\d++"
