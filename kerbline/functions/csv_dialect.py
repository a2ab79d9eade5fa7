"""CSV dialect for the feeds: splits records into fields and parses fields into typed values.

Spark's casts are too permissive for import validation: they accept ``1.5d`` as a number and
``08:00:00`` as a timestamp. Each value's format is therefore validated before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contents of a quoted field. Possessive quantifiers keep stack usage constant on long fields.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'

_NUMBER = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
_CLOCK_TIME = r"\A *(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
_ZONE = r"(Z| UTC|[+-]\d\d(:\d\d)?)"


class CsvDialect:
    """The default, strict CSV dialect for feeds.

    Fields are comma-separated and either contain no double quotes or are fully quoted, with
    embedded quotes escaped by doubling. An unquoted empty field is null and a quoted one is the
    empty string. Numbers are decimal. Timestamps are ISO 8601 with a space or ``T`` separator,
    and default to UTC if no offset is given.

    All parsing methods return null for malformed input.
    """

    name = "strict"
    field_pattern = rf'(?:"{QUOTED_TEXT}"|[^",]*+)'
    ends_lines_at_cr = False

    @property
    def record_pattern(self) -> str:
        """A regex matching a correctly quoted record, compatible with both Python and Java."""
        return f"{self.field_pattern}(?:,{self.field_pattern})*+"

    def is_misencoded(self, record_text: Column, is_header: Column) -> Column:
        return ~is_header & ~F.is_valid_utf8(record_text)

    def fields(self, record_text: Column) -> Column:
        """Split a record into raw fields, preserving their quotes."""
        quoted_fields = F.regexp_extract_all(
            F.concat(record_text, F.lit(",")), F.lit(f"({self.field_pattern}),"), 1
        )
        return F.when(~record_text.contains('"'), F.split(record_text, ",")).when(
            record_text.rlike(rf"\A{self.record_pattern}\z"), quoted_fields
        )

    def text(self, field: Column) -> Column:
        unquoted = F.substring(field, F.lit(2), F.length(field) - 2)
        unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).when(field != "", field)

    def number(self, text: Column) -> Column:
        return F.when(text.rlike(_NUMBER), text).try_cast("double")

    def timestamp(self, text: Column) -> Column:
        with_zone = F.when(text.rlike(rf"{_CLOCK_TIME}{_ZONE} *\z"), text).when(
            text.rlike(rf"{_CLOCK_TIME} *\z"), F.concat(F.rtrim(text), F.lit("Z"))
        )
        return with_zone.try_cast("timestamp")


STRICT = CsvDialect()
