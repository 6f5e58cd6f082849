"""Column functions for incident records: times, coordinates, districts, points.

All of them are native Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text the feed writes: ISO with milliseconds, or a space-separated
# form without fractions.
ISO_MILLIS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\z"
SPACE_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Text that a CSV reader with default settings reads as a missing value.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan",
    "NULL", "null", "None", "<NA>", "#N/A",
]

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Every white-space character: Unicode White_Space plus the four
# information separators U+001C to U+001F.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"

WORLD = (-90, 90, -180, 180)
SRID_WGS84 = 4326
WIDE_DECIMAL = "decimal(38,18)"
COORD_DECIMAL = "decimal(9,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$", "")


def parse_timestamp(c, errors: str = "raise") -> Column:
    """Zone-less timestamp from ``yyyy-MM-ddTHH:mm:ss.SSS`` or ``yyyy-MM-dd HH:mm:ss``.

    Fractional seconds are kept.  With ``errors="raise"`` any other text (or an
    impossible date) fails the job; with ``errors="coerce"`` it becomes NULL.
    NULL input stays NULL.
    """
    s = _col(c)
    shaped = s.rlike(ISO_MILLIS) | s.rlike(SPACE_SECONDS)
    ts = F.when(shaped, s.try_cast("timestamp_ntz"))
    if errors == "coerce":
        return ts
    if errors != "raise":
        raise ValueError("errors must be 'raise' or 'coerce'")
    return F.when(s.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        ts.isNull(), F.raise_error(F.concat(F.lit("unparseable timestamp: "), s))
    ).otherwise(ts)


def is_missing_token(c) -> Column:
    """True when the text is NULL or exactly one of the missing-value tokens."""
    s = _col(c)
    return s.isNull() | s.isin(MISSING_TOKENS)


def is_numeric_text(c) -> Column:
    """True when the trimmed text is a finite decimal number (NULL -> False)."""
    return F.coalesce(strip_ws(c).rlike(NUMBER), F.lit(False))


def coordinate_value(c) -> Column:
    """Lenient number from text: missing, NaN, infinite or malformed -> NULL.

    The value is an exact decimal so that range tests and rounding see the
    written digits, not a binary approximation.  A number too large for the
    decimal also gives NULL; :func:`coordinate_status` still calls it numeric.
    """
    t = strip_ws(c)
    return F.when(t.rlike(NUMBER), t.try_cast(WIDE_DECIMAL))


def _significant(c) -> Column:
    """The digits of a number's text from its first to its last that isn't 0."""
    digits = F.regexp_replace(F.regexp_replace(strip_ws(c), r"[eE].*", ""), r"[^0-9]", "")
    return F.regexp_replace(digits, "^0+|0+$", "")


def within_bounds(c, low, high) -> Column:
    """Whether the number as written lies in ``[low, high]``.

    :func:`coordinate_value` rounds beyond 18 decimals.  A value that lands on a
    bound that way is compared with it by all of its digits.
    """
    value = coordinate_value(c)
    inside = value.between(F.lit(low), F.lit(high))
    for bound, outward in ((low, low < 0), (high, high > 0)):
        digits = str(abs(Decimal(str(bound))).normalize()).replace(".", "").split("E")[0].strip("0")
        beyond = _significant(c) > digits if outward else _significant(c) < digits
        inside = inside & ~((value == F.lit(bound)) & beyond)
    return inside


def coordinate_status(lat, lon, bounds=WORLD) -> Column:
    """``'ok'``, ``'missing_coordinates'`` or ``'out_of_bounds'`` for a coordinate pair.

    Missing means NULL, empty, NaN, infinite or non-numeric text in either
    column; bounds are inclusive and tested before any rounding.
    """
    lat_min, lat_max, lon_min, lon_max = bounds
    in_range = within_bounds(lat, lat_min, lat_max) & within_bounds(lon, lon_min, lon_max)
    return (
        F.when(~(is_numeric_text(lat) & is_numeric_text(lon)), F.lit("missing_coordinates"))
        .when(F.coalesce(in_range, F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("out_of_bounds"))
    )


def round_coordinate(c, scale: int = 6) -> Column:
    """Round half to even at ``scale`` decimals and store as ``decimal(9,6)``."""
    return F.bround(_col(c), scale).cast(COORD_DECIMAL)


def normalize_district(c) -> Column:
    """Trimmed district text; digit-only codes lose leading zeros (``' 008 '`` -> ``'8'``).

    Empty text and the literal ``nan`` become NULL; other text is only trimmed.
    """
    t = strip_ws(c)
    return (
        F.when(t.isNull() | (t == "") | (t == "nan"), F.lit(None).cast("string"))
        .when(t.rlike(r"^[0-9]+\z"), F.regexp_replace(t, r"^0+(?=[0-9])", ""))
        .otherwise(t)
    )


def make_point(lat, lon, srid: int = SRID_WGS84) -> Column:
    """Point struct ``(lat, lon, srid)`` of doubles, latitude first."""
    return F.struct(
        _col(lat).cast("double").alias("lat"),
        _col(lon).cast("double").alias("lon"),
        F.lit(srid).cast("int").alias("srid"),
    )


def point_wkt(lat, lon) -> Column:
    """``POINT(lat lon)`` text with both values in plain decimal form."""
    return F.concat(
        F.lit("POINT("), _col(lat).cast("string"), F.lit(" "), _col(lon).cast("string"), F.lit(")")
    )


def day_of(c) -> Column:
    """Calendar day of a zone-less timestamp."""
    return F.to_date(_col(c))


def days_before(c, n: int) -> Column:
    return F.date_sub(_col(c), n)


def grid_cell(c, cell_deg: str | Decimal = "0.01") -> Column:
    """``floor(value / cell_deg)`` computed exactly on a decimal coordinate."""
    step = F.lit(Decimal(str(cell_deg)))
    return F.floor(_col(c) / step).cast("bigint")
