"""Typed values <-> binary cells, with the stored byte layouts of the cell store.

speed DOUBLE 8 bytes IEEE big-endian; fuel FLOAT 4 bytes IEEE; odometer
BIGINT 8, passengers INT 4 and heading SMALLINT 2 bytes two's complement
big-endian; door_open BOOLEAN one byte (FF true, 00 false, non-zero reads
true); driver_note STRING UTF-8; extra STRING compact JSON UTF-8; raw_frame
BINARY as is.  All conversions are Spark built-ins (hex, conv, shifts and
the JDK's float bit conversions), so they run in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.times import epoch_millis_utc

STATUS_FAMILY = "STATUS"
# Qualifier -> Spark type of the decoded value.
STATUS_TYPES = {
    "speed": "double",
    "heading": "smallint",
    "odometer": "bigint",
    "passengers": "int",
    "fuel": "float",
    "door_open": "boolean",
    "driver_note": "string",
    "extra": "string",
    "raw_frame": "binary",
}
# Fixed widths in bytes.
WIDTHS = {"speed": 8, "fuel": 4, "odometer": 8, "passengers": 4, "heading": 2, "door_open": 1}
# Session setting under which JSON objects may repeat a key, as the standard allows.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
# Insignificant JSON white space outside string literals.
_JSON_SPACE = r'("(?:[^"\\]|\\.)*+")|[ \t\n\r]+'


def _int_bytes(x: Column, width: int) -> Column:
    """Two's complement big-endian bytes of an integer, `width` bytes."""
    digits = F.lpad(F.hex(x.cast("bigint")), 16, "0")
    return F.unhex(F.substring(digits, 17 - 2 * width, 2 * width))


def compact_json(text: Column) -> Column:
    """JSON without insignificant white space; key order and value text kept."""
    return F.regexp_replace(text, _JSON_SPACE, "$1")


def valid_json(text: Column) -> Column:
    """Whether the whole text is one JSON value.

    The parser stops after the first value, so the text is tried inside a list and inside an
    object: what follows a value can't fit both.  Keys may repeat if the session sets
    REPEATED_KEYS.
    """
    inside = (F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.try_parse_json(inside[0]).isNotNull() & F.try_parse_json(inside[1]).isNotNull() & (F.trim(text) != "")


def encode_value(qualifier: str, x: Column) -> Column:
    """Bytes of one typed value."""
    if qualifier == "speed":
        return _int_bytes(F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), x.cast("double")), 8)
    if qualifier == "fuel":
        return _int_bytes(F.reflect(F.lit("java.lang.Float"), F.lit("floatToIntBits"), x.cast("float")), 4)
    if qualifier in ("odometer", "passengers", "heading"):
        return _int_bytes(x, WIDTHS[qualifier])
    if qualifier == "door_open":
        return F.unhex(F.when(x, F.lit("FF")).otherwise(F.lit("00")))
    if qualifier == "driver_note":
        return F.encode(x, "UTF-8")
    if qualifier == "extra":
        return F.when(valid_json(x), F.encode(compact_json(x), "UTF-8"))
    if qualifier == "raw_frame":
        return x
    raise ValueError(f"no encoder for {qualifier!r}")


def encode_cells(
    reports: DataFrame,
    key: Column,
    ts: Column,
    columns: Mapping[str, str] | None = None,
    family: str = STATUS_FAMILY,
    encoders: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """One binary cell per report and non-NULL value: row_key, family, qualifier, ts, value.

    `columns` maps qualifier -> source column (default: the nine status
    columns).  `encoders` maps a qualifier to a caller's Column -> BINARY
    Column function, used in place of the built-in layout.  Invalid JSON in
    `extra` writes no cell (see invalid_json_reports).
    """
    cols = columns or {q: q for q in STATUS_TYPES}
    enc = dict(encoders or {})

    def encode(q: str, c: Column) -> Column:
        return enc[q](c) if q in enc else encode_value(q, c)

    cells = F.array(
        *[
            F.struct(F.lit(q).alias("qualifier"), F.when(F.col(c).isNotNull(), encode(q, F.col(c))).alias("value"))
            for q, c in cols.items()
        ]
    )
    ex = reports.select(key.alias("row_key"), ts.alias("ts"), F.explode(cells).alias("_c"))
    return ex.where(F.col("_c.value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "_c.qualifier", "ts", "_c.value"
    )


def status_cells_from_reports(reports: DataFrame) -> DataFrame:
    """Status reports as cells: row_key = report_id, ts = reported_at (UTC) in epoch ms."""
    return encode_cells(reports, F.col("report_id").cast("string"), epoch_millis_utc(F.col("reported_at")))


def invalid_json_reports(reports: DataFrame, column: str = "extra") -> DataFrame:
    """Reports whose JSON column is present but not valid JSON."""
    return reports.where(F.col(column).isNotNull() & ~valid_json(F.col(column))).select("report_id", column)


def _signed(b: Column, width: int) -> Column:
    """Signed integer of `width` big-endian bytes."""
    unsigned = F.conv(F.hex(b), 16, 10).cast("decimal(20,0)")
    if width == 8:
        return F.conv(F.hex(b), 16, -10).cast("bigint")
    shift = 64 - 8 * width
    return F.shiftright(F.shiftleft(unsigned.cast("bigint"), shift), shift)


def _utf8(b: Column) -> Column:
    s = b.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def decode_value(qualifier: str, b: Column) -> Column:
    """Typed value of one cell, NULL when it does not decode."""
    t = STATUS_TYPES[qualifier]
    if qualifier in WIDTHS:
        ok = F.length(b) == WIDTHS[qualifier]
        if qualifier == "speed":
            v = F.reflect(F.lit("java.lang.Double"), F.lit("longBitsToDouble"), _signed(b, 8)).cast("double")
        elif qualifier == "fuel":
            v = F.reflect(F.lit("java.lang.Float"), F.lit("intBitsToFloat"), _signed(b, 4).cast("int")).cast("float")
        elif qualifier == "door_open":
            v = F.hex(b) != F.lit("00")
        else:
            v = _signed(b, WIDTHS[qualifier]).cast(t)
        return F.when(ok, v)
    if qualifier == "driver_note":
        return _utf8(b)
    if qualifier == "extra":
        s = _utf8(b)
        return F.when(valid_json(s), s)
    return b


def decode_cells(
    cells: DataFrame,
    types: Mapping[str, str] | None = None,
    decoders: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """One typed row per row key from binary cells (row_key, qualifier, ts, seq, value).

    Per (row_key, qualifier) the latest cell (greatest ts, then highest seq)
    is picked inside a single aggregation by row key, then decoded; unknown
    qualifiers are ignored.  `types` maps qualifier -> Spark type and
    `decoders` maps a qualifier to a caller's BINARY Column -> Column function.
    """
    type_map = dict(types or STATUS_TYPES)
    dec = dict(decoders or {})
    quals = list(type_map)
    known = cells.where(F.col("qualifier").isin(quals))
    picks = [
        F.max_by("value", F.when(F.col("qualifier") == q, F.struct("ts", "seq"))).alias(q) for q in quals
    ]
    raw = known.groupBy("row_key").agg(*picks)

    def decode(q: str) -> Column:
        return dec[q](F.col(q)) if q in dec else decode_value(q, F.col(q))

    return raw.select("row_key", *[decode(q).alias(q) for q in quals]).select(
        "row_key", *[F.col(q).cast(type_map[q]).alias(q) for q in quals]
    )


def decode_failures(cells: DataFrame) -> DataFrame:
    """Latest known cells that fail to decode: row_key, qualifier, seq, reason."""
    quals = list(STATUS_TYPES)
    known = cells.where(F.col("qualifier").isin(quals))
    best = F.max(F.struct("ts", "seq", "value")).alias("_b")
    latest = known.groupBy("row_key", "qualifier").agg(best).select("row_key", "qualifier", "_b.seq", "_b.value")
    reasons = F.lit(None).cast("string")
    for q in quals:
        b = F.col("value")
        if q in WIDTHS:
            r = F.when(F.length(b) != WIDTHS[q], F.lit("wrong_width"))
        elif q == "driver_note":
            r = F.when(~F.is_valid_utf8(b.cast("string")), F.lit("invalid_utf8"))
        elif q == "extra":
            r = F.when(~F.is_valid_utf8(b.cast("string")), F.lit("invalid_utf8")).when(
                ~valid_json(b.cast("string")), F.lit("invalid_json")
            )
        else:
            continue
        reasons = F.when(F.col("qualifier") == q, r).otherwise(reasons)
    return latest.withColumn("reason", reasons).where(F.col("reason").isNotNull()).select(
        "row_key", "qualifier", "seq", "reason"
    )
