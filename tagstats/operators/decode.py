"""Validate and decode raw post lines.

Input: a DataFrame with a string column ``value`` (one captured line per row)
plus any carried columns (``file_name``, ``line_no``, ``received_at``...).

The line is lower-cased whole before decoding, so field names match in any
case, while letters written as ``\\uXXXX`` escapes keep their case after
decoding. The JSON is parsed exactly once per row: each parse result is put
behind a one-row ``inline`` generator, which Catalyst cannot push filters or
projections through, so later filters do not copy the parse into themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstats.functions import parsing
from tagstats.functions import postjson as pj

ON_ERROR_FAIL = "fail"
ON_ERROR_DROP = "drop"
ON_ERROR_KEEP = "keep"

_DOC = "__doc"
_LINE = "__lowered"
_CLOSE = "__closes"
_TAGS = "__tags"
_TEXT = "__text"
_LANG = "__lang"
_SINGLE = "__single"
_TEXTS = "__texts"
_BAD_TAG = "__bad_tag"


def _barrier(df: DataFrame, keep: list[str], fields: list[Column]) -> DataFrame:
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def _check_on_error(on_error: str) -> None:
    if on_error not in (ON_ERROR_FAIL, ON_ERROR_DROP, ON_ERROR_KEEP):
        raise ValueError(f"on_error must be 'fail', 'drop' or 'keep', not {on_error!r}")


def decode_lines(lines: DataFrame, on_error: str = ON_ERROR_KEEP) -> DataFrame:
    """Add ``error`` and the decoded post fields to every line.

    Added columns: ``error`` (null for a valid line), ``text``, ``lang``,
    ``hashtags`` (texts in order, repeats kept; an element without a string
    text is null), ``post_id`` and ``user_id`` (64-bit integers or null),
    ``created_at`` (instant or null when missing or unreadable). Decoded fields
    are meaningful only where ``error`` is null. Unused fields are pruned by
    the optimizer.

    ``on_error``: ``"keep"`` returns every line, ``"drop"`` only valid ones,
    ``"fail"`` raises inside the scan on the first invalid line, so nothing
    downstream (including a write) completes.
    """
    _check_on_error(on_error)
    carried = [c for c in lines.columns]
    lowered = F.lower(F.col("value"))
    parsed = _barrier(
        lines,
        carried,
        [
            lowered.alias(_LINE),
            pj.parse_wrapped(lowered).alias(_DOC),
            pj.closes_cleanly(lowered).alias(_CLOSE),
        ],
    )
    doc = F.col(_DOC)
    member_fields = [
        pj.is_single_object(doc, F.col(_LINE), F.col(_CLOSE)).alias(_SINGLE),
        doc.alias(_DOC),
        pj.hashtag_array(doc).alias(_TAGS),
        pj.as_string(pj.field(doc, ".text")).alias(_TEXT),
        pj.field(doc, ".lang").alias(_LANG),
        pj.tag_texts(pj.hashtag_array(doc)).alias(_TEXTS),
        pj.has_bad_tag(pj.hashtag_array(doc)).alias(_BAD_TAG),
    ]
    if on_error == ON_ERROR_FAIL:
        # The guard wraps the generator every decoded column comes from, so no
        # later filter can be evaluated before it and skip an invalid line.
        first_error = pj.error_code(doc, F.col(_LINE), F.col(_CLOSE), pj.hashtag_array(doc))
        guarded = F.when(
            first_error.isNotNull(),
            F.raise_error(F.concat(F.lit("invalid post line ("), first_error, F.lit(")"))),
        ).otherwise(F.array(F.struct(*member_fields)))
        members = parsed.select(*carried, F.inline(guarded))
    else:
        members = _barrier(parsed, carried, member_fields)
    tags, text, lang = F.col(_TAGS), F.col(_TEXT), F.col(_LANG)
    error = pj.error_from_parts(F.col(_SINGLE), tags, text, lang, F.col(_BAD_TAG))
    checked = members.select(*carried, _DOC, _TEXTS, _TEXT, _LANG, error.alias("error"))
    if on_error == ON_ERROR_DROP:
        checked = checked.where(F.col("error").isNull())
    doc = F.col(_DOC)
    return checked.select(
        *carried,
        "error",
        F.col(_TEXT).alias("text"),
        F.when(~F.is_variant_null(F.col(_LANG)), F.try_variant_get(F.col(_LANG), "$", "string")).alias("lang"),
        F.col(_TEXTS).alias("hashtags"),
        pj.as_long(pj.field(doc, ".id")).alias("post_id"),
        pj.as_long(pj.field(doc, ".user.id")).alias("user_id"),
        parsing.parse_created_at(pj.as_string(pj.field(doc, ".created_at"))).alias("created_at"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every line with its first validation error code, or null."""
    return decode_lines(lines).select(*lines.columns, "error")


def valid_posts(lines: DataFrame, on_error: str = ON_ERROR_DROP) -> DataFrame:
    """Decoded valid lines. ``on_error="fail"`` raises on the first invalid line."""
    if on_error == ON_ERROR_KEEP:
        raise ValueError("valid_posts needs on_error 'fail' or 'drop'")
    return decode_lines(lines, on_error=on_error).drop("error")


def quarantine(lines: DataFrame) -> DataFrame:
    """Invalid lines exactly as received, with their error code."""
    return validate_lines(lines).where(F.col("error").isNotNull())
