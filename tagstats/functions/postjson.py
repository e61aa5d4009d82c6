"""Column expressions that decode one post line held as JSON text.

A line is parsed once into a Variant. To check that the line is *exactly one*
JSON object (the Variant parser stops after the first value and ignores what
follows), the line is parsed wrapped in ``[...]`` and also tokenised wrapped in
``{"k": ...}``. Whatever follows the first value then breaks at least one of the
two wrappers: a ``]`` breaks the object wrapper, a ``}`` or anything else breaks
the array wrapper, and a ``,`` yields a second array element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

# Validation codes, in the order the checks run.
BAD_JSON = "bad_json"
BAD_HASHTAGS = "bad_hashtags"
BAD_TEXT = "bad_text"
BAD_TAG = "bad_tag"
MISSING_LANG = "missing_lang"
ERROR_CODES = (BAD_JSON, BAD_HASHTAGS, BAD_TEXT, BAD_TAG, MISSING_LANG)

INTEGRAL_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_wrapped(line: Column) -> Column:
    """Variant of ``[line]``: element 0 is the post when the line is valid."""
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))


def closes_cleanly(line: Column) -> Column:
    """True when nothing but white space follows the line's first JSON value,
    as seen through the object wrapper (see the module docstring)."""
    return F.json_object_keys(F.concat(F.lit('{"k":'), line, F.lit("}"))).isNotNull()


def starts_object(line: Column) -> Column:
    return F.startswith(F.ltrim(line, F.lit(JSON_WHITESPACE)), F.lit("{"))


def is_single_object(doc: Column, line: Column, clean_close: Column) -> Column:
    """Whether the wrapped parse ``doc`` holds exactly one object and nothing else."""
    return (
        doc.isNotNull()
        & F.variant_get(doc, "$[1]", "variant").isNull()
        & starts_object(line)
        & clean_close
    )


def field(doc: Column, path: str) -> Column:
    """Variant at ``path`` inside the post (element 0 of the wrapped parse)."""
    return F.variant_get(doc, "$[0]" + path, "variant")


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def as_string(v: Column) -> Column:
    """The string held by a Variant, or null when it holds anything else."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def as_long(v: Column) -> Column:
    """The 64-bit integer held by a Variant, or null for any other type."""
    return F.when(
        F.schema_of_variant(v).isin(*INTEGRAL_VARIANT_TYPES),
        F.variant_get(v, "$", "bigint"),
    )


def hashtag_array(doc: Column) -> Column:
    """``entities.hashtags`` as an array of Variants; null if missing or not an array."""
    return F.try_variant_get(doc, "$[0].entities.hashtags", "array<variant>")


def tag_text(element: Column) -> Column:
    """Text of one hashtag element, null unless it is an object with a string text."""
    return as_string(F.variant_get(element, "$.text", "variant"))


def tag_texts(hashtags: Column) -> Column:
    """Texts of a :func:`hashtag_array`, null for elements without a string text."""
    return F.transform(hashtags, tag_text)


def has_bad_tag(hashtags: Column) -> Column:
    """Whether some element of a :func:`hashtag_array` lacks a string text."""
    return F.exists(hashtags, lambda h: tag_text(h).isNull())


def error_from_parts(single_object: Column, hashtags: Column, text: Column, lang: Column,
                     bad_tag: Column | None = None) -> Column:
    """First failing check of a post line, or null for a valid line.

    ``single_object`` is :func:`is_single_object`; ``hashtags`` is
    :func:`hashtag_array`; ``text`` is the decoded text (null unless a string);
    ``lang`` is the ``lang`` member as a Variant (SQL null when absent);
    ``bad_tag`` is :func:`has_bad_tag` of ``hashtags`` when already computed.
    The tag and language checks apply only to posts with at least one hashtag
    and a text other than ``''``.
    """
    bad_tag = bad_tag if bad_tag is not None else has_bad_tag(hashtags)
    taggable = (F.size(hashtags) > 0) & (text != F.lit(""))
    return (
        F.when(~single_object, F.lit(BAD_JSON))
        .when(hashtags.isNull(), F.lit(BAD_HASHTAGS))
        .when(text.isNull(), F.lit(BAD_TEXT))
        .when(taggable & bad_tag, F.lit(BAD_TAG))
        .when(taggable & lang.isNull(), F.lit(MISSING_LANG))
    )


def error_code(doc: Column, line: Column, clean_close: Column, hashtags: Column) -> Column:
    """:func:`error_from_parts` computed straight from the wrapped parse ``doc``."""
    return error_from_parts(
        is_single_object(doc, line, clean_close), hashtags, as_string(field(doc, ".text")), field(doc, ".lang")
    )
