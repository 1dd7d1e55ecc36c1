"""Identifier quoting and parsing of bracketed multi-part names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bracket(name: Column) -> Column:
    """``[name]`` with each ``]`` doubled, so the name cannot end the quote."""
    return F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]"))


# One bracketed part of a multi-part name, allowing doubled ]] inside: runs
# of other characters between doubled brackets, matched without recursing
# per character.
_PART = r"\[([^\]]*(?:\]\][^\]]*)*)\]"


def name_part(multipart: Column, from_end: int) -> Column:
    """Part ``from_end`` (1 = last) of a name such as ``[db].[schema].[table]``,
    brackets removed and doubled ``]]`` restored; NULL when there is no such
    part."""
    parts = F.regexp_extract_all(multipart, F.lit(_PART), 1)
    value = F.when(F.size(parts) >= from_end, F.element_at(parts, -from_end))
    return F.replace(value, F.lit("]]"), F.lit("]"))


# An item of a comma list: commas inside brackets do not end it.
_ITEM = r"(?:\[[^\]]*+(?:\]\][^\]]*+)*+\]|[^,\[]++|\[)++"


def quoted_columns(column_list: Column) -> Column:
    """``[a], [b,c]`` to ``array('[a]', '[b,c]')``: each name once, trimmed, with its brackets, in
    ascending order; NULL gives an empty array."""
    items = F.regexp_extract_all(F.coalesce(column_list, F.lit("")), F.lit(_ITEM), 0)
    return F.array_sort(F.array_distinct(F.filter(F.transform(items, lambda s: F.trim(s)), lambda s: s != "")))


def split_column_list(column_list: Column) -> Column:
    """``[a], [b]`` to ``array('a', 'b')``: split on commas, trimmed,
    brackets removed; NULL gives an empty array."""
    items = F.split(F.coalesce(column_list, F.lit("")), ",")
    cleaned = F.transform(items, lambda s: F.regexp_replace(F.trim(s), r"^\[|\]$", ""))
    return F.filter(cleaned, lambda s: s != "")
