"""Fill-in-middle texts: cut a text at two line ends and put its middle last.

A model that learns from such texts can fill a gap between what stands before
and behind it. One regular expression per row takes the text apart: it counts
off the lines of the prefix and of the middle, and leaves the suffix. Its
counted groups are possessive, so a match never goes back into them and works
on texts of any number of lines.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from .texts import without

LINE = r"[^\n]*\n|[^\n]+"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class Marks(NamedTuple):
    """The control strings before each part."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def quoted(mark: str) -> str:
    """A pattern for exactly these characters."""
    return re.sub(r"([^\w\s])", r"\\\1", mark)


def inserted(mark: str) -> str:
    """The same characters as part of a replacement."""
    return re.sub(r"([\\$])", r"\\\1", mark)


def move_middles(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: str = "7", rate: int = 100,
                 suffix_first: int = 50, unit: str = LINE, marks: Marks = Marks()) -> DataFrame:
    """``docs`` with ``n_units``, ``form``, ``prefix``, ``middle``, ``suffix`` and ``output`` added.

    ``rate`` percent of the texts are cut at two places between units (lines,
    unless ``unit`` is another pattern), and ``suffix_first`` percent of those
    begin with the suffix. ``seed`` and the id of a row decide all of it, so a
    row always comes out the same; rows with the same id are cut by the same numbers.

    An empty text, and one that holds a mark already, stays as it is: its form
    is ``plain`` and its parts are null. A null text counts as empty, a null id
    as an empty one. A column that has the name of a new one is replaced.
    """
    new = ["n_units", "form", "prefix", "middle", "suffix", "output"]
    if text.lower() in new or doc_id.lower() in new:
        raise ValueError(f"{text} and {doc_id} are the input")
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = [F.conv(F.substring("__digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    cuts = [drawn[i] % (F.col("n_units") + 1) for i in (0, 1)]
    plain = (whole == "") | (drawn[2] % 100 >= rate)
    for mark in marks:
        plain |= F.contains(whole, F.lit(mark))
    pattern = F.format_string(f"(?s)^((?:{unit.replace('%', '%%')}){{%d}}+)((?:{unit.replace('%', '%%')}){{%d}}+)(.*)$",
                              F.least(*cuts), F.greatest(*cuts) - F.least(*cuts))
    apart = F.regexp_replace(whole, pattern, F.lit(f"$1{inserted(marks.middle)}$2{inserted(marks.suffix)}$3"))
    parts = F.split(apart, f"{quoted(marks.middle)}|{quoted(marks.suffix)}", -1)
    held = without(docs, new).withColumn("__digest", digest) \
        .withColumn("n_units", F.regexp_count(whole, F.lit(unit)).cast("long")) \
        .withColumn("form", F.when(plain, PLAIN).when(drawn[3] % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)) \
        .withColumn("__parts", F.when(F.col("form") != PLAIN, parts))
    prefix, middle, suffix = (F.get("__parts", F.lit(i)) for i in range(3))
    output = F.when(F.col("form") == PLAIN, whole) \
        .when(F.col("form") == PREFIX_FIRST, F.concat(F.lit(marks.prefix), prefix, F.lit(marks.suffix), suffix, F.lit(marks.middle), middle)) \
        .otherwise(F.concat(F.lit(marks.suffix), suffix, F.lit(marks.prefix), prefix, F.lit(marks.middle), middle))
    return held.select("*", prefix.alias("prefix"), middle.alias("middle"), suffix.alias("suffix"), output.alias("output")) \
        .drop("__digest", "__parts")


def restore(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that ``output`` was made from."""
    p, s, m = map(quoted, marks)
    return F.when(form == PREFIX_FIRST, F.regexp_replace(output, f"(?s)^{p}(.*?){s}(.*?){m}(.*)$", "$1$3$2")) \
        .when(form == SUFFIX_FIRST, F.regexp_replace(output, f"(?s)^{s}(.*?){p}(.*?){m}(.*)$", "$2$3$1")).otherwise(output)
