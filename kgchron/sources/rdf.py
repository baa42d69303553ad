"""N-Triples text files for triple tables.

Writing and reading are native string expressions: escaping with
``replace``, parsing with ``regexp_extract``.  Literals escape backslash,
quote, line feed, carriage return and tab; language tags are ``@lang`` and
datatypes ``^^<iri>``; blank nodes are ``_:label``.  Reading restores the
exact string of every literal: the text is first split at escaped
backslashes, the other escapes are undone within each piece, and the pieces
are joined with single backslashes, so no character is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ESCAPES = (('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"))


def _escape(col: Column) -> Column:
    out = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    for raw, escaped in _ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def _unescape(col: Column) -> Column:
    def piece(text):
        for raw, escaped in _ESCAPES:
            text = F.replace(text, F.lit(escaped), F.lit(raw))
        return text

    return F.array_join(F.transform(F.split(col, r"\\\\"), piece), "\\")


def _node(value: Column, kind: Column) -> Column:
    return F.when(kind == "bnode", F.concat(F.lit("_:"), value)).otherwise(
        F.concat(F.lit("<"), value, F.lit(">")))


def to_ntriples(triples: DataFrame) -> DataFrame:
    """One ``value`` line per triple."""
    subject = F.when(F.col("s").startswith("_:"), F.col("s")).otherwise(F.concat(F.lit("<"), F.col("s"), F.lit(">")))
    literal = F.concat(
        F.lit('"'), _escape(F.col("o")), F.lit('"'),
        F.when(F.col("o_lang").isNotNull(), F.concat(F.lit("@"), F.col("o_lang")))
        .when(F.col("o_datatype").isNotNull(), F.concat(F.lit("^^<"), F.col("o_datatype"), F.lit(">")))
        .otherwise(F.lit("")))
    obj = F.when(F.col("o_kind") == "literal", literal).otherwise(_node(F.col("o"), F.col("o_kind")))
    return triples.select(F.concat(subject, F.lit(" <"), F.col("p"), F.lit("> "), obj, F.lit(" .")).alias("value"))


def write_ntriples(triples: DataFrame, path: str, mode: str = "errorifexists") -> None:
    to_ntriples(triples).write.mode(mode).text(path)


_LINE = r'(?s)^(<[^>]*>|_:\S+) <([^>]*)> (.*) \.$'


def parse_ntriples(lines: DataFrame, col: str = "value") -> DataFrame:
    """Triple rows (s, p, o, o_kind, o_datatype, o_lang) of N-Triples lines."""
    line = F.col(col)
    parts = lines.select(
        F.regexp_extract(line, _LINE, 1).alias("_s"), F.regexp_extract(line, _LINE, 2).alias("p"),
        F.regexp_extract(line, _LINE, 3).alias("_o")).filter(F.col("p") != "")
    o = F.col("_o")
    is_iri, is_bnode = o.startswith("<"), o.startswith("_:")
    # Neither a language nor a datatype holds a quote, so the last one ends the text.
    end = F.length(o) - F.instr(F.reverse(o), '"') + 1
    after = F.substring(o, end + 1, F.length(o))
    lang = F.when(after.startswith("@"), F.substring(after, F.lit(2), F.length(after))).otherwise("")
    dtype = F.when(after.startswith("^^<"), F.substring(after, F.lit(4), F.length(after) - 4)).otherwise("")
    return parts.select(
        F.when(F.col("_s").startswith("<"), F.expr("substring(_s, 2, length(_s) - 2)")).otherwise(F.col("_s")).alias("s"),
        "p",
        F.when(is_iri, F.expr("substring(_o, 2, length(_o) - 2)"))
        .when(is_bnode, F.expr("substring(_o, 3)"))
        .otherwise(_unescape(F.substring(o, F.lit(2), end - 2))).alias("o"),
        F.when(is_iri, F.lit("iri")).when(is_bnode, F.lit("bnode")).otherwise(F.lit("literal")).alias("o_kind"),
        F.when(~is_iri & ~is_bnode & (dtype != ""), dtype).alias("o_datatype"),
        F.when(~is_iri & ~is_bnode & (lang != ""), lang).alias("o_lang"))


def read_ntriples(spark: SparkSession, path: str) -> DataFrame:
    """Distinct triples of a folder of N-Triples text files."""
    return parse_ntriples(spark.read.text(path)).distinct()
