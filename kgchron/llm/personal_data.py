"""Personal data in texts: fixed formats, and identifiers found by their context.

Mail addresses, IP addresses, card and phone numbers of a valid format are found
by patterns.  They are also the seeds of a bootstrap that finds identifiers of no
such format, such as a mistyped card number or a phone number without country.
The words before the seeds are lexical patterns; Spark scores the graph of
patterns and identifiers in turns:

* a context is as good for a kind as the share of its different identifiers
  that are believed to be of that kind;
* another identifier is believed to be of a kind as far as its best context is
  good for it.

Contexts with few believed identifiers never count.  After some turns, every
place of an identifier with a high belief is reported with the others.

All work is done by DataFrame functions.  A match's position is the summed length
of the matches and of the texts between them, so no position is searched for.

Defined results: a null or empty text holds nothing; repeated rows get the same
result each; long texts are taken whole; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgchron.session import cut_lineage

#: The formats.  Runs that a match may begin in are entered at their start only
#: (or where the last match ended) and never given back, so time grows with the text.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMATS)

#: What may be an identifier: a token with a digit or @, and groups of digits after it.
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@][^\s,;:!?]*+(?:\x20[0-9().-]++(?![^\s,;:!?]))*+"

PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

#: Characters before an identifier in which its last two words are looked for.
CONTEXT = 64

#: Turns of scoring, believed identifiers that a context needs, the share it needs, and the belief that reports an identifier.
TURNS, SUPPORT, GOOD, SURE = 3, 5, 0.5, 0.7

KEY = ["doc_id", "text_key"]


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number fits: from the right, every second digit counts twice."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int") * (F.lit(2) - place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(places, F.lit(0), add) % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    """Whether a match of a kind's format counts."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    length = F.length(digits)
    return (F.when(kind == "ip", value.rlike(rf"^{PART}(?:\.{PART}){{3}}$"))
            .when(kind == "card", F.when(length.between(13, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", length.between(9, 15)).otherwise(True))


def matches(documents: DataFrame) -> DataFrame:
    """Every match of every format and every token: ``doc_id, text_key, kind, start, end, value, before``."""
    patterns = FORMATS | {"token": TOKEN}
    # A cheap look first: most texts hold no mail address and no phone number.
    worth = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    found = documents.select(*KEY, "text", *[
        F.when(worth.get(kind, F.lit(True)), F.regexp_extract_all("text", F.lit(pattern), 0)).alias(kind)
        for kind, pattern in patterns.items()])

    def hits(kind: str, pattern: str) -> Column:
        def hit(rest: Column, place: Column) -> Column:
            before = F.right(rest, F.lit(CONTEXT)) if kind == "token" else F.lit("")
            return F.struct(F.lit(kind).alias("kind"), place.alias("place"), F.length(rest).alias("gap"), before.alias("before"),
                            F.get(F.col(kind), place).alias("value"))
        return F.when(F.size(kind) > 0, F.transform(F.split("text", pattern, -1), hit))

    # The list itself must not travel with each of its rows, so it is flat before it is exploded.
    lists = F.filter(F.array(*[hits(*each) for each in patterns.items()]), lambda one: one.isNotNull())
    each = found.select(*KEY, F.explode(F.flatten(lists)).alias("hit")).select(*KEY, "hit.*").where("value is not null")
    # Copies of one row find the same; each match counts once for them.
    each = each.repartition(*KEY).distinct()
    so_far = Window.partitionBy(*KEY, "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("value")
    return (each.withColumn("end", F.sum(F.col("gap") + length).over(so_far))
            .select(*KEY, "kind", (F.col("end") - length).alias("start"), "end", "value", "before"))


def identifiers(tokens: DataFrame) -> DataFrame:
    """Tokens that look like an identifier, without the marks around them, with their ``make`` and ``contexts``."""
    inner = F.regexp_replace("value", r"^[\p{Punct}&&[^+]]+", "")
    trimmed = tokens.where(F.length("value") <= CONTEXT).select(
        *KEY, (F.col("start") + F.length("value") - F.length(inner)).alias("start"),
        F.regexp_replace(inner, r"\p{Punct}+$", "").alias("value"), F.lower("before").alias("before"))
    make = (F.when(F.contains("value", F.lit("@")), "address").when(F.col("value").rlike(r"^[0-9]+(?:\.[0-9]+){2,}$"), "dotted")
            .when(F.col("value").rlike(r"^\+?[0-9](?:[\x20().-]*[0-9]){5,}$"), "number"))
    contexts = F.array(*[F.regexp_extract("before", pattern, 1) for pattern in (r"(\S+)\s*$", r"(\S+\s+\S+)\s*$")])
    return (trimmed.withColumn("make", make).where("make is not null")
            .withColumn("end", F.col("start") + F.length("value"))
            .withColumn("contexts", F.filter(contexts, lambda words: words != "")).drop("before"))


def discovered(tokens: DataFrame) -> DataFrame:
    """Identifiers of no known format that stand where known ones stand: ``value, make, kind``."""
    known = F.coalesce(*[F.when(F.col("value").rlike(f"^(?:{pattern})$") & is_valid(F.lit(kind), F.col("value")), kind)
                         for kind, pattern in FORMATS.items()])
    graph = tokens.select("make", "value", F.explode("contexts").alias("context")).distinct().withColumn("known", known)
    graph = cut_lineage(graph)
    unknown = graph.where("known is null").drop("known")
    beliefs = None
    for _ in range(TURNS):
        believed = graph
        if beliefs is not None:
            believed = graph.join(beliefs, ["make", "value"], "left")
        sums = [F.sum(F.when(F.col("known") == kind, 1.0).otherwise(F.coalesce(F.col(kind), F.lit(0.0)) if beliefs is not None else 0.0))
                .alias(kind) for kind in KINDS]
        contexts = believed.groupBy("make", "context").agg(F.count(F.lit(1)).alias("n"), *sums)
        shares = [F.when(F.col(kind) >= SUPPORT, F.col(kind) / (F.col("n") + 1)).otherwise(0.0).alias(kind) for kind in KINDS]
        contexts = contexts.select("make", "context", *shares).where(F.greatest(*KINDS) >= GOOD)
        beliefs = cut_lineage(unknown.join(contexts, ["make", "context"]).groupBy("make", "value").agg(
            *[F.max(kind).alias(kind) for kind in KINDS]))
    best = F.greatest(*KINDS)
    kind = F.coalesce(*[F.when(F.col(kind) == best, kind) for kind in KINDS])
    return beliefs.where(best >= SURE).select("make", "value", kind.alias("kind"))


def personal_data_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, kind, start, end, by_format``: places in code points, the end exclusive.

    What the bootstrap finds never overlaps a match of a format.
    """
    found = cut_lineage(matches(documents))
    spans = found.where(F.col("kind") != "token").where(is_valid(F.col("kind"), F.col("value")))
    tokens = identifiers(found.where("kind = 'token'"))
    more = tokens.join(discovered(tokens), ["make", "value"])
    columns = [*KEY, "kind", "start", "end"]
    spans = spans.select(*columns, F.lit(True).alias("by_format")).unionByName(more.select(*columns, F.lit(False).alias("by_format")))
    places = ["start", "end", "by_format", "kind"]
    ahead = Window.partitionBy(*KEY).orderBy(*places).rowsBetween(Window.unboundedPreceding, -1)
    behind = Window.partitionBy(*KEY).orderBy(*map(F.desc, places)).rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("by_format"), F.col("end"))).over(ahead)
    following = F.min(F.when(F.col("by_format"), F.col("start"))).over(behind)
    free = (F.coalesce(last, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    return spans.withColumn("free", free).where("by_format or free").drop("free")


def personal_data_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``documents``: matches of each format, a digest of their places, and all spans as text."""
    texts = documents.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    spans = personal_data_spans(texts).withColumn("number", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")))
    counts = [F.count_if(F.col("by_format") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS]
    listed = spans.groupBy(*KEY).agg(*counts, F.array_sort(F.collect_list(
        F.struct("number", "start", "end", "kind", "by_format"))).alias("spans")).withColumnRenamed("doc_id", "found_id")

    def joined(rows: Column) -> Column:
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter(F.coalesce("spans", F.array()), lambda s: s.by_format)
    rows = texts.drop("text").join(listed, F.col("doc_id").eqNullSafe(F.col("found_id")) & (texts["text_key"] == listed["text_key"]), "left")
    return rows.select("doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS],
                       F.sha2(F.coalesce(joined(base), F.lit("")), 256).alias("base_sha256"),
                       F.coalesce(joined(F.col("spans")), F.lit("")).alias("spans"))
