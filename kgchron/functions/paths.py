"""Path scopes, property extraction and life-cycle states as Spark columns.

Every function here returns a native Column expression, so scope filters and
state assignment stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROP = r"P[0-9]+"

_S = r"/claims/P[0-9]+/[0-9]+"
_V = r"(/datavalue|/snaktype).*"

# The 13 statement parts of the life cycle, tried in this order; the first match wins.
PARTS = [
    (0, r"^/claims/P[0-9]+$"),
    (1, rf"^{_S}$"),
    (2, rf"^{_S}/mainsnak{_V}$"),
    (3, rf"^{_S}/rank$"),
    (4, rf"^{_S}/references(/[0-9]+)?$"),
    (5, rf"^{_S}/references/[0-9]+/snaks/P[0-9]+(/[0-9]+)?$"),
    (6, rf"^{_S}/references/[0-9]+/snaks-order/.*$"),
    (7, rf"^{_S}/references/[0-9]+/snaks/P[0-9]+/[0-9]+{_V}$"),
    (8, rf"^{_S}/qualifiers$"),
    (9, rf"^{_S}/qualifiers/P[0-9]+(/[0-9]+)?$"),
    (10, rf"^{_S}/qualifiers-order(/[0-9]+)?$"),
    (11, rf"^{_S}/qualifiers/P[0-9]+/[0-9]+{_V}$"),
    (12, r"^/claims$"),
]

PART_NAMES = [
    "statement group", "statement", "statement value", "statement rank",
    "reference", "reference snak", "reference order", "reference value",
    "qualifier", "qualifier snak", "qualifier order", "qualifier value", "entity",
]

OP_CODES = {"add": 0, "replace": 1, "remove": 2}


def scope_condition(path: Column | str, scope: str) -> Column:
    """Boolean column: does ``path`` lie in ``scope``?

    Scopes: ``group`` (a whole statement group), ``statements``,
    ``references``, ``qualifiers``, ``any`` (all claims) and ``replay``
    (statements and the claims as a whole); anything else is a regular
    expression.  Hashes and the ids of statements and snaks are noise.
    """
    path = F.col(path) if isinstance(path, str) else path
    if scope == "group":
        return path.rlike("/claims/P[0-9]+$")
    if scope not in ("statements", "references", "qualifiers", "any", "replay"):
        return path.rlike(scope)
    telling = ~path.contains("/hash") & ~path.rlike("[0-9]/id")
    if scope == "any":
        return telling & path.startswith("/claims")
    if scope in ("references", "qualifiers"):
        return telling & path.rlike(f"^/claims/P[0-9]+/[0-9]+/{scope}")
    main = telling & ~path.contains("/references") & ~path.contains("/qualifiers")
    statements = path.startswith("/claims/P")
    return main & (statements if scope == "statements" else statements | (path == "/claims"))


def prop_of(path: Column | str) -> Column:
    """First ``P<digits>`` of the path, null when there is none."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_substr(path, F.lit(PROP))


def part_of(path: Column | str) -> Column:
    path = F.col(path) if isinstance(path, str) else path
    expr = None
    for number, pattern in PARTS:
        cond = path.rlike(pattern)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr.otherwise(F.lit(None).cast("int"))


def state_op_of(op: Column | str, path: Column | str, value: Column | str) -> Column:
    """add 0, replace 1, remove 2; a ``/snaktype`` path is remove when set to novalue, else add."""
    op = F.col(op) if isinstance(op, str) else op
    path = F.col(path) if isinstance(path, str) else path
    value = F.col(value) if isinstance(value, str) else value
    base = (F.when(op == "add", F.lit(0)).when(op == "replace", F.lit(1))
            .when(op == "remove", F.lit(2)))
    snak = F.when(F.coalesce(value, F.lit("")) == F.lit('"novalue"'), F.lit(2)).otherwise(F.lit(0))
    return F.when(path.contains("/snaktype"), snak).otherwise(base)
