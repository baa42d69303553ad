"""RDF terms of main snaks.

A term is a 4-tuple ``(o, kind, datatype, lang)`` with kind ``iri``,
``literal`` or ``bnode``.  Unknown values (``somevalue``, a missing datavalue,
an unknown datavalue type) become one deterministic blank node per subject
and property, so an unchanged unknown value never looks changed.
"""

from __future__ import annotations

import hashlib

from kgchron.functions.jsondoc import canonical

# Namespaces of the Wikidata RDF vocabulary and the datatypes used for literals.
WD = "http://www.wikidata.org/entity/"
WDT = "http://www.wikidata.org/prop/direct/"
WDNO = "http://www.wikidata.org/prop/novalue/"
GEO_WKT = "http://www.opengis.net/ont/geosparql#wktLiteral"
XSD_DOUBLE = "http://www.w3.org/2001/XMLSchema#double"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
DEFAULT_UO = "http://example.org/uo#"

# Datavalue types whose value is used as a plain literal as is.
PLAIN_TYPES = ("string", "commonsMedia", "url", "external-id")


def blank_node(subject: str, prop: str) -> tuple:
    label = "b" + hashlib.md5(f"{subject} {prop}".encode("utf-8")).hexdigest()[:20]
    return (label, "bnode", None, None)


def snak_term(snak, subject: str, prop: str) -> tuple:
    if not isinstance(snak, dict):
        return blank_node(subject, prop)
    kind = snak.get("snaktype")
    if kind == "novalue":
        return (WDNO + prop, "iri", None, None)
    if kind == "somevalue":
        return blank_node(subject, prop)
    datavalue = snak.get("datavalue")
    if not isinstance(datavalue, dict):
        return blank_node(subject, prop)
    vtype = datavalue.get("type")
    value = datavalue.get("value")
    try:
        if vtype == "wikibase-entityid":
            etype = value.get("entity-type")
            if etype == "item":
                return (f"{WD}Q{value['numeric-id']}", "iri", None, None)
            if etype == "property":
                return (f"{WDT}P{value['numeric-id']}", "iri", None, None)
            return (canonical(value), "literal", None, None)
        if vtype in PLAIN_TYPES:
            return (value if isinstance(value, str) else canonical(value), "literal", None, None)
        if vtype == "globecoordinate":
            return (f"{value['latitude']},{value['longitude']}", "literal", GEO_WKT, None)
        if vtype == "monolingualtext":
            return (value["text"], "literal", None, value["language"])
        if vtype == "quantity":
            return (repr(float(value["amount"])), "literal", XSD_DOUBLE, None)
        if vtype == "time":
            return (value["time"], "literal", None, None)
    except (KeyError, TypeError, ValueError, AttributeError):
        return blank_node(subject, prop)
    return blank_node(subject, prop)


def property_terms(doc, entity_id: str, prop: str) -> list:
    """Terms of the main snaks of one property of a document, in order."""
    claims = doc.get("claims") if isinstance(doc, dict) else None
    if not isinstance(claims, dict):
        return []
    statements = claims.get(prop)
    if not isinstance(statements, list):
        return []
    subject = WD + entity_id
    terms = []
    for statement in statements:
        if isinstance(statement, dict) and "mainsnak" in statement:
            terms.append(snak_term(statement["mainsnak"], subject, prop))
    return terms


def claim_props(doc) -> list:
    claims = doc.get("claims") if isinstance(doc, dict) else None
    return list(claims.keys()) if isinstance(claims, dict) else []


def document_triples(doc, entity_id: str):
    """Distinct (s, p, o, kind, datatype, lang) of a document's main snaks."""
    subject = WD + entity_id
    seen = set()
    for prop in claim_props(doc):
        for term in property_terms(doc, entity_id, prop):
            row = (subject, WDT + prop) + term
            if row not in seen:
                seen.add(row)
                yield row
