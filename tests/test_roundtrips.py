"""Writers and readers: what goes out comes back exactly."""

from __future__ import annotations

import json
import os
import tempfile
from kgchron.plans import graphs
from kgchron.sources import rdf
from kgchron.sources import tables as T


def scratch() -> str:
    return tempfile.mkdtemp(prefix="kgchron-test-")


def test_ntriples_round_trip_is_exact(spark, small):
    graph = graphs.entity_triples_df(spark, small)
    odd = spark.createDataFrame(
        # Made-up literals with quotes, escapes, line breaks, tabs and non-ASCII text.
        [("http://x/s", "http://x/p", 'a "quoted"\\ line\nnext\r\tend é ✓', "literal", None, None),
         ("http://x/s", "http://x/p", "texte", "literal", None, "fr"),
         ("http://x/s", "http://x/p", "back\\n \\\\ \\\"\uffff\\", "literal", None, None),
         ("http://x/s", "http://x/p", "1.5", "literal", "http://www.w3.org/2001/XMLSchema#double", None),
         ("http://x/s", "http://x/p", "bnode1", "bnode", None, None)],
        "s string, p string, o string, o_kind string, o_datatype string, o_lang string")
    full = graph.unionByName(odd)
    path = os.path.join(scratch(), "nt")
    rdf.write_ntriples(full, path)
    back = rdf.read_ntriples(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, full.distinct().collect()), key=repr)
