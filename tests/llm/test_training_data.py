"""The training-data operators against brute force on small, made-up rows, odd ones included."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kgchron.llm import (chat, decontaminate, licenses, near_duplicates, neighbours, packing, phrases, sharding, substrings,
                         toxicity)
from kgchron.llm.components import TASK_EDGES, components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def random_texts(seed, n=60):
    """Made-up texts that share passages, copies and near copies."""
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(300)] + ["é", "naïve", "X.", "Y,"]
    passage = " ".join(rng.choice(words, 40))
    texts = []
    for i in range(n):
        text = " ".join(rng.choice(words, rng.integers(0, 150)))
        if i % 3 == 0:
            text += " " + passage + " " + " ".join(rng.choice(words, 5))
        if i % 4 == 1:
            old = texts[rng.integers(len(texts))].split(" ")
            old[rng.integers(len(old))] = "changed"
            text = " ".join(old)
        if i % 7 == 6:
            text = texts[rng.integers(len(texts))]
        texts.append(text)
    return texts


def documents(spark, texts):
    rows = [(i, t, "en", f"src{i % 3}", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return [*random_texts(1), None, "", " ", "one", "one two", "a " * 500, "a " * 500]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts).repartition(5).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("task_edges", [TASK_EDGES, 10])
def test_components_match_union_find(spark, task_edges):
    rng = np.random.default_rng(3)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 200, (150, 2))]
    group = {n: {n} for e in edges for n in e}
    for a, b in edges:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    found = components(spark.createDataFrame(edges, "a long, b long"), task_edges).collect()
    looped = {n for e in edges for n in e} - {n for a, b in edges if a != b for n in (a, b)}
    assert {r.node: r.component for r in found} == {n: min(g) for n, g in group.items() if n not in looped}


def test_components_of_a_small_graph_take_few_tasks(spark):
    # A chain, which rounds over all partitions shorten slowly.
    chain = spark.range(1000).selectExpr("id a", "id + 1 b").repartition(8)
    spark.sparkContext.setJobGroup("chain", "components of a chain")
    try:
        found = components(chain).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("chain") for s in tracker.getJobInfo(job).stageIds}
    assert {r.node: r.component for r in found} == dict.fromkeys(range(1001), 0)
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) <= 80


def test_shards_are_even_and_slots_gapless(docs, texts, empty):
    placed = sharding.assign_shards(docs, 6, ("source", "lang", "n_chars")).toPandas()
    assert sorted(placed["doc_id"]) == list(range(len(texts)))
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * placed["size"].max()
    assert sharding.assign_shards(empty, 6, ("source",)).count() == 0


def jaccard_components(texts, n, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\s]+", (text or "").lower())
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    names = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((names[i], names[j]))
                names = [low if x == high else x for x in names]
    return {i: (len(s), names[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates_match_all_pairs(docs, texts, n, percent):
    found = near_duplicates.duplicate_components(docs, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == jaccard_components(texts, n, percent)


def test_dropping_duplicates_keeps_one_of_each_and_all_columns(docs, texts, empty):
    kept = near_duplicates.drop_duplicates(docs)
    want = jaccard_components(texts, 5, 80)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (size, name) in want.items() if not size or name == i)
    assert near_duplicates.drop_duplicates(empty).count() == 0


def removed(units, length, earlier_in_own):
    """Per text: which units lie in a window that starts earlier."""
    seen, out = set(), []
    for own in units:
        gone, mine = np.zeros(len(own), bool), set()
        for i in range(len(own) - length + 1):
            window = tuple(own[i:i + length])
            if window in seen or earlier_in_own and window in mine:
                gone[i:i + length] = True
            mine.add(window)
        seen |= mine
        out.append(int(gone.sum()))
    return out


def test_repeated_substrings_match_brute_force(docs, texts, empty):
    found = {r.doc_id: r.n_removed for r in substrings.substring_report(docs.select("doc_id", "text"), 30).collect()}
    assert [found[i] for i in range(len(texts))] == removed([(t or "").encode() for t in texts], 30, True)
    cleaned = substrings.remove_repeats(docs, 30)
    assert cleaned.columns == docs.columns and cleaned.count() == len(texts)
    assert substrings.remove_repeats(empty).count() == 0


def test_repeated_phrases_match_brute_force(docs, texts, spark):
    found = {r.doc_id: r.n_removed for r in phrases.phrase_report(docs, 7).collect()}
    assert [found[i] for i in range(len(texts))] == removed([(t or "").split() for t in texts], 7, False)
    unnamed = spark.createDataFrame([(None, texts[0]), (5, texts[0])], "doc_id long, text string")
    assert [r.n_removed for r in phrases.phrase_report(unnamed).collect()] == [0, 0]


def test_neighbouring_empty_and_tiny_texts_keep_a_row_each(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    texts = ["", None, "x", "", "", "y", None, None] * 12 + [passage, "", None, passage]
    docs = documents(spark, texts).coalesce(1)
    spans = {r.doc_id: r.n_removed for r in substrings.substring_report(docs, 30).collect()}
    assert [spans[i] for i in range(len(texts))] == removed([(t or "").encode() for t in texts], 30, True)
    words = {r.doc_id: r.n_removed for r in phrases.phrase_report(docs, 7).collect()}
    assert [words[i] for i in range(len(texts))] == removed([(t or "").split() for t in texts], 7, False)
    kept = {r.doc_id: r.text for r in substrings.remove_repeats(docs, 30).collect()}
    assert [kept[i] for i in range(len(texts))] == [t or "" for t in texts[:-1]] + [""]


@pytest.mark.parametrize("windows_per_automaton", [50_000, 3])
def test_benchmark_passages_are_found_in_place(spark, windows_per_automaton):
    # Made-up test items and documents.
    items = spark.createDataFrame([(1, "What is the Answer to it all"), (2, "Yes!"), (3, None), (4, "")], "item_id long, text string")
    docs = documents(spark, ["Say: what -- is THE answer, to it. yes", "what is the", None, "Éwhat yes"])
    found = decontaminate.find_items(docs, items, 4, windows_per_automaton=windows_per_automaton).orderBy("doc_id").collect()
    spans = [sorted((x.first_word, x.last_word, x.start, x.end) for x in r.found) for r in found]
    assert spans == [[(1, 4, 5, 26), (2, 5, 13, 30), (3, 6, 16, 33), (7, 7, 35, 38)], [], [], [(1, 1, 6, 9)]]
    report = decontaminate.contamination_report(docs, items, 4).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.n_items) for r in report] == [(8, 7, 2), (3, 0, 0), (0, 0, 0), (2, 1, 1)]


def test_pieces_give_the_tokenizer_s_ids_back(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack(docs, 64).toPandas()
    assert packed["length"].isin([1 << i for i in range(7)]).all() and packed["sequence_id"].is_unique
    for i, pieces in packed.sort_values("start").groupby("doc_id"):
        ids = np.concatenate(list(pieces["tokens"]))
        assert ids.tolist() == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert (pieces["ids_crc32"] == [zlib.crc32(np.array(t, "<u4")) for t in pieces["tokens"]]).all()


def test_added_tokens_and_long_blanks_have_the_tokenizer_s_ids(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts.
    texts = ["one<|endoftext|> two", "<|endoftext|><|endoftext|>", "a" + " " * 1_200_000 + "b", "\n" * 1_200_000, "<|endoftext"]
    packed = packing.pack(documents(spark, texts), 1 << 20).toPandas()
    for i, pieces in packed.sort_values("start").groupby("doc_id"):
        assert np.concatenate(list(pieces["tokens"])).tolist() == tokenizer.encode(texts[i], add_special_tokens=False).ids + [0]


def test_sets_of_distant_sizes_link_at_low_similarity(spark):
    # 11 of 15 words are shared; the size class between theirs holds neither set.
    words = [f"w{i}" for i in range(15)]
    found = near_duplicates.duplicate_components(documents(spark, [" ".join(words), " ".join(words[:11]), "w1 other"]), 1, 50)
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 2}


def test_familiar_words_speak_for_a_text():
    # Half of the toxic examples hold word 7, and nearly all others do.
    features = [np.array([1, 7] if i % 2 else [1]) for i in range(40)] + [np.array([7, 9]) for _ in range(360)]
    model = toxicity.fit_classifier(features, np.arange(400) < 40, 0.1)
    weights = dict(zip(model.features.tolist(), model.weights, strict=True))
    assert weights[1] > 0 > weights[7]


def test_only_the_longest_snapshots_are_rendered(spark):
    # Made-up chats: 2 prefixes 1, 3 equals 1, 4 differs in its last turn.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "bye"), (2, 0, "user", "hi"),
             (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (3, 2, "user", "bye"),
             (4, 0, "user", "hi"), (4, 1, "assistant", "no"), (4, 1, "assistant", "no"), (None, 0, "user", "lost"),
             (5, None, None, None)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.text) for r in chat.format_chats(df).collect()}
    assert {k: v[0] for k, v in found.items()} == {1: 3, 4: 2, 5: 1}
    assert found[4][1] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    long = spark.range(1200).selectExpr("7L conv_id", "id turn", "'user' role", "cast(id as string) text")
    whole = chat.format_chats(long).collect()
    parts = chat.format_chats(long, turns_per_row=512).orderBy("part").collect()
    assert len(whole) == 1 and whole[0]["text"] == "".join(p["text"] for p in parts)
    assert len(parts) == 3 and re.findall(r"\d+", "".join(p.text for p in parts)) == [str(i) for i in range(1200)]


def test_license_phrases_and_notices(spark):
    notice = next(text for text, label in licenses.NOTICES.items() if label == "mit-notice").split()
    worn = " ".join([*notice[:12], "and", "so", *notice[12:]])
    docs = documents(spark, ["MIT License, mit-license; the Apache  license", "mit", None, worn, "cc by"])
    rows = licenses.license_report(docs).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (3, 0, 5, "apache,mit"), (0, None, None, ""), (0, None, None, ""), (0, None, None, ""), (1, 0, 0, "cc-by")]
    assert rows[3]["labels"] == "mit-notice" and 0.6 <= rows[3]["score"] <= 1


def test_neighbours_reach_the_recall_and_score_exactly(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((1500, 16)).astype("f4") * rng.uniform(0.5, 2, (1500, 1)).astype("f4")
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None] * 8), (2020, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=10).toPandas()
    exact, hits = vectors.astype(float), 0
    for query, near in found.groupby("query_id"):
        scores = exact @ exact[query]
        assert np.allclose(near["score"], scores[near["vec_id"]], atol=1e-12) and list(near["rank"]) == list(range(1, 11))
        order = [i for i in np.lexsort([np.arange(1500), -scores.round(9)]) if i != query][:10]
        hits += len(set(order) & set(near["vec_id"]))
    assert found["query_id"].nunique() == 75 and hits >= 0.9 * 750


def test_toxic_words_are_learnt_from_positive_and_unlabelled_texts(spark):
    rng = np.random.default_rng(9)
    rows, labels = [], []
    for i in range(1500):
        words = [f"w{w}" for w in rng.integers(0, 400, 40)]
        toxic = i % 8 == 0
        if toxic:
            words[rng.integers(40)] = f"nasty{rng.integers(5)}"
        rows.append((i, " ".join(words)))
        if i % 3:
            labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (9000, None), (None, "")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    report = toxicity.toxicity_report(docs, marks).toPandas()
    own = report[report["held_out"] & (report["doc_id"] < 1500)]
    assert len(report) == 1502 and report["score"].between(0, 1).all()
    assert (own["predicted"] == (own["doc_id"] % 8 == 0)).mean() > 0.95
    assert toxicity.toxicity_report(docs, marks.limit(0)).agg(F.max("score")).first()[0] == 0
