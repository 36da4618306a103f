"""The corpus operators against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from epirank.llm import (
    chat, common, decontaminate, embeddings, language, line_runs, mixing, personal_data, secrets, simhash, tokens,
)

WORDS = "the of and onan tion reed shall whing eren atly dond house river stone light grass".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "er", "ing", "s"]) for _ in range(n))


def components(nodes, linked) -> dict:
    """Smallest reachable node of each node, by plain search."""
    found = {}
    for node in sorted(nodes):
        if node not in found:
            found[node], todo = node, [node]
            while todo:
                at = todo.pop()
                for other in nodes:
                    if other not in found and linked(at, other):
                        found[other] = node
                        todo.append(other)
    return found


def test_connected_components_match_a_search(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(i, i + 1) for i in range(100, 160)]
    both = {*edges, *((b, a) for a, b in edges)}
    want = components({n for e in edges for n in e}, lambda a, b: (a, b) in both)
    got = common.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {n: c for n, c in want.items() if n != c}


def test_rows_of_a_large_key_meet_exactly_once(spark):
    rows = spark.range(90).withColumn("key", F.when(F.col("id") < 80, 1).otherwise(F.col("id")))
    met: dict = {}
    cells: dict = {}
    for r in common.into_cells(rows, ["key"], F.col("id"), 20).collect():
        cells.setdefault((r.key, r.cell_a, r.cell_b), []).append((r.id, r.chunk))
    for (_, a, b), members in cells.items():
        for i, x in members:
            for j, y in members:
                if i < j and (a == b or x != y):
                    met[i, j] = met.get((i, j), 0) + 1
    assert len(cells) > 1 and met == {(i, j): 1 for i in range(80) for j in range(i + 1, 80)}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((150, 16))
    rows = []
    for i in range(900):
        vector = centres[i % 150] + 0.04 * rng.standard_normal(16) * (i % 3)
        rows.append((i, [float(np.float32(x)) for x in vector * (1 + i % 4)], i % 2))
    rows += [(1000 + i, rows[0][1], 0) for i in range(30)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, rows[0][1][:8]]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, rows[0][1], None)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, n_links int")
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(frame, leaf_rows=60).collect()}
    plain = {i: (np.array(v), label) for i, v, label in rows if i < 2000}
    unit = {i: v / np.linalg.norm(v) for i, (v, _) in plain.items()}
    linked = lambda a, b: a != b and plain[a][1] == plain[b][1] and unit[a] @ unit[b] >= 0.98
    want = components(plain, linked)
    assert len(got) == len(rows)
    for i in plain:
        assert (got[i].n_links, got[i].component_id) == (sum(linked(i, j) for j in plain), want[i])
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in got.items() if i >= 2000)


def near_pairs(rng, n, width, cosine):
    """``n`` vectors, every other one at that cosine from the one before, else far apart."""
    vectors = rng.standard_normal((n, width))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    aside = rng.standard_normal((n // 2, width))
    aside -= (aside * vectors[::2]).sum(axis=1, keepdims=True) * vectors[::2]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    vectors[1::2] = cosine * vectors[::2] + (1 - cosine**2) ** 0.5 * aside
    return vectors


@pytest.mark.parametrize("sample_rows", [20_000, 200])  # a small sample leaves most levels to later rounds
def test_hardly_any_link_is_missed_over_several_levels(spark, sample_rows):
    vectors = near_pairs(np.random.default_rng(8), 8000, 64, 0.9805)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = embeddings.near_duplicate_vectors(frame, leaf_rows=100, sample_rows=sample_rows).collect()
    assert len(found) == 8000 and all(r.component_id in (r.vec_id, r.vec_id - 1) for r in found)
    assert sum(r.n_links for r in found) >= 0.99 * 8000


def test_different_vectors_may_share_an_id(spark):
    one, other, third = [1.0, 0.0], [0.0, 1.0], [0.0, 1.001]
    rows = [(5, one, 0), (5, other, 0), (3, third, 0), (9, one, 0), (9, one, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(frame).collect())
    assert got == [(3, 1, 3), (5, 1, 3), (5, 2, 5), (9, 2, 5), (9, 2, 5)]


def test_a_large_dense_group_keeps_all_its_links(spark):
    rng = np.random.default_rng(6)
    group = rng.standard_normal(64) + 0.13 * rng.standard_normal((1000, 64))
    vectors = np.concatenate([group, rng.standard_normal((1000, 64))])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(frame, leaf_rows=130).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert want[:1000].mean() > 400
    assert [got[i] for i in range(len(rows))] == want.tolist()


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces, unknown = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(2)
    texts = [prose(rng, 60) for _ in range(20)] + ["", " ", "  a  b ", "a▁b", "x\ny\n", "日本語 😀😀 ok", "aaaaaaa" * 500]
    texts += [f"a{' ' * n}b" for n in range(40)] + ["if x:\n        y  = 1\n\n    z", "   ", " " * 100, "x  ", "  😀   😀 "]
    for vocabulary in (pieces, [p for p in pieces if not p[0].startswith("<0x")]):
        theirs = Tokenizer(models.Unigram(vocabulary, unk_id=unknown, byte_fallback=vocabulary is pieces))
        theirs.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
        counter = tokens.UnigramCounter(vocabulary, unknown)
        assert [counter.count(t) for t in texts] == [len(theirs.encode(t, add_special_tokens=False).ids) for t in texts]


def test_counts_are_near_those_of_merges_over_the_same_pieces():
    import sentencepiece

    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    merges, counter = sentencepiece.SentencePieceProcessor(model_file=model_file), tokens.UnigramCounter(*tokens.read_vocabulary(model_file))
    english = "The cat sat on the mat while it was raining, and nobody came to see the house by the river. "
    assert abs(counter.count(english * 20) / len(merges.encode(english * 20)) - 1) < 0.05
    for text in ("the cat", "x</s>y", "a <0x0A> b"):  # names of control pieces are ordinary text
        assert counter.count(text) == len(merges.encode(text))
    counter.count("x" * 10_000)
    assert max(map(len, counter.seen)) <= tokens.REMEMBERED_CHARS


def test_equally_good_cuts_prefer_the_longer_last_piece():
    counter = tokens.UnigramCounter([("?", 0.0), ("a", -1.0), ("b", -1.0), ("c", -1.0), ("ab", -2.0), ("bc", -2.0)], 0)
    assert counter.count_word("abc") == 2


def test_personal_data_rules_match_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choice("a@.1255 -+(") for _ in range(rng.randint(0, 40)))
        want = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        want += [(m.start(), 1, m.end()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.rule_spans(text) if s[1] < 2] == sorted(want)
    # Made-up numbers: a card that passes the Luhn check, one that doesn't, and two phones.
    text = "4111 1111 1111 1111, 4111 1111 1111 1112, +1 (974) 555-3436, +1 23"
    assert personal_data.rule_spans(text) == [(0, 2, 19), (42, 3, 59)]


def test_personal_data_model_adds_what_rules_miss(spark):
    # Made-up contact data.
    rows = [(1, "call (974) 555-3436 now"), (2, "in 2019 it had 300 rooms"), (3, None), (4, ""), (5, "1" * 100_000)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end, s.by_rule) for s in r.spans] for r in found}
    assert spans == {1: [("phone", 5, 19, False)], 2: [], 3: [], 4: [], 5: []}


def test_secrets_match_plain_patterns(spark):
    # Made-up credentials.
    rng = random.Random(4)
    parts = ["token", "API_KEY", "apikey", "Secret", "=", ": ", " ", "'", '"', "abcdef0123456789", "AKIA", "Z9Y8X7W6V5U4T3S2", "😀", "x"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(12))) for i in range(300)]
    rows += [(900, None), (901, "")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, spans int")
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for r in secrets.find_secrets(frame).collect():
        text = dict(rows)[r.doc_id] or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [(s.start, s["rank"], s.end) for s in r.spans if s.kind != "random"] == sorted(want)


def test_random_strings_differ_from_identifiers(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 200) + " " + "".join(rng.sample(WORDS, 6))) for i in range(30)]
    rows.append((903, "see Xy7Gk2Lm9Qp4Rs8Tv1Wz3Bn6 there"))  # made up
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("size(spans) > 0")
    assert [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in found.collect()] == [(903, [("random", 4, 28)])]


def test_best_scored_branch_becomes_the_conversation(spark):
    # Made-up chat: two answers to one question, the second rated higher; a circle; a lost parent.
    rows = [
        (1, 1, None, "user", "hi </s>\\<|im_end|>", 0.0), (1, 2, 1, "assistant", "bad", 1.0),
        (1, 3, 1, "assistant", "good [INST]", 3.0), (1, 4, 3, "user", None, 0.0), (1, 4, 3, "user", None, 0.0),
        (2, 1, 2, "user", "a", 0.0), (2, 2, 1, "user", "b", 0.0), (3, 7, 6, None, "alone", None), (None, 1, None, "user", "x", 0.0),
    ]
    frame = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    done = chat.format_reply_trees(frame).withColumn("turns", chat.turns_of(F.col("formatted")))
    got = {r.tree_id: r for r in done.collect()}
    assert {t: [(x.role, x.text) for x in r.turns] for t, r in got.items()} == {
        1: [("user", "hi </s>\\<|im_end|>"), ("assistant", "good [INST]"), ("user", "")], 3: [("", "alone")],
    }
    assert [got[1].formatted[s.start : s.end] for s in got[1].loss] == ["good [\\INST]"]
    assert got[1].formatted.count("<|im_end|>") == 3 and "</s>" not in got[1].formatted


def test_long_conversations_come_back_whole(spark):
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"t{t}") for c in (1, 2) for t in range(21 * c)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.conversation_digests(frame).collect():
        own = [x for x in rows if x[0] == r.conv_id]
        learned = "".join(x[3] for x in own if x[2] == "assistant")
        assert r.n_turns == len(own) and r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2]}\n{x[3]}\n" for x in own).encode()).hexdigest()


def test_language_is_right_on_held_out_texts(spark):
    rng = random.Random(6)
    common_words = {"en": "the and of with from that", "de": "der und die nicht für über", "fr": "le et les été où déjà"}
    rows = [
        (i, " ".join(rng.choice(common_words[lang].split()) for _ in range(30)), lang)
        for i, lang in enumerate(list(common_words) * 40)
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    predict = language.predictor(spark, language.fit_language_model(frame.where("doc_id < 90")))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 $$ 3", None)], frame.schema)
    got = {r.doc_id: r.p for r in frame.union(odd).select("doc_id", predict("text").alias("p")).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in rows)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (900, 901, 902))
    nothing = language.predictor(spark, language.fit_language_model(frame.where("false")))
    assert frame.select(nothing("text")["lang_pred"].alias("p")).distinct().collect() == [("und",)]


def brute_fingerprint(text: str | None, k: int) -> int:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(7)
    texts = [prose(rng, 150) for _ in range(30)]
    for base in texts[:10]:  # near copies, so many that their fingerprints fill several cells
        for _ in range(25):
            words = base.split()
            words[rng.randrange(150)] = "X"
            texts.append(" ".join(words))
    texts += [None, "", " \n", "one two", "ONE two", "É a b c d", "the " * 9000]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component int")
    prints = {i: brute_fingerprint(t, 4) for i, t in enumerate(texts)}
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicate_documents(frame, cell_rows=6).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}


def edits(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
        row = new
    return min(row)


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(8)
    for _ in range(400):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 25)))
        assert decontaminate.best_end(pattern, text, 0)[0] == edits(pattern, text)


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, 25)) for i in range(12)]
    rows = []
    for i in range(60):
        item = list(items[i % 12][1])
        for _ in range(i // 12 * 3):
            item[rng.randrange(len(item))] = rng.choice("xyz")
        rows.append((i, f"{prose(rng, 40)}\n{''.join(item).upper()}  {prose(rng, 40)}"))
    rows += [(100, None), (101, ""), (102, prose(rng, 3000)), (103, "bathe river"), (104, "By the  river."), (105, "A stone light\ngrass +")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    short = [(51, "the river"), (53, "stone Light grass +".lower())]
    benchmark = spark.createDataFrame([*items, (50, None), *short, (52, items[0][1])], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_passages(documents, benchmark).collect()}
    want = {
        (d, i) for d, text in rows for i, item in [*items, (52, items[0][1])]
        if edits(item, decontaminate.normalised(text)) <= int(len(item) * 0.08)
    }
    # Short items must be there unchanged, as whole words.
    want |= {(d, i) for d, text in rows for i, item in short if re.search(rf"(?<!\w){re.escape(item)}(?!\w)", decontaminate.normalised(text))}
    assert got == want and len(got) > 30
    clean = decontaminate.without_benchmark_passages(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in rows} - {d for d, _ in want}


def test_mix_reaches_targets_without_overuse(spark):
    rng = random.Random(10)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), prose(rng, rng.randint(0, 40))) for i in range(400)]
    rows += [(900, "d", None), (901, "e", "one"), (902, "a", "x " * 5000), (5, "a", rows[5][2]), (5, "a", rows[5][2])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, size int")
    got = mixing.mix_sources(frame).collect()
    size: dict = {}
    for _, source, text in rows:
        size[source] = size.get(source, 0) + len((text or "").split())
    # Reshare what is above three times a source's size until none is.
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    target, free, left = {}, set(size), sum(size.values())
    while True:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 3 * size[s]}
        if not over:
            break
        target |= {s: 3 * size[s] for s in over}
        left -= sum(3 * size[s] for s in over)
        free -= over
    target |= {s: weight[s] * level for s in free}
    taken: dict = {}
    for r in got:
        words = sum(u.words for u in r.uses)
        assert words <= 3 * r["size"] and all(0 <= u.position <= 1 for u in r.uses)
        taken[r.target] = taken.get(r.target, 0) + words
    assert len(got) == len(rows)
    assert sorted(taken) == pytest.approx(sorted(set(target.values())))
    assert all(abs(taken[t] - t) <= 1 for t in taken if list(target.values()).count(t) == 1)


def brute_line_runs(rows: list, min_words: int) -> dict:
    """Lines in any run of enough words that occurs before, not overlapping its first copy."""
    docs = {i: [" ".join(line.split()) for line in text.split("\n")] for i, text in rows}
    first, dead = {}, {i: set() for i in docs}
    for i in sorted(docs):
        for a in range(len(docs[i])):
            for b in range(a + 1, len(docs[i]) + 1):
                run = tuple(docs[i][a:b])
                if sum(len(line.split()) for line in run) < min_words or not run[0] or not run[-1]:
                    continue
                j, at = first.setdefault(run, (i, a))
                if j != i or a >= at + len(run):
                    dead[i] |= set(range(a, b))
    return {i: "\n".join(x for n, x in enumerate(dict(rows)[i].split("\n")) if n not in dead[i]) for i in docs}


def test_repeated_line_runs_match_brute_force(spark):
    rng = random.Random(11)
    lines = [prose(rng, rng.choice([1, 2, 3, 5, 9])) for _ in range(40)] + [""]
    passage = [rng.choice(lines) for _ in range(9)]
    rows = []
    for i in range(40):
        text = [rng.choice(lines) for _ in range(rng.randint(0, 12))]
        if i % 3 == 0:
            text[3:3] = passage[rng.randint(0, 3) :]
        rows.append((i, "\n".join(text)))
    rows += [(50, "\n".join(["a b c"] * 30)), (51, ""), (52, "q " * 20), (53, "q " * 20)]
    frame = spark.createDataFrame([*rows, rows[4], (60, None), (None, "q " * 20)], "doc_id long, text string")
    got = line_runs.without_repeated_runs(frame.withColumn("line", F.lit(1)), min_words=12)
    assert got.columns == ["doc_id", "text", "line"] and got.count() == len(rows) + 3
    want = brute_line_runs(rows, 12) | {60: None, None: "q " * 20}
    assert {r.doc_id: r.text for r in got.collect()} == want


@pytest.mark.parametrize("name", ["vectors", "secrets", "personal", "simhash", "lines", "mix", "chat"])
def test_empty_tables_give_no_rows(spark, name):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    made = {
        "vectors": lambda: embeddings.near_duplicate_vectors(vectors),
        "secrets": lambda: secrets.find_secrets(documents),
        "personal": lambda: personal_data.find_personal_data(documents),
        "simhash": lambda: simhash.near_duplicate_documents(documents),
        "lines": lambda: line_runs.without_repeated_runs(documents),
        "mix": lambda: mixing.mix_sources(documents),
        "chat": lambda: chat.conversation_digests(turns),
    }[name]()
    assert made.count() == 0
