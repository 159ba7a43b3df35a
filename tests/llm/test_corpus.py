"""Similarity join, leak removal, URL rules, chats, packing and grades
against brute-force versions and held-out rows."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from eddy.llm import leak_removal, near_duplicates, packing, quality_grades, token_counts, tool_chats, url_filters
from eddy.llm.components import connected


def made_docs(spark, seed=3):
    """Random word texts with copies, near copies, a chain and odd rows."""
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(500)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(3, 120))) for _ in range(60)]
    for text in texts[:25]:
        for changes in (0, 1, 2, 4):
            words = text.split()
            for _ in range(changes):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts.append(" ".join(words))
    base = draw.choices(vocabulary, k=200)
    texts += [" ".join(base[k : k + 120]) for k in range(0, 60, 6)]
    data = [(k, t, "x", k) for k, t in enumerate(texts)]
    data += [(None, texts[0], None, None), (0, texts[0], "x", 0), (900, None, "x", 1), (901, "", "x", 1), (902, " \n", "x", 1), (903, "a b", "x", 1), (904, "a  b", "x", 1)]
    return spark.createDataFrame(data, "doc_id bigint, text string, node string, links bigint")


def shingles(text):
    words = (text or "").split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_links_and_classes_equal_brute_force(spark):
    rows = [(r.doc_id, shingles(r.text)) for r in made_docs(spark).collect()]
    links, root = [0] * len(rows), list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows):
            if i != j and a and len(a & b) / len(a | b) >= 0.8:
                links[i] += 1
                root = [root[i] if x == root[j] else x for x in root]
    lowest = {c: min((rows[k][0] for k, x in enumerate(root) if x == c and rows[k][0] is not None), default=None) for c in set(root)}
    wanted = Counter((doc_id, lowest[root[k]], links[k]) for k, (doc_id, _) in enumerate(rows))
    found = Counter(map(tuple, near_duplicates.near_duplicate_classes(made_docs(spark)).collect()))
    assert found == wanted
    left = near_duplicates.one_of_each_class(made_docs(spark))
    assert left.columns == made_docs(spark).columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({lowest[x] for x in root})


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 3)
    test_links_and_classes_equal_brute_force(spark)


def test_similarity_join_of_an_empty_table(spark):
    empty = made_docs(spark).where("false")
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    assert near_duplicates.one_of_each_class(empty).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(90, 80), (7, 7)], "a bigint, b bigint"))
    roots = dict(map(tuple, connected(edges).collect()))
    assert roots == {k: 0 for k in range(41)} | {80: 80, 90: 80}


def leak_tables(spark):
    question = "A farmer called Maria sells 12 baskets of ripe apples for 30 dollars and then she buys 12 small trees for her garden"
    other = question.replace("Maria", "Igor").replace("12", "7").replace("30", "55").replace("dollars", "euros")
    uneven = question.replace("12", "9", 1)
    filler = "nothing in this text comes from any of the questions that are known to us and it goes on for a while"
    docs = [(1, f"{filler}. {question}. {filler}"), (2, other), (3, uneven), (4, filler), (5, None), (6, ""), (1, f"{filler}. {question}. {filler}"), (None, question)]
    questions = [(10, question), (11, None), (12, ""), (13, "Too short"), (10, question)]
    return spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, node string"), spark.createDataFrame(questions, "item_id int, text string")


def test_leaks_are_found_with_other_numbers_but_consistent_ones(spark):
    docs, questions = leak_tables(spark)
    found = leak_removal.leaked_documents(docs, questions).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 10), (1, 10), (1, 10), (2, 10), (3, 10)]
    left = leak_removal.without_leaks(docs, questions)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [4, 5, 6]
    assert leak_removal.leaked_documents(docs, questions.where("false")).count() == 0
    assert leak_removal.leaked_documents(docs.where("false"), questions).count() == 0


def test_renamed_and_numeric_questions_are_found(spark):
    filler = "and here the text goes on for a good while with words of its own"
    story = (
        "Maria keeps 14 hens behind the old mill. Maria gives each hen 3 cups of corn every morning. "
        "Maria sells the eggs on market days. How many cups of corn does Maria need in a week?"
    )
    numbers = "Sort 17 23 48 96 12 5 31 7 88 64 in rising order"
    near = "A baker packs 12 rolls into each of the boxes that stand ready and then sends 12 of them to the school by noon"
    questions = spark.createDataFrame([(1, story), (2, numbers), (3, near)], "item_id int, text string")
    texts = [
        f"{filler}. {story.replace('Maria', 'Igor').replace('14', '20')} {filler}",
        f"{filler}: {numbers}",
        f"{filler}. {near.replace('sends 12', 'sends 13')} {filler}",
        f"{filler}: Sort 18 24 49 97 13 6 32 8 89 65 in rising order",
        # The same template, but one name stands for three others: a different story.
        story.replace("Maria", "Igor", 1).replace("Maria", "Vera", 1).replace("Maria", "Otto").replace("hens", "geese"),
        "long " * 60_000 + story.lower(),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = leak_removal.leaked_documents(docs, questions).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 2), (2, 3), (5, 1)]


def test_exact_leaks_equal_a_search_of_all_windows(spark):
    draw = random.Random(8)
    words = [f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    questions = [" ".join(draw.choices(words, k=draw.randint(8, 30))) for _ in range(12)]
    texts = []
    for k in range(150):
        parts = draw.choice(questions).split()
        begin, end = sorted(draw.sample(range(len(parts) + 1), 2))
        texts.append(" ".join(draw.choices(words, k=10) + parts[begin:end] + draw.choices(words, k=10)))
    wanted = set()
    for d, text in enumerate(texts):
        has = {tuple(text.split()[k : k + 8]) for k in range(len(text.split()) - 7)}
        for q, question in enumerate(questions):
            parts = question.split()
            found = [k for k in range(len(parts) - 7) if tuple(parts[k : k + 8]) in has]
            covered = {k + i for k in found for i in range(8)}
            if found and (len(found) / (len(parts) - 7) >= 0.5 or len(covered) / len(parts) >= 0.8):
                wanted.add((d, q))
    docs, items = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), spark.createDataFrame(list(enumerate(questions)), "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in leak_removal.leaked_documents(docs, items).collect()} == wanted and wanted


def test_short_questions_are_found_inside_longer_texts(spark):
    filler = "and here the text goes on for a good while with words of its own"
    docs = [(1, f'{filler}, "What is the capital of France?" {filler}'), (2, f"{filler}. What is the capital of Spain? {filler}"), (3, "Name two\nnoble gases."), (4, "gases"), (5, None), (6, "")]
    questions = [(10, "What is the capital of France?"), (11, "Name two noble gases"), (12, "?"), (13, None), (14, "Who wrote the first book about the sea?")]
    docs, questions = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(questions, "item_id int, text string")
    found = leak_removal.leaked_documents(docs, questions).collect()
    assert sorted(map(tuple, found)) == [(1, 10, 1.0), (3, 11, 1.0)]
    assert sorted(r.doc_id for r in leak_removal.without_leaks(docs, questions).collect()) == [2, 4, 5, 6]


def test_url_verdicts_equal_a_search_of_all_rules(spark):
    draw = random.Random(2)
    hosts = ["net", "example.net", "a.example.net", "b.a.example.net", "example-x.net", "com", "x.com", "notexample.net"]
    rules = {(draw.choice(hosts), draw.choice(["/", "/en/", "/en/a", "/d"])): draw.choice(["allow", "block"]) for _ in range(14)}
    urls = [None, "", "no scheme", "http://", "http://NET?x", "http://example.net"] + [
        f"https://{h}{p}" for h in [*hosts, "Z.A.Example.net"] for p in ["", "/", "/en/a?q=/d", "/en/b#x", "/d/e"]
    ]
    table = spark.createDataFrame([(k, u, "h", 1) for k, u in enumerate([*urls, urls[-1]])], "page_id int, url string, host string, stack int")
    listed = spark.createDataFrame([(*r, v) for r, v in rules.items()] + [(None, "/", "block")], "host string, path string, verdict string")
    found = url_filters.judge_urls(table, listed).select("row.url", "host", "path", "rule", "verdict").collect()
    assert len(found) == len(urls) + 1
    for r in found:
        rest = (r.url or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), v == "block", h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits)[3:] if fits else (None, "allow")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *best), r.url
    assert url_filters.judge_urls(table, listed.where("false")).where("verdict != 'allow'").count() == 0


def test_chat_results_follow_their_calls(spark):
    """The chat is made up for this test."""
    tools = {"add": {"a": ("integer", True), "note": ("string", False)}}
    call = lambda i, args, name="add": {"id": i, "name": name, "arguments": args}
    rows = [
        (1, 0, "user", "Hi", None, None),
        (1, 1, "assistant", None, [call("c1", '{"note": "x", "a": 1}'), call("c2", '{"a": "1", "b": 2}'), call("c3", "{", "add"), call("c4", "{}", "sub")], None),
        (1, 2, "assistant", None, [call("c5", '{"a": 3, "note": "$result:c1"}'), call("c6", '{"a": 3, "note": "$result:c9"}')], None),
        (1, 3, "tool", "late", None, "c2"), (1, 4, "tool", "first", None, "c1"), (1, 5, "tool", "lost", None, "zz"),
        (None, None, None, None, None, None), (2, 0, "tool", "other chat", None, "c1"),
    ]
    schema = "conv_id int, turn int, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, result_of string"
    messages = spark.createDataFrame(rows, schema)
    found = tool_chats.format_messages(messages, tools)
    assert found.count() == len(rows)
    chat = found.where("conv_id = 1").orderBy("place", "step", "turn").collect()
    assert [r.turn for r in chat] == [0, 1, 4, 3, 2, 5]
    assert chat[1].errors == ["c2: a is no integer", "c2: b is unknown", "c3: arguments are no object", "c4: unknown tool"]
    assert chat[4].errors == ["no earlier call c9"] and chat[5].errors == ["no call for this result"]
    assert json.loads(chat[1].message)["tool_calls"][0] == {"arguments": '{"a":1,"note":"x"}', "id": "c1", "name": "add"}
    assert chat[0].message == '{"content":"Hi","role":"user"}' and chat[0].errors == []
    assert tool_chats.format_messages(messages.where("false"), tools).count() == 0


def test_packing_keeps_every_token_and_fits(spark):
    draw = random.Random(4)
    lengths = [draw.choice([0, 1, 5, 100, 511, 512, 513, 4096, 10_000, draw.randint(1, 3000)]) for _ in range(2000)]
    docs = spark.createDataFrame([(k, n, 1) for k, n in enumerate(lengths)] + [(None, 7, 1), (3000, None, 1)], "doc_id bigint, n int, bin_id int")
    rows = packing.pack_documents(docs, F.col("n")).collect()
    total, bins = Counter(), defaultdict(list)
    for r in rows:
        total[r.doc_id] += r.length
        bins[r.bin_id].append(r)
    assert total == Counter({k: n for k, n in enumerate(lengths) if n} | {None: 7})
    sizes = sorted(packing.CAPACITY_COSTS)
    for members in bins.values():
        filled = sum(r.length for r in members)
        assert {(r.filled, r.capacity) for r in members} == {(filled, min(s for s in sizes if s >= filled))}
        assert sorted(r.place for r in members) == list(range(len(members)))
    assert sum(total.values()) / sum(m[0].capacity for m in bins.values()) > 0.97
    assert packing.pack_documents(docs.where("false"), F.col("n")).count() == 0


def test_bins_are_filled_with_tokens(spark):
    texts = ["one two three", "unpronounceableness, 1234567890!", "x.y.z " * 3000, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    counter = token_counts.PairCounter(token_counts.default_vocabulary())
    total = Counter()
    for r in packing.bins_of(docs).collect():
        total[r.doc_id] += r.length
    assert total == Counter({k: counter.count(t) for k, t in enumerate(texts) if t})
    assert total[2] > max(packing.CAPACITY_COSTS) > len(texts[2].split())


def test_bins_are_close_to_the_best_packing():
    """Cost of small packings against the least of all ways to group them."""
    costs = {8: 10, 16: 17, 32: 36}
    price = lambda filled: min((c for s, c in costs.items() if s >= filled), default=float("inf"))

    def best(lengths, sums=()):
        if not lengths:
            return sum(map(price, sums))
        head, rest = lengths[0], lengths[1:]
        return min(best(rest, (*sums[:k], s + head, *sums[k + 1 :])) for k, s in enumerate((*sums, 0)))

    draw, paid, least = random.Random(11), 0, 0
    for _ in range(60):
        lengths = [draw.randint(1, 20) for _ in range(draw.randint(1, 7))]
        bins = {number: capacity for number, capacity, _, _ in packing.pack(lengths, costs)}
        paid, least = paid + sum(costs[c] for c in bins.values()), least + best(lengths)
    assert least <= paid <= 1.05 * least


def test_pieces_join_to_their_documents(spark):
    texts = ["one  two\n three é中😀 " * 900, "x" * 9000, "中" * 4000, None, "", "<|endoftext|> short"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id int, text string")
    joined = defaultdict(str)
    counter = token_counts.PairCounter(token_counts.default_vocabulary())
    for r in sorted(packing.bins_of(docs, keep_text=True).collect(), key=lambda r: r.first):
        joined[r.doc_id] += r.text
        assert r.length <= r.capacity
        if r.doc_id != 2:  # cut inside a word, where tokens depend on what is before them
            assert counter.count(r.text) <= max(packing.CAPACITY_COSTS)
    assert joined == {k: t for k, t in enumerate(texts) if t} | {None: "no id"}


def graded_docs(spark, n=900):
    """Invented texts whose grade follows from the words in them."""
    draw = random.Random(6)
    common = [f"{a}{b}" for a in "bcdfgh" for b in ("an", "el", "ir", "os", "ud")]
    rows = []
    for k in range(n):
        words = draw.choices(common, k=draw.randint(20, 80))
        grade = k % 3
        if grade < 2:
            words[draw.randrange(len(words))] = draw.choice(["grumble", "mutter"] if grade else ["zzz", "qqq"])
        rows.append((k, " ".join(words), grade))
    return spark.createDataFrame(rows, "doc_id bigint, text string, grade int")


def test_grades_of_held_out_documents(spark):
    docs = graded_docs(spark)
    model = quality_grades.learn_grades(docs, docs.where("doc_id < 600"))
    assert model.thresholds == sorted(model.thresholds)
    held = docs.where("doc_id >= 600").select("grade", quality_grades.grade(F.col("text"), model).alias("g")).select("grade", "g.*").toPandas()
    assert ((held["grade"] == 2) == held["kept"]).mean() > 0.97
    means = held.groupby("grade")["expected_grade"].mean()
    assert means[0] < means[1] < means[2]


def test_grades_of_odd_input(spark):
    docs = graded_docs(spark, 30).union(spark.createDataFrame([(None, None, None), (1, None, 2), (40, "", 0)], "doc_id bigint, text string, grade int"))
    for labels in (docs, docs.where("false"), docs.where("grade = 2")):
        model = quality_grades.learn_grades(docs, labels)
        found = docs.select(quality_grades.grade(F.col("text"), model).alias("g")).select("g.*").toPandas()
        assert len(found) == 33 and not found.isna().any().any()
    assert np.isclose(quality_grades.fit(*[np.array([], int)] * 3).tails(np.zeros(1)), 0.5).all()
