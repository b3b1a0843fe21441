"""Operators on documents against brute-force versions, over small made-up rows with nulls, repeats and odd texts."""

import hashlib
import os
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetseg.llm.bpe import decode_ids, encode_texts, token_digests
from fleetseg.llm.decontamination import contaminations, drop_contaminated
from fleetseg.llm.jaccard_join import jaccard_groups, keep_one_of_each_group
from fleetseg.llm.line_dedup import drop_boilerplate
from fleetseg.llm.quality_rules import assess, keep_good_documents
from fleetseg.llm.repeated_text import remove_repeated

WORD = r"[^\x20\x09-\x0D]+"


def frame(spark, texts):
    """Documents with an extra column whose name an operator could use itself."""
    return spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, id int")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    names = [f"w{k}" for k in range(400)]
    base = [rng.choices(names, k=rng.randint(3, 120)) for _ in range(12)]
    out = [None, "", " \n\t", "one", "One", "a b c", "A  b\nc", "é" * 500, "x " * 3000]
    for _ in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            words[rng.randrange(len(words))] = rng.choice(names)
        out.append(" ".join(words))
    return out


def grams(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("group_grams", [150_000, 300])
def test_near_duplicate_groups(spark, texts, group_grams):
    sets = [grams(t) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(frame(spark, texts), group_grams=group_grams).collect()}
    assert got == {k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_groups_with_a_passage_and_a_copy_in_a_third_of_all_texts(spark, monkeypatch):
    monkeypatch.setattr("fleetseg.llm.jaccard_join.HOT_KEYS", 10)
    passage = "all of these pages quote this very line"
    own = [" ".join(f"t{k}x{w}" for w in range(30)) for k in range(60)]
    near = [" ".join([*own[k].split()[:-1], "changed"]) for k in range(5)]
    docs = [f"{t} {passage}" if k % 3 == 0 else t for k, t in enumerate(own)] + ["the same text on very many pages"] * 30 + near + ["", None]
    sets = [grams(t) for t in docs]
    first = [min([b for b in range(len(docs)) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])], default=a) for a in range(len(docs))]
    assert {r.doc_id: r.component_id for r in jaccard_groups(frame(spark, docs)).collect()} == dict(enumerate(first))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    docs = frame(spark, [text, text, "another", None])
    assert sorted(r.doc_id for r in keep_one_of_each_group(docs.union(docs.where("doc_id = 2"))).collect()) == [0, 2, 3]


@pytest.mark.parametrize("length", [12, 100])
def test_repeated_text(spark, texts, length):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - length + 1):
            if data[a : a + length] in seen:
                gone[a : a + length] = b"\1" * length
            seen.add(data[a : a + length])
        want[k] = (sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_removed, len(r.removed), bytes(r.kept)) for r in remove_repeated(frame(spark, texts), length).collect()}
    assert got == want


def test_token_ids_and_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = [*texts, "ΟΔΟΣ Σας İ", "it's<|endoftext|>I'LL", "a\x85b\x1cc​d", "aaaaaaa" * 50, "日本 🤷‍♀️ 12½"]
    docs = decode_ids(encode_texts(frame(spark, odd), path), path)
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_digests_agree_with_the_library_on_every_character(spark):
    rng = random.Random(8)
    characters = [chr(k) for k in range(0x32000) if not 0xD800 <= k < 0xE000]
    marks = [c for c in characters if unicodedata.category(c) in ("Mn", "Cn") and (ord(c) < 0x20000)]
    texts = [None, "", *(" ".join(f"a{c}b{c} {c}É" for c in characters[k : k + 500]) for k in range(0, len(characters), 500))]
    texts += ["".join(rng.choice("aeé") + rng.choice(marks) + rng.choice(marks) for _ in range(200)) for _ in range(100)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in token_digests(frame(spark, texts), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), row.doc_id
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert token_digests(frame(spark, [""]).where("false"), path).collect() == []


def test_quality_counts(spark, texts):
    odd = [*texts, "a # b\na # b\n\nc", "the cat sat on the mat with it " * 5]
    for row in assess(frame(spark, odd)).collect():
        text = odd[row.doc_id] or ""
        words = re.findall(WORD, text)
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = Counter(runs)
        repeated = len({k + j for k, r in enumerate(runs) if counts[r] > 1 for j in range(8)})
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), repeated)
        assert row.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words))


def test_benchmark_items_are_found(spark):
    rng = random.Random(4)
    some = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    item, other = some(40), some(30)
    changed = item.replace(item.split()[2], "new")
    docs = frame(spark, [some(300), f"{some(90)}\n{item} {some(70)}", f"{some(20)} {changed}", item[: len(item) // 2], None, ""])
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in contaminations(docs, items).collect()) == [(1, 7, 90), (2, 7, 20)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [0, 3, 4, 5]
    assert contaminations(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_in_longer_texts(spark):
    docs = frame(spark, ["one two three Red  blue\ngreen four five six red blue green", "red blue green", "red blue", "", "red blue greens and more words", "yes"])
    items = spark.createDataFrame([(1, "red blue green"), (2, "Yes"), (3, "four five six red")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.first_word, r.end_word) for r in contaminations(docs, items).collect())
    assert got == [(0, 1, 3, 6), (0, 3, 6, 10), (1, 1, 0, 3), (5, 2, 0, 1)]


def test_boilerplate_lines(spark):
    docs = spark.createDataFrame([(k, f"menu\nstory {k}\nmenu", "a") for k in range(20)] + [(90, "menu\nx", "b"), (91, None, None)], "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_dropped_lines) for r in drop_boilerplate(docs, "source").collect()}
    assert got[3] == ("story 3", 2) and got[90] == ("menu\nx", 0) and got[91] == (None, 0) and len(got) == 22


def test_boilerplate_of_small_hosts(spark):
    docs = spark.createDataFrame([(k, f"menu\nstory {k}", "five" if k < 5 else "fifty") for k in range(55)] + [(60, "menu\nstory", "one")], "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in drop_boilerplate(docs, "source").collect()} == {k: f"story {k}" for k in range(55)} | {60: "menu\nstory"}


def test_a_menu_longer_than_the_pages_own_text(spark):
    menu = "\n".join(f"Our products and services {part}" for part in ("home", "news", "help", "shop"))
    docs = spark.createDataFrame([(k, f"{menu}\nstory {k} has only a few words", "a", 7) for k in range(40)], "doc_id long, text string, source string, n_dropped_lines long")
    assert {(r.text, r.n_dropped_lines) for r in drop_boilerplate(docs, "source").collect()} == {(f"story {k} has only a few words", 4) for k in range(40)}


def test_copies_of_a_page_count_once(spark):
    pages = ["a line that only this page has\nand another"] * 30 + [f"own text {k}" for k in range(60)]
    assert sorted(r.text for r in drop_boilerplate(frame(spark, pages), "source").collect()) == sorted(pages)


def test_a_page_with_many_copies_keeps_its_text(spark):
    body = [f"line {k} of the copied page" for k in range(12)]
    copies = ["\n".join(["menu", *body])] * 10 + ["\n".join(["menu", *body[:k], f"changed {k}", *body[k + 1 :]]) for k in range(10)]
    pages = copies + [f"menu\nstory {k}" for k in range(40)]
    kept = drop_boilerplate(frame(spark, pages), "source")
    assert [r.text for r in kept.orderBy("doc_id").collect()] == copies + [f"story {k}" for k in range(40)]


def test_empty_tables(spark):
    none = frame(spark, ["x"]).where(F.lit(False))
    for result in (jaccard_groups(none), remove_repeated(none), assess(none), keep_good_documents(none), drop_boilerplate(none, "source")):
        assert result.count() == 0
